"""Write streams to warehouse tables with exactly-once semantics.

After a restart, Spark replays the uncommitted micro-batch from its checkpoint with the same batch
ID. A sink that needs idempotent writes labels them with the batch ID and the checkpoint's query ID.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattmill.sources.warehouse import Warehouse


def run_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` for each micro-batch of a stream.

    By default, process all available data and block until done. If ``every`` gives a trigger
    interval, such as ``"5 minutes"``, return immediately and leave the query running until stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"delivery-{batch_id}-{query_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
