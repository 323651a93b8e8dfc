"""Streaming ingestion of landed files into both feed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattmill.jobs.ingestion import Ingestion
from wattmill.operators.skew import spread
from wattmill.streaming.deliveries import run_foreach_batch


def ingest_stream(
    ingestion: Ingestion, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate, load and audit each micro-batch of landed files as the daily job does.

    The ledger and the tables are the only state, so late records are never dropped, files may
    arrive out of order, and files already loaded by the daily job are skipped.
    """

    def ingest_batch(batch_df: DataFrame, _label: str) -> None:
        ingestion.run(spread(batch_df, "file_id"))

    input_df = files.select("file_id", "feed", "body")
    return run_foreach_batch(
        input_df, ingestion.warehouse, "ingest_files", ingest_batch, every
    )
