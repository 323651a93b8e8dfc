"""Streaming aggregations backed by Spark's state store.

There is no watermark, because late rows must always be counted. The state is one small entry per
hour, respondent or run. It is never evicted, so it is stored in RocksDB rather than on the heap,
unless the session configures another provider. Each micro-batch writes only the entries it updated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattmill.functions.dates import lag_days
from wattmill.operators.keys import has_non_null_key, latest_per_key
from wattmill.reports.arrivals import EXPECTED_LAG_DAYS
from wattmill.reports.runs import LOAD_GENERATION, LOAD_SALES
from wattmill.schemas import (
    DATE,
    ARRIVAL_ORDER,
    GENERATION_KEY,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    schema,
)
from wattmill.session import setting
from wattmill.sources.warehouse import TableSpec, Table, Warehouse
from wattmill.streaming.deliveries import run_foreach_batch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation of the input table ``source``, materialized in a warehouse table.

    The first column of ``schema`` is the key. Every ``compact_every`` micro-batches, the table is
    compacted to remove superseded rows.
    """

    name: str
    source: str
    schema: StructType
    aggregate: Callable[[DataFrame], DataFrame]
    compact_every: int = 50

    def follow(
        self, warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Run the aggregation over a stream, appending the rows that each micro-batch updates."""
        table = self._table(warehouse)

        def write_batch(updates_df: DataFrame, _label: str) -> None:
            # A replayed micro-batch is written again, because Spark commits its state only when
            # the rows are consumed. This writes the same rows with a newer revision.
            revision = table.version() + 1
            updates_df = updates_df.withColumn("revision", F.lit(revision))
            if revision % self.compact_every:
                table.append(updates_df)
            else:
                table.replace(self._latest(table.read().unionByName(updates_df)))

        spark = stream_df.sparkSession
        with setting(
            spark,
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER,
        ):
            return run_foreach_batch(
                self.aggregate(stream_df), warehouse, self.name, write_batch, every
            )

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._table(warehouse).read()).drop("revision")

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        return latest_per_key(changelog_df, self.schema.names[:1], ["revision"])

    def _table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(TableSpec(self.name, schema(self.schema, revision=LONG)))


def hourly_volume(arrivals: DataFrame) -> DataFrame:
    """Count total, invalid and late generation rows per one-hour tumbling window."""
    value = F.col("value")
    grouped_by_hour = arrivals.groupBy(
        F.window("received_at", "1 hour")["start"].alias("hour_start")
    )
    return grouped_by_hour.agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_non_null_key(GENERATION_KEY)).alias("null_key_rows"),
        F.count_if(value.isNull()).alias("null_value_rows"),
        F.count_if(value < 0).alias("negative_rows"),
        F.count_if(lag_days() > EXPECTED_LAG_DAYS).alias("late_rows"),
    )


def freshness(arrivals: DataFrame) -> DataFrame:
    """Return each respondent's latest period and name. Late rows never restore an outdated name."""
    recency = F.when(
        F.col("respondent_name").isNotNull(), F.struct("period", *ARRIVAL_ORDER)
    )
    return (
        arrivals.filter(has_non_null_key(["respondent", "period"]))
        .groupBy("respondent")
        .agg(
            F.max_by("respondent_name", recency).alias("respondent_name"),
            F.max("period").alias("latest_period"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("row_count"),
        )
    )


def completed_runs(attempts: DataFrame) -> DataFrame:
    """Return the runs where both loads succeeded, with the later of their first success times."""

    def first_success_time(task: str) -> Column:
        return F.min(F.when(F.col("task") == task, F.col("ended_at")))

    return (
        attempts.filter(F.col("task").isin(LOAD_GENERATION, LOAD_SALES))
        .filter(F.col("status") == "success")
        .groupBy("run_id")
        .agg(
            first_success_time(LOAD_GENERATION).alias("generation_done"),
            first_success_time(LOAD_SALES).alias("sales_done"),
        )
        .dropna()
        .withColumn("ready_at", F.greatest("generation_done", "sales_done"))
    )


ARRIVAL_VOLUME = Monitor(
    "arrival_volume",
    "generation_arrivals",
    schema(
        hour_start=TIMESTAMP_NTZ,
        row_count=LONG,
        null_key_rows=LONG,
        null_value_rows=LONG,
        negative_rows=LONG,
        late_rows=LONG,
    ),
    hourly_volume,
)
RESPONDENT_FRESHNESS = Monitor(
    "respondent_freshness",
    "generation_arrivals",
    schema(
        respondent=STRING,
        respondent_name=STRING,
        latest_period=DATE,
        last_received_at=TIMESTAMP_NTZ,
        row_count=LONG,
    ),
    freshness,
)
RUN_COMPLETION = Monitor(
    "run_completion",
    "task_attempts",
    schema(
        run_id=LONG,
        generation_done=TIMESTAMP_NTZ,
        sales_done=TIMESTAMP_NTZ,
        ready_at=TIMESTAMP_NTZ,
    ),
    completed_runs,
)
