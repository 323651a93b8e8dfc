"""Validate a feed's records and route them to the valid-records or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from wattmill.feeds import Feed
from wattmill.jobs.loads import append_new_keys
from wattmill.quality.record_checks import judge_records
from wattmill.schemas import INT, LONG, STRING, schema
from wattmill.scratch import checkpoint_dataframe
from wattmill.session import run_concurrently
from wattmill.sources.warehouse import TableSpec, Table, Warehouse

_POSITION_SCHEMA = schema(file_id=LONG, pos=INT)
_QUARANTINE_SCHEMA = schema(
    _POSITION_SCHEMA, reason=STRING, failed_field=STRING, record=MapType(STRING, STRING)
)


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a feed's invalid records, with raw fields and rejection reasons."""
    return warehouse.table(TableSpec(f"{feed.name}_quarantine", _QUARANTINE_SCHEMA))


def valid_records_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a feed's valid records, cast to the feed's schema."""
    return warehouse.table(
        TableSpec(f"{feed.name}_salvaged", schema(_POSITION_SCHEMA, feed.schema))
    )


def quarantine(warehouse: Warehouse, feed: Feed, files_df: DataFrame) -> None:
    """Idempotently append each record to either the quarantine or the valid-records table."""
    is_invalid = F.col("reason").isNotNull()
    record = F.col("record")
    df = checkpoint_dataframe(
        judge_records(files_df, feed)
        .select("*", *feed.columns(record))
        .withColumn("record", F.when(is_invalid, record))
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_new_keys(
            quarantine_table(warehouse, feed), df.filter(is_invalid), ["file_id"]
        ),
        lambda: append_new_keys(
            valid_records_table(warehouse, feed), df.filter(~is_invalid), ["file_id"]
        ),
    )
