"""Record-level validation, used to recover the valid records from a rejected file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import Feed
from wattmill.quality.gate import serialize_key
from wattmill.sources.envelopes import parse_records


def judge_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Validate each ``record`` of a feed, adding ``reason`` and ``failed_field`` (null if valid).

    The reasons, in order of precedence, are ``bad_type``, ``null_field`` and ``repeated_key``. A
    record is a duplicate only if an earlier record in the file has the same key and neither of the
    other errors. Each file's keys are sorted in an array to detect duplicates without a shuffle.
    """

    def build_entry(record: Column, pos: Column) -> Column:
        error = _first_field_error(feed, record).alias("fault")
        return F.struct(
            error, serialize_key(feed, record).alias("key"), pos.alias("pos")
        )

    def validate_entry(entry: Column, index: Column) -> Column:
        # Error-free entries sort first, so they are only compared with other error-free entries.
        is_duplicate = entry["key"] == F.get("entries", index - 1)["key"]
        return F.struct(
            entry["pos"].alias("pos"),
            F.coalesce(
                entry["fault"], F.when(is_duplicate, _error_struct("repeated_key"))
            ).alias("fault"),
            F.get("data", entry["pos"]).alias("record"),
        )

    return (
        parse_records(files.filter(F.col("feed") == feed.name))
        .withColumn("entries", F.sort_array(F.transform("data", build_entry)))
        .select("file_id", F.inline(F.transform("entries", validate_entry)))
        .select("file_id", "pos", "fault.*", "record")
    )


def _error_struct(reason: str, field: str | None = None) -> Column:
    failed_field = F.lit(field).cast("string").alias("failed_field")
    return F.struct(F.lit(reason).alias("reason"), failed_field)


def _first_field_error(feed: Feed, record: Column) -> Column:
    return F.coalesce(
        *[
            F.when(f.is_unreadable(record), _error_struct("bad_type", f.name))
            for f in feed.typed_fields
        ],
        *[
            F.when(record[name].isNull(), _error_struct("null_field", name))
            for name in feed.essential
        ],
    )
