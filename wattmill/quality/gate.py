"""Data-quality gate that accepts or rejects an entire delivery before loading.

The checks run in this order, and the first failure determines the verdict:

1. ``no_data``: there are no records.
2. For each field, ``missing_field`` if no record has it and ``bad_type`` if a value fails to parse.
3. ``null_field``: a non-nullable field is null or absent in any record.
4. ``repeated_key``: two records have the same key.
5. ``bad_volume``: there are too few or too many records.

Extra fields and negative values are allowed.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import Feed
from wattmill.sources.envelopes import record_count, parse_records

ACCEPTED = "accepted"

RecordPredicate = Callable[[Column], Column]
# Identifies a record-level check as (check type, field name).
CheckKey = tuple[str, str]


@dataclass(frozen=True)
class VolumeBounds:
    """Inclusive minimum and maximum record counts for a delivery."""

    fewest: int = 100
    most: int = 10_000

    def __post_init__(self) -> None:
        if not 0 <= self.fewest <= self.most:
            raise ValueError(
                f"no delivery holds from {self.fewest} to {self.most} records"
            )


DEFAULT_VOLUME_BOUNDS = VolumeBounds()


def serialize_key(feed: Feed, record: Column) -> Column:
    """Serialize a raw record's composite key as JSON, so distinct keys never collide."""
    return F.to_json(F.array(*feed.raw_key(record)))


def file_ruling(feed: Feed, volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS) -> Column:
    """Validate the records in ``data`` and return a struct of ``verdict`` and ``failed_field``."""
    keys = F.transform("data", lambda record: serialize_key(feed, record))
    any_match = {
        check: F.exists("data", predicate)
        for check, predicate in _build_record_predicates(feed).items()
    }
    return _compute_verdict(
        feed, volume, record_count(), F.size(F.array_distinct(keys)), any_match
    )


def judge_files(
    files: DataFrame, feed: Feed, volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS
) -> DataFrame:
    """Validate each file of a feed. Each file is a single row, so no shuffle is needed."""
    parsed_df = parse_records(files.filter(F.col("feed") == feed.name))
    validated_df = parsed_df.select(
        "file_id", record_count(), file_ruling(feed, volume).alias("ruling")
    )
    return validated_df.select("file_id", "records", "ruling.*")


def checked_columns(feed: Feed, record: Column) -> list[Column]:
    """Return a raw record's typed columns and a ``traits`` bitmask of its check results."""
    bits = (
        predicate(record).cast("int") * 2**bit
        for bit, predicate in enumerate(_build_record_predicates(feed).values())
    )
    return [*feed.columns(record), reduce(operator.add, bits).alias("traits")]


def validate_deliveries(
    df: DataFrame,
    delivery_cols: Sequence[str],
    feed: Feed,
    volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS,
) -> DataFrame:
    """Validate multi-row deliveries from :func:`checked_columns` without collecting their rows."""
    stats_df = df.groupBy(*delivery_cols).agg(
        F.count("traits").alias("records"),
        F.count_distinct(F.struct(*feed.key)).alias("keys"),
        F.bit_or("traits").alias("traits"),
    )
    any_match = {
        check: F.getbit("traits", F.lit(bit)) == 1
        for bit, check in enumerate(_build_record_predicates(feed))
    }
    verdict = _compute_verdict(feed, volume, F.col("records"), F.col("keys"), any_match)
    return stats_df.withColumn("ruling", verdict).select(
        *delivery_cols, "records", "ruling.*"
    )


def _build_record_predicates(feed: Feed) -> dict[CheckKey, RecordPredicate]:
    return (
        {("has", field.name): _has_field(field.name) for field in feed.fields}
        | {
            ("unreadable", field.name): field.is_unreadable
            for field in feed.typed_fields
        }
        | {("null", name): _is_null_field(name) for name in feed.essential}
    )


def _has_field(name: str) -> RecordPredicate:
    return lambda record: F.map_contains_key(record, name)


def _is_null_field(name: str) -> RecordPredicate:
    return lambda record: record[name].isNull()


def _verdict(verdict: str, field_name: str | None = None) -> Column:
    failed_field = F.lit(field_name).cast("string").alias("failed_field")
    return F.struct(F.lit(verdict).alias("verdict"), failed_field)


def _compute_verdict(
    feed: Feed,
    volume: VolumeBounds,
    num_records: Column,
    num_distinct_keys: Column,
    any_match: Mapping[CheckKey, Column],
) -> Column:
    verdict = F.when(num_records == 0, _verdict("no_data"))
    for field in feed.fields:
        name = field.name
        verdict = verdict.when(~any_match["has", name], _verdict("missing_field", name))
        if field.parse:
            verdict = verdict.when(
                any_match["unreadable", name], _verdict("bad_type", name)
            )
    for name in feed.essential:
        verdict = verdict.when(any_match["null", name], _verdict("null_field", name))
    return (
        verdict.when(num_distinct_keys < num_records, _verdict("repeated_key"))
        .when(~num_records.between(volume.fewest, volume.most), _verdict("bad_volume"))
        .otherwise(_verdict(ACCEPTED))
    )
