"""Deduplication by key. Map-side partial aggregation means hot keys add no extra cost."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_NUMBER = "key_number"


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in key))


def with_key_number(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``key_number``, a sort prefix to prepend to the key in sort-based aggregations and joins.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties.
    Dates tie frequently, whereas this number packs hash bits from every key column. The bits follow
    key order, so rows with the same date and respondent stay adjacent and still compress well.
    """
    bits_per_column = 63 // len(key)
    hashes = (F.xxhash64(name).bitwiseAND(2**bits_per_column - 1) for name in key)
    sort_prefix = reduce(
        lambda high, low: F.shiftleft(high, bits_per_column) + low, hashes
    )
    return rows.withColumn(KEY_NUMBER, sort_prefix)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, keeping all columns."""
    return _deduplicate_by_key(rows, key, order, F.min_by)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, keeping all columns."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def anti_join_table(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``table``, which has unique keys.

    The table is never broadcast. Spark would decide based on file size, but keys compress so well
    that file size is a poor estimate of their size in memory.
    """
    return rows.join(table.hint("merge"), list(key), "left_anti")


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in rows.columns if name not in key])
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(payload, F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        [name if name in key else f"chosen.{name}" for name in rows.columns]
    )
