"""Incrementally maintained row counts and rule violation counts for the stored tables.

Counts are additive, so they are cached per month alongside the table, keyed by table version. The
next audit reads only the rows written since. Cache file size is bounded by the number of months.
"""

import json
import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS, Feed
from wattmill.functions.dates import month_of
from wattmill.operators.ordered import running_totals
from wattmill.quality.audit import COUNTED_RULES
from wattmill.session import run_concurrently
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.warehouse import ORIGIN_COLUMN, Warehouse


def row_count_column(feed: Feed) -> str:
    """Return the name of the row count metric for a feed's table."""
    return f"{feed.name}_rows"


def get_current_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return each table's row count and each rule's violation count, keyed by metric name."""
    tasks = [partial(_monthly_counts, warehouse, feed) for feed in FEEDS]
    return {
        name: sum(counts[name] for counts in counts_by_month.values())
        for feed, counts_by_month in zip(
            FEEDS, run_concurrently(warehouse.spark, *tasks)
        )
        for name in _count_conditions(feed)
    }


def counts_by_origin(written_rows: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows and rule violations that each origin adds to the feed's table."""
    return written_rows.groupBy(ORIGIN_COLUMN).agg(*_counts(feed))


def running_counts_by_step(
    warehouse: Warehouse, step_deltas: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Compute all counts as of each of the latest steps, given deltas for those that changed."""
    current_counts = get_current_counts(warehouse)
    delta_cols = [name for name in current_counts if name in step_deltas.columns]
    cumulative = running_totals(
        step_deltas.withColumn("together", F.lit(0)), ["together"], order, *delta_cols
    )
    counts_after_step = {
        name: F.lit(count).cast("bigint") for name, count in current_counts.items()
    }
    for name in delta_cols:
        counts_after_step[name] += (
            F.col(f"{name}_before") + F.col(name) - F.col(f"{name}_total")
        )
    return cumulative.withColumns(counts_after_step).select(
        *dict.fromkeys([*step_deltas.columns, *current_counts])
    )


def _count_conditions(feed: Feed) -> dict[str, str]:
    rules = {
        name: rule for name, rule in COUNTED_RULES.items() if rule.table == feed.table
    }
    return {row_count_column(feed): "true"} | {
        name: rule.violation for name, rule in rules.items()
    }


def _counts(feed: Feed) -> list[Column]:
    return [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _count_conditions(feed).items()
    ]


def _monthly_counts(warehouse: Warehouse, feed: Feed) -> dict[str, dict[str, int]]:
    table = warehouse.stored(feed)
    if not table.exists():
        return {}
    # Key the cache directory by a hash of the rules, so changing a rule invalidates the cache.
    rules_hash = zlib.crc32(json.dumps(_count_conditions(feed)).encode())
    cache_dir = HadoopDirectory(
        warehouse.spark, f"{table.folder.uri}/_tallies-{rules_hash:08x}"
    )
    current_version = f"{table.version():09d}"
    cached_version = max(cache_dir.glob("[0-9]*"), default=None)
    if cached_version == current_version:
        return json.loads(cache_dir.read_note(current_version))

    changes = cached_version and table.changes_since(int(cached_version))
    df, replaced_months = changes or (table.read(), ())
    counts_by_month = json.loads(cache_dir.read_note(cached_version)) if changes else {}
    for month in replaced_months:
        counts_by_month.pop(str(month), None)
    for row in df.groupBy(month_of()).agg(*_counts(feed)).collect():
        counts = counts_by_month.setdefault(str(row.month), {})
        counts |= {
            name: counts.get(name, 0) + row[name] for name in _count_conditions(feed)
        }
    cache_dir.write_note(current_version, json.dumps(counts_by_month))
    return counts_by_month
