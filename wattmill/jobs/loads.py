"""Load typed rows into warehouse tables by append, insert-if-absent or merge.

Only the month partitions covered by the incoming rows are read. Only merges rewrite partitions,
and only those that contain an updated row.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattmill.feeds import GENERATION, SALES, Feed
from wattmill.functions.dates import is_one_of, month_of
from wattmill.operators.keys import (
    anti_join_table,
    first_per_key,
    has_non_null_key,
    latest_per_key,
)
from wattmill.operators.ordered import versions
from wattmill.operators.placement import PLACEMENT_COLUMNS, Placement
from wattmill.operators.skew import lookup_join, with_group_aggregate
from wattmill.schemas import (
    AMOUNT,
    DATE,
    BATCH_METADATA,
    ARRIVAL_ORDER,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    schema,
)
from wattmill.scratch import checkpoint_dataframe, materialize_as_parquet
from wattmill.session import run_concurrently
from wattmill.sources.warehouse import (
    ORIGIN_COLUMN,
    TableSpec,
    Table,
    Warehouse,
    to_month_starts,
    count_rows_by_period,
)

LOAD_LOG = TableSpec(
    "load_log",
    schema(table_name=STRING, load=STRING, attempted=LONG, refused=LONG, inserted=LONG),
)
REVISION_HISTORY = TableSpec(
    "revision_history",
    schema(
        period=DATE,
        respondent=STRING,
        fuel_type=STRING,
        timezone=STRING,
        version=INT,
        value=AMOUNT,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
    ),
)


def rejected_rows_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table for incoming rows with a null key column."""
    return warehouse.table(
        TableSpec(f"{feed.table}_refused", schema(BATCH_METADATA, feed.schema))
    )


def deduplicate_new_rows(
    warehouse: Warehouse,
    feed: Feed,
    incoming_df: DataFrame,
    order: Sequence[str],
    period_counts: Mapping[date, int],
) -> DataFrame:
    """Return the first row by ``order`` for each key that is not already in the table.

    ``period_counts`` holds the row count of ``incoming_df`` per period. The result is partitioned
    by month, so it can be written without another shuffle.
    """
    existing_df = (
        warehouse.stored(feed)
        .read_matching(incoming_df, feed.key, period_counts)
        .select(*feed.key)
    )
    partitioning = Placement.of(feed.key, incoming_df, existing_df, monthly="period")
    deduplicated_df = partitioning.combined(
        incoming_df, partial(first_per_key, order=order)
    )
    if feed.keyed:
        existing_keys_df = partitioning.place(existing_df)
    else:
        existing_keys_df = partitioning.combined(
            existing_df, lambda keys_df, _: keys_df.distinct()
        )
    return anti_join_table(
        existing_keys_df, deduplicated_df, partitioning.columns
    ).drop(*PLACEMENT_COLUMNS)


def upsert_rows(
    table: Table,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    months: Collection[date],
    label: str = "",
    keyed: bool = False,
) -> None:
    """Upsert rows by key, rewriting the ``months`` partitions and ignoring rows outside them.

    A ``keyed`` table has unique keys, so the join and the write can run in the same tasks.
    """
    if not months:
        return
    updates_df = updates_df.filter(is_one_of(month_of(), months))
    existing_df = table.read(months, origins=True)
    if not keyed:
        unchanged_df = lookup_join(
            existing_df, updates_df.select(*key_cols), key_cols, "left_anti"
        )
        table.replace_months(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True), label
        )
        return
    partitioning = Placement.of(key_cols, updates_df, existing_df, monthly="period")
    update_keys_df = partitioning.place(updates_df.select(*key_cols))
    unchanged_df = anti_join_table(
        update_keys_df, partitioning.place(existing_df), partitioning.columns
    ).drop(*PLACEMENT_COLUMNS)
    with partitioning.splitting_files(unchanged_df.sparkSession):
        table.replace_months(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True),
            label,
            placed=True,
        )


def append_without_shuffle(
    table: Table, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append a materialized DataFrame without a shuffle, sizing tasks by row count."""
    with Placement.of(key_cols, df).splitting_files(df.sparkSession):
        table.append(df, placed=True)


def append_new_keys(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Append only rows whose key is not already in the table, making the write idempotent."""
    table.append(
        df.join(table.read().select(*key_cols).distinct(), list(key_cols), "left_anti")
    )


def append_rows(
    warehouse: Warehouse, feed: Feed, arrivals: DataFrame, label: str = ""
) -> None:
    """Append all incoming rows unchanged. Idempotent when a ``label`` is given."""
    if feed.keyed:
        raise ValueError(
            f"{feed.table} holds each key once; insert or merge its rows instead"
        )
    label = label or _new_label("append")
    warehouse.stored(feed).append(arrivals, label)
    _log_load(warehouse, feed, label, warehouse.stored(feed).written(label))


def insert_if_absent(warehouse: Warehouse, feed: Feed, arrivals: DataFrame) -> None:
    """Insert the first row received for each new key, regardless of age, and drop later revisions.

    The load ID is reused until the load is logged, so the logged count also includes rows inserted
    by an interrupted attempt.
    """
    logged_labels = [
        label
        for label in warehouse.table(LOAD_LOG).labels()
        if label.startswith(feed.name)
    ]
    table = warehouse.stored(feed)
    load_id = f"insert-{len(logged_labels) + 1}"

    def insert(valid_df: DataFrame, period_counts: Mapping[date, int]) -> None:
        new_rows_df = deduplicate_new_rows(
            warehouse, feed, valid_df, ARRIVAL_ORDER, period_counts
        )
        table.append(new_rows_df, _new_label(load_id), placed=True)

    load_counts = _load_valid_rows(warehouse, feed, arrivals, insert)
    _log_load(warehouse, feed, load_id, table.written(f"{load_id}-*"), load_counts)


def merge_generation(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Upsert the latest incoming row per key into the generation table.

    Returns the merged table with each row's ``change_kind``: ``inserted``, ``updated`` or
    ``unchanged``.
    """
    label = _merge(warehouse, GENERATION, arrivals)
    change_kind = F.when(
        F.col(ORIGIN_COLUMN).endswith(label), F.substring_index(ORIGIN_COLUMN, " ", 1)
    )
    merged_df = warehouse.stored(GENERATION).read(origins=True)
    return merged_df.withColumn("change_kind", change_kind.otherwise("unchanged")).drop(
        ORIGIN_COLUMN
    )


def merge_sales(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Upsert the latest incoming sales row per key, replacing all existing rows with that key."""
    _merge(warehouse, SALES, arrivals)


def compact_sales(warehouse: Warehouse) -> DataFrame:
    """Rewrite the sales table with exact duplicates removed.

    Returns each remaining row with ``copies`` (its count before deduplication) and ``versions``
    (the number of distinct rows with its key). All versions are retained because the table does
    not record which is the latest.
    """
    table = warehouse.stored(SALES)
    copy_count = F.count("*").alias("copies")
    deduplicated_df = checkpoint_dataframe(
        table.read().groupBy(SALES.schema.names).agg(copy_count)
    )
    table.replace(deduplicated_df)
    return with_group_aggregate(deduplicated_df, SALES.key, "versions", F.lit(1), F.sum)


def write_revision_history(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Overwrite the generation revision history with the versions in ``arrivals`` and return it."""
    table = warehouse.table(REVISION_HISTORY)
    key_cols = GENERATION.key
    valid_df = arrivals.filter(has_non_null_key(key_cols))
    table.replace(versions(valid_df, key_cols, ARRIVAL_ORDER, "value", "received_at"))
    return table.read()


def _new_label(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _merge(warehouse: Warehouse, feed: Feed, arrivals: DataFrame) -> str:
    """Rewrite month partitions that have updates, and append new keys to the other partitions.

    Returns the merge label. Each changed row's origin is ``inserted`` or ``updated`` followed by
    this label.
    """
    table = warehouse.stored(feed)
    key_cols = list(feed.key)
    label = _new_label("merge")
    non_key_values = F.struct(
        *[name for name in feed.schema.names if name not in key_cols]
    )
    is_new = F.col("copies").isNull()

    def aggregate_duplicates(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        if feed.keyed:
            return df
        aggregations = F.sum("copies").alias("copies"), F.min("old").alias("old")
        return df.groupBy(*group_cols).agg(*aggregations)

    def merge(valid_df: DataFrame, period_counts: Mapping[date, int]) -> None:
        existing_df = table.read_matching(valid_df, key_cols, period_counts)
        partitioning = Placement.of(key_cols, valid_df, existing_df, monthly="period")
        old_values_df = existing_df.select(
            *key_cols, F.lit(1).alias("copies"), non_key_values.alias("old")
        )
        existing_by_key_df = partitioning.combined(old_values_df, aggregate_duplicates)
        changes_df = materialize_as_parquet(
            partitioning.combined(
                valid_df, partial(latest_per_key, order=ARRIVAL_ORDER)
            )
            .join(existing_by_key_df.hint("merge"), partitioning.columns, "left")
            .filter(is_new | (F.col("copies") > 1) | (F.col("old") != non_key_values))
            .withColumn(
                ORIGIN_COLUMN,
                F.when(is_new, f"inserted {label}").otherwise(f"updated {label}"),
            )
            .select(*feed.schema.names, ORIGIN_COLUMN)
        )
        updated_months = to_month_starts(
            count_rows_by_period(
                changes_df.filter(F.col(ORIGIN_COLUMN).startswith("updated"))
            )
        )
        upsert_rows(table, changes_df, key_cols, updated_months, keyed=feed.keyed)
        append_without_shuffle(
            table, changes_df.filter(~is_one_of(month_of(), updated_months)), key_cols
        )

    _load_valid_rows(warehouse, feed, arrivals, merge)
    return label


def _load_valid_rows(
    warehouse: Warehouse,
    feed: Feed,
    arrivals: DataFrame,
    load_fn: Callable[[DataFrame, Mapping[date, int]], None],
) -> Row:
    """Quarantine rows with a null key column and load the rest.

    ``load_fn`` receives the valid rows and their counts per period. Returns the ``attempted`` and
    ``refused`` counts.
    """
    has_valid_key = has_non_null_key(feed.key)

    def load_valid() -> Row:
        period_counts = dict(
            arrivals.groupBy(F.when(has_valid_key, F.col("period"))).count().collect()
        )
        load_counts = Row(
            attempted=sum(period_counts.values()), refused=period_counts.pop(None, 0)
        )
        load_fn(
            arrivals.filter(has_valid_key).select(*ARRIVAL_ORDER, *feed.schema.names),
            period_counts,
        )
        return load_counts

    def quarantine_invalid() -> None:
        append_new_keys(
            rejected_rows_table(warehouse, feed),
            arrivals.filter(~has_valid_key),
            ARRIVAL_ORDER,
        )

    return run_concurrently(warehouse.spark, load_valid, quarantine_invalid)[0]


def _log_load(
    warehouse: Warehouse,
    feed: Feed,
    load_id: str,
    inserted_df: DataFrame,
    load_counts: Row | None = None,
) -> None:
    """Log a load idempotently. Without ``load_counts``, assume every attempted row was inserted."""
    inserted_count = F.count("*")
    entry_df = inserted_df.agg(
        F.lit(feed.table).alias("table_name"),
        F.lit(load_id).alias("load"),
        F.lit(load_counts.attempted if load_counts else inserted_count).alias(
            "attempted"
        ),
        F.lit(load_counts.refused if load_counts else 0).alias("refused"),
        inserted_count.alias("inserted"),
    )
    warehouse.table(LOAD_LOG).append(entry_df, f"{feed.name}-{load_id}")
