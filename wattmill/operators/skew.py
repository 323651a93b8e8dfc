"""Utilities for mitigating data skew, where one group holds a large share of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.scratch import checkpoint_dataframe

# Config key for the number of rows that safely fit in one task, as a group or as a broadcast.
SMALL_ROWS_SETTING = "spark.wattmill.smallRows"
_DEFAULT_SMALL_ROWS = 20_000
_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4
_BUNDLE_ROWS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_small_rows_threshold(df: DataFrame) -> int:
    """Return the configured number of rows that safely fit in one task."""
    return int(df.sparkSession.conf.get(SMALL_ROWS_SETTING, str(_DEFAULT_SMALL_ROWS)))


def _salt(df: DataFrame) -> Column:
    """Build a salt column from the row hash, so it is deterministic across task retries."""
    num_salts = get_shuffle_partitions(df) * _SALTS_PER_TASK
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)).alias("salt")


def spread(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use half of them.

    Raw documents compress so well that one split can hold gigabytes of JSON to parse. Large
    inputs already have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_col)
        if 2 * df.rdd.getNumPartitions() < cores
        else df
    )


def split_hot_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and potentially hot groups (``None`` if absent).

    Rows are counted per hash bucket to keep the shuffle small. A hot bucket holds over a quarter
    of the average partition size, so there are fewer than four hot buckets per partition.
    """
    num_partitions = get_shuffle_partitions(df)
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    hot_threshold = max(
        get_small_rows_threshold(df), sum(bucket_sizes.values()) / num_partitions / 4
    )
    hot_buckets = [idx for idx, size in bucket_sizes.items() if size > hot_threshold]
    if not hot_buckets:
        return df, None
    return df.filter(~bucket.isin(hot_buckets)), df.filter(bucket.isin(hot_buckets))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized lookup table if its row count is small; otherwise use salting."""
    broadcast_threshold = get_small_rows_threshold(df)
    if lookup_df.limit(broadcast_threshold + 1).count() <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key. Supports inner, left, left_semi and left_anti.

    Only hot keys are salted, and a lookup row is replicated only for the salts its key uses.
    Exact duplicates would share a salt, so they are collapsed to a row and a count for the join.
    """
    regular_df, hot_df = split_hot_groups(df, join_keys)
    joined_df = regular_df.join(lookup_df, list(join_keys), how)
    if hot_df is None:
        return joined_df
    bundled_df = _bundle_duplicates(hot_df)
    salted_df = bundled_df.select("*", _salt(bundled_df))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    hot_joined_df = salted_df.join(salted_lookup_df, [*join_keys, "salt"], how)
    exploded_df = hot_joined_df.select(
        "*", F.explode(F.array_repeat(F.lit(0), F.col("bundle_rows")))
    )
    return joined_df.union(exploded_df.select(joined_df.columns))


def _bundle_duplicates(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates to one row per ``bundle``, capped in size to be safe to explode."""
    duplicate_count = F.col("bundle_rows")
    offset = F.col("bundle")
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("bundle_rows"))
        .withColumn(
            "bundle",
            F.explode(F.sequence(F.lit(0), duplicate_count - 1, F.lit(_BUNDLE_ROWS))),
        )
        .withColumn(
            "bundle_rows",
            F.least(duplicate_count - offset, F.lit(_BUNDLE_ROWS)).cast("int"),
        )
    )


def assign_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ordered groups into consecutive blocks of at most about one partition each.

    Adds ``block``, a struct of the group columns and a ``number`` that increases with ``order``.
    Range boundaries are sampled, so the result is checkpointed to keep them stable across retries.
    """
    block = F.struct(*group_cols, F.spark_partition_id().alias("number"))
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), *group_cols, *order
    )
    return checkpoint_dataframe(partitioned_df.withColumn("block", block))


def with_group_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add the group-level ``agg_func(value)``, such as a sum or minimum, to each distinct row.

    A window or a plain join would send a whole group to one task. Instead, each group is salted
    into slices, their partial aggregates are merged, and the result is joined back by slice.
    Null keys are treated as a regular group.
    """
    salted_df = df.withColumn("slice", F.struct(*group_cols, _salt(df)))
    group_window = Window.partitionBy(*[f"slice.{column}" for column in group_cols])
    aggregated_df = (
        salted_df.groupBy("slice")
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(F.col(output_col)).over(group_window))
    )
    return salted_df.join(aggregated_df, "slice").drop("slice")
