"""Key-based repartitioning, with the partition count derived from the row count.

By default, Spark partially aggregates each input split (by sort or hash) before the shuffle, and
sizes tasks by compressed bytes. These tables compress about 40x and most of their keys are unique,
so that takes gigabytes per task without reducing the shuffle. A placement shuffles rows once, on
read. Aggregations, and joins between DataFrames with the same placement, need no further shuffle.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.dates import month_index
from wattmill.operators.keys import KEY_NUMBER, with_key_number
from wattmill.operators.skew import get_shuffle_partitions, get_small_rows_threshold
from wattmill.session import setting

TASK_NUMBER = "task_number"
# Columns added by Placement.place().
PLACEMENT_COLUMNS = (KEY_NUMBER, TASK_NUMBER)

_TARGET_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_500_000
# Spark shuffles to this many partitions without buffering rows, so grow them before adding more.
_BYPASS_MERGE_THRESHOLD = 200
_BUCKETS_PER_TASK = 16
# Co-locate rows that share this many leading key columns, so repeated strings compress well.
_KEPT_TOGETHER = 2


@dataclass(frozen=True)
class Placement:
    """Maps each key to a partition ID (``task``) below ``tasks``; ``hot`` flags any hot keys."""

    key: tuple[str, ...]
    tasks: int
    task: Column
    hot: Column | None

    @classmethod
    def of(
        cls,
        key: Sequence[str],
        *dfs: DataFrame,
        monthly: str | None = None,
        weight: Column | int = 1,
    ) -> "Placement":
        """Plan balanced partitions in one pass over the inputs, weighting each row by ``weight``.

        If ``monthly`` names a date column in the key, each month spans as few partitions as it can.
        """
        num_buckets = (
            max(get_shuffle_partitions(dfs[0]), _BYPASS_MERGE_THRESHOLD)
            * _BUCKETS_PER_TASK
        )
        key_hash = F.xxhash64(*key[:_KEPT_TOGETHER])
        bucket = F.pmod(key_hash, F.lit(num_buckets))
        month = F.coalesce(month_index(monthly), F.lit(0)) if monthly else F.lit(0)
        sizing_cols = (
            month.alias("month"),
            bucket.alias("bucket"),
            F.lit(weight).alias("weight"),
        )
        weights_df = reduce(DataFrame.union, (df.select(*sizing_cols) for df in dfs))
        sizes_df = weights_df.groupingSets(
            [["month"], ["bucket"]], "month", "bucket"
        ).agg(F.sum("weight"))
        sizes = sizes_df.collect()
        month_sizes = dict(
            sorted((idx, size) for idx, _, size in sizes if idx is not None)
        ) or {0: 1}

        total_rows = sum(month_sizes.values())
        small_threshold = get_small_rows_threshold(weights_df)
        cores = weights_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(ceil(total_rows / small_threshold), cores),
            min(ceil(total_rows / _TARGET_ROWS_PER_TASK), _BYPASS_MERGE_THRESHOLD),
            ceil(total_rows / _MAX_ROWS_PER_TASK),
        )
        hot_threshold = max(small_threshold, 4 * total_rows / num_buckets)
        hot_buckets = [
            idx for _, idx, size in sizes if idx is not None and size > hot_threshold
        ]
        is_hot = bucket.isin(hot_buckets) if hot_buckets else None
        if hot_buckets:
            key_hash = F.when(is_hot, F.xxhash64(*key)).otherwise(key_hash)

        # Give each month a contiguous range of offsets, then split all offsets into equal partitions.
        month_ranges = zip(
            month_sizes,
            accumulate(month_sizes.values(), initial=0),
            month_sizes.values(),
        )
        entries = ", ".join(
            f"{idx}, array({start}L, {size}L)" for idx, start, size in month_ranges
        )
        month_range = F.expr(f"map({entries})")[month]
        partition_id = F.floor(
            (month_range[0] + F.pmod(key_hash, month_range[1]))
            / ceil(total_rows / num_partitions)
        ).cast("int")
        return cls(
            tuple(key), num_partitions, F.coalesce(partition_id, F.lit(0)), is_hot
        )

    @property
    def columns(self) -> list[str]:
        """Columns to use instead of the key when grouping or joining the output of ``place``."""
        return [*PLACEMENT_COLUMNS, *self.key]

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their key's partition ID and add the placement columns."""
        partitioned_df = df.withColumn(TASK_NUMBER, self.task).repartitionById(
            self.tasks, TASK_NUMBER
        )
        return with_key_number(partitioned_df, self.key)

    def splitting_files(self, spark: SparkSession) -> AbstractContextManager:
        """Return a context manager in which file scans use roughly ``tasks`` input partitions."""
        return setting(spark, "spark.sql.files.minPartitionNum", str(self.tasks))

    def combined(
        self, df: DataFrame, agg_func: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Repartition and apply ``agg_func(df, key)``, which must preserve the input columns.

        Hot keys are also pre-aggregated before the shuffle to avoid oversized partitions.
        """
        if self.hot is not None:
            df = df.filter(~self.hot).unionByName(
                agg_func(df.filter(self.hot), self.key)
            )
        return agg_func(self.place(df), self.columns)
