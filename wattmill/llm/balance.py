"""Join and row-numbering helpers that keep tasks balanced under key skew."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.arrays import long_array
from wattmill.llm.tables import stored
from wattmill.operators.skew import get_shuffle_partitions
from wattmill.session import setting

_BUCKETS_PER_TASK = 16
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table, salting hot keys by ``salt_cols``.

    The lookup table should have few rows per key. Rows are first counted per hash bucket of the
    join key. Each bucket gets one salt per average partition's worth of rows, which grows the
    lookup table by about 1/16 at most. The salt is added to a hash of the key and used as the first
    join column, since Spark sorts fastest on a single well-distributed numeric column.
    """
    num_partitions = get_shuffle_partitions(df)
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(num_buckets)).cast("int")
    counts = dict(df.groupBy(bucket).count().collect())
    target_size = max(sum(counts.values()) / num_partitions, 1)
    num_salts = long_array(
        ceil(counts.get(i, 1) / target_size) for i in range(num_buckets)
    )[bucket]
    key_hash = F.hash(*join_keys).cast("long")
    salted_df = df.withColumn(
        "salt", key_hash + F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(key_hash, key_hash + num_salts - 1))
    )
    return salted_df.join(replicated_df, ["salt", *join_keys], how).drop("salt")


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make AQE prefer shuffled hash joins when all partitions fit the advisory size."""
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", threshold
    )


def with_row_numbers(df: DataFrame, *order: Column | str) -> tuple[DataFrame, int]:
    """Materialize ``df``, add a global zero-based ``row_no``, and return it with the row count.

    ``order`` must not have ties.
    """
    sorted_df = stored(
        df.orderBy(*order).withColumn("row_no", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("row_no", _ROW_BITS).cast("int")
    partition_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    sizes = [
        partition_counts.get(i, 0) for i in range(max(partition_counts, default=0) + 1)
    ]
    starts = accumulate(sizes, initial=0)
    offsets = long_array(start - (i << _ROW_BITS) for i, start in enumerate(starts))
    return sorted_df.withColumn("row_no", F.col("row_no") + offsets[partition_id]), sum(
        sizes
    )
