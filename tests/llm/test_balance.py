"""Tests for salted joins on hot keys, global row numbering and temporary table cleanup."""

from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from wattmill.llm.balance import salted_join, with_row_numbers
from wattmill.llm.tables import temporary


def test_salted_join_splits_hot_key_across_partitions(spark, crowded, configure):
    configure("spark.sql.shuffle.partitions", "40")
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    partition_sizes = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 3_000


def test_rows_are_numbered_across_partitions(spark, crowded):
    numbered_df, row_count = with_row_numbers(spark.range(1_000), F.desc("id"))
    assert row_count == 1_000
    assert all(row.id + row.row_no == 999 for row in numbered_df.collect())


def test_temporary_table_deletes_only_its_own_directory(spark):
    with temporary(spark.range(3)) as outer_df:
        with temporary(spark.range(5)) as inner_df:
            files = [Path(urlsplit(uri).path) for uri in inner_df.inputFiles()]
        assert files and not any(file.exists() for file in files)
        assert outer_df.count() == 3
