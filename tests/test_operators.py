"""Test skew-tolerant operators against brute force, forcing small inputs through hot-key paths."""

import itertools
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import sorted_rows
from wattmill.operators.components import connected_components
from wattmill.operators.keys import KEY_NUMBER, with_key_number
from wattmill.operators.ordered import median_per_group, page, running_totals, versions
from wattmill.operators.skew import (
    assign_range_blocks,
    salted_join,
    split_hot_groups,
    with_group_aggregate,
)


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(dict(zip(names, zip(*rows)))))


def skewed_groups(rng, count):
    """Return random group keys, of which about a third are one hot key and a sixth are null."""
    keys = (str(rng.randrange(300)) for _ in range(count))
    return [rng.choice(["hot", "hot", None, key, key, key]) for key in keys]


def test_key_numbers_are_unique_per_key_and_cluster_by_leading_column(spark):
    keys = list(itertools.product(range(9), "abcdefg", ["x", "y", None]))
    df = with_key_number(
        table(spark, keys * 2, "day", "who", "what"), ["day", "who", "what"]
    )
    ordered_rows = df.orderBy(KEY_NUMBER).collect()
    assert (
        len(set(ordered_rows))
        == len({row[KEY_NUMBER] for row in ordered_rows})
        == len(keys)
    )
    assert len(list(itertools.groupby(row.day for row in ordered_rows))) == 9


def test_balanced_groups_are_not_split(spark):
    df = spark.range(1000).withColumn("group", F.col("id") % 10)
    assert split_hot_groups(df, ["group"]) == (df, None)


def test_hot_group_is_detected_and_split_into_balanced_range_blocks(spark):
    df = spark.range(300_000).withColumn(
        "group", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    regular_df, hot_df = split_hot_groups(df, ["group"])
    assert regular_df.count() + hot_df.count() == 300_000
    assert regular_df.filter("group IS NULL").isEmpty()
    blocks_df = assign_range_blocks(hot_df, ["group"], ["id"]).filter("group IS NULL")
    block_stats = sorted_rows(
        blocks_df.groupBy("block.number").agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(size < 25_000 for *_, size in block_stats)
    assert all(
        previous[2] < current[1]
        for previous, current in itertools.pairwise(block_stats)
    )


def test_group_aggregate_is_added_to_every_row(spark, crowded):
    groups = skewed_groups(random.Random(1), 600)
    df = table(spark, enumerate(groups), "id", "group")
    result_df = with_group_aggregate(df, ["group"], "size", F.lit(1), F.sum)
    assert sorted_rows(result_df, "id", "size") == list(
        enumerate(map(groups.count, groups))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, crowded, how):
    duplicates = [(0, "hot")] * 2_001 + [(None, None)] * 1_000
    df = table(
        spark,
        [*enumerate(skewed_groups(random.Random(6), 900)), *duplicates],
        "id",
        "key",
    )
    lookup_df = table(
        spark, [("hot", 1), ("hot", 2), (None, 3), *zip("1234", range(4))], "key", "n"
    )
    expected = sorted_rows(df.join(lookup_df, "key", how))
    assert sorted_rows(salted_join(df, lookup_df, ["key"], how)) == expected


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, crowded
):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    joined_df = salted_join(df, spark.range(300_000), ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 40_000


def test_running_totals_carry_across_blocks(spark, crowded):
    rng = random.Random(2)
    rows = [
        (n, group, rng.randint(-5, 9))
        for n, group in enumerate(skewed_groups(rng, 600))
    ]
    result_df = running_totals(
        table(spark, rows, "id", "group", "n"), ["group"], [F.desc("id")], "n"
    )
    assert sorted_rows(result_df, "id", "n_before", "n_total") == [
        (
            row_id,
            sum(n for _, other_group, n in rows[row_id + 1 :] if other_group == group),
            sum(n for _, other_group, n in rows if other_group == group),
        )
        for row_id, group, _ in rows
    ]


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.1, 1])
def test_versions_are_merged_across_blocks(spark, crowded, change_rate):
    rng = random.Random(3)
    current_values = {}
    rows = []
    expected = {}
    for seq, key in enumerate(map(str, skewed_groups(rng, 900))):
        if key not in current_values or rng.random() < change_rate:
            current_values[key] = rng.choice([None, 1, 2])
        rows += [(key, seq, current_values[key], seq // 2)] * rng.choice([1, 1, 2])
        history = expected.setdefault(key, [])
        if not history or history[-1][2] != current_values[key]:
            if history:
                history[-1][4] = seq // 2
            history.append([key, len(history) + 1, current_values[key], seq // 2, None])
    rng.shuffle(rows)
    events_df = table(spark, rows, "key", "turn", "value", "at")
    result_df = versions(events_df, ["key"], ["turn"], "value", "at")
    assert sorted_rows(result_df) == [
        tuple(row) for key in sorted(expected) for row in expected[key]
    ]


def test_medians_are_exact(spark, crowded):
    rng = random.Random(4)
    groups = skewed_groups(rng, 900)
    rows = [(group, rng.choice([None, 5, rng.randrange(100)])) for group in groups]
    values_by_group = {}
    for group, value in rows:
        if value is not None:
            values_by_group.setdefault(group, []).append(value)
    result_df = median_per_group(
        table(spark, rows, "group", "value"), ["group"], "value"
    )
    assert set(sorted_rows(result_df)) == {
        (g, statistics.median(v), max(v)) for g, v in values_by_group.items()
    }


@pytest.mark.parametrize("size", [9, 30_000])
@pytest.mark.parametrize("offset", [0, 7, 29_995, 40_000])
def test_pagination_with_small_and_large_offsets(spark, size, offset):
    result_df = page(spark.range(size), [F.desc("id")], offset, 10).orderBy("row_no")
    assert (
        sorted_rows(result_df)
        == list(enumerate(reversed(range(size))))[offset : offset + 10]
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(1000), 1000)
    star_edges = [(2500, node) for node in range(2000, 2500)]
    cycle_edges = [(3000, 3001), (3001, 3002), (3002, 3000), (3002, 3000), (4000, 4000)]
    edges_df = table(
        spark,
        [*itertools.pairwise(path_nodes), *star_edges, *cycle_edges],
        "node",
        "other",
    )
    non_root_nodes = [*range(1, 1000), *range(2001, 2501), 3001, 3002]
    assert sorted_rows(connected_components(edges_df)) == [
        (node, node // 1000 * 1000) for node in non_root_nodes
    ]
