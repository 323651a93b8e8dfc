"""Tests that queries limit large shuffles and never sort or hash a whole input split in a task."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    arrival,
    create_data_dir,
    frame,
    generation,
    landed_file,
    sorted_rows,
)
from tests.compare import QUERIES
from tests.costs import stages_run
from wattmill.feeds import GENERATION
from wattmill.operators.keys import first_per_key
from wattmill.operators.placement import TASK_NUMBER, Placement

ROWS = 5_000
# Any sort or aggregation exceeds this threshold because Spark allocates memory in large pages.
STREAMING_BYTES = 8 * 2**20


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    stored = [generation("2025-01-01", 1, f"R{i}") for i in range(ROWS)]
    incoming = [
        arrival(generation("2025-02-01", 2, f"R{i}"), 1, i) for i in range(ROWS)
    ]
    directory = tmp_path_factory.mktemp("sized")
    return create_data_dir(
        directory, fuel_generation=stored, generation_arrivals=incoming
    )


def run(spark, query_name, data_dir):
    with stages_run(spark) as stages:
        rows = QUERIES[query_name](spark, data_dir).collect()
    return rows, stages


def peak_scan_memory(stages, min_rows=ROWS):
    """Return the highest mean task memory among stages that scan and shuffle a full table."""
    scans = [
        stage
        for stage in stages
        if min(stage.rows_scanned, stage.rows_shuffled) >= min_rows
    ]
    return max(stage.memory / stage.tasks for stage in scans)


def test_partitions_scale_with_row_count_and_stay_balanced_under_skew(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 > 0, id, NULL) AS a", "0 AS b", "id AS c"
    )
    placement = Placement.of(["a", "b", "c"], df, weight=500)
    sizes = [
        size
        for _, size in sorted_rows(placement.place(df).groupBy(TASK_NUMBER).count())
    ]
    assert len(sizes) == placement.tasks >= 120
    assert sum(sizes) == 60_000 and max(sizes) < 750


def test_hot_key_aggregation_matches_plain_group_by(spark):
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 100)
    )
    placement = Placement.of(["key"], df)
    deduped_df = placement.combined(df, partial(first_per_key, order=["id"]))
    assert placement.hot is not None
    assert sorted_rows(deduped_df, "key", "id") == sorted_rows(
        df.groupBy("key").agg(F.min("id"))
    )


def test_upsert_does_not_sort_input_splits(spark, data_dir):
    rows, stages = run(spark, "upsert_generation_revisions", data_dir)
    assert len(rows) == 2 * ROWS
    assert peak_scan_memory(stages) < STREAMING_BYTES


def test_insert_shuffles_once_without_sorting_input_splits(spark, data_dir):
    rows, stages = run(spark, "insert_generation_if_absent", data_dir)
    assert len(rows) == 2 * ROWS
    assert sum(stage.rows_shuffled >= ROWS for stage in stages) == 1
    assert peak_scan_memory(stages) < STREAMING_BYTES


def test_first_micro_batch_is_shuffled_once(spark, data_dir):
    rows, stages = run(spark, "stream_generation_first_write", data_dir)
    assert len(rows) == ROWS
    assert sum(stage.rows_shuffled >= ROWS for stage in stages) == 1


def test_refresh_shuffles_new_rows_once(spark, data_dir):
    rows, stages = run(spark, "refresh_generation_mart", data_dir)
    totals = {row.month_refreshed: row.total_generation_mwh for row in rows}
    assert totals == {False: ROWS, True: 2 * ROWS}
    assert sum(stage.rows_shuffled >= ROWS for stage in stages) == 1


def test_prepartitioned_append_writes_one_file_per_month_without_sorting(
    spark, warehouse
):
    table = warehouse.stored(GENERATION)
    original_conf = spark.conf.getAll
    rows = [generation(date(2025, 1 + n % 3, 1), n, f"R{n}") for n in range(90)]
    with stages_run(spark) as stages:
        table.append(frame(spark, "fuel_generation", rows).coalesce(1), placed=True)
    assert [stage.memory for stage in stages] == [0]
    assert len(table.read().inputFiles()) == 3
    assert sorted_rows(table.read({date(2025, 2, 1)}), "value") == [
        (n,) for n in range(1, 90, 3)
    ]
    assert spark.conf.getAll == original_conf


def test_refresh_keeps_all_rows_when_months_exceed_open_file_limit(spark, tmp_path):
    months = [
        date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    late_rows = [
        generation(month.replace(day=day), day) for day in (1, 2, 3) for month in months
    ]
    arrivals = [arrival(row, 1, pos) for pos, row in enumerate(late_rows)]
    directory = create_data_dir(
        tmp_path, fuel_generation=[generation()], generation_arrivals=arrivals
    )
    mart_df = QUERIES["refresh_generation_mart"](spark, directory)
    expected = [(month, 6, True) for month in months] + [(date(2025, 1, 1), 1, False)]
    assert (
        sorted_rows(mart_df, "month", "total_generation_mwh", "month_refreshed")
        == expected
    )


def test_mart_validation_does_not_hash_input_splits(spark, data_dir):
    rows, stages = run(spark, "build_and_test_marts", data_dir)
    assert [row.failures for row in rows] == [0] * 10
    assert peak_scan_memory(stages) < STREAMING_BYTES


def test_rolling_mean_shuffles_once_without_hashing_input_splits(spark, data_dir):
    rows, stages = run(spark, "generation_rolling_mean", data_dir)
    assert [row.rolling_mean for row in rows] == [1] * ROWS
    assert sum(stage.rows_shuffled >= ROWS for stage in stages) == 1
    assert peak_scan_memory(stages) < STREAMING_BYTES
