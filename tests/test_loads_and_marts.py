"""Tests for loading typed rows and for building, refreshing and validating the marts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    arrival,
    attempt,
    create_data_dir,
    frame,
    generation,
    sorted_rows,
    run,
    sale,
)
from tests.stops import stop_while_writing
from wattmill.feeds import GENERATION, SALES
from wattmill.jobs import loads, marts
from wattmill.jobs.marts import GENERATION_MART, SALES_MART, TEST_FAILURES
from wattmill.jobs.notices import publish_alerts, publish_notices

STORED_ROWS = [generation("2025-01-01", 100), generation("2025-02-01", 90)]
ARRIVALS = [
    arrival(generation("2025-01-01", 999), 1),
    arrival(generation("2023-12-01", 5), 1, 1),
    arrival(generation("2023-12-01", 6), 2),
    arrival(generation("2025-01-02", 1, zone=None), 2, 1),
]


@pytest.fixture
def warehouse(warehouse, tmp_path):
    stored_sales = [sale(), sale(), sale(sales=2), sale(None, 3)]
    return warehouse.start_from(
        create_data_dir(
            tmp_path / "data", fuel_generation=STORED_ROWS, retail_sales=stored_sales
        )
    )


@pytest.fixture
def arrivals(spark):
    return frame(spark, "generation_arrivals", ARRIVALS)


def collect_ints(df, column):
    return [int(value) for (value,) in sorted_rows(df, column)]


def test_insert_if_absent_is_idempotent(warehouse, arrivals):
    for _ in range(2):
        loads.insert_if_absent(warehouse, GENERATION, arrivals)
    assert collect_ints(warehouse.stored(GENERATION).read(), "value") == [5, 90, 100]
    assert sorted_rows(
        loads.rejected_rows_table(warehouse, GENERATION).read(), "batch_id", "pos"
    ) == [(2, 1)]
    log_df = warehouse.table(loads.LOAD_LOG).read()
    assert sorted_rows(log_df, "attempted", "refused", "inserted") == [
        (4, 1, 0),
        (4, 1, 1),
    ]


def test_load_log_counts_rows_from_interrupted_insert(warehouse, arrivals):
    with stop_while_writing(loads.LOAD_LOG.name):
        loads.insert_if_absent(warehouse, GENERATION, arrivals)
    loads.insert_if_absent(warehouse, GENERATION, arrivals)
    assert sorted_rows(
        warehouse.table(loads.LOAD_LOG).read(), "attempted", "inserted"
    ) == [(4, 1)]


def test_append_is_idempotent_only_with_a_label(spark, warehouse, arrivals):
    sales_df = frame(spark, "retail_arrivals", [arrival(sale(sales=9), 1)])
    for label in ("monday", "monday", "", ""):
        loads.append_rows(warehouse, SALES, sales_df, label)
    assert collect_ints(warehouse.stored(SALES).read(), "sales").count(9) == 3
    assert collect_ints(warehouse.table(loads.LOAD_LOG).read(), "inserted") == [1, 1, 1]
    with pytest.raises(ValueError):
        loads.append_rows(warehouse, GENERATION, arrivals)


def test_merge_generation_is_atomic_and_idempotent(warehouse, arrivals):
    with stop_while_writing(GENERATION.table):
        loads.merge_generation(warehouse, arrivals)
    assert collect_ints(warehouse.stored(GENERATION).read(), "value") == [90, 100]

    first_merge_df = loads.merge_generation(warehouse, arrivals)
    expected_changes = [(6, "inserted"), (90, "unchanged"), (999, "updated")]
    assert sorted_rows(first_merge_df, "value", "change_kind") == expected_changes
    second_merge_df = loads.merge_generation(warehouse, arrivals)
    assert sorted_rows(second_merge_df, "change_kind") == [("unchanged",)] * 3
    assert collect_ints(warehouse.stored(GENERATION).read(), "value") == [6, 90, 999]


def test_merge_sales_replaces_all_rows_with_matching_key(spark, warehouse):
    updates_df = frame(
        spark, "retail_arrivals", [arrival(sale(sales=8), 2), arrival(sale(sales=7), 1)]
    )
    for _ in range(2):
        loads.merge_sales(warehouse, updates_df)
        assert collect_ints(warehouse.stored(SALES).read(), "sales") == [3, 8]


def test_compaction_removes_duplicates_atomically(warehouse):
    with stop_while_writing(SALES.table):
        loads.compact_sales(warehouse)
    assert collect_ints(warehouse.stored(SALES).read(), "sales") == [1, 1, 2, 3]
    report_df = loads.compact_sales(warehouse)
    assert sorted_rows(report_df, "sales", "copies", "versions") == [
        (1, 2, 2),
        (2, 1, 2),
        (3, 1, 1),
    ]
    assert collect_ints(warehouse.stored(SALES).read(), "sales") == [1, 2, 3]


def test_incremental_refresh_rewrites_only_months_with_new_rows(warehouse, arrivals):
    mart = warehouse.table(GENERATION_MART.layout)
    assert marts.refresh(warehouse, GENERATION_MART) is None
    initial_files = set(mart.read().inputFiles())

    loads.insert_if_absent(warehouse, GENERATION, arrivals)
    with stop_while_writing(mart.layout.name):
        marts.refresh(warehouse, GENERATION_MART)
    assert marts.refresh(warehouse, GENERATION_MART) == {date(2023, 12, 1)}
    assert marts.refresh(warehouse, GENERATION_MART) == set()
    assert initial_files < set(mart.read().inputFiles())
    assert collect_ints(mart.read(), "total_generation_mwh") == [5, 90, 100]

    loads.merge_generation(warehouse, arrivals)
    marts.refresh(warehouse, GENERATION_MART)
    assert collect_ints(mart.read(), "total_generation_mwh") == [6, 90, 999]


def test_rebuild_overwrites_mart_and_stores_failing_rows(warehouse):
    for _ in range(2):
        marts.build_and_test(warehouse)
    assert collect_ints(
        warehouse.table(SALES_MART.layout).read(), "total_sales_mwh"
    ) == [3, 4]
    failures_df = warehouse.table(TEST_FAILURES).read().filter("model = 'stg_sales'")
    sales_col = F.get_json_object("row", "$.sales").cast("double")
    expected_failures = [("not_null", 3), ("unique", 1), ("unique", 1), ("unique", 2)]
    assert sorted_rows(failures_df, "test_name", sales_col) == expected_failures


def test_mart_validation_detects_constraint_violations(warehouse):
    marts.rebuild(warehouse, GENERATION_MART)
    marts.validate_mart_key(warehouse, GENERATION_MART)
    mart = warehouse.table(GENERATION_MART.layout)
    mart.append(
        mart.read().union(mart.read().limit(1).withColumn("fuel_type", F.lit(None)))
    )

    model = marts.mart_model(
        warehouse, GENERATION_MART, marts.staging_view(warehouse, GENERATION)
    )
    assert sorted_rows(
        marts.run_tests(warehouse, [model]), "test_name", "model_rows", "failures"
    ) == [
        ("not_null", 5, 1),
        ("relationships", 5, 1),
        ("unique", 5, 2),
    ]
    with pytest.raises(ValueError, match="generation_mart"):
        marts.validate_mart_key(warehouse, GENERATION_MART)


def test_alerts_and_notices_are_appended_once(spark, warehouse):
    runs_df = frame(
        spark,
        "workflow_runs",
        [run(run_id, "2025-01-01T19:00:00") for run_id in (1, 2)],
    )
    initial_attempts = [
        attempt(1, 1, "audit"),
        attempt(2, 1, "notify", status="failed"),
    ]
    all_attempts = [
        *initial_attempts,
        attempt(3, 2, "audit"),
        attempt(4, 2, "notify", status="failed"),
    ]
    for rows in (initial_attempts, all_attempts, all_attempts):
        attempts_df = frame(spark, "task_attempts", rows)
        alerts_df = publish_alerts(warehouse, attempts_df, runs_df)
        notices_df = publish_notices(warehouse, attempts_df, runs_df)
    assert (
        collect_ints(alerts_df, "run_id")
        == collect_ints(notices_df, "run_id")
        == [1, 2]
    )
