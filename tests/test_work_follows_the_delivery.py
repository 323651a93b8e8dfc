"""Tests that loads, audits and reports process only the relevant data, not the full history."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    add_file,
    arrival,
    frame,
    generation,
    generation_records,
    landed_file,
    sorted_rows,
    sale,
)
from tests.compare import QUERIES
from wattmill.feeds import GENERATION, SALES
from wattmill.jobs.ingestion import Ingestion
from wattmill.jobs.loads import merge_generation, merge_sales
from wattmill.quality.tallies import get_current_counts
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.warehouse import Warehouse, count_rows_by_period

DATE_RANGE_QUERIES = [
    "chart_all_fuels",
    "daily_generation_by_fuel",
    "dashboard_refresh",
    "filter_options",
    "generation_range_extract",
    "generation_vs_sales",
    "mean_sales_by_state",
    "national_generation",
    "national_sales",
    "pivot_generation_by_fuel",
    "pivot_state_sales",
    "sales_by_sector",
    *(name for name in QUERIES if name.startswith("saved_views")),
]


def corrupt_files(directory, pattern):
    """Corrupt the matching Parquet files so that any job that reads them fails."""
    files = list(Path(directory).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_text("damaged on purpose for the test")


def test_sparse_late_arrivals_read_only_matching_stored_rows(spark, warehouse):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(200)]
    table = warehouse.stored(GENERATION)
    stored = [generation(day, 1, f"R{i}") for day in days for i in range(50)]
    table.append(frame(spark, "fuel_generation", stored))
    late_df = frame(spark, "fuel_generation", [generation(day) for day in days])
    assert (
        table.read_matching(
            late_df, GENERATION.key, count_rows_by_period(late_df)
        ).count()
        == 200
    )


@pytest.mark.parametrize(
    "feed, row, merge",
    [(GENERATION, generation, merge_generation), (SALES, sale, merge_sales)],
)
def test_merge_rewrites_only_partitions_with_updates(
    spark, warehouse, feed, row, merge
):
    table = warehouse.stored(feed)
    table.append(frame(spark, feed.table, [row("2025-01-01", 1), row("2025-02-01", 1)]))
    incoming = [row("2025-01-01", 1), row("2025-01-01", 2, "new"), row("2025-02-01", 3)]
    merge(
        warehouse,
        frame(spark, feed.arrivals, [arrival(r, n) for n, r in enumerate(incoming)]),
    )
    written_df, replaced = table.changes_since(1)
    assert (sorted_rows(written_df, feed.energy), replaced) == (
        [(2,), (3,)],
        {date(2025, 2, 1)},
    )
    assert sorted_rows(table.read(), feed.energy) == [(1,), (2,), (3,)]


def test_incremental_audit_does_not_rescan_earlier_rows(spark, warehouse):
    def ingest_file(file_id, period):
        files_df = frame(
            spark,
            "landed_files",
            [landed_file(file_id, generation_records(100, period, 0, "-1"))],
        )
        report_df = (
            Ingestion(warehouse).run(files_df).filter("table_name = 'fuel_generation'")
        )
        return dict(sorted_rows(report_df, "item", "actual"))

    ingest_file(1, "2025-01-01")
    corrupt_files(warehouse.root, "fuel_generation/*/period_month=2025-01-01")
    report = ingest_file(2, "2025-02-01")
    assert (report["current"], report["Value should be non-negative"]) == (200, 200)

    february_df = frame(spark, "fuel_generation", [generation("2025-02-01", 5)])
    warehouse.stored(GENERATION).replace_months(february_df)
    counts = get_current_counts(warehouse)
    assert (counts["generation_rows"], counts["negative_values"]) == (101, 100)


@pytest.fixture(scope="module")
def spoiled_outside_the_range(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    for feed, make_row in (GENERATION, generation), (SALES, sale):
        df = frame(spark, feed.table, [make_row("2024-12-01"), make_row("2025-01-01")])
        Warehouse(spark, root).stored(feed).append(df)
    corrupt_files(root, "*/*/period_month=2024-12-01")
    add_file(root, "dashboard_views", [{"view_id": 1}])
    return str(root)


@pytest.mark.parametrize("name", DATE_RANGE_QUERIES)
def test_date_range_query_prunes_month_partitions(
    spark, spoiled_outside_the_range, name
):
    assert QUERIES[name](spark, spoiled_outside_the_range).collect()


def test_read_does_not_list_superseded_writes(spark, warehouse):
    table = warehouse.stored(SALES)
    df = frame(spark, "retail_sales", [sale()])
    table.append(df)
    table.replace(df)
    listed_paths = []
    original_glob = HadoopDirectory.glob

    def glob_spy(directory, pattern):
        listed_paths.extend(matches := original_glob(directory, pattern))
        return matches

    with patch.object(HadoopDirectory, "glob", glob_spy):
        assert table.read().count() == 1
    assert not any(path.startswith("000001.append/") for path in listed_paths)
