"""Tests that the daily job loads each file exactly once, regardless of where it is interrupted."""

import shutil
from pathlib import Path

import pytest

from tests.builders import (
    create_data_dir,
    file_mtimes,
    frame,
    generation,
    generation_records,
    landed_file,
    sorted_rows,
    run,
    sale,
    sales_records,
)
from tests.compare import assert_matches_sql
from tests.stops import stop_after_writing, stop_while_writing
from wattmill.feeds import GENERATION, SALES
from wattmill.jobs.catch_up import RUN_OUTCOMES, catch_up
from wattmill.jobs.ingestion import (
    FILE_LEDGER,
    RUN_REPORT,
    Ingestion,
    read_pending_files,
)
from wattmill.sources.warehouse import Warehouse

FILES = [
    landed_file(1, generation_records(100, value="-1")),
    landed_file(2, generation_records(100, first=50, value="2")),
    landed_file(3, generation_records(100, first=500, value="abc")),
    landed_file(4, sales_records(), "sales"),
    landed_file(5, sales_records(), "sales"),
    landed_file(6, None, "sales"),
]
EXPECTED_LEDGER = [
    (1, "loaded", "accepted", None, 100, 99),
    (2, "loaded", "accepted", None, 100, 50),
    (3, "rejected", "bad_type", "value", 0, 0),
    (4, "loaded", "accepted", None, 100, 100),
    (5, "loaded", "accepted", None, 100, 100),
    (6, "rejected", "no_data", None, 0, 0),
]


@pytest.fixture
def data_dir(tmp_path):
    seed_tables = {
        "fuel_generation": [generation("2025-03-01", 7, "R0")],
        "retail_sales": [sale()],
    }
    return create_data_dir(tmp_path / "data", landed_files=FILES, **seed_tables)


@pytest.fixture
def job(warehouse, data_dir):
    return Ingestion(warehouse.start_from(data_dir))


def read_ledger(warehouse):
    columns = ("file_id", "status", "verdict", "failed_field", "attempted", "inserted")
    return sorted_rows(warehouse.table(FILE_LEDGER).read(), *columns)


def load_counts(report_df, table_name):
    counts_df = report_df.filter(
        (report_df.section == "load") & (report_df.table_name == table_name)
    )
    return dict(sorted_rows(counts_df, "item", "actual"))


@pytest.mark.parametrize(
    "table", ["intake", "fuel_generation", "retail_sales", "file_ledger", "run_report"]
)
@pytest.mark.parametrize("stop", [stop_while_writing, stop_after_writing])
def test_restart_matches_uninterrupted_run(spark, job, data_dir, table, stop):
    files_df = frame(spark, "landed_files", FILES)
    with stop(table):
        job.run(files_df)

    reopened = Warehouse(spark, job.warehouse.root)
    Ingestion(reopened).run(files_df)
    assert_matches_sql(
        reopened.table(RUN_REPORT).read().drop("load"), "daily_ingestion", data_dir
    )
    assert_matches_sql(
        reopened.stored(GENERATION).read(), "ingest_generation_files", data_dir
    )
    assert_matches_sql(reopened.stored(SALES).read(), "ingest_sales_files", data_dir)
    assert read_ledger(reopened) == EXPECTED_LEDGER


def test_interrupted_load_completes_before_new_files_are_loaded(spark, job):
    with stop_while_writing("file_ledger"):
        job.run(frame(spark, "landed_files", [FILES[0], FILES[3]]))
    report_df = job.run(frame(spark, "landed_files", FILES))
    assert read_ledger(job.warehouse) == EXPECTED_LEDGER
    expected_counts = {"previous": 1, "attempted": 200, "inserted": 149, "current": 150}
    assert load_counts(report_df, GENERATION.table) == expected_counts


def test_rerun_is_idempotent(spark, job, tmp_path):
    files_df = frame(spark, "landed_files", FILES)
    job.run(files_df)
    mtimes_before = file_mtimes(tmp_path)
    expected_counts = {"previous": 201, "attempted": 0, "inserted": 0, "current": 201}
    assert load_counts(job.run(files_df), SALES.table) == expected_counts
    assert file_mtimes(tmp_path) == mtimes_before


def test_late_arriving_file_with_lower_id_is_loaded(spark, job):
    job.run(frame(spark, "landed_files", [FILES[4]]))
    report_df = job.run(frame(spark, "landed_files", FILES))
    assert read_ledger(job.warehouse) == EXPECTED_LEDGER
    assert load_counts(report_df, SALES.table)["previous"] == 101
    assert job.warehouse.table(RUN_REPORT).read().select("load").distinct().count() == 2


def test_ingestion_continues_after_obsolete_directories_are_removed(
    spark, job, data_dir, tmp_path
):
    job.run(frame(spark, "landed_files", [FILES[0], FILES[3]]))
    for feed in (GENERATION, SALES):
        job.warehouse.stored(feed).replace(job.warehouse.stored(feed).read())

    def ignore_obsolete(directory, names):
        should_vacuum = Path(directory).name in (
            "intake",
            GENERATION.table,
            SALES.table,
        )
        return [name for name in names if should_vacuum and "replace" not in name]

    vacuumed = Warehouse(
        spark,
        shutil.copytree(job.warehouse.root, tmp_path / "tidy", ignore=ignore_obsolete),
    )
    Ingestion(vacuumed).run(frame(spark, "landed_files", FILES))
    assert read_ledger(vacuumed) == EXPECTED_LEDGER
    assert_matches_sql(
        vacuumed.stored(GENERATION).read(), "ingest_generation_files", data_dir
    )
    assert_matches_sql(vacuumed.stored(SALES).read(), "ingest_sales_files", data_dir)


def test_resent_sales_can_be_skipped(spark, warehouse):
    Ingestion(warehouse, skip_resent_sales=True).load(
        frame(spark, "landed_files", FILES[3:5])
    )
    assert [entry[-1] for entry in read_ledger(warehouse)] == [100, 0]


def test_ledger_records_empty_and_underscore_prefixed_files(warehouse):
    landing_dir = Path(warehouse.landing, "generation", "by", "hand")
    landing_dir.mkdir(parents=True)
    (landing_dir / "_first.json").write_text(FILES[0]["body"])
    (landing_dir / "nothing.json").touch()
    Ingestion(warehouse).load(read_pending_files(warehouse))
    assert [entry[1:3] for entry in read_ledger(warehouse)] == [
        ("loaded", "accepted"),
        ("rejected", "no_data"),
    ]


@pytest.mark.parametrize(
    "table", ["fuel_generation_displaced", "fuel_generation", "file_ledger"]
)
def test_late_file_with_lower_id_overwrites_matching_keys_after_restart(
    spark, job, data_dir, table
):
    job.run(frame(spark, "landed_files", FILES[1:]))
    with stop_after_writing(table):
        job.run(frame(spark, "landed_files", FILES))
    report_df = job.run(frame(spark, "landed_files", FILES))
    expected_counts = {
        "previous": 101,
        "attempted": 100,
        "inserted": 49,
        "current": 150,
    }
    assert load_counts(report_df, GENERATION.table) == expected_counts
    assert read_ledger(job.warehouse) == EXPECTED_LEDGER
    assert_matches_sql(
        job.warehouse.stored(GENERATION).read(), "ingest_generation_files", data_dir
    )


def test_each_run_is_loaded_and_reported_once(spark, job):
    runs_df = frame(
        spark, "workflow_runs", [run(1, "2025-03-02T19:00"), run(2, "2025-03-03T19:00")]
    )
    files = [
        FILES[0] | {"run_id": 1},
        FILES[3] | {"run_id": 1},
        FILES[4] | {"run_id": 2},
    ]

    def run_catch_up(landed_files):
        reports_df = catch_up(job, runs_df, frame(spark, "landed_files", landed_files))
        return sorted_rows(
            reports_df,
            "run_id",
            "generation_inserted",
            "sales_previous",
            "sales_current",
        )

    with stop_while_writing(RUN_OUTCOMES.name):
        run_catch_up(files[:2])
    assert run_catch_up(files[:2]) == [(1, 99, 1, 101)]
    assert run_catch_up(files) == [(2, 0, 101, 201)]
    assert run_catch_up(files) == []
