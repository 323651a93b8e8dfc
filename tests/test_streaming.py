"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from tests.builders import (
    add_file,
    arrival,
    create_data_dir,
    file_mtimes,
    generation,
    sorted_rows,
)
from tests.compare import assert_matches_sql
from tests.odd_tables import make_edge_case_tables
from tests.stops import stop_after_writing, stop_while_writing
from wattmill.feeds import GENERATION, SALES
from wattmill.jobs.ingestion import FILE_LEDGER, RUN_REPORT, Ingestion
from wattmill.sources.inputs import stream_input
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming import monitors, revisions
from wattmill.streaming.files import ingest_stream

TABLES = make_edge_case_tables(seed=2)
COMPACTING_MONITOR = replace(monitors.ARRIVAL_VOLUME, compact_every=2)


@pytest.fixture
def data_dir(tmp_path, warehouse):
    stored_tables = {feed.table: TABLES[feed.table] for feed in (GENERATION, SALES)}
    directory = create_data_dir(tmp_path / "data", **stored_tables)
    warehouse.start_from(directory)
    return directory


def deliver_in_thirds(data_dir, table, rows, run_stream, stop_at, check):
    """Add the rows in three batches, interrupting, restarting and checking the stream for each."""
    batch_size = len(rows) // 3 + 1
    for i, inject_failure in enumerate(
        [stop_after_writing, stop_while_writing, stop_after_writing]
    ):
        add_file(data_dir, table, rows[i * batch_size : (i + 1) * batch_size])
        with inject_failure(stop_at):
            run_stream()
        run_stream()
        check()


@pytest.mark.parametrize(
    ("query", "table", "job", "stop_at"),
    [
        ("stream_arrival_volume", "generation_arrivals", monitors.ARRIVAL_VOLUME, ""),
        ("stream_arrival_volume", "generation_arrivals", COMPACTING_MONITOR, ""),
        (
            "stream_respondent_freshness",
            "generation_arrivals",
            monitors.RESPONDENT_FRESHNESS,
            "",
        ),
        ("stream_run_completion", "task_attempts", monitors.RUN_COMPLETION, ""),
        (
            "stream_monthly_generation",
            "generation_arrivals",
            revisions.MONTHLY_GENERATION,
            "",
        ),
        (
            "stream_monthly_generation",
            "generation_arrivals",
            revisions.MONTHLY_GENERATION,
            "_log",
        ),
        ("stream_sales_summary", "retail_arrivals", revisions.SECTOR_SALES, ""),
    ],
)
def test_summaries_are_up_to_date_after_each_micro_batch(
    spark, warehouse, data_dir, query, table, job, stop_at
):
    deliver_in_thirds(
        data_dir,
        table,
        random.Random(1).sample(TABLES[table], len(TABLES[table])),
        partial(job.follow, warehouse, stream_input(spark, data_dir, table)),
        job.name + stop_at,
        lambda: assert_matches_sql(job.current(warehouse), query, data_dir),
    )


def test_deduplication_keeps_earliest_record_in_any_stream_order(
    spark, warehouse, data_dir
):
    table = "generation_arrivals"
    target = warehouse.table(revisions.FIRST_DELIVERIES)

    def check():
        df = target.read().select(*GENERATION.key, "batch_id", "value")
        assert_matches_sql(df, "stream_generation_first_write", data_dir)

    stream_df = stream_input(spark, data_dir, table)
    run_stream = partial(revisions.keep_first_deliveries, warehouse, stream_df)
    deliver_in_thirds(
        data_dir, table, TABLES[table], run_stream, target.layout.name, check
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_streaming_ingestion_matches_daily_batch_job(
    spark, warehouse, data_dir, backwards
):
    def check():
        assert_matches_sql(
            warehouse.stored(GENERATION).read(), "ingest_generation_files", data_dir
        )
        assert_matches_sql(
            warehouse.stored(SALES).read(), "ingest_sales_files", data_dir
        )
        ledger_df = (
            warehouse.table(FILE_LEDGER)
            .read()
            .drop("records", "verdict", "failed_field")
        )
        assert_matches_sql(ledger_df, "resume_ingestion_after_stop", data_dir)

    files = sorted(
        TABLES["landed_files"], key=lambda file: file["file_id"], reverse=backwards
    )
    stream_df = stream_input(spark, data_dir, "landed_files")
    run_stream = partial(ingest_stream, Ingestion(warehouse), stream_df)
    deliver_in_thirds(data_dir, "landed_files", files, run_stream, "file_ledger", check)
    assert warehouse.table(RUN_REPORT).read().filter("section = 'audit'").count() == 9

    mtimes_before = file_mtimes(warehouse.root)
    run_stream()
    assert file_mtimes(warehouse.root) == mtimes_before


@pytest.mark.parametrize(
    ("query", "job"),
    [
        ("stream_arrival_volume", monitors.ARRIVAL_VOLUME),
        ("stream_monthly_generation", revisions.MONTHLY_GENERATION),
    ],
)
def test_warehouse_restored_without_checkpoints_catches_up(
    spark, warehouse, data_dir, tmp_path, query, job
):
    table = "generation_arrivals"
    add_file(data_dir, table, TABLES[table][::2])
    job.follow(warehouse, stream_input(spark, data_dir, table))

    restored = Warehouse(spark, tmp_path / "restored")
    shutil.copytree(
        warehouse.root, restored.root, ignore=shutil.ignore_patterns("_streams")
    )
    add_file(data_dir, table, TABLES[table][1::2])
    job.follow(restored, stream_input(spark, data_dir, table))
    assert_matches_sql(job.current(restored), query, data_dir)


def test_stream_applies_null_revision_from_file_with_old_mtime(
    spark, warehouse, data_dir
):
    job = revisions.MONTHLY_GENERATION
    table = "generation_arrivals"
    add_file(data_dir, table, [arrival(generation(value=5), 1)])
    query = job.follow(
        warehouse, stream_input(spark, data_dir, table), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.current(warehouse), "key_count", "total_generation_mwh") == [
        (1, 5)
    ]

    add_file(data_dir, table, [arrival(generation(value=None), 2)])
    os.utime(max(Path(data_dir, f"{table}.parquet").iterdir()), (1e9, 1e9))
    job.follow(warehouse, stream_input(spark, data_dir, table, files_per_delivery=1))
    assert sorted_rows(job.current(warehouse), "key_count", "total_generation_mwh") == [
        (1, None)
    ]
