"""End-to-end tests of the CLI commands, run in the order a scheduler would call them."""

import pytest

from tests.builders import (
    arrival,
    attempt,
    create_data_dir,
    generation,
    generation_records,
    landed_file,
    page,
    sorted_rows,
    run,
    sales_records,
)
from wattmill.cli import API_KEY_ENV_VAR, main
from wattmill.feeds import SALES
from wattmill.sources.warehouse import Warehouse


@pytest.fixture
def data_dir(tmp_path):
    return create_data_dir(
        tmp_path / "data",
        fuel_generation=[generation("2025-01-01", 1, "stored")],
        generation_arrivals=[arrival(generation("2025-01-01", 2, "stored"), 1)],
        landed_files=[landed_file(77, generation_records(period="2025-01-04"))],
        workflow_runs=[run(1, "2025-01-03T19:00:00")],
        task_attempts=[attempt(1, 1, "notify", status="failed")],
        feed_pages=[
            page(1, 0, generation_records(period="2025-01-02"), 500, "2025-01-02"),
            page(2, 0, generation_records(period="2025-01-03"), 500, "2025-01-03"),
            page(3, 0, sales_records(), 500, "2025-01-01", feed="sales"),
        ],
    )


def test_daily_warehouse_workflow_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(command, *options):
        main([command, str(tmp_path / "warehouse"), *options])
        return capsys.readouterr().out

    data_args = ("--data", data_dir)
    recorded_args = ("--recorded", data_dir)
    run_cli("init", *data_args)
    fetch_output = run_cli(
        "fetch", *recorded_args, "--workflows", "north", "--run-date", "2025-01-03"
    )
    assert fetch_output.count("complete") == 2
    assert run_cli("ingest", "--strict").count("accepted") == 2
    backfill_output = run_cli(
        "backfill",
        *data_args,
        *recorded_args,
        "--start",
        "2025-01-03",
        "--end",
        "2025-01-04",
    )
    assert backfill_output.count("north") == 1
    run_cli("stream", *data_args, "--files-per-delivery", "1")
    run_cli("load", *data_args, "--merge")
    run_cli("consolidate")
    assert run_cli("marts").count("passed") == 10
    assert "notify" in run_cli("notices", *data_args)
    assert "State 7" in run_cli("dashboard", "--states", "State 7")

    run_cli("follow", "respondent_freshness", *data_args)
    assert "stored" in run_cli("sql", "SELECT respondent FROM respondent_freshness")
    main(["query", "national_generation", "--data", str(tmp_path / "warehouse")])
    assert "2025-01-04" in capsys.readouterr().out

    output_path = str(tmp_path / "out")
    run_cli(
        "sql",
        "SELECT total_generation_mwh FROM generation_mart",
        "--output",
        output_path,
    )
    assert sorted_rows(spark.read.parquet(output_path)) == [(3002,)]


def test_strict_ingest_fails_on_rejected_file(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "ingest",
                str(tmp_path / "new"),
                "--data",
                data_dir,
                "--fewest",
                "101",
                "--strict",
            ]
        )


def test_nonexistent_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["dashboard", str(tmp_path / "nowhere")])


def test_prints_named_query_result(spark, data_dir, capsys):
    main(["query", "national_generation", "--data", data_dir])
    assert "2025-01-01" in capsys.readouterr().out


def test_live_fetch_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    urls = ["https://feed.invalid/generation", "https://feed.invalid/sales"]
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        main(["fetch", str(tmp_path), "--workflows", "north", "--live", *urls])


def test_small_sales_months_are_fetched_and_ingested_together(spark, tmp_path):
    pages = [
        page(
            month,
            0,
            sales_records(60, f"2025-0{month}"),
            500,
            f"2025-0{month}-01",
            feed="sales",
        )
        for month in (1, 2, 3)
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    recorded_dir = create_data_dir(tmp_path / "data", feed_pages=pages)
    main(
        [
            "fetch",
            warehouse_dir,
            "--recorded",
            recorded_dir,
            "--workflows",
            "north",
            "--run-date",
            "2025-03-09",
        ]
    )
    main(["ingest", warehouse_dir, "--strict"])
    assert Warehouse(spark, warehouse_dir).stored(SALES).read().count() == 180
