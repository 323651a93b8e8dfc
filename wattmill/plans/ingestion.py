"""Queries that ingest landed files into the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.feeds import FEEDS, GENERATION, SALES, Feed
from wattmill.jobs.catch_up import FILE_COLUMNS, catch_up
from wattmill.jobs.ingestion import FILE_LEDGER, Ingestion
from wattmill.quality.audit import audit
from wattmill.sources.inputs import read_input, read_landed_files
from wattmill.sources.stored import read_stored
from wattmill.sources.warehouse import Warehouse


def daily_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load both feeds' files, audit the tables, and return the run report."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    return Ingestion(warehouse).run(read_landed_files(spark, data_dir))


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending runs in date order; return per-run verdicts, row counts and audit results."""
    job = Ingestion(Warehouse.trial(spark).start_from(data_dir))
    runs_df = read_input(spark, data_dir, "workflow_runs")
    return catch_up(job, runs_df, read_landed_files(spark, data_dir)).drop(
        *FILE_COLUMNS
    )


def ingest_generation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert records with new keys from accepted files and return the generation table."""
    return _ingest(spark, data_dir, GENERATION)


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records from accepted files and return the sales table."""
    return _ingest(spark, data_dir, SALES)


def resume_ingestion_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it from disk, and return the file ledger.

    The load is interrupted at the worst-case point: the sales rows, which have no unique key to
    prevent duplicates on retry, are written, but the generation rows and the ledger are not.
    """
    files_df = read_landed_files(spark, data_dir)
    interrupted_job = Ingestion(Warehouse.trial(spark).start_from(data_dir))
    interrupted_job.write_rows(interrupted_job.take_in(files_df), SALES)

    reopened_warehouse = Warehouse(spark, interrupted_job.warehouse.root)
    Ingestion(reopened_warehouse).load(files_df)
    ledger_df = reopened_warehouse.table(FILE_LEDGER).read()
    return ledger_df.select("file_id", "feed", "status", "attempted", "inserted")


def post_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each rule. Failures are reported but non-blocking."""
    return audit({feed.table: read_stored(spark, data_dir, feed) for feed in FEEDS})


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.trial(spark).start_from(data_dir, feed)
    Ingestion(warehouse, [feed]).load(read_landed_files(spark, data_dir))
    return warehouse.stored(feed).read()
