"""Queries that monitor missing, failed and successful workflow runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs.notices import publish_alerts, publish_notices
from wattmill.reports import runs
from wattmill.sources.inputs import read_input
from wattmill.sources.warehouse import Warehouse

# Default date range in which every workflow is expected to run daily.
SCHEDULE_START = date(2025, 1, 1)
SCHEDULE_END = date(2025, 3, 31)


def missing_run_dates(
    spark: SparkSession,
    data_dir: str,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Return the dates to backfill for each workflow: those with no run of any status."""
    return runs.find_missing_run_days(
        read_input(spark, data_dir, "workflow_runs"), start, end
    )


def run_dates_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a workflow ran but every run failed."""
    return runs.find_failed_days(read_input(spark, data_dir, "workflow_runs"))


def run_success_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a notification with loaded row counts for each run that passed its audit."""
    return publish_notices(Warehouse.trial(spark), *_read_logs(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an alert for each task whose last attempt failed, with API keys redacted."""
    return publish_alerts(Warehouse.trial(spark), *_read_logs(spark, data_dir))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts, recovery counts and durations per workflow and task."""
    return runs.compute_task_reliability(*_read_logs(spark, data_dir))


def redact_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed request log with API keys redacted so it is safe to publish."""
    return runs.build_redacted_request_log(read_input(spark, data_dir, "feed_pages"))


def _read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table)
        for table in ("task_attempts", "workflow_runs")
    ]
