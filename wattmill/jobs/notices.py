"""Outbox tables for failure alerts and success notices. Appends are idempotent."""

from pyspark.sql import DataFrame

from wattmill.jobs.loads import append_new_keys
from wattmill.reports.runs import get_failed_tasks, get_successful_runs
from wattmill.schemas import INT, LONG, STRING, schema
from wattmill.sources.warehouse import TableSpec, Warehouse

FAILURE_ALERTS = TableSpec(
    "failure_alerts",
    schema(
        run_id=LONG,
        task=STRING,
        workflow=STRING,
        run_day=STRING,
        tries=INT,
        error_text=STRING,
    ),
)
SUCCESS_NOTICES = TableSpec(
    "success_notices",
    schema(
        run_id=LONG,
        workflow=STRING,
        run_day=STRING,
        generation_rows=LONG,
        sales_rows=LONG,
    ),
)


def publish_alerts(
    warehouse: Warehouse, attempts_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Append missing alerts for permanently failed tasks and return all alerts."""
    table = warehouse.table(FAILURE_ALERTS)
    append_new_keys(table, get_failed_tasks(attempts_df, runs_df), ["run_id", "task"])
    return table.read()


def publish_notices(
    warehouse: Warehouse, attempts_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Append missing notices for runs that passed their audit and return all notices."""
    table = warehouse.table(SUCCESS_NOTICES)
    append_new_keys(table, get_successful_runs(attempts_df, runs_df), ["run_id"])
    return table.read()
