"""Reports on the run history, the task log and the request log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.dates import (
    data_date,
    date_sequence,
    in_range,
    parse_day,
    run_day,
)
from wattmill.functions.text import redact_keys
from wattmill.operators.keys import latest_per_key
from wattmill.operators.ordered import median_per_group
from wattmill.operators.skew import lookup_join

# Task names as they appear in the task log.
LOAD_GENERATION = "load_generation"
LOAD_SALES = "load_sales"
AUDIT = "audit"
# Error messages in alerts are truncated to this many characters.
MAX_ERROR_LENGTH = 1_000

_ATTEMPT_ORDER = ("try_number", "attempt_id")


def find_missing_run_days(
    runs: DataFrame,
    start: date,
    end: date,
    workflows: Sequence[str] | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Find each workflow's days with no run from ``start`` to ``end``; a reversed range has none.

    ``workflows`` defaults to all in ``runs``. Runs of any status count, except failed runs when
    ``retry_failed`` is set. The date range bounds the set of days collected per workflow.
    """
    day = parse_day(run_day())
    covers_day = in_range(day, start, end)
    if retry_failed:
        covers_day &= ~F.col("status").eqNullSafe("failed")
    covered_days = runs.select("workflow", F.when(covers_day, day).alias("day"))
    if workflows is not None:
        workflow_names = F.explode(F.lit(list(workflows)).cast("array<string>"))
        placeholder_rows = runs.sparkSession.range(1).select(
            workflow_names, F.lit(None)
        )
        covered_days = covered_days.filter(
            F.col("workflow").isin(list(workflows))
        ).union(placeholder_rows)
    return (
        covered_days.groupBy("workflow")
        .agg(F.collect_set("day").alias("days"))
        .withColumn(
            "run_date", F.explode(F.array_except(date_sequence(start, end), "days"))
        )
        .select(
            "workflow",
            "run_date",
            F.concat(F.col("run_date").cast("string"), F.lit("T00:00:00")).alias(
                "execution_date"
            ),
            data_date(),
        )
    )


def find_failed_days(runs: DataFrame) -> DataFrame:
    """Find each workflow's days on which every run failed. A default backfill skips these."""
    return (
        runs.withColumn("run_date", parse_day(run_day()))
        .groupBy("workflow", "run_date")
        .agg(
            F.bool_and(F.col("status").eqNullSafe("failed")).alias("all_failed"),
            F.count("*").alias("failed_runs"),
            F.max("run_id").alias("last_run_id"),
        )
        .filter(F.col("run_date").isNotNull() & F.col("all_failed"))
        .select("workflow", "run_date", data_date(), "failed_runs", "last_run_id")
    )


def get_failed_tasks(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return tasks whose latest attempt failed, with the error redacted and then truncated."""
    error_excerpt = F.substring(redact_keys("error_text"), 1, MAX_ERROR_LENGTH)
    return (
        _get_latest_attempts(
            attempts.withColumn("error_text", error_excerpt), "error_text"
        )
        .filter(F.col("status") == "failed")
        .join(_get_run_days(runs), "run_id", "left")
        .withColumnRenamed("try_number", "tries")
        .select("run_id", "task", "workflow", "run_day", "tries", "error_text")
    )


def get_successful_runs(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return runs whose latest audit attempt succeeded, with each load's row count (default 0)."""
    task = F.col("task")

    def get_rows_loaded(task_name: str) -> Column:
        return F.coalesce(
            F.max(F.when(task == task_name, F.col("rows_loaded"))), F.lit(0)
        )

    run_stats = (
        _get_latest_attempts(
            attempts.filter(task.isin(LOAD_GENERATION, LOAD_SALES, AUDIT)),
            "rows_loaded",
        )
        .filter(F.col("status") == "success")
        .groupBy("run_id")
        .agg(
            get_rows_loaded(LOAD_GENERATION).alias("generation_rows"),
            get_rows_loaded(LOAD_SALES).alias("sales_rows"),
            F.bool_or(task == AUDIT).alias("audited"),
        )
    )
    return _get_run_days(runs).join(
        run_stats.filter("audited").drop("audited"), "run_id"
    )


def compute_task_reliability(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute failures, recoveries and durations per workflow (null for unknown runs) and task."""
    workflows = runs.select("run_id", "workflow")
    # A struct join key is null-safe, so unknown runs with a null workflow still match.
    task_key = F.struct("workflow", "task").alias("step")
    attempt_stats = attempts.groupBy("run_id", "task").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct(*_ATTEMPT_ORDER, "status")).alias("last"),
        F.min(F.when(F.col("status") == "failed", F.col("try_number"))).alias(
            "first_failure"
        ),
    )
    last_attempt = F.col("last")
    is_recovered = (last_attempt["status"] == "success") & (
        F.col("first_failure") < last_attempt["try_number"]
    )
    outcomes = (
        attempt_stats.join(workflows, "run_id", "left")
        .groupBy(task_key)
        .agg(
            F.count("*").alias("runs"),
            F.sum("attempts").alias("attempts"),
            F.count_if(last_attempt["status"] == "failed").alias("failed_runs"),
            F.count_if(is_recovered).alias("recovered_runs"),
        )
    )
    seconds = (F.col("ended_at") - F.col("started_at")).cast("decimal(25,6)")
    durations = attempts.filter(seconds >= 0).select(
        "run_id", "task", seconds.alias("seconds")
    )
    task_durations = lookup_join(durations, workflows, ["run_id"], "left").select(
        task_key, "seconds"
    )
    return outcomes.join(
        median_per_group(task_durations, ["step"], "seconds"), "step", "left"
    ).select(
        "step.*",
        *outcomes.drop("step").columns,
        F.col("median").cast("double").alias("median_seconds"),
        F.col("maximum").cast("double").alias("max_seconds"),
    )


def build_redacted_request_log(pages: DataFrame) -> DataFrame:
    """Return every request attempt, dropping the body and redacting the access key in the URL."""
    return pages.select(
        "page_id",
        "workflow",
        "feed",
        redact_keys("request_url").alias("safe_url"),
        "http_status",
        F.col("http_status").eqNullSafe(200).alias("succeeded"),
    )


def _get_latest_attempts(attempts: DataFrame, detail_col: str) -> DataFrame:
    projected = attempts.select("run_id", "task", *_ATTEMPT_ORDER, "status", detail_col)
    return latest_per_key(projected, ["run_id", "task"], _ATTEMPT_ORDER)


def _get_run_days(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "workflow", run_day().alias("run_day"))
