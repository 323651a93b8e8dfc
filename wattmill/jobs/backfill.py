"""Backfill days with no run by fetching, validating and loading them in a single job."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import GENERATION
from wattmill.jobs.fetch import FETCH_FAILED, judge_fetch, land
from wattmill.jobs.loads import deduplicate_new_rows
from wattmill.operators.skew import lookup_join
from wattmill.quality.audit import COUNTED_RULES
from wattmill.quality.gate import (
    ACCEPTED,
    DEFAULT_VOLUME_BOUNDS,
    VolumeBounds,
    checked_columns,
)
from wattmill.quality.tallies import (
    row_count_column,
    running_counts_by_step,
    counts_by_origin,
)
from wattmill.reports.runs import find_missing_run_days
from wattmill.schemas import DATE, LONG, STRING, schema
from wattmill.scratch import materialize_as_parquet
from wattmill.sources.envelopes import record_count, parse_records
from wattmill.sources.landing import document_path, with_content
from wattmill.sources.pages import REQUEST, PageSource, assemble
from wattmill.sources.warehouse import (
    ORIGIN_COLUMN,
    TableSpec,
    Warehouse,
    count_rows_by_period,
)

_DAY_SCHEMA = schema(
    workflow=STRING, run_date=DATE, data_date=DATE, outcome=STRING, failed_field=STRING
)
_LOAD_ORDER = ("data_date", "workflow")

# Both violation counts cover only the rows inserted for that day.
BACKFILL_LEDGER = TableSpec(
    "backfill_ledger",
    schema(
        _DAY_SCHEMA,
        attempted=LONG,
        inserted=LONG,
        negative_values=LONG,
        null_periods=LONG,
    ),
)
BACKFILL_REPORT = TableSpec(
    "backfill_report",
    schema(
        _DAY_SCHEMA,
        landed_records=LONG,
        inserted=LONG,
        current_rows=LONG,
        **dict.fromkeys(COUNTED_RULES, LONG),
    ),
)


def backfill(
    warehouse: Warehouse,
    source: PageSource,
    runs_df: DataFrame,
    start: date,
    end: date,
    workflows: Sequence[str] | None = None,
    retry_failed: bool = False,
    volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS,
    archive_responses: bool = True,
) -> DataFrame:
    """Load generation data for the runs missing between ``start`` and ``end``.

    ``workflows`` defaults to all workflows in ``runs_df``. Each day is attempted once;
    ``retry_failed`` also includes days whose runs or previous backfills all failed. Duplicate keys
    are resolved by earliest day, then by workflow order. Sales are not backfilled because every
    run requests the full sales history. With ``archive_responses``, each fetched document is
    archived, even if it is rejected.

    Returns the new ledger entries. They are written after the data and count the rows on disk, so
    they stay accurate even if a previous backfill was interrupted between the two writes.
    """
    ledger = warehouse.table(BACKFILL_LEDGER)
    table = warehouse.stored(GENERATION)
    label = f"backfill-{uuid.uuid4().hex}"
    request_key = list(REQUEST)
    origin = F.concat_ws(" ", "data_date", "workflow")

    processed_df = (
        ledger.read().filter(F.col("outcome") == ACCEPTED)
        if retry_failed
        else ledger.read()
    )
    missing_df = find_missing_run_days(runs_df, start, end, workflows, retry_failed)
    pending_df = materialize_as_parquet(
        missing_df.join(processed_df, request_key, "left_anti")
    )
    if pending_df.isEmpty():
        return ledger.read().limit(0)

    attempts = source.tries(GENERATION, pending_df)
    fetch_result = assemble(
        attempts, partial(checked_columns, GENERATION), for_landing=archive_responses
    )
    if archive_responses:
        land(warehouse, GENERATION, fetch_result, warehouse.archive)
    outcomes_df = materialize_as_parquet(judge_fetch(fetch_result, GENERATION, volume))
    is_accepted = F.col("outcome") == ACCEPTED
    accepted_df = lookup_join(
        fetch_result.rows(), outcomes_df.filter(is_accepted), request_key, "left_semi"
    )
    accepted_df = materialize_as_parquet(accepted_df.drop("pos", "traits"))
    new_rows_df = deduplicate_new_rows(
        warehouse,
        GENERATION,
        accepted_df,
        _LOAD_ORDER,
        count_rows_by_period(accepted_df),
    )
    table.append(new_rows_df.withColumn(ORIGIN_COLUMN, origin), label, placed=True)

    backfill_labels = {name for name in table.labels() if name.startswith("backfill-")}
    inserted_df = table.written(*backfill_labels.difference(ledger.labels()))
    entries_df = (
        pending_df.join(outcomes_df, request_key, "left")
        .join(
            counts_by_origin(inserted_df, GENERATION),
            is_accepted & (origin == F.col(ORIGIN_COLUMN)),
            "left",
        )
        .withColumn("attempted", F.when(is_accepted, F.col("records")))
        .withColumnRenamed(row_count_column(GENERATION), "inserted")
        .fillna({"outcome": FETCH_FAILED})
        .fillna(0)
    )
    ledger.append(entries_df.drop(ORIGIN_COLUMN), label)
    return ledger.written(label).drop(ORIGIN_COLUMN)


def audit_backfills(warehouse: Warehouse) -> DataFrame:
    """Write and return a report for each backfilled day that has not been reported yet.

    Each report contains the record count of the day's archived document and the generation table's
    row count after that day. Accepted days also include table-wide violation counts at that point.
    """
    ledger = warehouse.table(BACKFILL_LEDGER)
    report_table = warehouse.table(BACKFILL_REPORT)
    labels = ledger.labels()
    reported_labels = report_table.labels()
    pending_labels = (
        labels[labels.index(reported_labels[-1]) + 1 :] if reported_labels else labels
    )
    if not pending_labels:
        return report_table.read().limit(0)

    entries_df = ledger.written(*pending_labels).withColumn(
        "feed", F.lit(GENERATION.name)
    )
    fetched_df = entries_df.filter(F.col("outcome") != FETCH_FAILED)
    documents_df = with_content(
        fetched_df.select(*REQUEST, "outcome", document_path()).distinct(),
        warehouse.archive,
    )
    parsed_df = parse_records(
        documents_df.dropna().withColumn("body", F.col("content").cast("string"))
    )
    landed_counts_df = parsed_df.select(
        *REQUEST, "outcome", record_count().alias("landed_records")
    )

    count_col = row_count_column(GENERATION)
    steps_df = entries_df.join(
        landed_counts_df, [*REQUEST, "outcome"], "left"
    ).withColumn(count_col, F.col("inserted"))
    audit_cols = {
        name: F.when(F.col("outcome") == ACCEPTED, F.col(name))
        for name in COUNTED_RULES
    }
    report_df = running_counts_by_step(
        warehouse, steps_df, [*_LOAD_ORDER, "inserted"]
    ).withColumns(audit_cols)
    report_table.append(
        report_df.withColumnRenamed(count_col, "current_rows").drop(ORIGIN_COLUMN),
        pending_labels[-1],
    )
    return report_table.written(pending_labels[-1]).drop(ORIGIN_COLUMN)
