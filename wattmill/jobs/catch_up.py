"""Process a backlog of runs, producing a report for each with its workflow and day.

The result is equivalent to loading and auditing the runs sequentially. All runs are batched into
one load, where the earliest run takes precedence for duplicate keys, and per-run counts are
computed as running totals of the inserted rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS, is_feed
from wattmill.functions.dates import run_day
from wattmill.jobs.ingestion import FILE_LEDGER, Ingestion
from wattmill.operators.ordered import with_row_number
from wattmill.quality.audit import COUNTED_RULES
from wattmill.quality.gate import ACCEPTED
from wattmill.quality.tallies import (
    row_count_column,
    running_counts_by_step,
    counts_by_origin,
)
from wattmill.schemas import LONG, STRING, schema
from wattmill.scratch import materialize_as_parquet
from wattmill.sources.warehouse import ORIGIN_COLUMN, TableSpec, Warehouse

_ROW_COUNTS = ("previous", "inserted", "current")

FILE_COLUMNS = tuple(f"{feed.name}_file_id" for feed in FEEDS)
RUN_OUTCOMES = TableSpec(
    "run_outcomes",
    schema(
        run_id=LONG,
        workflow=STRING,
        run_day=STRING,
        status=STRING,
        **{f"{feed.name}_verdict": STRING for feed in FEEDS},
        **{f"{feed.name}_{count}": LONG for feed in FEEDS for count in _ROW_COUNTS},
        **dict.fromkeys([*COUNTED_RULES, *FILE_COLUMNS], LONG),
    ),
)


def catch_up(job: Ingestion, runs_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Load unreported runs that have files, ordered by day and run ID, and return their reports.

    Only a run's latest file per feed is used. An accepted file is loaded even if the other feed's
    file is rejected or missing, but a run succeeds and includes audit results only if both are
    accepted. Join the file IDs in ``run_outcomes`` to ``file_ledger`` for rejection reasons.
    """
    report_table = job.warehouse.table(RUN_OUTCOMES)
    ledger = job.warehouse.table(FILE_LEDGER)
    pending_df = _in_turn(
        runs_df.join(report_table.read(), "run_id", "left_anti"), files_df
    )
    if pending_df.isEmpty():
        return report_table.read().limit(0)
    file_order_df = pending_df.select(
        "turn", F.explode(F.array(*FILE_COLUMNS)).alias("file_id")
    )
    job.load(
        files_df.select("file_id", "feed", "body").join(
            materialize_as_parquet(file_order_df), "file_id"
        )
    )

    last_reported_label = max(report_table.labels(), default="")
    load_labels = [label for label in ledger.labels() if label > last_reported_label]
    label = f"{ledger.labels()[-1]}-{report_table.version() + 1}"
    report_table.append(
        _build_run_outcomes(job.warehouse, pending_df, load_labels), label
    )
    return report_table.written(label).drop(ORIGIN_COLUMN)


def _in_turn(runs_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return runs that have files, with their latest file ID per feed and load order (``turn``)."""
    latest_file_ids = [
        F.max(F.when(is_feed([feed]), F.col("file_id"))).alias(name)
        for feed, name in zip(FEEDS, FILE_COLUMNS)
    ]
    latest_files_df = files_df.filter(is_feed()).groupBy("run_id").agg(*latest_file_ids)
    run_files_df = runs_df.select(
        "run_id", "workflow", run_day().alias("run_day")
    ).join(latest_files_df, "run_id")
    return materialize_as_parquet(
        with_row_number(run_files_df, ["run_day", "run_id"]).withColumnRenamed(
            "row_no", "turn"
        )
    )


def _build_run_outcomes(
    warehouse: Warehouse, runs_df: DataFrame, load_labels: list[str]
) -> DataFrame:
    ledger_df, output_cols, all_accepted = (
        warehouse.table(FILE_LEDGER).read(),
        {},
        F.lit(True),
    )
    for feed, file_id_col in zip(FEEDS, FILE_COLUMNS):
        verdict_col = f"{feed.name}_verdict"
        inserted_col = f"{feed.name}_inserted"
        count_col = row_count_column(feed)
        counts_df = counts_by_origin(warehouse.stored(feed).written(*load_labels), feed)
        runs_df = (
            runs_df.join(
                ledger_df.select("file_id", "verdict").toDF(file_id_col, verdict_col),
                file_id_col,
                "left",
            )
            .join(
                counts_df,
                F.col(ORIGIN_COLUMN) == F.col(file_id_col).cast("string"),
                "left",
            )
            .drop(ORIGIN_COLUMN)
            .fillna(
                {verdict_col: "no_data"}
                | dict.fromkeys(counts_df.drop(ORIGIN_COLUMN).columns, 0)
            )
            .withColumn(inserted_col, F.col(count_col))
        )
        output_cols[f"{feed.name}_previous"] = F.col(count_col) - F.col(inserted_col)
        output_cols[f"{feed.name}_current"] = F.col(count_col)
        all_accepted &= F.col(verdict_col) == ACCEPTED
    output_cols["status"] = F.when(all_accepted, "success").otherwise("failed")
    output_cols |= {name: F.when(all_accepted, F.col(name)) for name in COUNTED_RULES}
    return running_counts_by_step(warehouse, runs_df, ["turn"]).withColumns(output_cols)
