"""Daily ingestion: validate landed files, load the accepted ones, audit the tables and report.

A load is a sequence of writes that share one label:

1. Write each new file's validation result and, if accepted, its typed rows to ``intake``. This is
   the only step that parses the JSON, and it determines which files belong to the load.
2. Append the first record per new key to the generation table and every record to the sales table.
   A late-arriving file also overwrites matching rows loaded from files with higher IDs.
3. Write each file's status, rejection reason and actual inserted row count to ``file_ledger``.
4. Write the validation result counts, row counts and audit results to ``run_report``.

On restart, the job reads the last label in ``intake`` and completes any missing writes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wattmill.feeds import FEEDS, Feed, by_feed, is_feed
from wattmill.jobs.loads import deduplicate_new_rows, upsert_rows
from wattmill.operators.keys import first_per_key
from wattmill.operators.ordered import with_row_number
from wattmill.quality import audit
from wattmill.quality.gate import (
    ACCEPTED,
    DEFAULT_VOLUME_BOUNDS,
    VolumeBounds,
    file_ruling,
)
from wattmill.quality.tallies import get_current_counts, row_count_column
from wattmill.schemas import INT, LONG, STRING, schema
from wattmill.scratch import materialize_as_parquet
from wattmill.session import run_concurrently
from wattmill.sources.envelopes import record_count, parse_records
from wattmill.sources.landing import list_documents, with_content
from wattmill.sources.warehouse import (
    ORIGIN_COLUMN,
    TableSpec,
    Table,
    Warehouse,
    to_month_starts,
    count_rows_by_period,
)

_VERDICT_SCHEMA = schema(
    file_id=LONG, feed=STRING, records=LONG, verdict=STRING, failed_field=STRING
)

# One row per record for accepted files; a single row with a null pos for each rejected file.
INTAKE = TableSpec(
    "intake",
    schema(
        _VERDICT_SCHEMA,
        turn=LONG,
        pos=INT,
        **{feed.table: feed.schema for feed in FEEDS},
    ),
)
FILE_LEDGER = TableSpec(
    "file_ledger", schema(_VERDICT_SCHEMA, status=STRING, attempted=LONG, inserted=LONG)
)
LANDING_INDEX = TableSpec(
    "landing_index", schema(file_id=LONG, name=STRING, landed_at=TimestampType())
)
RUN_REPORT = TableSpec(
    "run_report",
    schema(
        load=STRING,
        section=STRING,
        table_name=STRING,
        item=STRING,
        status=STRING,
        actual=LONG,
    ),
)

# IDs for landing directory files start here to avoid collisions with IDs from other sources.
_FIRST_LANDED_ID = 2**62


@dataclass(frozen=True)
class Ingestion:
    """Loads landed files (``file_id``, ``feed``, ``body``) for ``feeds`` into a warehouse.

    For duplicate keys, the lowest ``file_id`` takes precedence regardless of arrival order. If the
    files have a ``turn`` column, the lowest ``turn`` within a load takes precedence instead, and
    existing rows are not overwritten.

    The sales feed resends its full history every day. With ``skip_resent_sales``, only new keys
    are loaded, as for generation, so that duplicates do not inflate totals.
    """

    warehouse: Warehouse
    feeds: Sequence[Feed] = FEEDS
    volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS
    skip_resent_sales: bool = False

    def run(self, files_df: DataFrame) -> DataFrame:
        """Load any unprocessed files and return the run report."""
        self.load(files_df)
        return self.report()

    def load(self, files_df: DataFrame) -> None:
        """Resume any interrupted load, then load the files that are not in the ledger."""
        interrupted_label = self._unfinished()
        if interrupted_label:
            self._finish(interrupted_label, FEEDS)
        label = self.take_in(files_df)
        if label:
            self._finish(label, self.feeds)

    def take_in(self, files_df: DataFrame) -> str | None:
        """Validate and stage new files. Return the load label, or ``None`` if no load started."""
        if self._unfinished():
            raise RuntimeError("the previous load must be finished first")
        new_files_df = self._new_files(files_df.filter(is_feed(self.feeds)))
        if new_files_df is None:
            return None
        label = f"load-{self.warehouse.table(FILE_LEDGER).version() + 1:09d}"
        self.warehouse.table(INTAKE).append(self._judged(new_files_df), label)
        return label

    def write_rows(self, label: str, feed: Feed) -> None:
        """Write a load's accepted rows to the feed's table. Idempotent for a given label."""
        intake_df = self.warehouse.table(INTAKE).written(label)
        accepted_df = intake_df.filter(is_feed([feed]) & (F.col("verdict") == ACCEPTED))
        incoming_df = accepted_df.select("turn", "file_id", f"{feed.table}.*")
        should_deduplicate = feed.keyed or self.skip_resent_sales
        if should_deduplicate:
            period_counts = count_rows_by_period(incoming_df)
            if self._comes_late(feed, incoming_df):
                self._take_back_keys(label, feed, incoming_df, period_counts)
            incoming_df = deduplicate_new_rows(
                self.warehouse, feed, incoming_df, ["turn", "file_id"], period_counts
            )
        incoming_df = incoming_df.withColumnRenamed("file_id", ORIGIN_COLUMN)
        self.warehouse.stored(feed).append(
            incoming_df, label, placed=should_deduplicate
        )

    def report(self) -> DataFrame:
        """Audit both tables incrementally and report on the loads since the last report.

        If there are no new loads, the report is returned but not written, so the run is a no-op.
        """
        report_table = self.warehouse.table(RUN_REPORT)
        last_reported_label = max(report_table.labels(), default="")
        labels = [
            label
            for label in self.warehouse.table(FILE_LEDGER).labels()
            if label > last_reported_label
        ]
        report_df = _build_run_report(self.warehouse, labels)
        if not labels:
            return report_df
        report_table.append(report_df.withColumn("load", F.lit(labels[-1])), labels[-1])
        return report_table.written(labels[-1]).select(report_df.columns)

    def _unfinished(self) -> str | None:
        started_labels = self.warehouse.table(INTAKE).labels()
        if started_labels and not self.warehouse.table(FILE_LEDGER).has_label(
            started_labels[-1]
        ):
            return started_labels[-1]
        return None

    def _new_files(self, files_df: DataFrame) -> DataFrame | None:
        ledger = self.warehouse.table(FILE_LEDGER)
        if not ledger.version():
            return files_df
        processed_df = ledger.read().select("file_id")
        # Compute a lower bound from the IDs alone so the scan can skip historical file bodies.
        (min_new_id,) = (
            files_df.join(processed_df, "file_id", "left_anti")
            .agg(F.min("file_id"))
            .first()
        )
        if min_new_id is None:
            return None
        is_recent = F.col("file_id") >= min_new_id
        return files_df.filter(is_recent).join(
            materialize_as_parquet(processed_df.filter(is_recent)),
            "file_id",
            "left_anti",
        )

    def _judged(self, files_df: DataFrame) -> DataFrame:
        """Parse and validate files into ``intake`` rows, with one typed struct column per feed."""

        def to_typed_struct(feed: Feed, record: Column) -> Column:
            if feed not in self.feeds:
                return F.lit(None).cast(feed.schema)
            return F.when(is_feed([feed]), F.struct(*feed.columns(record)))

        def build_entry(record: Column, pos: Column) -> Column:
            return F.struct(
                pos.alias("pos"),
                *[to_typed_struct(f, record).alias(f.table) for f in FEEDS],
            )

        validation_result = by_feed(
            partial(file_ruling, volume=self.volume), self.feeds
        )
        entries = F.when(
            F.col("ruling.verdict") == ACCEPTED, F.transform("data", build_entry)
        )
        load_order = F.col("turn") if "turn" in files_df.columns else F.lit(None)
        return (
            parse_records(files_df)
            .withColumns(
                {"ruling": validation_result, "turn": load_order.cast("bigint")}
            )
            .select(
                "file_id",
                "feed",
                "turn",
                record_count(),
                "ruling.*",
                entries.alias("entries"),
            )
            .select(*_VERDICT_SCHEMA.names, "turn", F.inline_outer("entries"))
        )

    def _comes_late(self, feed: Feed, incoming_df: DataFrame) -> bool:
        """Check whether any incoming row has a lower file ID than a previously processed file."""
        ledger = self.warehouse.table(FILE_LEDGER)
        if not ledger.version():
            return False
        (min_file_id,) = (
            incoming_df.filter(F.col("turn").isNull()).agg(F.min("file_id")).first()
        )
        is_superseded = _is_superseded_by(F.col("file_id"), F.lit(min_file_id))
        return not ledger.read().filter(is_feed([feed]) & is_superseded).isEmpty()

    def _take_back_keys(
        self,
        label: str,
        feed: Feed,
        incoming_df: DataFrame,
        period_counts: Mapping[date, int],
    ) -> None:
        table = self.warehouse.stored(feed)
        displaced_table = displaced_rows_table(self.warehouse, feed)
        key_cols = list(feed.key)
        deduplicated_df = first_per_key(incoming_df, feed.key, ["file_id"])
        superseded_df = (
            table.read_matching(incoming_df, key_cols, period_counts, origins=True)
            .join(
                deduplicated_df.select(*key_cols, F.col("file_id").alias("taken_by")),
                key_cols,
            )
            .withColumn("file_id", F.col(ORIGIN_COLUMN).try_cast("bigint"))
            .filter(_is_superseded_by(F.col("file_id"), F.col("taken_by")))
        )
        displaced_table.append(superseded_df, label)
        displaced_df = displaced_table.written(label)
        updates_df = deduplicated_df.join(displaced_df, key_cols, "semi").withColumn(
            ORIGIN_COLUMN, F.col("file_id").cast("string")
        )
        upsert_rows(
            table,
            updates_df,
            key_cols,
            to_month_starts(count_rows_by_period(displaced_df)),
            f"{label}-taken-back",
        )

    def _finish(self, label: str, feeds: Sequence[Feed]) -> None:
        run_concurrently(
            self.warehouse.spark, *[partial(self.write_rows, label, f) for f in feeds]
        )
        ledger = self.warehouse.table(FILE_LEDGER)
        file_id = F.col(ORIGIN_COLUMN).cast("bigint")
        insert_deltas = [
            self.warehouse.stored(f).written(label).select(file_id, F.lit(1))
            for f in feeds
        ]
        overwrite_deltas = [
            table.written(label).selectExpr("stack(2, taken_by, 1, file_id, -1)")
            for table in (displaced_rows_table(self.warehouse, feed) for feed in feeds)
            if table.has_label(label)
        ]
        deltas_df = reduce(DataFrame.union, insert_deltas + overwrite_deltas).toDF(
            "file_id", "rows"
        )
        is_accepted = F.col("verdict") == ACCEPTED
        entries_df = (
            self.warehouse.table(INTAKE)
            .written(label)
            .filter(F.col("pos").isNull() | (F.col("pos") == 0))
            .select(
                *_VERDICT_SCHEMA.names,
                F.when(is_accepted, "loaded").otherwise("rejected").alias("status"),
                F.when(is_accepted, F.col("records")).otherwise(0).alias("attempted"),
                F.lit(0).alias("inserted"),
            )
        )
        if overwrite_deltas:
            previous_entries_df = ledger.read().withColumn(
                ORIGIN_COLUMN, F.lit("earlier load")
            )
            entries_df = entries_df.unionByName(
                previous_entries_df, allowMissingColumns=True
            )
        net_deltas_df = deltas_df.groupBy("file_id").agg(F.sum("rows").alias("gain"))
        updated_entries_df = entries_df.join(
            net_deltas_df, "file_id", "left"
        ).withColumn("inserted", F.col("inserted") + F.coalesce("gain", F.lit(0)))
        (ledger.replace if overwrite_deltas else ledger.append)(
            updated_entries_df, label
        )


def displaced_rows_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of rows loaded from ``file_id`` and overwritten by file ``taken_by``."""
    table_schema = schema(feed.schema, file_id=LONG, taken_by=LONG)
    return warehouse.table(TableSpec(f"{feed.table}_displaced", table_schema))


def _is_superseded_by(existing_id: Column, incoming_id: Column) -> Column:
    """Check whether the incoming file takes precedence over the existing one for a shared key.

    Landing directory files are never superseded because their IDs do not reflect their age.
    """
    return (existing_id > incoming_id) & (existing_id < _FIRST_LANDED_ID)


def read_pending_files(warehouse: Warehouse) -> DataFrame:
    """Read the files in the warehouse's landing directory that are not yet in the ledger.

    Every JSON file under a feed's directory is included, even if it is empty or was written by
    another process. New files are registered in ``landing_index`` with a ``file_id`` above all
    previous ones, in file name order (oldest day first). A re-landed document counts as a new file.
    """
    index_table = warehouse.table(LANDING_INDEX)
    ledger_df = warehouse.table(FILE_LEDGER).read()
    join_keys = ["name", "landed_at"]
    feed_name = F.substring_index("name", "/", 1)
    documents_df = list_documents(warehouse.spark, warehouse.landing).withColumn(
        "feed", feed_name
    )
    landed_df = materialize_as_parquet(documents_df.filter(is_feed()))
    (last_id,) = index_table.read().agg(F.max("file_id")).first()
    unindexed_df = landed_df.join(index_table.read(), join_keys, "left_anti")
    numbered_df = with_row_number(
        unindexed_df, [F.substring_index("name", "/", -1), "name"]
    )
    first_id = _FIRST_LANDED_ID if last_id is None else last_id + 1
    index_table.append(numbered_df.withColumn("file_id", F.col("row_no") + first_id))

    unprocessed_df = index_table.read().join(ledger_df, "file_id", "left_anti")
    pending_df = with_content(
        materialize_as_parquet(unprocessed_df.join(landed_df, join_keys)),
        warehouse.landing,
    )
    return pending_df.select(
        "file_id", "feed", F.col("content").cast("string").alias("body")
    )


def _build_run_report(warehouse: Warehouse, labels: Sequence[str]) -> DataFrame:
    """Build the run report by summing metrics from each file, displaced row and table."""

    def build_metric(
        section: str,
        item: Column | str,
        actual: Column | int,
        status: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            "table_name",
            F.lit(item).alias("item"),
            F.lit(status).cast("string").alias("status"),
            F.lit(actual).cast("bigint").alias("actual"),
        )

    def explode_metrics(
        df: DataFrame, table_name: Column | str, *metrics: Column
    ) -> DataFrame:
        return df.withColumn("table_name", F.lit(table_name)).select(
            F.inline(F.array(*metrics))
        )

    verdict = F.col("verdict")
    inserted = F.col("inserted")
    current_counts = get_current_counts(warehouse)
    metric_dfs = [
        explode_metrics(
            warehouse.table(FILE_LEDGER)
            .written(*labels)
            .filter(F.col(ORIGIN_COLUMN).isNull()),
            by_feed(lambda feed: F.lit(feed.table)),
            build_metric("gate", verdict, 1, audit.status(verdict == ACCEPTED)),
            build_metric("load", "previous", -inserted),
            build_metric("load", "attempted", F.col("attempted")),
            build_metric("load", "inserted", inserted),
        )
    ]
    for feed in FEEDS:
        row_count = current_counts[row_count_column(feed)]
        base_counts = {
            "previous": row_count,
            "attempted": 0,
            "inserted": 0,
            "current": row_count,
        }
        table_metrics = [
            build_metric("load", item, actual) for item, actual in base_counts.items()
        ]
        for name, rule in audit.COUNTED_RULES.items():
            if rule.table == feed.table:
                status = audit.status(F.lit(current_counts[name] == rule.expected))
                table_metrics.append(
                    build_metric("audit", rule.name, current_counts[name], status)
                )
        overwrite_adjustments = build_metric("load", "previous", 1), build_metric(
            "load", "inserted", -1
        )
        metric_dfs.append(
            explode_metrics(
                warehouse.spark.range(1, numPartitions=1), feed.table, *table_metrics
            )
        )
        metric_dfs.append(
            explode_metrics(
                displaced_rows_table(warehouse, feed).written(*labels),
                feed.table,
                *overwrite_adjustments,
            )
        )
    grouped_metrics = reduce(DataFrame.union, metric_dfs).groupBy(
        "section", "table_name", "item", "status"
    )
    return grouped_metrics.agg(F.sum("actual").alias("actual"))
