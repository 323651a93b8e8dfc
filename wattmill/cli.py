"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS, GENERATION, SALES
from wattmill.jobs import explore, loads, marts, notices
from wattmill.jobs.backfill import audit_backfills, backfill
from wattmill.jobs.catch_up import catch_up
from wattmill.jobs.fetch import fetch_for_runs
from wattmill.jobs.ingestion import Ingestion, read_pending_files
from wattmill.plans.catalog import named_queries
from wattmill.quality.gate import DEFAULT_VOLUME_BOUNDS, VolumeBounds
from wattmill.reports.dashboard import DEFAULTS, Selection
from wattmill.session import get_or_create_session
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.inputs import (
    read_feed_pages,
    read_input,
    read_landed_files,
    read_optional_input,
    stream_input,
)
from wattmill.sources.live import LiveFeed
from wattmill.sources.pages import PageSource, RecordedFeed
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.files import ingest_stream
from wattmill.streaming.summaries import SUMMARIES

API_KEY_ENV_VAR = "WATTMILL_API_KEY"

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Options = Callable[[ArgumentParser], None]


def _init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a data directory's stored tables, without copying them."""
    Warehouse(spark, args.warehouse).start_from(args.data)


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch both feeds for a run date into the warehouse's landing directory."""
    runs = spark.range(1).select(
        F.explode(F.lit(args.workflows)).alias("workflow"),
        F.lit(args.run_date.isoformat()).alias("execution_date"),
    )
    return fetch_for_runs(
        Warehouse(spark, args.warehouse), _build_page_source(spark, args), runs
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate, load and audit new files from the landing directory or a data directory."""
    job = _build_ingestion(spark, args)
    files = (
        read_landed_files(spark, args.data)
        if args.data
        else read_pending_files(job.warehouse)
    )
    return job.run(files).orderBy("table_name", "section", "item")


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed files for a data directory's pending runs in date order and report on each run."""
    runs = read_input(spark, args.data, "workflow_runs")
    files = read_landed_files(spark, args.data)
    return catch_up(_build_ingestion(spark, args), runs, files).orderBy(
        "run_day", "run_id"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest a data directory's landed files as a stream."""
    files = stream_input(spark, args.data, "landed_files", args.files_per_delivery)
    ingest_stream(_build_ingestion(spark, args), files, args.every).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming summary of a data directory's arrivals or task log in the warehouse."""
    summary = SUMMARIES[args.summary]
    stream_df = stream_input(spark, args.data, summary.source, args.files_per_delivery)
    summary.follow(
        Warehouse(spark, args.warehouse), stream_df, args.every
    ).awaitTermination()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a data directory's incoming rows: insert only new keys, or upsert with --merge."""
    warehouse = Warehouse(spark, args.warehouse)
    generation_df = read_input(spark, args.data, GENERATION.arrivals)
    sales_df = read_input(spark, args.data, SALES.arrivals)
    if args.merge:
        loads.merge_generation(warehouse, generation_df)
        loads.merge_sales(warehouse, sales_df)
    else:
        loads.insert_if_absent(warehouse, GENERATION, generation_df)
        loads.insert_if_absent(warehouse, SALES, sales_df)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch, archive, validate, load and audit generation data for dates with no run."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill(
        warehouse,
        _build_page_source(spark, args),
        read_optional_input(spark, args.data, "workflow_runs"),
        args.start,
        args.end,
        args.workflows,
        args.retry_failed,
        VolumeBounds(args.fewest, args.most),
    )
    return audit_backfills(warehouse)


def _marts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Rebuild and test both marts, or refresh them incrementally."""
    warehouse = _open_existing_warehouse(spark, args)
    if not args.refresh:
        return marts.build_and_test(warehouse)
    for mart in marts.MARTS:
        marts.refresh(warehouse, mart)
    return None


def _notices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish new success notices and failure alerts from the task log, and show the alerts."""
    warehouse = Warehouse(spark, args.warehouse)
    logs = [
        read_input(spark, args.data, table)
        for table in ("task_attempts", "workflow_runs")
    ]
    notices.publish_notices(warehouse, *logs)
    return notices.publish_alerts(warehouse, *logs)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact small files by rewriting both stored tables with one partition per month."""
    for feed in FEEDS:
        table = _open_existing_warehouse(spark, args).stored(feed)
        table.replace(table.read())


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the four dashboard panels for the selected date range and filters."""
    filters = (args.fuels, args.states, args.sectors, args.sector_states)
    selection = Selection(args.start, args.end, *filters)
    panels = explore.dashboard(_open_existing_warehouse(spark, args), selection)
    return panels.orderBy("panel", "period", "series")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables."""
    return explore.run_sql(_open_existing_warehouse(spark, args), args.text)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data directory, or a report on a warehouse's stored tables."""
    return named_queries()[args.name](spark, args.data)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not HadoopDirectory(spark, args.warehouse).exists():
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _build_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    return Ingestion(
        Warehouse(spark, args.warehouse),
        volume=VolumeBounds(args.fewest, args.most),
        skip_resent_sales=args.skip_resent_sales,
    )


def _build_page_source(spark: SparkSession, args: Namespace) -> PageSource:
    if args.recorded:
        return RecordedFeed(read_feed_pages(spark, args.recorded))
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"put the service's access key in {API_KEY_ENV_VAR}")
    urls = dict(zip((GENERATION.name, SALES.name), args.live, strict=True))
    return LiveFeed(urls, os.environ[API_KEY_ENV_VAR])


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's folder")


def _add_data_options(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="a folder of input tables")


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="otherwise, how many rows to print"
    )


def _add_strict_option(
    parser: ArgumentParser, failure_condition: str, description: str
) -> None:
    """Add ``--strict``, which stores the SQL condition that marks a result row as a failure."""
    parser.add_argument(
        "--strict",
        action="store_const",
        const=failure_condition,
        dest="failure",
        help=f"do all the work, but exit with status 1 if {description}",
    )


def _add_volume_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fewest",
        type=int,
        default=DEFAULT_VOLUME_BOUNDS.fewest,
        help="records per file",
    )
    parser.add_argument(
        "--most", type=int, default=DEFAULT_VOLUME_BOUNDS.most, help="records per file"
    )


def _add_ingestion_options(parser: ArgumentParser) -> None:
    _add_volume_options(parser)
    parser.add_argument(
        "--skip-resent-sales", action="store_true", help="load only new sales keys"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_data_options(parser)
    parser.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    parser.add_argument(
        "--files-per-delivery", type=int, help="work through a backlog in pieces"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--recorded", metavar="DATA", help="replay this data folder's feed_pages"
    )
    source.add_argument(
        "--live",
        nargs=2,
        metavar=("GENERATION_URL", "SALES_URL"),
        help=f"ask the service, with the access key in {API_KEY_ENV_VAR}",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="wattmill", description=__doc__)
    parser.set_defaults(failure=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_groups: Options
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    common_options = (_add_warehouse_options, _add_output_options)
    add_command("init", _init, _add_warehouse_options, _add_data_options)

    subparser = add_command("fetch", _fetch, *common_options, _add_source_options)
    _add_strict_option(subparser, "outcome <> 'complete'", "a request failed")
    subparser.add_argument("--workflows", nargs="+", required=True)
    subparser.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    subparser = add_command("ingest", _ingest, *common_options, _add_ingestion_options)
    _add_strict_option(
        subparser, "section = 'gate' AND status = 'failed'", "a file was rejected"
    )
    subparser.add_argument(
        "--data", help="take the files from this data folder's landed_files"
    )

    subparser = add_command(
        "catch-up",
        _catch_up,
        *common_options,
        _add_data_options,
        _add_ingestion_options,
    )
    _add_strict_option(subparser, "status = 'failed'", "a run failed")

    add_command(
        "stream",
        _stream,
        _add_warehouse_options,
        _add_stream_options,
        _add_ingestion_options,
    )
    subparser = add_command(
        "follow", _follow, _add_warehouse_options, _add_stream_options
    )
    subparser.add_argument("summary", choices=SUMMARIES)

    subparser = add_command("load", _load, _add_warehouse_options, _add_data_options)
    subparser.add_argument(
        "--merge", action="store_true", help="let the latest revision win"
    )

    subparser = add_command(
        "backfill",
        _backfill,
        *common_options,
        _add_data_options,
        _add_source_options,
        _add_volume_options,
    )
    _add_strict_option(subparser, "outcome <> 'accepted'", "a day could not be loaded")
    subparser.add_argument(
        "--workflows", nargs="+", help="by default, all in the run history"
    )
    subparser.add_argument("--start", type=date.fromisoformat, required=True)
    subparser.add_argument("--end", type=date.fromisoformat, required=True)
    subparser.add_argument(
        "--retry-failed", action="store_true", help="also take days that failed"
    )

    subparser = add_command("marts", _marts, *common_options)
    _add_strict_option(subparser, "status = 'failed'", "a test failed")
    subparser.add_argument(
        "--refresh", action="store_true", help="redo only the changed months"
    )

    add_command("notices", _notices, *common_options, _add_data_options)
    add_command("consolidate", _consolidate, _add_warehouse_options)

    subparser = add_command("dashboard", _dashboard, *common_options)
    subparser.add_argument("--start", type=date.fromisoformat, default=DEFAULTS.start)
    subparser.add_argument("--end", type=date.fromisoformat, default=DEFAULTS.end)
    for flag in ("--fuels", "--states", "--sectors", "--sector-states"):
        subparser.add_argument(flag, nargs="*")

    add_command("sql", _sql, *common_options).add_argument("text")

    subparser = add_command("query", _query, _add_data_options, _add_output_options)
    subparser.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or write its result."""
    args = build_parser().parse_args(argv)
    result_df = args.run(get_or_create_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=80)
    if args.failure and not result_df.filter(args.failure).isEmpty():
        raise SystemExit(1)
