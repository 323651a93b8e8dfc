"""Streaming queries that run until all available input has been processed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS, GENERATION
from wattmill.jobs.ingestion import Ingestion
from wattmill.sources.inputs import stream_input
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming import monitors, revisions
from wattmill.streaming.files import ingest_stream
from wattmill.streaming.summaries import Summary


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they land, then return row counts and totals per table and period."""
    warehouse = Warehouse.trial(spark).start_from(data_dir)
    ingest_stream(Ingestion(warehouse), stream_input(spark, data_dir, "landed_files"))
    summary_dfs = (
        warehouse.stored(feed)
        .read()
        .groupBy(F.lit(feed.table).alias("table_name"), "period")
        .agg(F.count("*").alias("row_count"), F.sum(feed.energy).alias("total"))
        for feed in FEEDS
    )
    return reduce(DataFrame.union, summary_dfs)


def stream_generation_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per new generation key from a stream with replayed and late rows."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    revisions.keep_first_deliveries(
        warehouse, stream_input(spark, data_dir, "generation_arrivals")
    )
    deduplicated_df = warehouse.table(revisions.FIRST_DELIVERIES).read()
    return deduplicated_df.select(*GENERATION.key, "batch_id", "value")


def stream_monthly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generation by fuel type and month, updating as revisions replace earlier values."""
    return _run_until_caught_up(spark, data_dir, revisions.MONTHLY_GENERATION)


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and price by month and sector, updating as revisions arrive."""
    return _run_until_caught_up(spark, data_dir, revisions.SECTOR_SALES)


def stream_arrival_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and data-quality metrics for incoming generation rows."""
    return _run_until_caught_up(spark, data_dir, monitors.ARRIVAL_VOLUME)


def stream_respondent_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's latest reported date and current name, to detect stale data."""
    return _run_until_caught_up(spark, data_dir, monitors.RESPONDENT_FRESHNESS)


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that have completed both loads and are ready for auditing."""
    return _run_until_caught_up(spark, data_dir, monitors.RUN_COMPLETION)


def _run_until_caught_up(spark: SparkSession, data_dir: str, job: Summary) -> DataFrame:
    warehouse = Warehouse.trial(spark)
    job.follow(warehouse, stream_input(spark, data_dir, job.source))
    return job.current(warehouse)
