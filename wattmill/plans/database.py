"""Sync incoming rows to an external relational database."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS
from wattmill.scratch import is_single_process, new_scratch_path
from wattmill.sources.database import Database, embedded_database
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.inputs import read_input

URL_SETTING = "spark.wattmill.database.url"


def sync_external_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load both feeds' arrivals into a database, then read back a date range and sum it by period.

    Uses ``database`` if provided, otherwise the JDBC URL in the session config
    ``spark.wattmill.database.url``. If neither is set, a single-process session falls back to a
    trial load into an embedded Derby database in the scratch directory, visible only to itself.
    """
    database = database or _default_database(spark)
    feed_totals = []
    for feed in FEEDS:
        database.load(feed, read_input(spark, data_dir, feed.arrivals))
        feed_totals.append(
            database.read(feed, start, end)
            .groupBy(F.lit(feed.table).alias("table_name"), "period")
            .agg(F.count("*").alias("row_count"), F.sum(feed.energy).alias("total"))
        )
    return reduce(DataFrame.union, feed_totals)


def _default_database(spark: SparkSession) -> Database:
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    scheme, _, path = HadoopDirectory(
        spark, new_scratch_path(spark, "database")
    ).uri.partition(":")
    if not is_single_process(spark) or scheme != "file":
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return embedded_database(spark, path)
