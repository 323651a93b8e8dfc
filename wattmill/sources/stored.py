"""Read generation and sales tables from a data directory or warehouse, so reports run on either."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.feeds import GENERATION, SALES, Feed
from wattmill.sources.inputs import read_input
from wattmill.sources.warehouse import Warehouse

Months = Collection[date] | None


def read_stored(
    spark: SparkSession, data_dir: str, feed: Feed, months: Months = None
) -> DataFrame:
    """Read a feed's target table. ``months`` is a pruning hint; other rows may still be returned."""
    table = Warehouse(spark, data_dir).stored(feed)
    return (
        table.read(months)
        if table.exists()
        else read_input(spark, data_dir, feed.table)
    )


def read_generation(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Read the stored generation table."""
    return read_stored(spark, data_dir, GENERATION, months)


def read_sales(spark: SparkSession, data_dir: str, months: Months = None) -> DataFrame:
    """Read the stored sales table."""
    return read_stored(spark, data_dir, SALES, months)
