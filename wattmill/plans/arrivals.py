"""Queries that profile the loader's incoming data and reconcile it with the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.reports import arrivals
from wattmill.sources.inputs import read_input
from wattmill.sources.stored import read_generation, read_sales


def load_summary_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous, attempted, inserted and current row counts per batch for both tables."""
    return arrivals.batch_counts(
        read_input(spark, data_dir, "generation_arrivals"),
        read_generation(spark, data_dir),
        read_input(spark, data_dir, "retail_arrivals"),
        read_sales(spark, data_dir),
    )


def reconcile_arrivals_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming and stored generation per day to find unloaded rows and missed revisions."""
    arrivals_df = read_input(spark, data_dir, "generation_arrivals")
    return arrivals.reconcile(arrivals_df, read_generation(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per respondent, for sizing the backfill lookback window."""
    return arrivals.arrival_lag_stats(
        read_input(spark, data_dir, "generation_arrivals")
    )


def approx_distinct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct respondent and key counts in the arrivals, per month and overall."""
    return arrivals.estimate_distinct_counts(
        read_input(spark, data_dir, "generation_arrivals")
    )


def approx_heavy_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: respondents that account for at least 0.1% of incoming rows."""
    return arrivals.heavy_respondents(
        read_input(spark, data_dir, "generation_arrivals")
    )


def sales_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's all-sector subtotal with the sum of its sectors, per sales batch."""
    return arrivals.subtotal_check(read_input(spark, data_dir, "retail_arrivals"))


def sales_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest monthly sales and revenue by state, sector and overall, counting each once."""
    return arrivals.totals_by_level(read_input(spark, data_dir, "retail_arrivals"))
