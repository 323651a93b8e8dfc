"""Machine learning queries: forecasting, clustering and anomaly scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.models.batch_scores import score_batches
from wattmill.models.forecasts import DAILY_GENERATION, MONTHLY_SALES
from wattmill.models.peer_groups import cluster_respondents
from wattmill.reports.sales import compute_monthly_avg_sales
from wattmill.sources.inputs import read_input
from wattmill.sources.stored import read_generation, read_sales


def forecast_generation(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 15),
    last: date = date(2025, 2, 28),
) -> DataFrame:
    """Return daily forecasts and actuals per series, training on the days before ``first``."""
    return DAILY_GENERATION.forecast(read_generation(spark, data_dir), first, last)


def forecast_retail_sales(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 9, 1),
    last: date = date(2025, 2, 1),
) -> DataFrame:
    """Return monthly sales forecasts and actuals per state and sector."""
    monthly_sales_df = compute_monthly_avg_sales(read_sales(spark, data_dir))
    return MONTHLY_SALES.forecast(monthly_sales_df, first.replace(day=1), last)


def fuel_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into five peer groups by fuel mix."""
    return cluster_respondents(read_generation(spark, data_dir))


def score_unusual_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score generation batches, including valid ones, for anomalies in size, fuel mix or values."""
    arrivals_df = read_input(spark, data_dir, "generation_arrivals")
    return score_batches(arrivals_df, read_generation(spark, data_dir))
