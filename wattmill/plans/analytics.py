"""Analytical queries on the stored tables: fuel mix, rankings, time series and label audits."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.reports import generation, labels, sales, series
from wattmill.sources.inputs import read_input
from wattmill.sources.stored import read_generation, read_sales


def fuel_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's share of monthly generation and its month-over-month change in output."""
    return generation.fuel_mix(read_generation(spark, data_dir))


def renewable_share_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable share of each respondent's generation per month."""
    return generation.renewable_share(read_generation(spark, data_dir))


def top_respondents_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten producers per fuel and month."""
    return generation.top_producers(read_generation(spark, data_dir))


def timezone_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the monthly mart overcounts energy reported under multiple timezones."""
    return generation.overcount_by_timezone(read_generation(spark, data_dir))


def approx_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily values per fuel and month, for choosing validation thresholds."""
    return generation.estimate_generation_quantiles(read_generation(spark, data_dir))


def generation_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each series, as backfill candidates."""
    return series.gaps(read_generation(spark, data_dir))


def impute_missing_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing days and null values within each series."""
    return series.interpolate_missing_days(read_generation(spark, data_dir))


def generation_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean of daily generation per respondent and fuel."""
    return series.rolling_mean(read_generation(spark, data_dir))


def generation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that are outliers within their series."""
    return series.find_outliers(read_generation(spark, data_dir))


def clipped_generation_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline level and range by removing outliers until none remain."""
    return series.compute_clipped_baseline(read_generation(spark, data_dir))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per state and sector with the same month a year earlier."""
    return sales.compute_year_over_year(read_sales(spark, data_dir))


def state_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by average price within each month and sector."""
    return sales.rank_states_by_price(read_sales(spark, data_dir))


def unit_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unit labels in both tables, since the marts sum values without checking units."""
    return labels.summarize_unit_labels(
        read_generation(spark, data_dir), read_sales(spark, data_dir)
    )


def respondent_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group respondent codes linked by shared or changed names, so they can be read as one entity."""
    arrivals_df = read_input(spark, data_dir, "generation_arrivals")
    return labels.group_respondents_by_shared_name(
        read_generation(spark, data_dir), arrivals_df
    )
