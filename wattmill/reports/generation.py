"""Monthly views of the generation table: totals, fuel mix, rankings and quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions.dates import month_index, month_of
from wattmill.functions.numbers import (
    from_millionths,
    safe_divide,
    sum_or_zero,
    to_millionths,
)
from wattmill.schemas import TOTAL

RENEWABLE_FUELS = ("SUN", "WND", "HYD", "GEO", "BIO")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A KLL sketch of this size has a rank error of about 0.15%.
_SKETCH_SIZE = 2_048


def monthly_totals(generation: DataFrame) -> DataFrame:
    """Sum generation per fuel and month across respondents and timezones; null if all are null."""
    total = F.sum("value").alias("total_generation_mwh")
    return generation.groupBy("fuel_type", month_of()).agg(total)


def fuel_mix(generation: DataFrame) -> DataFrame:
    """Compute each fuel's monthly share and its change in total from the prior calendar month."""
    total = F.col("total_generation")
    fuel_window = Window.partitionBy("fuel_type").orderBy(month_index("month"))
    previous_month = fuel_window.rangeBetween(-1, -1)
    return (
        generation.groupBy(month_of(), "fuel_type")
        .agg(sum_or_zero("value").alias("total_generation"))
        .withColumn(
            "share", safe_divide(total, F.sum(total).over(Window.partitionBy("month")))
        )
        .withColumn(
            "monthly_change", (total - F.first(total).over(previous_month)).cast(TOTAL)
        )
    )


def renewable_share(generation: DataFrame) -> DataFrame:
    """Compute the renewable share of each respondent's positive generation per month.

    Fuel codes are matched case-insensitively, ignoring leading and trailing spaces.
    """
    is_renewable = F.col("fuel_type").rlike(
        rf"(?i)\A *({'|'.join(RENEWABLE_FUELS)}) *\z"
    )
    share = safe_divide(F.col("renewable_generation"), F.col("total_generation"))
    return (
        generation.filter(F.col("value") > 0)
        .groupBy("respondent", month_of())
        .agg(
            F.sum("value").alias("total_generation"),
            sum_or_zero(F.when(is_renewable, F.col("value"))).alias(
                "renewable_generation"
            ),
        )
        .withColumn("renewable_share", share)
    )


def top_producers(generation: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top respondents by generation per month and fuel, breaking ties by lowest code.

    Spark limits each group to ``top_n`` rows in every task before the window's shuffle.
    """
    sort_order = F.desc("total_generation"), "respondent"
    rank_window = Window.partitionBy("month", "fuel_type").orderBy(*sort_order)
    return (
        generation.filter(F.col("value").isNotNull())
        .groupBy(month_of(), "fuel_type", "respondent")
        .agg(F.sum("value").alias("total_generation"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("month", "fuel_type", "place", "respondent", "total_generation")
    )


def overcount_by_timezone(generation: DataFrame) -> DataFrame:
    """Compare monthly totals with and without deduplicating daily values across timezones."""
    daily_totals = (
        generation.filter(F.col("value").isNotNull())
        .groupBy("period", "respondent", "fuel_type")
        .agg(
            F.sum("value").alias("all_zones"),
            F.min_by("value", "timezone").alias("one_zone"),
            F.count("*").alias("zones"),
        )
    )
    all_zones = sum_or_zero("all_zones")
    one_zone = sum_or_zero("one_zone")
    return daily_totals.groupBy("fuel_type", month_of()).agg(
        all_zones.alias("all_zones"),
        one_zone.alias("one_zone"),
        (all_zones - one_zone).cast(TOTAL).alias("overcount"),
        F.sum(F.col("zones") - 1).alias("extra_rows"),
    )


def estimate_generation_quantiles(generation: DataFrame) -> DataFrame:
    """Estimate quantiles of daily generation per fuel and month. Each is an observed value.

    The sketch stores integer millionths, because converting to double would lose precision.
    """
    sketch = F.kll_sketch_agg_bigint(to_millionths(F.col("value")), _SKETCH_SIZE)
    quantiles = {
        name: from_millionths(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        for name, rank in QUANTILES.items()
    }
    return (
        generation.filter(F.col("value").isNotNull())
        .groupBy("fuel_type", month_of())
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumns(quantiles)
        .drop("sketch")
    )
