"""Generation time series reports: gaps, interpolation, rolling means, outliers and baselines.

The table's key allows at most one row per series per day, so the calendar bounds every window and
array here. A large respondent or fuel consists of many series, which are distributed across tasks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from math import isqrt
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattmill.functions.numbers import (
    from_millionths,
    median_of_sorted,
    safe_divide,
    to_millionths,
)
from wattmill.operators.placement import PLACEMENT_COLUMNS, Placement
from wattmill.schemas import AMOUNT, SERIES_KEY, TOTAL

_CLIPPED_STATS_TYPE = pa.struct(
    {
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "dropped": pa.int64(),
        "baseline": pa.float64(),
        "lowest_kept": pa.int64(),
        "highest_kept": pa.int64(),
    }
)


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("period")


def gaps(generation: DataFrame) -> DataFrame:
    """Return each range of missing days between consecutive rows of a series."""
    return (
        generation.withColumn("next_day", F.lead("period").over(_series_window()))
        .select(
            *SERIES_KEY,
            F.date_add("period", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "period") - 1).alias("missing_days"),
        )
        .where(F.col("missing_days") > 0)
    )


def interpolate_missing_days(generation: DataFrame) -> DataFrame:
    """Linearly interpolate every missing or null day between two known values of a series."""
    period = F.col("period")
    has_value = F.col("value").isNotNull()
    nearest_known = F.last(
        F.when(has_value, F.struct("period", "value")), ignorenulls=True
    )
    forward_fill_window = _series_window().rowsBetween(Window.unboundedPreceding, 0)
    backward_fill_window = (
        _series_window()
        .orderBy(period.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    neighbours = generation.withColumns(
        {
            "left": nearest_known.over(forward_fill_window),
            "right": nearest_known.over(backward_fill_window),
            "next_row": F.lead(period).over(_series_window()),
        }
    )
    # Each row generates the missing days before the next row, plus its own day if its value is null.
    fill_start = F.date_add(period, has_value.cast("int"))
    fill_end = F.date_sub("next_row", 1)
    # Precision 7 fits any day count and leaves the quotient enough scale to avoid double rounding.
    days_from_left = F.datediff("day", "left.period").cast("decimal(7,0)")
    days_to_right = F.datediff("right.period", "day").cast("decimal(7,0)")
    interpolated = (
        F.col("left.value") * days_to_right + F.col("right.value") * days_from_left
    ) / (days_from_left + days_to_right)
    return (
        neighbours.where(
            F.col("left").isNotNull()
            & F.col("right").isNotNull()
            & (fill_start <= fill_end)
        )
        .withColumn("day", F.explode(F.sequence(fill_start, fill_end)))
        .select(
            F.col("day").alias("period"),
            *SERIES_KEY,
            F.round(interpolated, 6).cast(AMOUNT).alias("estimate"),
            F.when(F.col("day") == period, "null_value")
            .otherwise("no_row")
            .alias("cause"),
        )
    )


def rolling_mean(generation: DataFrame, window_days: int = 7) -> DataFrame:
    """Return daily totals per respondent and fuel, with a trailing mean over ``window_days``."""

    def sum_by_day(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, "period").agg(F.sum("value").alias("value"))

    key_cols = ["respondent", "fuel_type"]
    non_null_rows = generation.where(F.col("value").isNotNull()).select(
        *key_cols, "period", "value"
    )
    placement = Placement.of(key_cols, non_null_rows)
    date_window = Window.partitionBy(placement.columns).orderBy(F.unix_date("period"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    day_count = F.count("*").over(rolling_window)
    total = F.sum("day_total").over(rolling_window)
    return (
        placement.combined(non_null_rows, sum_by_day)
        .withColumn("day_total", F.col("value").cast(TOTAL))
        .withColumns(
            {"days_counted": day_count, "rolling_mean": safe_divide(total, day_count)}
        )
        .drop("value", *PLACEMENT_COLUMNS)
    )


def find_outliers(generation: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return rows more than ``mad_threshold`` median absolute deviations from the series median.

    Both medians are exact decimals, so rounding never flags a value exactly on the threshold.
    """

    def absolute_deviation(day: Column) -> Column:
        return F.abs(day["value"] - F.col("median_value"))

    mad = F.col("spread")
    outliers = F.when(
        mad > 0, F.filter("days", lambda day: absolute_deviation(day) > F.col("limit"))
    )
    return (
        generation.where(F.col("value").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("value", "period"))).alias("days"))
        .withColumn("median_value", median_of_sorted(F.col("days.value")))
        .withColumn("distances", F.sort_array(F.transform("days", absolute_deviation)))
        .withColumn("spread", median_of_sorted("distances"))
        .withColumn("limit", mad * mad_threshold)
        .select(*SERIES_KEY, "median_value", "spread", F.inline(outliers))
        .select("period", *SERIES_KEY, "value", "median_value", "spread")
        .withColumns(
            {name: F.col(name).cast("double") for name in ("median_value", "spread")}
        )
    )


def compute_clipped_baseline(generation: DataFrame) -> DataFrame:
    """Compute each series' mean and range after sigma clipping at three standard deviations.

    Clipping iterates to convergence within a single pass over the table. Values are scaled to
    integer millionths, whose squares would overflow Spark decimals but fit in Python integers.
    """

    @F.arrow_udf(from_arrow_type(_CLIPPED_STATS_TYPE))
    def sigma_clip_udf(series: pa.Array) -> pa.Array:
        return pa.array(
            [_sigma_clip(values.values.to_numpy().tolist()) for values in series],
            _CLIPPED_STATS_TYPE,
        )

    sorted_values = F.sort_array(F.collect_list(to_millionths(F.col("value"))))
    bounds = {
        name: from_millionths(F.col(name)) for name in ("lowest_kept", "highest_kept")
    }
    return (
        generation.where(F.col("value").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(sigma_clip_udf(sorted_values).alias("clipped"))
        .select(*SERIES_KEY, "clipped.*")
        .withColumns(bounds)
    )


def _sigma_clip(sorted_values: list[int]) -> tuple:
    """Sigma-clip an ascending list from both ends. Each iteration scans only the values it drops."""
    start, end, iterations = 0, len(sorted_values), 0
    total = sum(sorted_values)
    sum_squares = sum(map(mul, sorted_values, sorted_values))
    while True:
        count = end - start
        # Three standard deviations plus one millionth, scaled by the count to avoid division.
        scaled_threshold = isqrt(9 * (count * sum_squares - total * total)) + count
        low = bisect_left(
            sorted_values, -((scaled_threshold - total) // count), start, end
        )
        high = bisect_right(
            sorted_values, (total + scaled_threshold) // count, start, end
        )
        dropped = sorted_values[start:low] + sorted_values[high:end]
        if not dropped:
            bounds = sorted_values[start], sorted_values[end - 1]
            return (
                iterations,
                count,
                len(sorted_values) - count,
                total / (count * 1_000_000),
                *bounds,
            )
        total = total - sum(dropped)
        sum_squares = sum_squares - sum(map(mul, dropped, dropped))
        start, end, iterations = low, high, iterations + 1
