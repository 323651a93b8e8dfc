"""Forecast many short time series at once, each as a level multiplied by a seasonal factor.

A short series covers each season only once or twice, so factors are first pooled across all series
of the same kind and then adjusted towards each series' own. All training rows are used, with weights
that decay exponentially with age. Levels are weighted medians, which are robust to spikes and
outages. Series length is bounded by the date range, and cross-series sums use exact decimals, so the
result does not depend on partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.numbers import safe_divide
from wattmill.operators.skew import lookup_join
from wattmill.schemas import SERIES_KEY
from wattmill.scratch import checkpoint_dataframe, materialize_as_parquet

# Ratios to the series median outside this range are outliers, excluded from the seasonal factors.
_INLIER_RATIO_BOUNDS = (0.5, 2.0)
# Weight of the shared factor, as an equivalent number of a series' own observations.
_PRIOR_WEIGHT = 8


@dataclass(frozen=True)
class SeasonalModel:
    """Seasonal model for the ``figure`` column of rows spaced one ``step`` apart in ``time``.

    Series with the same ``kind`` share seasonal factors. A series needs at least ``fewest`` training
    rows. ``season_half_life`` and ``level_half_life`` are the half-lives, in rows, of an
    observation's weight in the seasonal factors and the level respectively.
    """

    series: tuple[str, ...]
    kind: str
    time: str
    figure: str
    step: str
    season: Callable[[Column], Column]
    fewest: int
    season_half_life: float
    level_half_life: float

    def forecast(self, rows: DataFrame, start: date, end: date) -> DataFrame:
        """Forecast each step from ``start`` through ``end``, training only on rows before ``start``.

        Each ``forecast`` is returned with the ``actual`` value, if known, and the ``naive`` forecast,
        which repeats the last training value.
        """
        if start > end:
            raise ValueError(
                f"the first forecast date {start} is after the last, {end}"
            )
        histories = checkpoint_dataframe(self._histories(rows, start, end))
        factors = materialize_as_parquet(self._shared_factors(histories))

        def get_shared_factor(season: Column) -> Column:
            return F.coalesce(F.try_element_at("factors", season), F.lit(1.0))

        def deseasonalize(point: Column) -> Column:
            return point.withField(
                "figure", point["figure"] / get_shared_factor(point["season"])
            )

        season = self.season(F.col(self.time))
        season_ratios = F.filter("ratios", lambda point: point["season"] == season)
        weighted_sum = _array_sum(
            F.transform(season_ratios, lambda point: point["weight"] * point["ratio"])
        )
        series_factor = (weighted_sum + _PRIOR_WEIGHT) / (
            _array_sum(season_ratios["weight"]) + _PRIOR_WEIGHT
        )
        forecast_dates = F.sequence(
            F.lit(start), F.lit(end), F.expr(f"INTERVAL 1 {self.step}")
        )
        return (
            lookup_join(histories, factors, [self.kind], "left")
            .withColumn("points", F.transform("points", deseasonalize))
            .withColumn(
                "level", _weighted_median(F.col("points"), self.level_half_life)
            )
            .withColumn(
                "ratios", _seasonal_ratios(F.col("points"), self.season_half_life)
            )
            .withColumn(self.time, F.explode(forecast_dates))
            .select(
                *self.series,
                self.time,
                F.try_element_at(F.map_from_entries("actuals"), self.time).alias(
                    "actual"
                ),
                "naive",
                (F.col("level") * get_shared_factor(season) * series_factor).alias(
                    "forecast"
                ),
            )
        )

    def _histories(self, rows: DataFrame, start: date, end: date) -> DataFrame:
        time = F.col(self.time)
        point = F.struct(self.time, self.figure)

        def to_training_point(record: Column, age: Column) -> Column:
            value = record[self.figure].cast("double").alias("figure")
            return F.struct(
                value, age.alias("age"), self.season(record[self.time]).alias("season")
            )

        return (
            rows.filter(F.col(self.figure).isNotNull() & (time <= end))
            .groupBy(*self.series)
            .agg(
                F.sort_array(F.collect_list(F.when(time < start, point))).alias(
                    "training"
                ),
                F.sort_array(F.collect_list(F.when(time >= start, point))).alias(
                    "actuals"
                ),
            )
            .filter(F.size("training") >= self.fewest)
            .select(
                *self.series,
                "actuals",
                F.element_at("training", -1)[self.figure].alias("naive"),
                F.transform(F.reverse("training"), to_training_point).alias("points"),
            )
        )

    def _shared_factors(self, histories: DataFrame) -> DataFrame:
        weight = F.col("weight")
        decimal_type = "decimal(13,12)"
        factor = safe_divide(
            F.sum((weight * F.col("ratio")).cast(decimal_type)),
            F.sum(weight.cast(decimal_type)),
        )
        ratios = _seasonal_ratios(F.col("points"), self.season_half_life)
        return (
            histories.select(self.kind, F.inline_outer(ratios))
            .dropna()
            .groupBy(self.kind, "season")
            .agg(F.struct("season", F.nullifzero(factor)).alias("factor"))
            .groupBy(self.kind)
            .agg(F.map_from_entries(F.collect_list("factor")).alias("factors"))
        )


DAILY_GENERATION = SeasonalModel(
    series=SERIES_KEY,
    kind="fuel_type",
    time="period",
    figure="value",
    step="DAY",
    season=F.dayofweek,
    fewest=14,
    season_half_life=28,
    level_half_life=5,
)
MONTHLY_SALES = SeasonalModel(
    series=("state_id", "sector_id"),
    kind="sector_id",
    time="month",
    figure="sales",
    step="MONTH",
    season=F.month,
    fewest=12,
    season_half_life=24,
    level_half_life=3,
)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _decay_weight(point: Column, half_life: float) -> Column:
    return F.pow(0.5, point["age"] / half_life)


def _weighted_median(points: Column, half_life: float) -> Column:
    """Return the smallest value whose cumulative weight reaches half of the total weight."""

    def make_state(remaining_weight: Column, value: Column) -> Column:
        return F.struct(remaining_weight.alias("missing"), value.alias("figure"))

    def accumulate(acc: Column, point: Column) -> Column:
        next_state = make_state(
            acc["missing"] - _decay_weight(point, half_life), point["figure"]
        )
        return F.when(acc["missing"] > 0, next_state).otherwise(acc)

    half_weight = (
        _array_sum(F.transform(points, lambda point: _decay_weight(point, half_life)))
        / 2
    )
    return F.aggregate(
        F.sort_array(points), make_state(half_weight, F.lit(0.0)), accumulate
    )["figure"]


def _seasonal_ratios(points: Column, half_life: float) -> Column:
    """Return each inlier's ``season``, ``weight``, and ``ratio`` to the weighted median."""

    def compute_ratios(median: Column) -> Column:
        def to_ratio(point: Column) -> Column:
            return F.struct(
                point["season"].alias("season"),
                _decay_weight(point, half_life).alias("weight"),
                F.try_divide(point["figure"], median).alias("ratio"),
            )

        return F.filter(
            F.transform(points, to_ratio),
            lambda p: p["ratio"].between(*_INLIER_RATIO_BOUNDS),
        )

    # Wrap the median in a one-element array so it is evaluated once rather than for every point.
    return F.transform(F.array(_weighted_median(points, half_life)), compute_ratios)[0]
