"""Anomaly scoring for generation batches.

The rule-based checks pass a batch that is half its usual size, is missing a fuel or uses the wrong
unit. To catch these, a few features are computed per batch and compared with their median and spread
across all batches. Batches that fail a rule-based check, e.g. on a single null, are included because
they still reflect the typical size and mix, and quartiles are robust to a few outliers. The stored
table provides the baseline fuel mix and the expected values of each series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.numbers import safe_divide
from wattmill.operators.keys import has_non_null_key
from wattmill.operators.placement import Placement
from wattmill.operators.skew import lookup_join
from wattmill.quality.gate import DEFAULT_VOLUME_BOUNDS, VolumeBounds
from wattmill.schemas import AMOUNT, GENERATION_KEY, SERIES_KEY
from wattmill.scratch import checkpoint_dataframe, materialize_as_parquet

# Maps each feature to its reason and minimum spread. The minimum keeps tiny differences between
# nearly identical batches from scoring high.
_FEATURES = {
    "log_size": ("size", 0.02),
    "mix_distance": ("mix", 0.02),
    "value_shift": ("values", 0.1),
    "odd_value_share": ("values", 0.02),
    "new_series_share": ("series", 0.05),
}
# Values beyond this z-score within their series are outliers, and are clipped to it in the shift.
_OUTLIER_Z_SCORE = 5.0
# Minimum spread of a series, as a fraction of its median.
_MIN_VARIATION = 0.05
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
_QUARTILES = [0.25, 0.5, 0.75]


def score_batches(
    arrivals: DataFrame,
    generation: DataFrame,
    threshold: float = 5.0,
    volume: VolumeBounds = DEFAULT_VOLUME_BOUNDS,
) -> DataFrame:
    """Return one row per batch with its features, ``score`` (largest robust z-score) and ``reason``.

    ``is_unusual`` flags batches that pass the rule-based checks but score above ``threshold``.
    """
    features = checkpoint_dataframe(_compute_features(arrivals, generation, volume))
    # Features have a narrow range, so rounding bounds the distinct values that percentile buffers.
    quartile_aggs = [
        F.percentile(F.round(name, 3), _QUARTILES).alias(name) for name in _FEATURES
    ]
    quartiles = features.agg(*quartile_aggs).first()

    def score_feature(name: str) -> Column:
        reason, min_spread = _FEATURES[name]
        score = F.lit(None).cast("double")
        if quartiles[name] is not None:
            q1, median, q3 = quartiles[name]
            score = F.abs(F.col(name) - median) / max(
                (q3 - q1) / _IQR_PER_SIGMA, min_spread
            )
        result = F.struct(score.alias("score"), F.lit(reason).alias("reason"))
        return F.when(score.isNotNull(), result)

    is_unusual = F.col("passes_checks") & (F.col("score") > threshold)
    return (
        features.withColumn(
            "worst", F.greatest(*[score_feature(name) for name in _FEATURES])
        )
        .select(*features.drop("log_size").columns, "worst.*")
        .withColumn("is_unusual", is_unusual)
    )


def _series_baselines(generation: DataFrame) -> DataFrame:
    """Compute each stored series' row count, median and spread. The date range bounds its length."""
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    min_spread = F.greatest(F.abs(median) * _MIN_VARIATION, F.lit(1.0))
    spread = F.greatest((q3 - q1) / _IQR_PER_SIGMA, min_spread)
    quartiles = F.percentile(F.col("value").cast("double"), _QUARTILES)
    placement = Placement.of(SERIES_KEY, generation)
    return (
        placement.place(generation)
        .groupBy(placement.columns)
        .agg(F.count("*").alias("stored_rows"), quartiles.alias("quartiles"))
        .select(
            *SERIES_KEY, "stored_rows", median.alias("median"), spread.alias("spread")
        )
    )


def _baseline_fuel_mix(baselines: DataFrame) -> DataFrame:
    """Compute each fuel's share of the stored rows."""
    total_rows = baselines.agg(F.sum("stored_rows")).scalar()
    per_fuel = baselines.groupBy("fuel_type").agg(
        F.sum("stored_rows").alias("fuel_rows")
    )
    return per_fuel.select(
        "fuel_type", (F.col("fuel_rows") / total_rows).alias("usual_share")
    )


def _batch_fuel_stats(arrivals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Aggregate key counts, validity and deviation from the baselines per batch and fuel."""

    def aggregate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        max_aggs = (
            F.max(name).alias(name)
            for name in ("last_pos", "departure", "valued", "new")
        )
        return rows.groupBy(*key).agg(F.min("pos").alias("pos"), *max_aggs)

    incoming = arrivals.select("batch_id", "pos", *GENERATION_KEY, "value")
    z_score_expr = (F.col("value").cast("double") - F.col("median")) / F.col("spread")
    is_valid = (
        (F.col("pos") == F.col("last_pos"))
        & F.col("valued")
        & has_non_null_key(GENERATION_KEY)
    )
    z_score = F.col("departure")
    is_outlier = F.abs(z_score) > _OUTLIER_Z_SCORE
    clipped_z = (
        F.when(is_outlier, F.signum(z_score) * _OUTLIER_Z_SCORE)
        .otherwise(z_score)
        .cast(AMOUNT)
    )
    # Rows of the same batch and fuel are co-located, so only one partial aggregate is shuffled.
    key = ["batch_id", "fuel_type", "period", "respondent", "timezone"]
    scored = lookup_join(incoming, baselines, SERIES_KEY, "left").select(
        *key,
        "pos",
        F.col("pos").alias("last_pos"),
        z_score_expr.alias("departure"),
        F.col("value").isNotNull().alias("valued"),
        F.col("stored_rows").isNull().alias("new"),
    )
    placement = Placement.of(key, incoming)
    return (
        placement.combined(scored, aggregate_by_key)
        .withColumn("sound", is_valid)
        .groupBy("batch_id", "fuel_type")
        .agg(
            F.count("*").alias("keys"),
            F.bool_and("sound").alias("sound"),
            F.count(z_score).alias("compared"),
            F.count_if(is_outlier).alias("odd"),
            F.sum(clipped_z).alias("shift"),
            F.count_if("new").alias("new"),
        )
    )


def _compute_features(
    arrivals: DataFrame, generation: DataFrame, volume: VolumeBounds
) -> DataFrame:
    """Compute batch features. ``mix_distance`` is the share of keys in excess of the baseline mix."""
    baselines = materialize_as_parquet(_series_baselines(generation))
    fuel_stats = checkpoint_dataframe(_batch_fuel_stats(arrivals, baselines))
    batch_sizes = fuel_stats.groupBy("batch_id").agg(F.sum("keys").alias("key_count"))
    size = F.col("key_count")
    compared_count = F.sum("compared")
    mix_overlap = F.least(
        F.col("keys") / size, F.coalesce("usual_share", F.lit(0.0))
    ).cast(AMOUNT)
    return (
        lookup_join(
            fuel_stats,
            materialize_as_parquet(_baseline_fuel_mix(baselines)),
            ["fuel_type"],
            "left",
        )
        .join(batch_sizes, "batch_id")
        .groupBy("batch_id", "key_count")
        .agg(
            (F.bool_and("sound") & size.between(volume.fewest, volume.most)).alias(
                "passes_checks"
            ),
            (1 - F.sum(mix_overlap)).cast("double").alias("mix_distance"),
            safe_divide(F.sum("shift"), compared_count).alias("value_shift"),
            safe_divide(F.sum("odd"), compared_count).alias("odd_value_share"),
            safe_divide(F.sum("new"), size).alias("new_series_share"),
        )
        .withColumn("log_size", F.log(size))
    )
