"""Cluster respondents into peer groups by fuel mix using deterministic k-means.

MLlib's k-means initializes from a sample that depends on partitioning. This implementation seeds
clusters from the most common main fuels and uses exact sums, so the same input gives the same
clusters. Mixes and centroids are tables keyed by fuel, so any number of fuels is supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.numbers import safe_divide, sum_or_zero
from wattmill.operators.skew import lookup_join, with_group_aggregate
from wattmill.scratch import materialize_as_parquet

# Stop when another iteration would reassign at most this fraction of respondents.
_CONVERGENCE_THRESHOLD = 0.002
# Squared distances to a centroid up to this value are treated as rounding error.
_DISTANCE_EPSILON = 1e-9


@dataclass(frozen=True)
class _ClusterState:
    """Each respondent's ``cluster``, the cluster sizes, and the latest reassignment count."""

    members: DataFrame
    sizes: dict[int, int]
    moved: int


def cluster_respondents(generation: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the total, main fuel and ``cluster_id`` of each respondent with positive generation."""
    mixes = materialize_as_parquet(_compute_fuel_mixes(generation))
    respondents = mixes.groupBy("respondent").agg(
        sum_or_zero("total").alias("total_generation"),
        F.min(F.struct(-F.col("total"), "fuel_type"))["fuel_type"].alias("main_fuel"),
    )
    state = _initialize_clusters(mixes, respondents, num_clusters)
    while state.sizes:
        next_state = _summarize_clusters(_assign_to_nearest_centroids(mixes, state))
        if next_state.moved <= _CONVERGENCE_THRESHOLD * sum(next_state.sizes.values()):
            break
        state = next_state
    clusters = state.members.select("respondent", F.col("cluster").alias("cluster_id"))
    return respondents.join(clusters, "respondent")


def _compute_fuel_mixes(generation: DataFrame) -> DataFrame:
    """Compute each respondent's ``total`` per fuel and that fuel's ``share`` of its generation."""
    positive = generation.filter(F.col("value") > 0)
    totals = positive.groupBy("respondent", "fuel_type").agg(
        F.sum("value").alias("total")
    )
    with_overall = with_group_aggregate(
        totals, ["respondent"], "whole", F.col("total"), F.sum
    )
    return with_overall.withColumn(
        "share", safe_divide(F.col("total"), F.col("whole"))
    ).drop("whole")


def _initialize_clusters(
    mixes: DataFrame, respondents: DataFrame, num_clusters: int
) -> _ClusterState:
    """Seed clusters from the most common main fuels, then from the farthest mixes if needed."""
    fuel_counts = (
        respondents.groupBy("main_fuel").count().orderBy(F.desc("count"), "main_fuel")
    )
    sizes = dict(fuel_counts.take(num_clusters))
    fuel_rank = F.array_position(
        F.lit(list(sizes)).cast("array<string>"), F.col("main_fuel")
    )
    seeds = respondents.withColumn("cluster", (F.nullifzero(fuel_rank) - 1).cast("int"))
    state = _ClusterState(seeds, dict(enumerate(sizes.values())), 0)
    if not sizes:
        return state

    members = _assign_to_nearest_centroids(mixes, state)
    for cluster_id in range(len(sizes), num_clusters):
        farthest = members.orderBy(F.desc("distance"), "respondent").first()
        if farthest.distance <= _DISTANCE_EPSILON:
            break
        assignment = F.when(
            F.col("respondent") == farthest.respondent, cluster_id
        ).otherwise(F.col("cluster"))
        members = _assign_to_nearest_centroids(
            mixes, _summarize_clusters(members.withColumn("cluster", assignment))
        )
    return _summarize_clusters(members)


def _summarize_clusters(members: DataFrame) -> _ClusterState:
    reassigned_count = F.count_if(~F.col("cluster").eqNullSafe(F.col("before")))
    counts = members.groupBy("cluster").agg(F.count("*"), reassigned_count).collect()
    return _ClusterState(
        members, {row[0]: row[1] for row in counts}, sum(row[2] for row in counts)
    )


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(13,12)")).cast("double")


def _assign_to_nearest_centroids(mixes: DataFrame, state: _ClusterState) -> DataFrame:
    """Assign each respondent the ``cluster`` of its nearest centroid and the squared ``distance``."""
    share = F.col("share")
    centroid_cols = {cluster_id: f"centre_{cluster_id}" for cluster_id in state.sizes}
    assigned = mixes.join(state.members.select("respondent", "cluster"), "respondent")
    means = [
        _exact_sum(F.when(F.col("cluster") == cluster_id, share).otherwise(0)) / size
        for cluster_id, size in state.sizes.items()
    ]
    centroids = materialize_as_parquet(
        assigned.groupBy("fuel_type")
        .agg(*means)
        .toDF("fuel_type", *centroid_cols.values())
    )
    squared_norms = centroids.agg(
        *[_exact_sum(F.col(name) ** 2) for name in centroid_cols.values()]
    ).first()

    def build_candidate(cluster_id: int, squared_norm: float) -> Column:
        distance = (
            _exact_sum(share * (share - 2 * F.col(centroid_cols[cluster_id])))
            + squared_norm
        )
        return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))

    nearest = F.array_min(F.array(*map(build_candidate, centroid_cols, squared_norms)))
    return materialize_as_parquet(
        lookup_join(assigned, centroids, ["fuel_type"])
        .groupBy("respondent", F.col("cluster").alias("before"))
        .agg(nearest.alias("nearest"))
        .select("respondent", "before", "nearest.*")
    )
