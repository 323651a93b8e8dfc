"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and a path of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.operators.skew import lookup_join, with_group_aggregate
from wattmill.scratch import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(node, other)``; a component's root is its minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    node, other = F.col("node"), F.col("other")
    oriented_edges = edges.filter(node != other).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    edges = materialize_as_parquet(oriented_edges.distinct())
    # Once no node has both a smaller neighbour and another edge, every component is a star.
    while (inner_nodes := materialize_as_parquet(_inner_nodes(edges))).count():
        edges = materialize_as_parquet(_small_star(_large_star(edges, inner_nodes)))
    return edges.withColumnRenamed("other", "root")


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 that have a smaller neighbour, with the smallest as ``least``."""
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return (
        edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("neighbours"))
        .filter((F.col("least") < F.col("node")) & (F.col("neighbours") > 1))
        .drop("neighbours")
    )


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, inner_nodes.withColumnRenamed("node", "other"), ["other"], "left"
    )
    return joined.select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        with_group_aggregate(edges, ["node"], "least", F.col("other"), F.min)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )
