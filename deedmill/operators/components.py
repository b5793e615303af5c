"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step computes
a minimum per node and joins it back to the edges, so no task has to collect a node's adjacency
list. Even long chains converge in a polylogarithmic number of steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from deedmill.operators.joins import skew_safe_join
from deedmill.workspace import checkpoint


def build_star_edges(
    members: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that share ``keys``, one per node instead of per pair."""
    hubs = members.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("last")
    )
    members_with_hub = skew_safe_join(members, hubs.filter("b != last"), keys)
    return members_with_hub.select(col(node_col).alias("a"), "b").filter("a != b")


def _summarize_neighborhoods(edges: DataFrame) -> DataFrame:
    """Return each node's neighbourhood minimum (including itself) and whether it has converged."""
    adjacency = edges.selectExpr(
        "stack(2, large, small, small, large) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("least"),
        expr("min(neighbour) > node OR count(*) = 1").alias("settled"),
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_with_min = skew_safe_join(
        edges, neighbourhoods.selectExpr("node AS small", "least"), ["small"]
    )
    return edges_with_min.selectExpr("large", "least AS small").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("large").agg(F.min("small").alias("least"))
    edges_with_min = skew_safe_join(edges, min_neighbours, ["large"])
    return edges_with_min.selectExpr(
        "if(small = least, large, small) AS large", "least AS small"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, the minimum reachable node.

    Root nodes, whose component is the node itself, are omitted.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS large", "least(a, b) AS small"
    )
    edges = checkpoint(canonical_edges.distinct())
    while True:
        neighbourhoods = _summarize_neighborhoods(edges)
        if neighbourhoods.filter("NOT settled").isEmpty():
            return edges.selectExpr("large AS node", "small AS component")
        edges = checkpoint(_small_star(_large_star(edges, neighbourhoods)))
