"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.scratch import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by its minimum node ID.

    Each node's minimum neighbour is computed by aggregation and joined back, so the neighbours of
    a high-degree node are never collected in one place.
    """
    edges = materialize(
        links.filter(f"{src_col} <> {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.selectExpr("high AS node", "low AS component")
    return members.union(edges.select("low", "low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (a single, lower neighbour) or a root (only higher ones)."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, as_high, as_low)"
    )
    role_counts = endpoints.groupBy("node").agg(
        expr("sum(as_high) + max(as_low) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is lower."""
    min_neighbours = (
        edges.groupBy("high").agg(expr("min(low) AS lowest")).toDF("low", "lowest")
    )
    joined = join_many_to_one(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    return (
        join_many_to_one(edges, min_neighbours, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
