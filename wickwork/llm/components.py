"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never collected. Each step computes a minimum, which is partially aggregated before
the shuffle, and joins it back. Adaptive query execution handles the join skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.joins import shuffled_table
from wickwork.session import materialize, materialize_iteration


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return ``node, root`` for each non-root node. A component's root is its smallest node."""
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).where("high > low")
    edges = materialize(edges.distinct())
    iteration = 0
    while not _is_star_forest(edges):
        iteration += 1
        edges = materialize_iteration(_small_star(_large_star(edges)), iteration)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return edges.join(shuffled_table(min_neighbours), node_col, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
