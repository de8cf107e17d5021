"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are
never collected: each step finds the minimum neighbor with a partial aggregate and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum id.

    ``input_edges`` has two id columns. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. The result is a scratch table, which the caller may release.
    """
    src, dst = map(F.col, input_edges.columns)
    oriented_edges = input_edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _has_converged(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)).distinct())
        release(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbor_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_skewed(edges, min_neighbor_df, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbor_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(edges, min_neighbor_df, ["node"])
        .select(src, "least")
        .toDF("node", "root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = (
        endpoints.groupBy("id")
        .agg(F.max("is_leaf"), F.count("*"))
        .toDF("id", "is_leaf", "degree")
    )
    return degrees.where("is_leaf = 1 AND degree > 1").count() == 0
