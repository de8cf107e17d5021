"""Hierarchy aggregations that avoid materializing the full transitive closure."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.graph.components import contract_graph, strong_components
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, materialize_counting

_TOTAL_COLUMNS = ["above", "below", "weight"]


def compute_hierarchy_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``ancestors``, ``descendants`` and ``total_weight`` for each (node, weight) row.

    Edges point from child to parent and must not be self-loops. The total includes the node's own
    weight. A tree takes O(log depth) iterations. Cycles and multi-parent nodes need extra
    iterations only where they occur; each ancestor is still counted once.
    """
    totals = _compute_dag_totals(nodes.withColumn("size", F.lit(1).cast("long")), edges)
    if totals is None:
        # Nodes on a cycle share their ancestors and descendants, so contract them into one node.
        components = materialize(
            nodes.join(strong_components(edges), "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
        )
        dag_nodes = components.groupBy(F.col("component").alias("node")).agg(
            F.sum("weight").alias("weight"), F.count("*").alias("size")
        )
        dag_totals = _compute_dag_totals(
            dag_nodes, materialize(contract_graph(edges, components))
        )
        totals = join_skewed(
            components.select("node", "component"),
            dag_totals.withColumnRenamed("node", "component"),
            ["component"],
        )
    return totals.select(
        "node",
        (F.col("above") - 1).alias("ancestors"),
        (F.col("below") - 1).alias("descendants"),
        F.col("weight").alias("total_weight"),
    )


def _compute_dag_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame | None:
    """Compute the totals for each node of a DAG, or return None if the graph has a cycle.

    ``above`` sums ancestor sizes; ``below`` and ``weight`` sum descendant sizes and weights. All
    three include the node itself. A fork (a node with multiple parents) is first treated as the
    root of its own tree; that tree's totals are then added once to each of the fork's ancestors.
    """
    is_fork = F.min("via") != F.max("via")
    parents = edges.groupBy("node").agg(
        F.when(~is_fork, F.min("via")).alias("jump"), is_fork.alias("is_fork")
    )
    nodes, counts = materialize_counting(
        nodes.join(parents, "node", "left"), forks=F.col("is_fork")
    )
    trees = _compute_tree_totals(nodes)
    if trees is None or not counts["forks"]:
        return trees

    ancestors = _find_ancestor_pairs(nodes.where("is_fork"), edges)
    if not ancestors.where("node = via").isEmpty():
        return None
    fork_ancestor_sizes = (
        join_skewed(
            ancestors, nodes.select(F.col("node").alias("via"), "size"), ["via"]
        )
        .groupBy(F.col("node").alias("root"))
        .agg(F.sum("size").alias("above"))
    )
    inherited = join_skewed(trees.select("node", "root"), fork_ancestor_sizes, ["root"])
    rolled_up = ancestors.join(trees, "node").select(
        F.col("via").alias("node"), "below", "weight"
    )
    return (
        trees.unionByName(inherited, allowMissingColumns=True)
        .unionByName(rolled_up, allowMissingColumns=True)
        .groupBy("node")
        .agg(*[F.sum(column).alias(column) for column in _TOTAL_COLUMNS])
    )


def _compute_tree_totals(nodes: DataFrame) -> DataFrame | None:
    """Compute the totals and ``root`` of each node in a forest by pointer doubling.

    Returns None if there is a cycle. After k iterations, ``jump`` is the ancestor 2^k levels up
    and the totals cover 2^k levels.
    """
    state = nodes.selectExpr(
        "node", "jump", "node AS root", "size AS above", "size AS below", "weight"
    )
    previous_active_count = None
    while True:
        ancestor_state = state.select(
            F.col("node").alias("jump"),
            F.struct("jump", "root", "above").alias("higher"),
        )
        # Nodes that have reached their root join to themselves to avoid skew on a null join key.
        at_root = F.col("has_arrived")
        advanced = join_skewed(
            state.withColumns(
                {
                    "has_arrived": F.col("jump").isNull(),
                    "jump": F.coalesce("jump", "node"),
                }
            ),
            ancestor_state,
            ["jump"],
        ).select(
            "node",
            "higher.jump",
            "higher.root",
            (
                F.col("above") + F.when(at_root, 0).otherwise(F.col("higher.above"))
            ).alias("above"),
            "below",
            "weight",
        )
        rolled_up = state.where("jump IS NOT NULL").selectExpr(
            "jump AS node", "below", "weight"
        )
        state, counts = materialize_counting(
            advanced.unionByName(rolled_up, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("jump").alias("jump"),
                F.max("root").alias("root"),
                *[F.sum(column).alias(column) for column in _TOTAL_COLUMNS],
            ),
            climbing=F.col("jump").isNotNull(),
        )
        if not counts["climbing"]:
            return state
        if counts["climbing"] == previous_active_count:
            return None
        previous_active_count = counts["climbing"]


def _find_ancestor_pairs(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a (node, via) row for each ancestor of each start node, by breadth-first search."""
    parents = edges.select(F.col("node").alias("via"), F.col("via").alias("parent"))
    frontier = start_nodes.selectExpr("node", "node AS via")
    levels = [frontier.limit(0)]
    while True:
        reached = join_skewed(frontier, parents, ["via"]).selectExpr(
            "node", "parent AS via"
        )
        visited = reduce(DataFrame.unionByName, levels)
        frontier, counts = materialize_counting(
            reached.subtract(visited), pairs=F.lit(True)
        )
        if not counts["pairs"]:
            return visited
        levels.append(frontier)
