"""Connected and strongly connected components."""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.graph.propagation import SMALLEST, ends, propagate, reverse_edges
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, materialize_counting

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, batches_per_chunk: int = 100) -> DataFrame:
    """Return (node, component) for every edge endpoint, treating edges as undirected.

    Each component is identified by a node id. Each iteration merges the nodes connected within
    one chunk of edges (a bounded number of Arrow batches) and continues on the contracted graph.
    Representatives are chosen at random in every iteration, which shrinks any graph geometrically
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _find_local_roots(pa.Table.from_batches(chunk))

    mappings = []
    for iteration in count():
        star_edges = materialize(
            edges.select(
                "node",
                "via",
                F.xxhash64(F.lit(iteration), "node").alias("node_lot"),
                F.xxhash64(F.lit(iteration), "via").alias("via_lot"),
            ).mapInArrow(contract_chunks, "node long, via long")
        )
        representative = F.min_by("via", F.xxhash64(F.lit(iteration), "via"))
        mapping = materialize(
            star_edges.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges, counts = materialize_counting(
            contract_graph(star_edges, mapping), links=F.lit(True)
        )
        if not counts["links"]:
            return reduce(_compose_component_mappings, reversed(mappings))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as (node, component) rows.

    Every node on a cycle is included; other nodes may appear as singleton components. Each
    component is identified by a node id.

    Each iteration assigns every node a random priority and propagates the minimum forward and
    backward. A node with the same minimum in both directions shares a component with the node
    that has that priority. An edge whose endpoints get different labels is on no cycle and is
    dropped.
    """
    edges = materialize(_trim_edges(edges))
    assignments = []
    for iteration in count():
        labels = materialize(_propagate_min_priorities(edges, iteration))
        assignments.append(
            labels.where("ahead = behind").select("node", "ahead.component")
        )
        unassigned = labels.where("ahead <> behind").select(
            "node", F.struct("ahead", "behind").alias("label")
        )
        labelled = join_skewed(edges, unassigned, ["node"])
        same_label = join_skewed(
            labelled,
            unassigned.withColumnRenamed("node", "via"),
            ["via", "label"],
            "left_semi",
        )
        edges, counts = materialize_counting(
            same_label.select("node", "via"), links=F.lit(True)
        )
        if not counts["links"]:
            return reduce(DataFrame.unionByName, assignments)


def contract_graph(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct inter-component edges. Every endpoint must have a component."""
    for col in ("node", "via"):
        lookup = components.select(F.col("node").alias(col), "component")
        edges = (
            join_skewed(edges, lookup, [col])
            .drop(col)
            .withColumnRenamed("component", col)
        )
    return edges.where("node <> via").distinct()


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an earlier iteration to the final components of their representatives."""
    lookup = later.select(
        F.col("node").alias("component"), F.col("component").alias("final")
    )
    return materialize(
        join_skewed(earlier, lookup, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges that have both a predecessor and a successor edge.

    Most edges lack one or the other, and so cannot be on a cycle.
    """
    nodes_with_in_edges = edges.selectExpr("via AS node").distinct()
    nodes_with_out_edges = edges.selectExpr("node AS via").distinct()
    with_predecessor = join_skewed(edges, nodes_with_in_edges, ["node"], "left_semi")
    return join_skewed(with_predecessor, nodes_with_out_edges, ["via"], "left_semi")


def _propagate_min_priorities(edges: DataFrame, iteration: int) -> DataFrame:
    """Return the minimum priority reachable forward (``ahead``) and backward (``behind``).

    Only nodes that may be on a cycle are included.
    """
    # Run both directions in one propagation: even ids use forward edges, odd ids reversed edges.
    all_edges = edges.selectExpr("2 * node AS node", "2 * via AS via").unionByName(
        reverse_edges(edges).selectExpr("2 * node + 1 AS node", "2 * via + 1 AS via")
    )
    node_id = F.shiftright("node", 1)
    is_forward = F.col("node") % 2 == 0
    priority = F.struct(
        F.xxhash64(F.lit(iteration), node_id).alias("lot"), node_id.alias("component")
    )
    return (
        propagate(ends(all_edges).withColumn("value", priority), all_edges, SMALLEST)
        .where("NOT settled")
        .groupBy(node_id.alias("original"))
        .agg(
            F.min(F.when(is_forward, F.col("value"))).alias("ahead"),
            F.min(F.when(~is_forward, F.col("value"))).alias("behind"),
        )
        .withColumnRenamed("original", "node")
        .dropna()
    )


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-priority node of its connected component within the chunk."""
    nodes = np.concatenate([edges["node"].to_numpy(), edges["via"].to_numpy()])
    priorities = np.concatenate(
        [edges["node_lot"].to_numpy(), edges["via_lot"].to_numpy()]
    )
    nodes, first_indices, inverse = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    by_priority = np.argsort(priorities[first_indices])
    left, right = np.argsort(by_priority)[inverse].reshape(2, -1)

    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch(
        {"node": nodes[by_priority], "via": nodes[by_priority][root]}
    )
