"""Validate the Spark graph algorithms against pure Python reference implementations."""

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from schemaferry.graph import propagation
from schemaferry.graph.components import connected_components, strong_components
from schemaferry.graph.hierarchy import compute_hierarchy_totals
from schemaferry.graph.propagation import LONGEST_PATH, NEAREST, ends, propagate
from tests.support import to_multiset, make_df, force_multiple_partitions, settings


def generate_edges():
    """Generate sparse to dense random graphs, a chain into a cycle, and a chain with skip edges."""
    rng = random.Random(6)
    edges = {(n, n + 1) for n in range(500, 540)} | {(540, 520)}
    edges |= {(n, n + step) for n in range(600, 606) for step in (1, 2)}
    for first_node, num_edges in [(0, 20), (100, 35), (200, 45), (300, 70)]:
        edges |= {
            tuple(rng.sample(range(first_node, first_node + 30), 2))
            for _ in range(num_edges)
        }
    return sorted(edges)


EDGES = generate_edges()
NODES = sorted({node for edge in EDGES for node in edge})


def compute_distances(edges, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            neighbor for node, neighbor in edges if node in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


DISTANCES_BY_NODE = {node: compute_distances(EDGES, node) for node in NODES}


def make_edges_df(spark, edges=EDGES):
    return make_df(spark, "node long, via long", edges)


def group_by_component(components_df):
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    return {tuple(sorted(group)) for group in members.values()}


def test_longest_paths_converge_unless_a_cycle_is_reachable(spark):
    cycle_nodes = {
        node for node, neighbor in EDGES if node in DISTANCES_BY_NODE[neighbor]
    }

    @cache
    def get_longest_path_length(start):
        return max(
            (
                1 + get_longest_path_length(neighbor)
                for node, neighbor in EDGES
                if node == start
            ),
            default=0,
        )

    edges_df = make_edges_df(spark)
    result_df = propagate(
        ends(edges_df).withColumn("value", F.lit(0).cast("long")),
        edges_df,
        LONGEST_PATH,
    )
    assert to_multiset(
        result_df.select("node", F.when(result_df.settled, result_df.value))
    ) == to_multiset(
        (
            node,
            (
                None
                if cycle_nodes & DISTANCES_BY_NODE[node].keys()
                else get_longest_path_length(node)
            ),
        )
        for node in NODES
    )


def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    origins = NODES[::9]
    edges_df = make_edges_df(spark)
    origin_value = F.struct(
        F.lit(0).cast("long").alias("distance"), F.col("node").alias("origin")
    )
    initial_df = ends(edges_df).withColumn(
        "value", F.when(F.col("node").isin(origins), origin_value)
    )
    assert to_multiset(
        propagate(initial_df, edges_df, NEAREST).select("node", "value")
    ) == to_multiset(
        (
            node,
            min(
                ((d, n) for n, d in DISTANCES_BY_NODE[node].items() if n in origins),
                default=None,
            ),
        )
        for node in NODES
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    states = []
    original_materialize = propagation.materialize_counting

    def materialize_spy(state_df, **conditions):
        states.append(state_df)
        return original_materialize(state_df, **conditions)

    monkeypatch.setattr(propagation, "materialize_counting", materialize_spy)
    edges_df = spark.range(3000).selectExpr("id + 1 AS node", "id AS via")
    result_df = propagate(
        ends(edges_df).withColumn("value", F.lit(0).cast("long")),
        edges_df,
        LONGEST_PATH,
    )
    assert result_df.where("settled AND value = node").count() == 3001
    assert len(states) <= 14


def test_strongly_connected_components(spark):
    expected = {
        tuple(
            n
            for n in NODES
            if n in DISTANCES_BY_NODE[node] and node in DISTANCES_BY_NODE[n]
        )
        for node in NODES
    }
    actual = group_by_component(strong_components(make_edges_df(spark)))
    assert {group for group in expected if len(group) > 1} <= actual <= expected


def test_connected_components_from_many_small_chunks(spark):
    undirected_edges = EDGES + [(neighbor, node) for node, neighbor in EDGES]
    expected = {
        tuple(sorted(compute_distances(undirected_edges, node))) for node in NODES
    }
    with force_multiple_partitions(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        assert (
            group_by_component(
                connected_components(make_edges_df(spark), batches_per_chunk=2)
            )
            == expected
        )


@pytest.mark.parametrize(
    "extra_links",
    [
        [],
        [(30, 2), (30, 17), (12, 0), (50, 30)],
        [(0, 20)],
        [(9, 40), (40, 9), (44, 3)],
    ],
    ids=["tree", "forks", "ring", "forks_and_ring"],
)
def test_hierarchy_totals_count_every_ancestor_once(spark, extra_links):
    rng = random.Random(7)
    nodes = range(62)
    edges = [(node, rng.randint(max(0, node - 4), node - 1)) for node in range(1, 60)]
    edges += extra_links
    ancestors = {node: compute_distances(edges, node).keys() for node in nodes}
    descendants = {
        node: [other for other in nodes if node in ancestors[other]] for node in nodes
    }
    weights_df = make_df(
        spark, "node long, weight long", [(node, node) for node in nodes]
    )
    assert to_multiset(
        compute_hierarchy_totals(weights_df, make_edges_df(spark, edges))
    ) == to_multiset(
        (
            node,
            len(ancestors[node]) - 1,
            len(descendants[node]) - 1,
            sum(descendants[node]),
        )
        for node in nodes
    )
