"""Iterative propagation of values along graph edges until convergence.

An edge (node, via) propagates the value of ``via`` to ``node``. Each step also simplifies the
graph, as in tree contraction (Miller and Reif, 1985): an edge to a sink node is dropped, since
that value is final, and an edge to a node with a single outgoing edge is redirected to that
node's successor. The graph never grows, and a chain of n nodes takes about log n steps.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize_counting, release_partition

# Path lengths keep doubling on a cycle, so cap them to avoid overflow. No real path is this long.
_LENGTH_CEILING = 2**60


@dataclass(frozen=True)
class PropagationRule:
    """Defines how values are propagated and aggregated.

    ``merge`` aggregates a node's incoming values. ``extend`` adjusts a value for a path of a given
    length. ``pick_length`` aggregates the lengths of parallel edges. ``improves`` checks whether
    a merged value is better than the previous one; a rule without it is undefined on cycles,
    and runs until no more nodes settle.
    """

    merge: Callable[[Column], Column]
    improves: Callable[[Column, Column], Column] | None
    extend: Callable[[Column, Column], Column] = lambda value, length: value
    pick_length: Callable[[Column], Column] = F.min


SMALLEST = PropagationRule(merge=F.min, improves=lambda new, old: new < old)

# Values are structs of a distance and the origin it is measured from.
NEAREST = PropagationRule(
    merge=F.min,
    improves=lambda new, old: new < old,
    extend=lambda value, length: value.withField(
        "distance", value["distance"] + length
    ),
)

LONGEST_PATH = PropagationRule(
    merge=F.max,
    improves=None,
    extend=lambda value, length: F.least(value + length, F.lit(_LENGTH_CEILING)),
    pick_length=F.max,
)

# Values are HyperLogLog sketches.
SKETCH_UNION = PropagationRule(
    merge=F.hll_union_agg,
    improves=lambda new, old: F.hll_sketch_estimate(new) > F.hll_sketch_estimate(old),
)


def reverse_edges(links: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return links.select(F.col("via").alias("node"), F.col("node").alias("via"))


def ends(links: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints."""
    return links.select(F.explode(F.array("node", "via")).alias("node")).distinct()


def propagate(values: DataFrame, links: DataFrame, rule: PropagationRule) -> DataFrame:
    """Merge each node's value with the values of all nodes reachable from it.

    ``values`` has one (node, value) row per edge endpoint; the value may be null. The result has
    the same nodes. ``settled`` is true for nodes known not to reach a cycle; for a rule without
    ``improves``, it is true for every node that cannot reach one.
    """
    state = (
        values.select("node", "value", F.lit(True).alias("is_own"))
        .unionByName(
            links.select("node", "via", F.lit(1).cast("long").alias("length")),
            allowMissingColumns=True,
        )
        .fillna({"is_own": False})
        .withColumn("is_fresh", F.lit(True))
    )
    step = _make_step_function(rule)
    is_edge = F.col("via").isNotNull()
    is_updated = F.col("moved")
    snapshots = []
    while True:
        snapshot, counts = materialize_counting(
            step(state), partition_by=["is_finished"], links=is_edge, moved=is_updated
        )
        if snapshots:
            release_partition(snapshots[-1], "is_finished=false")
        snapshots.append(snapshot)
        state = snapshot.where("NOT is_finished")
        # Values sent in the first step are not merged until the second.
        if not counts["links"] or (len(snapshots) > 1 and not counts["moved"]):
            break

    remaining = state.groupBy("node").agg(
        rule.merge(F.col("value")).alias("value"),
        (F.count("via") == 0).alias("settled"),
    )
    finished = reduce(DataFrame.unionByName, snapshots).where("is_finished")
    return remaining.union(finished.select("node", "value", F.lit(True)))


def _make_step_function(rule: PropagationRule) -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes the next state with one aggregation and one join.

    The state has one row per node, holding its current value, and one row per edge. An edge
    carries a value only if its target's value has changed or the target is new (``is_fresh``).
    A node is finished, and removed from the state, once it has no incident edges.
    """
    merged = rule.merge(F.col("value"))
    old = F.first(F.when(F.col("is_own"), F.col("value")), ignorenulls=True)
    is_better = (
        old.isNull() | rule.improves(merged, old) if rule.improves else F.lit(False)
    )
    aggs = [
        merged.alias("merged"),
        (~merged.eqNullSafe(old)).alias("has_changed"),
        (merged.isNotNull() & is_better).alias("has_improved"),
        F.min("via").alias("first_via"),
        F.max("via").alias("last_via"),
        rule.pick_length(F.col("length")).alias("onward_length"),
        F.count("is_sought").alias("seekers"),
    ]
    next_columns = _next_state_columns(rule)

    def step(state: DataFrame) -> DataFrame:
        in_edges = state.where("via IS NOT NULL").selectExpr(
            "via AS node", "true AS is_sought"
        )
        nodes = (
            state.unionByName(in_edges, allowMissingColumns=True)
            .groupBy("node")
            .agg(*aggs)
        )
        rows = state.where("is_own OR via IS NOT NULL").selectExpr(
            "node", "is_own", "is_fresh", "length", "coalesce(via, node) AS target"
        )
        targets = nodes.withColumnRenamed("node", "target")
        return join_skewed(rows, targets, ["target"]).select(next_columns)

    return step


def _next_state_columns(rule: PropagationRule) -> list[Column]:
    """Return the next-state expressions for a row joined with its target node's aggregates."""
    is_own, merged, length = map(F.col, ["is_own", "merged", "length"])
    target_is_sink = F.col("first_via").isNull()
    keep_edge = ~is_own & ~target_is_sink
    can_bypass = F.col("first_via") == F.col("last_via")
    new_via = F.when(can_bypass, F.col("first_via")).otherwise(F.col("target"))
    bypass_length = F.least(length + F.col("onward_length"), F.lit(_LENGTH_CEILING))
    should_send = F.col("is_fresh") | F.col("has_changed")
    is_updated = (
        is_own & F.col("has_improved") if rule.improves else ~is_own & target_is_sink
    )
    return [
        F.col("node"),
        is_own,
        F.when(is_own, merged)
        .when(should_send, rule.extend(merged, length))
        .alias("value"),
        (keep_edge & can_bypass).alias("is_fresh"),
        F.when(keep_edge, new_via).alias("via"),
        F.when(keep_edge, F.when(can_bypass, bypass_length).otherwise(length)).alias(
            "length"
        ),
        is_updated.alias("moved"),
        (is_own & target_is_sink & (F.col("seekers") == 0)).alias("is_finished"),
    ]
