"""Migration planning based on direct and transitive dependencies between objects."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import failed, is_extraction
from schemaferry.functions.names import split_qualified_name
from schemaferry.graph.components import connected_components, strong_components
from schemaferry.graph.propagation import (
    LONGEST_PATH,
    NEAREST,
    SKETCH_UNION,
    ends,
    propagate,
    reverse_edges,
)
from schemaferry.model import NAME_KEY, WILDCARD
from schemaferry.operators.groups import label_components
from schemaferry.operators.references import (
    REFERENCE_KEY,
    as_reference,
    defined_objects,
    fold_names,
)
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize

# HLL sketches with 2^12 registers are near-exact at low cardinality and within 2% at high.
_SKETCH_BITS = 12


@dataclass(frozen=True)
class DependencyGraph:
    """Dependency graph of the objects that have a definition.

    ``objects`` has the columns (node, db, object, mentions), with lowercase names.

    The DDL is scanned once to build the graph. Later operations use only the materialized names
    and ids, so the graph can be reused across analyses.
    """

    objects: DataFrame

    @classmethod
    def from_history(cls, history: DataFrame) -> "DependencyGraph":
        """Build the graph from each object's latest definition."""
        objects_with_ids = defined_objects(history).withColumns(
            {
                "mentions": F.array_distinct("mentions"),
                "node": F.monotonically_increasing_id(),
            }
        )
        return cls(materialize(objects_with_ids))

    @property
    def nodes(self) -> DataFrame:
        """Graph nodes as (node, db, object)."""
        return self.objects.select("node", *NAME_KEY)

    @property
    def mentions(self) -> DataFrame:
        """One row per node and distinct (ref_db, ref_object) referenced in its definition."""
        return self.objects.select("node", *NAME_KEY, F.inline("mentions"))

    @property
    def needs(self) -> DataFrame:
        """References that resolve to other nodes, with the dependency's node id as ``via``."""
        targets = as_reference(self.nodes).withColumnRenamed("node", "via")
        return join_skewed(self.mentions, targets, REFERENCE_KEY).where("node <> via")

    @cached_property
    def links(self) -> DataFrame:
        """Materialized (node, via) edges, where ``node`` depends on ``via``."""
        return materialize(self.needs.select("node", "via"))

    @property
    def direct_dependents(self) -> DataFrame:
        """In-degrees as (node, direct_dependents), for nodes with at least one dependent."""
        return (
            reverse_edges(self.links)
            .groupBy("node")
            .agg(F.count("*").alias("direct_dependents"))
        )


def assign_deployment_waves(graph: DependencyGraph) -> DataFrame:
    """Assign each object a ``wave``: 0 without dependencies, else their highest wave plus one.

    The wave is null for objects that are part of a cycle or depend on one.
    """
    initial_values = graph.nodes.withColumn("value", F.lit(0).cast("long"))
    depths = propagate(initial_values, graph.links, LONGEST_PATH)
    wave = F.when(F.col("settled"), F.col("value")).cast("int")
    return graph.nodes.join(depths, "node").select(*NAME_KEY, wave.alias("wave"))


def find_dependency_cycles(graph: DependencyGraph) -> DataFrame:
    """Return the strongly connected components that contain two or more objects."""
    members = graph.nodes.join(strong_components(graph.links), "node").drop("node")
    return label_components(members).where("group_size > 1")


def find_migration_groups(
    graph: DependencyGraph, shared_threshold: int = 20
) -> DataFrame:
    """Group objects into connected components, ignoring edges to and from shared objects.

    An object is shared if it has more than ``shared_threshold`` direct dependents.
    """
    shared_nodes = graph.direct_dependents.where(
        F.col("direct_dependents") > shared_threshold
    ).select("node")
    pruned_edges = graph.links.join(shared_nodes, "node", "left_anti")
    pruned_edges = join_skewed(
        pruned_edges, shared_nodes.toDF("via"), ["via"], "left_anti"
    )
    return label_components(
        graph.nodes.join(connected_components(pruned_edges), "node", "left")
        .join(shared_nodes.withColumn("is_shared", F.lit(True)), "node", "left")
        .fillna({"is_shared": False})
        .select(
            *NAME_KEY, "is_shared", F.coalesce("component", "node").alias("component")
        )
    )


def compute_include_closure(
    graph: DependencyGraph, include_list: DataFrame
) -> DataFrame:
    """Return the objects in the include list and their transitive dependencies.

    ``distance`` is the number of hops from the nearest listed object. Entries are matched
    case-insensitively, and their object types are ignored.
    """
    entries = fold_names(
        include_list.select(*split_qualified_name(F.col("object"))).toDF(*NAME_KEY)
    )
    wildcard_dbs = entries.where(F.col("object") == WILDCARD).select("db").distinct()
    included_nodes = (
        graph.nodes.join(entries.distinct(), NAME_KEY, "left_semi")
        .unionByName(join_skewed(graph.nodes, wildcard_dbs, ["db"], "left_semi"))
        .select("node", _distance_struct(0).alias("value"))
        .distinct()
    )
    return _find_nearest_origins(graph, included_nodes, reverse_edges(graph.links))


def compute_failure_impact(graph: DependencyGraph, history: DataFrame) -> DataFrame:
    """Return the transitive dependents of objects that failed extraction and have no definition.

    Each row identifies the nearest missing dependency (``cause_db``, ``cause_object``) and the
    ``distance`` to it. Ties are broken by the smallest name.
    """
    failures = (
        fold_names(history.where(is_extraction() & failed()))
        .select(NAME_KEY)
        .distinct()
    )
    missing_objects = as_reference(failures.join(graph.nodes, NAME_KEY, "left_anti"))
    cause_cols = [
        F.col("ref_db").alias("cause_db"),
        F.col("ref_object").alias("cause_object"),
    ]
    directly_impacted = (
        join_skewed(graph.mentions, missing_objects, REFERENCE_KEY, "left_semi")
        .groupBy("node")
        .agg(F.min(_distance_struct(1, *cause_cols)).alias("value"))
    )
    return _find_nearest_origins(graph, directly_impacted, graph.links)


def count_dependents(graph: DependencyGraph) -> DataFrame:
    """Return each object's exact ``direct_dependents`` and approximate ``all_dependents`` counts.

    HyperLogLog sketches are propagated along the edges (HyperANF; Boldi, Rosa and Vigna, 2011),
    so the cost does not depend on how many dependents an object has.
    """
    node_sketch = F.hll_sketch_agg("node", _SKETCH_BITS).alias("value")
    initial_values = ends(graph.links).groupBy("node").agg(node_sketch)
    estimates = propagate(
        initial_values, reverse_edges(graph.links), SKETCH_UNION
    ).select("node", (F.hll_sketch_estimate("value") - 1).alias("others"))
    return (
        graph.nodes.join(
            graph.direct_dependents.join(estimates, "node"), "node", "left"
        )
        .fillna({"direct_dependents": 0})
        .withColumn("all_dependents", F.greatest("direct_dependents", "others"))
        .select(*NAME_KEY, "direct_dependents", "all_dependents")
    )


def _distance_struct(distance: int, *origin_cols: Column) -> Column:
    return F.struct(F.lit(distance).cast("long").alias("distance"), *origin_cols)


def _find_nearest_origins(
    graph: DependencyGraph, origins: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return objects that can reach a (node, value) origin, with the nearest origin's fields."""
    initial_values = graph.nodes.join(origins, "node", "left")
    propagated = propagate(
        materialize(initial_values.select("node", "value")), edges, NEAREST
    )
    return (
        graph.nodes.join(propagated.where("value IS NOT NULL"), "node")
        .select(*NAME_KEY, "value.*")
        .withColumn("distance", F.col("distance").cast("int"))
    )
