"""Plan the deployment order of converted objects and report the ones that are blocked."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.translation import strip_declared_name
from schemaferry.graph.propagation import LONGEST_PATH, ends, propagate
from schemaferry.model import NAME_KEY, OBJECT_KEY
from schemaferry.operators.conversion import convert_definitions
from schemaferry.operators.lineage import view_faults
from schemaferry.operators.references import (
    REFERENCE_KEY,
    as_reference,
    fold_names,
    mentions_in,
)
from schemaferry.operators.skew import join_skewed, repartition_for_parsing
from schemaferry.workspace import materialize

NOT_CONVERTED = "ApplyError: [Error 9200] The definition could not be converted."
LACKS_OBJECT = (
    "ApplyError: [Error 9201] It uses an object that has no stored definition: "
)
NAME_TAKEN = "ApplyError: [Error 9202] Another object gets the same name in the target."
HELD_UP = "ApplyError: [Error 9203] It lies on a cycle or uses an object that cannot be created."
IS_SCRIPT = "ApplyError: [Error 9204] The target stores no procedures; run the converted script."
BAD_VIEW = "ApplyError: [Error 9205] The view "

_TARGET_KEY = ["target_db", "target_name"]


@dataclass(frozen=True)
class Release:
    """Converted ``objects``, each with a ``node`` ID and either a ``wave`` or an ``error_message``.

    ``links`` holds the dependency edges: ``node`` depends on ``via``.
    """

    objects: DataFrame
    links: DataFrame

    @property
    def planned(self) -> DataFrame:
        """The objects that can be deployed to the target."""
        return self.objects.where("wave IS NOT NULL")

    @property
    def left_out(self) -> DataFrame:
        """The objects that cannot be deployed to the target."""
        return self.objects.where("wave IS NULL")


def plan_release(definitions: DataFrame, known_dbs: DataFrame) -> Release:
    """Convert the definitions and assign them to deployment waves in dependency order.

    A reference whose qualifier is not in ``known_dbs`` is treated as an alias, not an object. When
    target names collide, only the most recently extracted object is deployed. Dependents of the
    others are blocked so that they do not bind to the wrong object.
    """
    # A renamed object still declares its old name, which must not count as a dependency.
    references = F.array_distinct(mentions_in(strip_declared_name(F.col("ddl_output"))))
    repartitioned = repartition_for_parsing(definitions, OBJECT_KEY)
    originals = repartitioned.withColumns(
        {"mentions": references, "original": F.col("ddl_output")}
    )
    converted = convert_definitions(originals)
    objects = materialize(converted.withColumn("node", F.monotonically_increasing_id()))
    dependencies = materialize(_resolve_dependencies(objects, known_dbs))
    edges = dependencies.where("via IS NOT NULL").select("node", "via")
    blockers = materialize(_find_blockers(objects, dependencies))

    # Give each blocked object a self-loop, which also blocks all of its dependents.
    # Its own dependencies can then be left out of the graph, as can isolated nodes.
    active_edges = materialize(edges.join(blockers, "node", "left_anti"))
    nodes = materialize(ends(active_edges))
    self_loops = blockers.join(nodes, "node", "left_semi").selectExpr(
        "node", "node AS via"
    )
    initial_depths = nodes.selectExpr("node", "0L AS value")
    depths = propagate(
        initial_depths, active_edges.unionByName(self_loops), LONGEST_PATH
    )
    error = F.coalesce("obstacle", F.when(~F.col("settled"), HELD_UP))
    wave = F.when(error.isNull(), F.zeroifnull("value")).cast("int")
    plan = (
        objects.join(depths, "node", "left")
        .join(blockers, "node", "left")
        .withColumns({"wave": wave, "error_message": error})
        .select(
            "node", *OBJECT_KEY, *_TARGET_KEY, "ddl_output", "wave", "error_message"
        )
    )
    return Release(materialize(plan, partition_by=["wave"]), edges)


def _resolve_dependencies(objects: DataFrame, known_dbs: DataFrame) -> DataFrame:
    """Resolve each node's references to a node ID in ``via``, or null if there is no match."""
    normalized = objects.withColumn("claim", _name_priority()).transform(fold_names)
    lookup = as_reference(
        normalized.groupBy(NAME_KEY).agg(F.max_by("node", "claim").alias("via"))
    )
    db_names = known_dbs.select(F.lower("db").alias("ref_db")).distinct()
    candidate_references = (
        normalized.select("node", *NAME_KEY, F.inline("mentions"))
        .where("db <> ref_db OR object <> ref_object")
        .select("node", *REFERENCE_KEY)
    )
    references = join_skewed(candidate_references, db_names, ["ref_db"], "left_semi")
    return join_skewed(references, lookup, REFERENCE_KEY, "left")


def _find_blockers(objects: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return (node, obstacle) for objects that are blocked directly rather than transitively."""
    winners = objects.groupBy(_TARGET_KEY).agg(
        F.max_by("node", _name_priority()).alias("holder")
    )
    missing_dependencies = (
        dependencies.where("via IS NULL")
        .groupBy("node")
        .agg(F.min(F.concat_ws(".", *REFERENCE_KEY)).alias("lacking"))
    )
    view_errors = view_faults(objects.withColumn("ddl_output", F.col("original")))
    block_reason = (
        F.when(F.col("error_message").isNotNull(), NOT_CONVERTED)
        .when(F.col("object_type").isin("macro", "procedure"), IS_SCRIPT)
        .when(F.col("node") != F.col("holder"), NAME_TAKEN)
        .when(
            F.col("lacking").isNotNull(),
            F.concat(F.lit(LACKS_OBJECT), F.col("lacking")),
        )
        .otherwise(F.concat(F.lit(BAD_VIEW), F.col("fault")))
    )
    return (
        join_skewed(fold_names(objects), winners, _TARGET_KEY)
        .join(view_errors, NAME_KEY, "left")
        .join(missing_dependencies, "node", "left")
        .select("node", block_reason.alias("obstacle"))
        .where("obstacle IS NOT NULL")
    )


def _name_priority() -> Column:
    """Return the sort key that resolves name collisions: the latest extraction ranks highest."""
    return F.struct("extracted_at", *OBJECT_KEY)
