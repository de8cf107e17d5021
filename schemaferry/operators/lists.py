"""Parse, validate and expand include and exclude lists.

An entry is ``db.name`` with an object type, or ``db.*`` for everything in a database. The parts
are trimmed and matched case-sensitively. Invalid entries are reported, never auto-corrected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.names import split_qualified_name
from schemaferry.model import OBJECT_KEY, OBJECT_TYPES, WILDCARD
from schemaferry.operators.inventory import (
    normalize_dictionary,
    get_extractable_entries,
    get_extractable_objects,
)
from schemaferry.operators.skew import join_skewed

VALID_VERDICTS = ["wildcard", "explicit"]


def union_lists(include: DataFrame, exclude: DataFrame) -> DataFrame:
    """Union both lists, tagging each entry with its ``list_name``."""
    return include.select(F.lit("include").alias("list_name"), "*").unionByName(
        exclude.select(F.lit("exclude").alias("list_name"), "*")
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse each entry into ``db``, ``name`` and ``object_type``, and add a ``verdict``.

    The raw fields become ``entry`` and ``entry_type``; other columns pass through. The verdict
    is wildcard or explicit for a valid entry, otherwise unqualified, no_type or unknown_type.
    ``object_type`` is null unless the entry is explicit.
    """
    db, name = split_qualified_name(F.col("entry"))
    is_qualified = (db != "") & (name != "")
    type_name = F.coalesce(F.trim("entry_type"), F.lit(""))
    verdict = (
        F.when(F.col("name").isNull(), "unqualified")
        .when(F.col("name") == WILDCARD, "wildcard")
        .when(type_name == "", "no_type")
        .when(~type_name.isin(OBJECT_TYPES), "unknown_type")
        .otherwise("explicit")
    )
    return (
        entries.withColumnsRenamed({"object": "entry", "object_type": "entry_type"})
        .withColumns(
            {"db": F.when(is_qualified, db), "name": F.when(is_qualified, name)}
        )
        .withColumn("verdict", verdict)
        .withColumn("object_type", F.when(F.col("verdict") == "explicit", type_name))
    )


def validate_entries(entries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate entries, returning each one's number of ``copies``, parsed parts and verdict."""
    counts = entries.groupBy(*group_cols, "object", "object_type").agg(
        F.count("*").alias("copies")
    )
    return parse_entries(counts).drop("object_type")


def get_invalid_entries(
    entries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct invalid entries as (entry, entry_type, copies, verdict)."""
    validated = validate_entries(entries, group_cols)
    return validated.where(~F.col("verdict").isin(VALID_VERDICTS)).drop("db", "name")


def get_wildcard_databases(
    entries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct databases that have a wildcard entry. A wildcard's type is ignored."""
    return (
        parse_entries(entries)
        .where("verdict = 'wildcard'")
        .select(*group_cols, "db")
        .distinct()
    )


def count_wildcard_objects(
    entries: DataFrame, dictionary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the extractable ``objects`` in each database that has a wildcard entry."""
    object_counts = (
        get_extractable_objects(dictionary)
        .groupBy("db")
        .agg(F.count("*").alias("objects"))
    )
    wildcard_counts = get_wildcard_databases(entries, group_cols).join(
        object_counts, "db", "left"
    )
    return wildcard_counts.select(
        *group_cols, "db", F.zeroifnull("objects").alias("objects")
    )


def get_explicit_objects(
    entries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the explicitly listed objects, including duplicates, whether or not they exist."""
    explicit = parse_entries(entries).where("verdict = 'explicit'")
    return explicit.withColumnRenamed("name", "object").select(*group_cols, *OBJECT_KEY)


def expand_list(
    entries: DataFrame, dictionary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand a list into distinct objects, flagged ``by_wildcard`` and ``by_name``.

    If ``entries`` holds several lists, ``group_cols`` identifies them; each is expanded separately.
    """
    objects = get_extractable_entries(dictionary).select(OBJECT_KEY)
    expanded = join_skewed(objects, get_wildcard_databases(entries, group_cols), ["db"])
    return (
        expanded.withColumn("named", F.lit(False))
        .unionByName(
            get_explicit_objects(entries, group_cols).withColumn("named", F.lit(True))
        )
        .groupBy(*group_cols, *OBJECT_KEY)
        .agg(
            F.bool_or(~F.col("named")).alias("by_wildcard"),
            F.bool_or("named").alias("by_name"),
        )
    )


def to_list_entries(objects: DataFrame) -> DataFrame:
    """Convert objects to list entries, skipping names that the entry format cannot represent."""
    is_representable = (
        ~F.col("db").contains(".")
        & (F.trim("db") != "")
        & ~F.trim("object").isin("", WILDCARD)
    )
    return objects.where(is_representable).select(
        F.concat_ws(".", "db", "object").alias("object"), "object_type"
    )


def find_unmatched_entries(
    entries: DataFrame, dictionary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct valid entries that match nothing in the dictionary, with a ``reason``.

    The reason describes the closest match: other_kind, other_case, nothing_in_database or
    unknown_object.
    """
    entry_key = [*group_cols, "db", "name", "object_type"]
    objects = normalize_dictionary(dictionary)
    # Add one row per database with a null object name for wildcard entries to match.
    dbs = objects.select("db").distinct()
    lookup = objects.unionByName(dbs, allowMissingColumns=True).select(
        F.struct(F.lower("db").alias("db"), F.lower("object").alias("name")).alias(
            "folded"
        ),
        F.struct("db", F.col("object").alias("name")).alias("found"),
        F.col("object_type").alias("found_type"),
    )

    name = F.nullif(F.col("name"), F.lit(WILDCARD))
    same_name = F.col("found") == F.struct("db", name.alias("name"))
    same_type = F.col("found_type").eqNullSafe(F.col("object_type"))
    unmatched = (
        parse_entries(entries)
        .where(F.col("verdict").isin(VALID_VERDICTS))
        .select(entry_key)
        .distinct()
        .withColumn(
            "folded", F.struct(F.lower("db").alias("db"), F.lower(name).alias("name"))
        )
        .join(lookup, "folded", "left")
        .groupBy(entry_key)
        .agg(
            F.count_if(same_name & same_type).alias("matches"),
            F.count_if(same_name).alias("in_any_kind"),
            F.count("found").alias("in_any_case"),
        )
        .where("matches = 0")
    )
    reason = (
        F.when(F.col("in_any_kind") > 0, "other_kind")
        .when(F.col("in_any_case") > 0, "other_case")
        .when(F.col("has_objects").isNull(), "nothing_in_database")
        .otherwise("unknown_object")
    )
    flagged = join_skewed(
        unmatched, dbs.withColumn("has_objects", F.lit(True)), ["db"], "left"
    )
    return flagged.select(*entry_key, reason.alias("reason"))
