"""Build an inventory of the source catalog.

The source pads names with spaces, which are trimmed once here. Names remain case-sensitive.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.names import target_name, kind_to_object_type
from schemaferry.model import OBJECT_KEY, OBJECT_TYPES, KIND_TO_OBJECT_TYPE
from schemaferry.operators.ordering import with_exclusive_running_totals
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize

# The dbkind code for a database. Users can also contain objects but have a different code.
DATABASE_KIND = "D"


def get_databases_and_users(databases: DataFrame) -> DataFrame:
    """Return (db, is_database) for every database or user in the catalog."""
    return databases.groupBy(F.trim("databasename").alias("db")).agg(
        F.bool_or(F.col("dbkind") == DATABASE_KIND).alias("is_database")
    )


def get_database_names(databases: DataFrame) -> DataFrame:
    """Return the distinct database names as ``db``, excluding users."""
    only_databases = databases.where(F.col("dbkind") == DATABASE_KIND)
    return only_databases.select(F.trim("databasename").alias("db")).distinct()


def number_databases(databases: DataFrame) -> DataFrame:
    """Assign each database a 1-based ``position`` in code-point order."""
    ranked = with_exclusive_running_totals(
        get_database_names(databases), [], ["db"], earlier=F.lit(1)
    )
    return ranked.select("db", (F.col("earlier") + 1).alias("position"))


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return all dictionary rows with ``db``, ``object`` and, if extractable, ``object_type``."""
    return dictionary.withColumns(
        {
            "db": F.trim("databasename"),
            "object": F.trim("tablename"),
            "object_type": kind_to_object_type(F.col("tablekind")),
        }
    ).drop("databasename", "tablename")


def get_extractable_entries(dictionary: DataFrame) -> DataFrame:
    """Return entries of the five extractable kinds. Trimming names can produce duplicates."""
    return normalize_dictionary(
        dictionary.where(F.col("tablekind").isin(*KIND_TO_OBJECT_TYPE))
    )


def get_extractable_objects(dictionary: DataFrame) -> DataFrame:
    """Return the distinct extractable objects across all databases and users."""
    return get_extractable_entries(dictionary).select(OBJECT_KEY).distinct()


def get_objects_in_databases(
    dictionary: DataFrame, dbs: DataFrame, types: Collection[str] = tuple(OBJECT_TYPES)
) -> DataFrame:
    """Return the distinct objects of the given ``types`` whose ``db`` appears in ``dbs``."""
    kinds = [
        kind
        for kind, object_type in KIND_TO_OBJECT_TYPE.items()
        if object_type in types
    ]
    entries = normalize_dictionary(dictionary.where(F.col("tablekind").isin(kinds)))
    return join_skewed(entries.select(OBJECT_KEY), dbs, ["db"], "left_semi").distinct()


def build_inventory(
    databases: DataFrame,
    dictionary: DataFrame,
    types: Collection[str] = tuple(OBJECT_TYPES),
) -> DataFrame:
    """Return the distinct objects of the given ``types`` in all databases, excluding users."""
    return get_objects_in_databases(dictionary, get_database_names(databases), types)


def count_objects_by_type(databases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count objects by type for each database or user that appears in either input."""
    kind = F.col("tablekind")
    objects = (
        normalize_dictionary(dictionary).select("db", "object", "tablekind").distinct()
    )
    return (
        objects.unionByName(
            get_databases_and_users(databases), allowMissingColumns=True
        )
        .groupBy("db")
        .agg(
            (F.count_if("is_database") > 0).alias("is_database"),
            *[
                F.count_if(kind == k).alias(f"{type_name}_count")
                for k, type_name in KIND_TO_OBJECT_TYPE.items()
            ],
            F.count_if(~kind.isin(*KIND_TO_OBJECT_TYPE)).alias("other_count"),
        )
    )


def with_target_names(objects: DataFrame) -> DataFrame:
    """Add ``target_db`` and ``target_name``, each object's identifiers in the target."""
    return objects.withColumns(
        {
            "target_db": target_name(F.col("db")),
            "target_name": target_name(F.col("object")),
        }
    )


def find_name_collisions(objects: DataFrame) -> DataFrame:
    """Given distinct ``objects``, return those that share a target name, with ``group_size``."""
    target_key = ["target_db", "target_name"]
    renamed = materialize(with_target_names(objects))
    collisions = (
        renamed.groupBy(target_key)
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return join_skewed(renamed, collisions, target_key).select(
        *OBJECT_KEY, *target_key, "group_size"
    )
