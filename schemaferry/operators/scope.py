"""Determine which objects are in scope for a run by applying the include and exclude lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.model import OBJECT_KEY
from schemaferry.operators.inventory import (
    get_database_names,
    normalize_dictionary,
    get_extractable_entries,
    get_databases_and_users,
)
from schemaferry.operators.lists import (
    union_lists,
    get_explicit_objects,
    parse_entries,
    get_wildcard_databases,
)
from schemaferry.operators.skew import join_skewed


def get_full_scope(
    databases: DataFrame, dictionary: DataFrame, exclude: DataFrame
) -> DataFrame:
    """Return the extractable, non-excluded objects of all databases, with ``altered_at``."""
    included_dbs = get_database_names(databases).join(
        get_wildcard_databases(exclude), "db", "left_anti"
    )
    return (
        join_skewed(
            get_extractable_entries(dictionary), included_dbs, ["db"], "left_semi"
        )
        .groupBy(OBJECT_KEY)
        .agg(F.max("lastaltertimestamp").alias("altered_at"))
        .join(get_explicit_objects(exclude).distinct(), OBJECT_KEY, "left_anti")
    )


def plan_selection(
    include: DataFrame, exclude: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Expand the include list into objects with selection flags.

    The flags are ``by_wildcard``, ``by_name``, ``in_dictionary`` and ``excluded``. Wildcards match
    only objects in the dictionary, so they never exclude an explicit object missing from it.
    """
    return _resolve_lists(
        union_lists(include, exclude), dictionary, whole_dictionary=True
    )


def get_selected_scope(
    include: DataFrame, exclude: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the distinct objects that match the include list but not the exclude list."""
    resolved = _resolve_lists(
        union_lists(include, exclude), dictionary, whole_dictionary=False
    )
    return resolved.where("NOT excluded").select(OBJECT_KEY)


def classify_scope(
    databases: DataFrame, dictionary: DataFrame, exclude: DataFrame
) -> DataFrame:
    """Assign each dictionary object a ``disposition``: in_scope or its first exclusion reason."""
    excluded_dbs = get_wildcard_databases(exclude).withColumn(
        "db_excluded", F.lit(True)
    )
    excluded_objects = (
        get_explicit_objects(exclude).distinct().withColumn("excluded", F.lit(True))
    )
    namespaces = get_databases_and_users(databases).join(excluded_dbs, "db", "left")
    objects = (
        normalize_dictionary(dictionary).select(*OBJECT_KEY, "tablekind").distinct()
    )
    disposition = (
        F.when(F.col("is_database").isNull(), "unlisted_database")
        .when(~F.col("is_database"), "not_a_database")
        .when(F.col("object_type").isNull(), "other_kind")
        .when(F.col("db_excluded"), "excluded_database")
        .when(F.col("excluded"), "excluded_object")
        .otherwise("in_scope")
    )
    return (
        join_skewed(objects, namespaces, ["db"], "left")
        .join(excluded_objects, OBJECT_KEY, "left")
        .select("db", "object", "tablekind", disposition.alias("disposition"))
    )


def _resolve_lists(
    entries: DataFrame, dictionary: DataFrame, whole_dictionary: bool
) -> DataFrame:
    """Resolve the include and exclude lists in one scan of the dictionary.

    If ``whole_dictionary`` is false, only databases with a wildcard are shuffled, and
    ``in_dictionary`` is valid only for those databases.
    """
    is_include = F.col("list_name") == "include"
    wildcards = (
        parse_entries(entries)
        .where("verdict = 'wildcard'")
        .groupBy("db")
        .agg(
            F.bool_or(is_include).alias("by_wildcard"),
            F.bool_or(~is_include).alias("excluded"),
        )
    )
    dictionary_objects = get_extractable_entries(dictionary).select(
        *OBJECT_KEY, F.lit(True).alias("in_dictionary")
    )
    explicit_objects = get_explicit_objects(entries, ["list_name"]).select(
        *OBJECT_KEY, is_include.alias("by_name"), (~is_include).alias("excluded")
    )
    flags = ["by_wildcard", "by_name", "in_dictionary", "excluded"]
    return (
        join_skewed(
            dictionary_objects,
            wildcards,
            ["db"],
            "left" if whole_dictionary else "inner",
        )
        .unionByName(explicit_objects, allowMissingColumns=True)
        .groupBy(OBJECT_KEY)
        .agg(*[(F.count_if(flag) > 0).alias(flag) for flag in flags])
        .where("by_wildcard OR by_name")
    )
