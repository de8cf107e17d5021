"""Roll up object counts over the source's ownership hierarchy of databases and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.graph.hierarchy import compute_hierarchy_totals
from schemaferry.operators.inventory import (
    get_extractable_objects,
    get_databases_and_users,
)
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize


def roll_up_by_owner(databases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``depth``, ``descendants``, ``own_objects``, ``total_objects`` per database or user.

    An owner missing from ``databases`` ends the ownership chain. If ownership forms a cycle, each
    member is counted once.
    """
    object_counts = (
        get_extractable_objects(dictionary)
        .groupBy("db")
        .agg(F.count("*").alias("weight"))
    )
    nodes = materialize(
        get_databases_and_users(databases)
        .join(object_counts, "db", "left")
        .fillna({"weight": 0})
        .select("db", "weight", F.monotonically_increasing_id().alias("node"))
    )
    ownership = databases.select(
        F.trim("databasename").alias("db"), F.trim("ownername").alias("owner")
    )
    owners = nodes.select(F.col("db").alias("owner"), F.col("node").alias("via"))
    edges = (
        join_skewed(ownership.join(nodes, "db"), owners, ["owner"])
        .where("node <> via")
        .select("node", "via")
    )
    return nodes.join(
        compute_hierarchy_totals(nodes.select("node", "weight"), edges), "node"
    ).select(
        "db",
        F.col("ancestors").cast("int").alias("depth"),
        "descendants",
        F.col("weight").alias("own_objects"),
        F.col("total_weight").alias("total_objects"),
    )
