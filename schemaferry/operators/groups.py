"""Assign human-readable labels to groups of objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.model import NAME_KEY
from schemaferry.operators.skew import join_skewed


def label_components(members: DataFrame) -> DataFrame:
    """Replace ``component`` with ``group_db``, ``group_object`` and ``group_size``.

    Each group is labeled with its minimum (db, object). Members with a null component are dropped.
    Groups are aggregated and joined back rather than collected, so they can be of any size.
    """
    min_name = F.min(F.struct(*NAME_KEY))
    groups = members.groupBy("component").agg(
        min_name["db"].alias("group_db"),
        min_name["object"].alias("group_object"),
        F.count("*").alias("group_size"),
    )
    return join_skewed(members, groups, ["component"]).drop("component")
