"""Joins for skewed keys, such as one database that holds a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.workspace import get_shuffle_partitions


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions of ``df``.

    Spark broadcasts the lookup if it is small at runtime. Otherwise it splits oversized
    partitions, but only if both sides come directly from a shuffle and no later step relies on
    their partitioning. A lookup just aggregated by the join key breaks the first condition, and
    a later grouping that includes the key breaks the second. Adding a hash of the key to the
    join keys gives the join its own partitioning, so both conditions hold.
    """
    key_hash = F.xxhash64(*on)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def repartition_for_parsing(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Spread rows over all shuffle partitions for a step that is expensive for its input size.

    After a grouping by the key, Spark would optimize away a shuffle on that key and coalesce the
    partitions into a few long-running tasks. Repartitioning by its hash preserves the shuffle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*key))


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_size: int
) -> DataFrame:
    """Perform a salted inner equi-join for keys that can be frequent on both sides.

    These hot keys have small input but large output, so AQE does not detect the skew. Their left
    rows are salted into blocks of about ``block_size``, and their right rows are replicated to
    each block. Other keys are not replicated. ``left`` is read twice.
    """
    num_blocks = F.ceil(F.count("*") / block_size).alias("_blocks")
    hot_keys = left.groupBy(*on).agg(num_blocks).where("_blocks > 1")

    def with_block_count(df: DataFrame) -> DataFrame:
        return join_skewed(df, hot_keys, on, "left").fillna({"_blocks": 1})

    salt = F.pmod(F.xxhash64(*left.columns), "_blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    salted = with_block_count(left).select(*left.columns, salt.alias("_block"))
    replicated = with_block_count(right).select(
        *right.columns, all_salts.alias("_block")
    )
    return (
        salted.repartition(get_shuffle_partitions(left.sparkSession), *on, "_block")
        .hint("merge")
        .join(replicated, [*on, "_block"])
        .drop("_block")
    )
