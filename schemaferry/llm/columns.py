"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 1_000_000


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold for held-out evaluation, based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids.

    Duplicate rows share a key.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def split_with_matches(text: Column, pattern: Column) -> Column:
    """Split ``text`` into pairs of an unmatched ``gap`` and the ``match`` that follows it.

    The last ``match`` is null. Cumulative lengths give the offset of every match without
    searching the text again.
    """
    return F.arrays_zip(
        F.split(text, pattern), F.regexp_extract_all(text, pattern, 0)
    ).cast("array<struct<gap: string, match: string>>")


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count`` - 1. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))


def broadcast_if_small(ids: DataFrame, num_ids: int) -> DataFrame:
    """Broadcast ``ids`` if it is small enough, to avoid shuffling document text in a join."""
    return F.broadcast(ids) if num_ids <= MAX_BROADCAST_IDS else ids
