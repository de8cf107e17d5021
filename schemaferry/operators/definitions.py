"""The definitions that the history holds: the current one, the first one, and all versions.

Only successful extractions with some text count. Between two texts logged at the same instant
the greater one wins, so that results never depend on the order of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import has_definition
from schemaferry.model import OBJECT_KEY
from schemaferry.operators.ordering import merge_runs_into_streaks

# The quantile sketch misplaces a rank by at most one in this many definitions.
_QUANTILE_ACCURACY = 10_000


def sightings(history: DataFrame) -> DataFrame:
    """Every text ever extracted, as the object with ``ddl_output`` and ``extracted_at``."""
    return history.where(has_definition()).select(
        *OBJECT_KEY, "ddl_output", F.col("timestamp").alias("extracted_at")
    )


def newest_sighting(
    texts: DataFrame, key: Sequence[str] = tuple(OBJECT_KEY)
) -> DataFrame:
    """Reduce sightings to the newest for each key. Reducing in parts gives the same result."""
    newest = F.max(F.struct("extracted_at", "ddl_output")).alias("newest")
    return (
        texts.groupBy(*key)
        .agg(newest)
        .select(*key, "newest.ddl_output", "newest.extracted_at")
    )


def get_current_definitions(history: DataFrame) -> DataFrame:
    """Each object's newest text, as ``ddl_output`` with ``extracted_at``."""
    return newest_sighting(sightings(history))


def get_first_and_current_definitions(history: DataFrame) -> DataFrame:
    """Each object's ``first_text`` and ``current_text``."""
    moment = F.unix_micros("extracted_at")
    return (
        sightings(history)
        .groupBy(OBJECT_KEY)
        .agg(
            F.max(F.struct(-moment, "ddl_output"))["ddl_output"].alias("first_text"),
            F.max(F.struct(moment, "ddl_output"))["ddl_output"].alias("current_text"),
        )
    )


def build_definition_versions(history: DataFrame) -> DataFrame:
    """One row for each period in which an object's text stayed the same, numbered from 1.

    The periods are found on digests. The text is shuffled once, and joined to their starts.
    """
    # The join below would add this filter to only one of its sides, which then share no shuffle.
    is_complete = F.col("object_type").isNotNull() & F.col("timestamp").isNotNull()
    texts = (
        history.where(has_definition() & is_complete)
        .groupBy(*OBJECT_KEY, "timestamp")
        .agg(F.max("ddl_output").alias("ddl_output"))
    )
    periods = merge_runs_into_streaks(
        texts.withColumn("digest", F.sha2("ddl_output", 256)), OBJECT_KEY, "digest"
    )
    return (
        periods.withColumnRenamed("started_at", "timestamp")
        .join(texts, [*OBJECT_KEY, "timestamp"])
        .select(
            *OBJECT_KEY,
            F.col("number").alias("version"),
            "ddl_output",
            F.col("timestamp").alias("valid_from"),
            F.col("ended_at").alias("valid_to"),
            F.col("runs").alias("sightings"),
        )
    )


def estimate_size_quantiles(
    definitions: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimated percentiles of the length of definitions, with their exact count and maximum."""
    size = F.length("ddl_output").cast("long")
    fractions = [percent / 100 for percent in percents]
    by_percent = F.map_from_arrays(F.lit(list(percents)), "sizes")
    return (
        definitions.groupBy("object_type")
        .agg(
            F.count("*").alias("definitions"),
            F.max(size).alias("max_chars"),
            F.percentile_approx(size, fractions, _QUANTILE_ACCURACY).alias("sizes"),
        )
        .select("*", F.explode(by_percent).alias("percent", "size_chars"))
        .select("object_type", "percent", "definitions", "max_chars", "size_chars")
    )
