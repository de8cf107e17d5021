"""Analyze failure causes, retry outcomes, streaks and hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    error_code,
    failed,
    is_extraction,
    has_object_name,
    succeeded,
)
from schemaferry.model import FIRST_PASS, OBJECT_KEY, STATUS_KEY
from schemaferry.operators.ordering import merge_runs_into_streaks


def summarize_failure_causes(history: DataFrame) -> DataFrame:
    """Aggregate failures by process and error code, with the database that has the most."""
    cause_key = ["process", "error_code"]
    db_sort_key = F.when(F.col("db").isNotNull(), F.struct(-F.col("rows"), "db"))
    return (
        history.where(failed())
        .withColumn("error_code", error_code(F.col("error_message")))
        .groupBy(*cause_key, "db")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(*OBJECT_KEY).alias("objects"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .groupBy(cause_key)
        .agg(
            F.sum("rows").alias("failure_rows"),
            F.sum("objects").alias("objects"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min(db_sort_key)["db"].alias("top_db"),
        )
    )


def get_retry_outcomes(history: DataFrame) -> DataFrame:
    """Return the retry outcome for each object and numbered extraction pass in which it failed.

    ``error_message`` comes from the object's latest failure in the pass. ``recovered`` indicates
    whether it succeeded in the next pass, and is null if it has no row in that pass.
    """
    pass_number = F.col("pass_number")
    # Each row is exploded into two: one for its own pass and one as a retry of the previous pass.
    is_same_pass = F.col("about_pass") == pass_number
    pass_failure = F.when(
        is_same_pass & failed(), F.struct("timestamp", "error_message")
    )
    return (
        history.where(is_extraction() & (pass_number >= FIRST_PASS))
        .withColumn("about_pass", F.explode(F.array(pass_number, pass_number - 1)))
        .where(F.when(is_same_pass, failed()).otherwise(pass_number > FIRST_PASS))
        .groupBy(*OBJECT_KEY, "about_pass")
        .agg(
            F.max(pass_failure).alias("failure"),
            F.max(F.when(~is_same_pass, succeeded())).alias("recovered"),
        )
        .where("failure IS NOT NULL")
        .withColumnRenamed("about_pass", "pass_number")
        .select(*OBJECT_KEY, "pass_number", "failure.error_message", "recovered")
    )


def summarize_retry_recovery(history: DataFrame) -> DataFrame:
    """For each pass and error code, count the objects retried and recovered in the next pass."""
    return (
        get_retry_outcomes(history)
        .groupBy("pass_number", error_code(F.col("error_message")).alias("error_code"))
        .agg(
            F.count("*").alias("failed"),
            F.count("recovered").alias("retried"),
            F.count_if("recovered").alias("recovered"),
        )
        .withColumn("recovery_rate", F.try_divide("recovered", "retried"))
    )


def find_failure_streaks(history: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed runs. A streak after a success is a ``regression``."""
    runs = (
        history.where(has_object_name() & (succeeded() | failed()))
        .groupBy(*STATUS_KEY, "timestamp")
        .agg(F.bool_or(succeeded()).alias("is_good"))
    )
    return (
        merge_runs_into_streaks(runs, STATUS_KEY, "is_good")
        .where("NOT is_good")
        .select(
            *STATUS_KEY,
            "started_at",
            F.col("runs").alias("failed_runs"),
            F.col("ended_at").alias("resolved_at"),
            (~F.col("is_first")).alias("regression"),
        )
    )


def find_failure_hotspots(
    history: DataFrame, min_z: float = 3.0, min_failed: int = 5
) -> DataFrame:
    """Compute each database's binomial z-score against the overall first-pass failure rate."""
    per_db = (
        history.where(is_extraction() & (F.col("pass_number") == FIRST_PASS))
        .groupBy(OBJECT_KEY)
        .agg(F.bool_or(failed()).alias("has_failed"))
        .groupBy("db")
        .agg(F.count("*").alias("objects"), F.count_if("has_failed").alias("failed"))
    )
    expected = F.col("objects") * F.col("share")
    z_score = F.try_divide(
        F.col("failed") - expected, F.sqrt(expected * (1 - F.col("share")))
    )
    is_hotspot = (F.col("z_score") >= min_z) & (F.col("failed") >= min_failed)
    return (
        per_db.withColumn(
            "share", per_db.agg(F.sum("failed") / F.sum("objects")).scalar()
        )
        .withColumn("z_score", z_score)
        .withColumn("hotspot", F.coalesce(is_hotspot, F.lit(False)))
        .drop("share")
    )
