"""Data quality checks and reconciliation totals for the history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    failed,
    has_object_name,
    result_from_error,
    succeeded,
)
from schemaferry.model import (
    FAILURE,
    HISTORY_COLUMNS,
    OBJECT_TYPES,
    PROCESSES,
    SELECTIVE_PASS,
    STATUS_KEY,
    SUCCESS,
    WILDCARD,
)
from schemaferry.operators.skew import join_skewed

REPEATED = "repeated"


def audit_rows(history: DataFrame) -> DataFrame:
    """Return distinct rows with their first failed check (``problem``) and count (``copies``).

    ``problem`` is null if no check fails.
    """
    result = F.col("result")
    is_valid_run = F.col("process").isin(PROCESSES) & (
        F.col("pass_number") >= SELECTIVE_PASS
    )
    violation = (
        F.when(~has_object_name() | (F.col("object") == WILDCARD), "bad_name")
        .when(~F.col("object_type").isin(OBJECT_TYPES), "bad_type")
        .when(~is_valid_run, "bad_run")
        .when(~result.isin(SUCCESS, FAILURE), "bad_result")
        .when(result != result_from_error(F.col("error_message")), "result_mismatch")
        .when(F.col("copies") > 1, REPEATED)
    )
    return (
        history.groupBy(HISTORY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .select(*HISTORY_COLUMNS, violation.alias("problem"), "copies")
    )


def compute_control_totals(history: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute totals that must not change when history rows are stored, moved or rewritten."""
    return history.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(failed()).alias("failure_rows"),
        F.count("error_message").alias("error_rows"),
        F.sum(F.coalesce(F.length("ddl_output"), F.lit(0))).alias("text_chars"),
    )


def count_kept_and_archived_rows(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Count ``kept_rows`` and ``archived_rows`` per process and pass."""
    is_retained = F.col("kept")
    return (
        history.withColumn("kept", F.lit(True))
        .unionByName(archive.withColumn("kept", F.lit(False)))
        .groupBy("process", "pass_number")
        .agg(
            F.count_if(is_retained).alias("kept_rows"),
            F.count_if(~is_retained).alias("archived_rows"),
        )
    )


def mark_resolved(failures: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``is_resolved``, true if the object later succeeded in the same process and catalog.

    Failures in the latest pass of a process are never marked resolved, because the next re-run
    starts from that pass.
    """
    last_passes = history.groupBy("process").agg(
        F.max("pass_number").alias("last_pass")
    )
    last_successes = (
        history.where(has_object_name() & succeeded())
        .groupBy(STATUS_KEY)
        .agg(F.max("timestamp").alias("last_success_at"))
    )
    is_resolved = F.expr(
        "(timestamp < last_success_at AND pass_number < last_pass) IS TRUE"
    )
    with_last_success = join_skewed(failures, last_successes, STATUS_KEY, "left")
    return join_skewed(with_last_success, last_passes, ["process"], "left").select(
        *HISTORY_COLUMNS, is_resolved.alias("is_resolved")
    )
