"""The current status of each object, aggregated from the append-only history.

The latest row is always selected as the max of a struct. Spark partially aggregates it on the map
side, so objects with many rows do not skew the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    failed,
    in_process,
    is_extraction,
    has_object_name,
    succeeded,
)
from schemaferry.model import (
    EXTRACTION,
    FIRST_PASS,
    HISTORY_COLUMNS,
    OBJECT_KEY,
    STATUS_KEY,
)


def get_last_numbered_pass(history: DataFrame) -> int | None:
    """Return the highest extraction pass number, or None if there has been no first pass.

    One row is enough to confirm the first pass, so only the small re-run passes are fully scanned.
    """
    passes = history.where(in_process(EXTRACTION)).select("pass_number")
    if passes.where(F.col("pass_number") == FIRST_PASS).isEmpty():
        return None
    last_rerun = (
        passes.where(F.col("pass_number") > FIRST_PASS)
        .agg(F.max("pass_number"))
        .first()
    )
    return last_rerun[0] or FIRST_PASS


def next_pass(history: DataFrame, process: str) -> int:
    """Return the next pass number for a process, or ``FIRST_PASS`` if it has no numbered pass."""
    passes = history.where(in_process(process) & (F.col("pass_number") >= FIRST_PASS))
    return passes.agg(F.coalesce(F.max("pass_number") + 1, F.lit(FIRST_PASS))).first()[
        0
    ]


def get_pass_failures(history: DataFrame, pass_number: int | None) -> DataFrame:
    """Return an extraction pass's failed objects, with ``failure_rows`` and ``failed_at``."""
    return (
        history.where(
            is_extraction() & failed() & (F.col("pass_number") == F.lit(pass_number))
        )
        .groupBy(OBJECT_KEY)
        .agg(F.count("*").alias("failure_rows"), F.max("timestamp").alias("failed_at"))
    )


def get_last_extraction_times(history: DataFrame) -> DataFrame:
    """Return each object's latest successful extraction time as ``extracted_at``."""
    return (
        history.where(is_extraction() & succeeded())
        .groupBy(OBJECT_KEY)
        .agg(F.max("timestamp").alias("extracted_at"))
    )


def get_rerun_candidates(history: DataFrame) -> DataFrame:
    """Return the objects ``next_pass`` would retry, flagging those that ``succeeded_since``."""
    last_pass = get_last_numbered_pass(history)
    succeeded_since = F.coalesce(
        F.col("extracted_at") >= F.col("failed_at"), F.lit(False)
    )
    return (
        get_pass_failures(history, last_pass)
        .join(get_last_extraction_times(history), OBJECT_KEY, "left")
        .select(
            *OBJECT_KEY,
            (F.lit(last_pass).cast("int") + 1).alias("next_pass"),
            "failure_rows",
            "failed_at",
            succeeded_since.alias("succeeded_since"),
        )
    )


def get_unresolved_failures(history: DataFrame) -> DataFrame:
    """Return objects with no successful extraction since their latest failure in any pass."""
    return (
        history.where(is_extraction())
        .groupBy(OBJECT_KEY)
        .agg(
            F.max(F.when(failed(), F.col("timestamp"))).alias("failed_at"),
            F.max(F.when(succeeded(), F.col("timestamp"))).alias("extracted_at"),
        )
        .where(
            "failed_at IS NOT NULL AND (extracted_at IS NULL OR extracted_at < failed_at)"
        )
        .select(OBJECT_KEY)
    )


def get_object_status(history: DataFrame) -> DataFrame:
    """Return the latest outcome and run count per object, process and catalog.

    Rows are ordered by timestamp, pass, result and message, so Success takes precedence in a run.
    """
    outcome = F.struct("timestamp", "pass_number", "result", "error_message")
    return (
        history.where(has_object_name())
        .groupBy(*STATUS_KEY, "timestamp")
        .agg(F.max(outcome).alias("last"))
        .groupBy(STATUS_KEY)
        .agg(
            F.max("last").alias("last"),
            F.min("timestamp").alias("first_at"),
            F.count("*").alias("runs"),
        )
        .select(
            *STATUS_KEY,
            "last.result",
            "last.error_message",
            "last.pass_number",
            "first_at",
            F.col("last.timestamp").alias("last_at"),
            "runs",
        )
    )


def get_latest_rows(history: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows, breaking ties deterministically on all other columns.

    The cutoff timestamp is computed first, so text columns in older row groups are never read.
    """
    latest_timestamps = (
        history.select("timestamp").orderBy(F.desc("timestamp")).limit(count)
    )
    cutoff = latest_timestamps.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    recent = history.where(
        F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff).cast("long"))
    )
    tiebreakers = [column for column in HISTORY_COLUMNS if column != "timestamp"]
    return recent.orderBy(F.desc("timestamp"), *tiebreakers).limit(count)
