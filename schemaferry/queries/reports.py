"""Progress and failure reports built from the migration history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from schemaferry.operators import error_templates, failures, prediction, progress
from schemaferry.sources.snapshot import Snapshot

_LEARN_BEFORE = datetime(2024, 5, 15, tzinfo=UTC)


def pass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize results by process and pass."""
    return progress.pass_summary(Snapshot(spark, data_dir).history)


def migration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects that completed each stage, with subtotals."""
    return progress.compute_funnel(Snapshot(spark, data_dir).history)


def daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed objects per process and day, with running totals."""
    return progress.compute_daily_progress(Snapshot(spark, data_dir).history)


def approx_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct object counts for each process."""
    return progress.estimate_weekly_objects(Snapshot(spark, data_dir).history)


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog for the transpile and apply stages."""
    return progress.get_stage_backlog(Snapshot(spark, data_dir).history)


def stage_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead times between consecutive stages."""
    return progress.compute_stage_lead_times(Snapshot(spark, data_dir).history)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by error code, with object counts and the most affected database."""
    return failures.summarize_failure_causes(Snapshot(spark, data_dir).history)


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry recovery rates for failed extractions by pass and error code."""
    return failures.summarize_retry_recovery(Snapshot(spark, data_dir).history)


def failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each object's streaks of consecutive failures."""
    return failures.find_failure_streaks(Snapshot(spark, data_dir).history)


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag databases with unusually high failure rates, e.g. due to missing permissions."""
    return failures.find_failure_hotspots(Snapshot(spark, data_dir).history)


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by learned message template, including those without an error code."""
    return error_templates.group_errors_by_template(Snapshot(spark, data_dir).history)


def predict_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each failed extraction succeeds if retried as is."""
    return prediction.predict_retry_success(Snapshot(spark, data_dir).history)


def predict_transpile_failure(
    spark: SparkSession, data_dir: str, learn_before: datetime = _LEARN_BEFORE
) -> DataFrame:
    """Predict the probability of a transpile failure for objects outside the training set."""
    return prediction.predict_transpile_failure(
        Snapshot(spark, data_dir).history, learn_before
    )
