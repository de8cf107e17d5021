"""Reconcile the source catalog with the history table to measure coverage and detect drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    failed,
    has_output,
    in_process,
    is_extraction,
    has_object_name,
    succeeded,
)
from schemaferry.model import APPLY, OBJECT_KEY
from schemaferry.operators.inventory import get_extractable_entries
from schemaferry.operators.status import get_last_extraction_times

# Extraction statuses, ordered from best to worst.
_COVERAGE_STATUSES = ["extracted", "empty_text", "failed", "untried"]


def find_unlogged_objects(
    scope: DataFrame, history: DataFrame, pass_number: int
) -> DataFrame:
    """Return objects in ``scope`` with no extraction row, successful or not, in the given pass."""
    extractions = history.where(is_extraction() & (F.col("pass_number") == pass_number))
    return scope.join(
        extractions.select(OBJECT_KEY).distinct(), OBJECT_KEY, "left_anti"
    )


def find_outdated_objects(scope: DataFrame, history: DataFrame) -> DataFrame:
    """Return objects in ``scope`` that were never extracted or were altered since extraction."""
    return scope.join(get_last_extraction_times(history), OBJECT_KEY, "left").where(
        "extracted_at IS NULL OR altered_at > extracted_at"
    )


def compute_coverage_by_database(scope: DataFrame, history: DataFrame) -> DataFrame:
    """Count in-scope objects per database by their best extraction status across all passes."""
    ranks = {status: rank for rank, status in enumerate(_COVERAGE_STATUSES)}
    status_rank = (
        F.when(succeeded() & has_output(), ranks["extracted"])
        .when(succeeded(), ranks["empty_text"])
        .when(failed(), ranks["failed"])
    )
    best_ranks = (
        history.where(is_extraction())
        .groupBy(OBJECT_KEY)
        .agg(F.min(status_rank).alias("grade"))
    )
    return (
        scope.join(best_ranks, OBJECT_KEY, "left")
        .fillna({"grade": ranks["untried"]})
        .groupBy("db")
        .agg(
            F.count("*").alias("in_scope"),
            *[
                F.count_if(F.col("grade") == rank).alias(status)
                for status, rank in ranks.items()
            ],
        )
        .withColumn("coverage", F.col("extracted") / F.col("in_scope"))
    )


def detect_catalog_drift(dictionary: DataFrame, history: DataFrame) -> DataFrame:
    """Return drifted objects, with ``drift`` set to unextracted, dropped or altered."""
    drift = (
        F.when(F.col("extracted_at").isNull(), "unextracted")
        .when(F.col("in_source").isNull(), "dropped")
        .when(F.col("changed_at") > F.col("extracted_at"), "altered")
    )
    return (
        _get_last_change_times(dictionary)
        .join(get_last_extraction_times(history), OBJECT_KEY, "full")
        .select(*OBJECT_KEY, drift.alias("drift"), "changed_at", "extracted_at")
        .where("drift IS NOT NULL")
    )


def find_stale_deployments(dictionary: DataFrame, history: DataFrame) -> DataFrame:
    """Return objects dropped or altered in the source since their last apply to each catalog."""
    deployments = (
        history.where(in_process(APPLY) & has_object_name() & succeeded())
        .groupBy(*OBJECT_KEY, "catalog")
        .agg(F.max("timestamp").alias("applied_at"))
    )
    reason = F.when(F.col("in_source").isNull(), "dropped").when(
        F.col("changed_at") > F.col("applied_at"), "altered"
    )
    return (
        deployments.join(_get_last_change_times(dictionary), OBJECT_KEY, "left")
        .select(
            *OBJECT_KEY, "catalog", reason.alias("reason"), "applied_at", "changed_at"
        )
        .where("reason IS NOT NULL")
    )


def _get_last_change_times(dictionary: DataFrame) -> DataFrame:
    """Return the latest ``changed_at`` for each extractable object.

    The constant ``in_source`` flag lets callers detect unmatched rows after an outer join.
    """
    changed_at = F.max(F.greatest("createtimestamp", "lastaltertimestamp"))
    return (
        get_extractable_entries(dictionary)
        .groupBy(OBJECT_KEY)
        .agg(changed_at.alias("changed_at"), F.lit(True).alias("in_source"))
    )
