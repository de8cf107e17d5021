"""Queries that run extraction passes against the snapshot's recorded responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import in_process
from schemaferry.functions.names import build_show_statement
from schemaferry.model import EXTRACTION, OBJECT_KEY
from schemaferry.operators import fetch, status
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.inventory import get_extractable_objects, build_inventory
from schemaferry.queries.rehearsal import Rehearsal
from schemaferry.sources.recorded import RecordedDefinitions, ReplayedDefinitions
from schemaferry.sources.snapshot import Snapshot

_OUTCOME_BY_PASS = ["pass_number", *OBJECT_KEY, "error_message", "result"]


def generic_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial full extraction of all non-excluded objects and return the history."""
    rehearsal = Rehearsal(spark, data_dir)
    rehearsal.extraction().run(exclude_path=rehearsal.exclude_file())
    return rehearsal.history.read()


def rerun_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the failures of the last numbered pass and return the appended rows."""
    rehearsal = Rehearsal(spark, data_dir).with_saved_history()
    report = rehearsal.extraction().rerun()
    return (
        rehearsal.history.rows_of(report.run)
        if report
        else rehearsal.history.read().limit(0)
    )


def selective_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the non-excluded objects in the include list and return the appended rows."""
    rehearsal = Rehearsal(spark, data_dir).with_saved_history()
    report = rehearsal.extraction().run(
        rehearsal.include_file(), rehearsal.exclude_file()
    )
    return rehearsal.history.rows_of(report.run)


def incremental_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract objects never extracted or altered since extraction and return the appended rows."""
    rehearsal = Rehearsal(spark, data_dir).with_saved_history()
    report = rehearsal.extraction().incremental_pass(rehearsal.exclude_file())
    return rehearsal.history.rows_of(report.run)


def repair_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract truncated or stale definitions and return the appended rows."""
    rehearsal = Rehearsal(spark, data_dir)
    rehearsal.extraction().repair_pass(rehearsal.snapshot.history)
    return rehearsal.history.read()


def entry_point_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of four runs on a new history, using the include list for the third."""
    rehearsal = Rehearsal(spark, data_dir)
    extraction = rehearsal.extraction(ReplayedDefinitions)
    for include_path in (None, None, rehearsal.include_file(), None):
        extraction.run(include_path)
    return rehearsal.history.read().select(_OUTCOME_BY_PASS)


def rerun_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failures until a pass resolves none of them and return each rerun's outcomes."""
    rehearsal = Rehearsal(spark, data_dir).with_saved_history()
    reports = rehearsal.extraction(ReplayedDefinitions).rerun_until_settled()
    is_new = F.col("pass_number").isin([report.run.pass_number for report in reports])
    return (
        rehearsal.history.read()
        .where(in_process(EXTRACTION) & is_new)
        .select(_OUTCOME_BY_PASS)
    )


def rerun_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects the next rerun would retry, flagging those that have since succeeded."""
    return status.get_rerun_candidates(Snapshot(spark, data_dir).history)


def definition_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SHOW statement for every object in the inventory."""
    snapshot = Snapshot(spark, data_dir)
    objects = build_inventory(snapshot.databases, snapshot.dictionary)
    return objects.withColumn("request", build_show_statement(*map(F.col, OBJECT_KEY)))


def fetch_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extractable object's first response row or error, and its unread row count."""
    snapshot = Snapshot(spark, data_dir)
    objects = get_extractable_objects(snapshot.dictionary)
    return fetch.fetch_definitions(objects, RecordedDefinitions(snapshot.replies))


def fetch_whole_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extractable object's full DDL or error, reading all response rows."""
    snapshot = Snapshot(spark, data_dir)
    objects = get_extractable_objects(snapshot.dictionary)
    source = RecordedDefinitions(snapshot.replies)
    return fetch.fetch_definitions(objects, source, all_reply_rows=True).drop(
        "unread_rows"
    )


def verify_stored_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored definition still matches the full DDL in the source."""
    snapshot = Snapshot(spark, data_dir)
    definitions = get_current_definitions(snapshot.history)
    return fetch.verify_definitions(definitions, RecordedDefinitions(snapshot.replies))
