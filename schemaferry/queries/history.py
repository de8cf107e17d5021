"""Queries that maintain the migration history and build tables derived from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.operators import definitions, status
from schemaferry.operators.audit import count_kept_and_archived_rows
from schemaferry.plans.exports import DefinitionsTable, ScriptExport
from schemaferry.plans.maintenance import Archive, audit
from schemaferry.queries.rehearsal import Rehearsal
from schemaferry.sources.snapshot import Snapshot
from schemaferry.workspace import allocate_work_folder

_APRIL = datetime(2024, 4, 1, tzinfo=UTC)
_MAY = datetime(2024, 5, 1, tzinfo=UTC)


def history_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the latest history rows."""
    return status.get_latest_rows(Snapshot(spark, data_dir).history, rows)


def object_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's current status per process and target catalog."""
    return status.get_object_status(Snapshot(spark, data_dir).history)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history, write the clean and quarantined rows, and return the quarantined rows."""
    return audit(
        Snapshot(spark, data_dir).history, allocate_work_folder(spark, "audit").path
    ).quarantine


def history_archive(
    spark: SparkSession, data_dir: str, before: datetime = _MAY
) -> DataFrame:
    """Archive resolved failures and return the retained and archived row counts per pass."""
    history = Rehearsal(spark, data_dir).with_saved_history().history
    archive = Archive(history)
    archive.take_resolved_failures(before)
    return count_kept_and_archived_rows(history.read(), archive.read())


def definitions_upsert(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = _APRIL,
    late_until: datetime = _MAY,
) -> DataFrame:
    """Upsert the history in three batches and return the current definitions table.

    The middle period is merged last to simulate late-arriving data.
    """
    history = Snapshot(spark, data_dir).history
    table = DefinitionsTable(spark, allocate_work_folder(spark, "definitions").path)
    is_early = F.col("timestamp") < F.lit(late_from)
    is_recent = F.col("timestamp") >= F.lit(late_until)
    for batch_filter in (is_early, is_recent, ~is_early & ~is_recent):
        table.merge(history.where(batch_filter))
    return table.read()


def definition_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each definition with its validity interval (SCD Type 2)."""
    return definitions.build_definition_versions(Snapshot(spark, data_dir).history)


def export_ddl_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the definitions as one SQL script per database and return the export index."""
    export = ScriptExport(spark, allocate_work_folder(spark, "scripts").path)
    export.write(definitions.get_current_definitions(Snapshot(spark, data_dir).history))
    return export.index().drop("folder")
