"""Queries that read, expand and validate the include and exclude lists."""

from pyspark.sql import DataFrame, SparkSession

from schemaferry.operators import lists, scope, spelling
from schemaferry.plans.exports import export_retry_list
from schemaferry.sources.list_files import read_list, read_list_folder, write_list_lines
from schemaferry.sources.snapshot import Snapshot
from schemaferry.workspace import allocate_work_folder


def read_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the teams' CSV lists, preserving names exactly."""
    folder = allocate_work_folder(spark, "lists")
    write_list_lines(Snapshot(spark, data_dir).list_lines, folder.path)
    return read_list_folder(spark, folder.path)


def validate_lists(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Return every distinct entry of both lists with its validation result.

    Invalid entries are also written to ``rejects_path``, which defaults to a new work folder.
    """
    entries = _load_list_entries(Snapshot(spark, data_dir))
    invalid_entries = lists.get_invalid_entries(entries, ["list_name"])
    invalid_entries.write.parquet(
        rejects_path or allocate_work_folder(spark, "rejects").path
    )
    return lists.validate_entries(entries, ["list_name"])


def wildcard_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the databases each list selects by wildcard, with their matching object counts."""
    snapshot = Snapshot(spark, data_dir)
    entries = _load_list_entries(snapshot)
    return lists.count_wildcard_objects(entries, snapshot.dictionary, ["list_name"])


def excluded_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excluded objects, flagged as matched by wildcard, by name or both."""
    snapshot = Snapshot(spark, data_dir)
    return lists.expand_list(snapshot.exclude_list, snapshot.dictionary)


def selective_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in the include list, flagging those that are unknown or excluded."""
    snapshot = Snapshot(spark, data_dir)
    return scope.plan_selection(
        snapshot.include_list, snapshot.exclude_list, snapshot.dictionary
    )


def unmatched_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed entries of both lists that match no source object, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    entries = _load_list_entries(snapshot)
    return lists.find_unmatched_entries(entries, snapshot.dictionary, ["list_name"])


def list_entry_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching object for each misspelled include list entry."""
    snapshot = Snapshot(spark, data_dir)
    return spelling.suggest_names(snapshot.include_list, snapshot.dictionary)


def retry_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unresolved extraction failures as an include list and read it back."""
    folder = allocate_work_folder(spark, "retry_list")
    export_retry_list(Snapshot(spark, data_dir).history, folder.path)
    return read_list(spark, folder.path)


def _load_list_entries(snapshot: Snapshot) -> DataFrame:
    return lists.union_lists(snapshot.include_list, snapshot.exclude_list)
