"""Replay a snapshot through the streaming jobs in batches, restarting the job for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schemaferry.model import DICTIONARY_SCHEMA, HISTORY_SCHEMA
from schemaferry.operators.audit import compute_control_totals
from schemaferry.queries.rehearsal import Rehearsal
from schemaferry.sources.snapshot import Snapshot
from schemaferry.streaming.change_queue import ChangeQueue
from schemaferry.streaming.failure_monitor import FailureMonitor
from schemaferry.streaming.handoffs import HandoffTracker
from schemaferry.streaming.history_ingest import HistoryIngest
from schemaferry.streaming.list_desk import ListFileProcessor
from schemaferry.streaming.replay import replay_lists, replay_table
from schemaferry.streaming.status_board import StatusTracker
from schemaferry.workspace import allocate_work_folder

# Pruned history schema for jobs that don't read DDL text or error messages.
_OUTCOMES = StructType(
    [c for c in HISTORY_SCHEMA if c.name not in ("ddl_output", "error_message")]
)


def stream_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the teams' list files and return the extraction result per file and object."""
    sandbox = Rehearsal(spark, data_dir)
    processor = ListFileProcessor(
        sandbox.snapshot.warehouse(), sandbox.history, sandbox.path("desk")
    )
    replay_lists(sandbox.snapshot.list_lines, processor.start)
    return processor.receipts()


def stream_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full data dictionary and return the queue of new and altered objects."""
    snapshot = Snapshot(spark, data_dir)
    queue = ChangeQueue(
        snapshot.databases,
        snapshot.history,
        allocate_work_folder(spark, "changes").path,
    )
    replay_table(spark, snapshot.dictionary_path, DICTIONARY_SCHEMA, queue.start)
    return queue.read()


def stream_object_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history and return the resulting object status table."""
    tracker = StatusTracker(spark, allocate_work_folder(spark, "status").path)
    replay_table(
        spark, Snapshot(spark, data_dir).history_path, _OUTCOMES, tracker.start
    )
    return tracker.read()


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history and return hourly failure rates and alerts."""
    monitor = FailureMonitor(spark, allocate_work_folder(spark, "failure_rates").path)
    replay_table(
        spark, Snapshot(spark, data_dir).history_path, _OUTCOMES, monitor.start
    )
    return monitor.read()


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the history with deduplication and return control totals per process and pass."""
    sandbox = Rehearsal(spark, data_dir)
    ingest = HistoryIngest(sandbox.history, sandbox.path("ingest"))
    replay_table(spark, sandbox.snapshot.history_path, HISTORY_SCHEMA, ingest.start)
    return compute_control_totals(
        sandbox.history.read(), ["process", "pass_number"]
    ).drop("error_rows")


def stream_stage_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each transpile event to its apply events within the next seven days."""
    tracker = HandoffTracker(spark, allocate_work_folder(spark, "handoffs").path)
    replay_table(
        spark, Snapshot(spark, data_dir).history_path, _OUTCOMES, tracker.start
    )
    return tracker.read()
