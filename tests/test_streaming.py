"""Streaming jobs must be idempotent when Spark replays a micro-batch after a restart."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from schemaferry.model import DATABASES_SCHEMA, DICTIONARY_SCHEMA, HISTORY_SCHEMA
from schemaferry.sources.live import LiveDefinitions
from schemaferry.sources.warehouse import Warehouse
from schemaferry.streaming.change_queue import ChangeQueue
from schemaferry.streaming.failure_monitor import FailureMonitor
from schemaferry.streaming.handoffs import HandoffTracker
from schemaferry.streaming.history_ingest import HistoryIngest
from schemaferry.streaming.list_desk import ListFileProcessor
from schemaferry.streaming.replay import replay_table
from schemaferry.streaming.runner import read_parquet_stream
from schemaferry.streaming.status_board import StatusTracker
from tests.fake_database import FakeDatabase
from tests.support import (
    at,
    to_multiset,
    failure,
    make_df,
    make_history_df,
    logged,
    settings,
    write_parquet,
)


@pytest.fixture
def job_path(tmp_path):
    return str(tmp_path / "job")


def delete_first_commit(tmp_path):
    """Delete batch 0's checkpoint commit to simulate a crash between writing output and committing."""
    for name in ("0", ".0.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / name).unlink()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs two micro-batches, with a restart in between that replays the first."""

    def run_batches(job, first_batch, second_batch, schema=HISTORY_SCHEMA):
        input_dir = tmp_path / "inbox"
        write_parquet(input_dir / "first.parquet", schema, first_batch)
        job.start(read_parquet_stream(spark, str(input_dir), schema)).awaitTermination()
        delete_first_commit(tmp_path)
        write_parquet(input_dir / "second.parquet", schema, second_batch)
        restarted_query = job.start(read_parquet_stream(spark, str(input_dir), schema))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            0,
            1,
        ]

    return run_batches


def test_late_row_does_not_overwrite_newer_status(spark, job_path, feed):
    tracker = StatusTracker(spark, job_path)
    feed(tracker, [failure("t", 900)], [logged("t", 1)])
    assert to_multiset(
        tracker.read().select("result", "last_at", "last_success_at")
    ) == to_multiset([("Failure", at(900), at(1))])


def test_late_rows_are_counted_once_in_their_event_time_window(spark, job_path, feed):
    monitor = FailureMonitor(spark, job_path)
    feed(
        monitor,
        [failure()] * 4 + [failure(hours=900)],
        [failure(hours=0.9)] + [logged()] * 15,
    )
    assert to_multiset(monitor.read().drop("process")) == to_multiset(
        [(at(0), 20, 5, 0.25, True), (at(900), 1, 1, 1.0, False)]
    )


def test_ingest_deduplicates_history_rows(spark, history, job_path, feed):
    existing_row = logged("old")
    row_with_nulls = failure(None, ddl_output=None)
    new_row = logged("new", -900)
    history.append(make_history_df(spark, [existing_row]))
    feed(
        HistoryIngest(history, job_path),
        [existing_row, row_with_nulls, row_with_nulls],
        [row_with_nulls, new_row],
    )
    assert to_multiset(history.read()) == to_multiset(
        [existing_row, row_with_nulls, new_row]
    )


def test_ingest_preserves_near_duplicate_rows(history, job_path, feed):
    rows = [
        logged(ddl_output=None),
        logged(ddl_output=""),
        logged(hours=1 / 3.6e9),
        logged(),
    ]
    rows += [logged(None, db="t"), logged("t", db=None), logged(error_message="")]
    feed(HistoryIngest(history, job_path), rows[::2], rows)
    assert to_multiset(history.read()) == to_multiset(rows)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_restarts_job_for_each_batch(spark, tmp_path, job_path, files):
    for i in range(files):
        rows = [failure()] * (18 // files)
        write_parquet(tmp_path / "table" / f"{i}.parquet", HISTORY_SCHEMA, rows)
    monitor = FailureMonitor(spark, job_path)
    queries = []

    def start_query(stream_df):
        queries.append(monitor.start(stream_df))
        return queries[-1]

    replay_table(spark, str(tmp_path / "table"), HISTORY_SCHEMA, start_query)
    assert [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ] == [[0], [1], [2]]
    assert monitor.read().first().failures == 18


def test_late_row_is_ingested_without_reading_stored_ddl(spark, history, job_path):
    ingest = HistoryIngest(history, job_path)
    ingest.append_new(make_history_df(spark, [logged(str(n)) for n in range(3000)]))
    files = [Path(urlparse(file).path) for file in history.read().inputFiles()]
    ingest.append_new(make_history_df(spark, [logged("second")]))

    # Corrupt the stored files for one batch so that any attempt to read them fails.
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"unreadable")
    ingest.append_new(make_history_df(spark, [logged("late"), logged("0")]))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert history.read().count() == 3002


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each Parquet write, with the broadcast threshold lowered to 8 KB."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield plans


def count_semi_join_scans(plans):
    """Count file scans that feed a broadcast semi join on the object key before any shuffle."""
    scan_pattern = (
        r"BroadcastHashJoin \[db#\d+, object.*LeftSemi.*\n(?:.*Filter.*\n)?.*FileScan"
    )
    return len(re.findall(scan_pattern, "".join(plans)))


def test_late_handoff_does_not_shuffle_stored_events(
    spark, job_path, feed, written_plans
):
    tracker = HandoffTracker(spark, job_path)
    rows = [logged(str(n), 5, process="ddl_apply") for n in range(3000)]
    feed(tracker, rows, [logged("7", process="transpile")])
    assert count_semi_join_scans(written_plans) == 1
    assert to_multiset(tracker.read().select("object", "applied_at")) == to_multiset(
        [("7", at(5))]
    )


def test_late_change_does_not_shuffle_history_or_queue(
    spark, job_path, feed, written_plans
):
    databases_df = make_df(spark, DATABASES_SCHEMA, [("db", "D", "root")])
    history_df = make_history_df(spark, [logged(str(n)) for n in range(3000)])
    queue = ChangeQueue(databases_df, history_df, job_path)
    rows = [("db", str(n), "T", None, at(1)) for n in range(3001)]
    feed(queue, rows[:-1], rows[-2:], DICTIONARY_SCHEMA)
    assert count_semi_join_scans(written_plans) == 2
    assert queue.read().count() == 3001


def test_hot_key_retains_all_handoffs(spark, job_path, feed):
    transpile_rows = [logged(hours=n / 1000, process="transpile") for n in range(1200)]
    apply_rows = [logged(hours=2 + n, process="ddl_apply") for n in range(4)]
    tracker = HandoffTracker(spark, job_path)
    feed(
        tracker,
        transpile_rows[:600] + apply_rows[:2],
        transpile_rows[600:] + apply_rows[2:],
    )
    assert tracker.read().count() == 1200 * 4


def test_object_is_queued_once(spark, job_path, feed):
    databases_df = make_df(spark, DATABASES_SCHEMA, [("db", "D", "root")])
    queue = ChangeQueue(
        databases_df, make_history_df(spark, [logged("known", 5)]), job_path
    )
    first_batch = [("db", "fresh", "T", None, None), ("db", "known", "T", None, at(5))]
    second_batch = [
        ("db ", "fresh ", "T", None, at(9)),
        ("db", "known", "T", None, at(6)),
    ]
    feed(queue, first_batch, second_batch, DICTIONARY_SCHEMA)
    assert to_multiset(queue.read().select("object", "reason")) == to_multiset(
        [("fresh", "new"), ("known", "altered")]
    )


def test_handoff_events_join_regardless_of_arrival_order(spark, job_path, feed):
    def make_transpile_row(name):
        return logged(name, 10, process="transpile")

    def make_apply_row(name, hours):
        return logged(name, hours, process="ddl_apply", catalog="live")

    tracker = HandoffTracker(spark, job_path)
    first_batch = [
        make_transpile_row("a"),
        make_apply_row("b", 10),
        make_transpile_row("c"),
    ]
    feed(
        tracker,
        first_batch,
        [
            make_apply_row("a", 178),
            make_transpile_row("b"),
            make_apply_row("c", 178.01),
            make_apply_row("c", 9),
        ],
    )
    assert to_multiset(
        tracker.read().select("object", "catalog", "applied_at")
    ) == to_multiset([("a", "live", at(178)), ("b", "live", at(10)), ("c", None, None)])


def test_replayed_list_batch_does_not_refetch_or_duplicate_history(
    spark, history, tmp_path, job_path
):
    database = FakeDatabase(
        tmp_path / "journal", {'"b"': RuntimeError("no"), "SHOW": [("ddl",)]}
    )
    warehouse = Warehouse(
        make_df(spark, DATABASES_SCHEMA, []),
        make_df(
            spark, DICTIONARY_SCHEMA, [("db", name, "T", None, None) for name in "ab"]
        ),
        LiveDefinitions(database.connector()),
    )
    processor = ListFileProcessor(warehouse, history, job_path)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "one.csv").write_text(
        "object,object_type\ndb.*,\ndb.a,table\nnodot,view\n"
    )
    processor.start(str(input_dir)).awaitTermination()
    delete_first_commit(tmp_path)
    (input_dir / "two.csv").write_text("object,object_type\ndb.a,table\n")
    processor.start(str(input_dir)).awaitTermination()

    assert sum(statement.startswith("SHOW") for statement in database.statements()) == 3
    assert to_multiset(history.read().select("object", "pass_number")) == to_multiset(
        (name, -1) for name in "aab"
    )
    assert to_multiset(
        processor.receipts().select("list_file", "object", "result")
    ) == to_multiset(
        [
            ("one.csv", "a", "Success"),
            ("one.csv", "b", "Failure"),
            ("two.csv", "a", "Success"),
        ]
    )
    assert to_multiset(processor.rejects()) == to_multiset(
        [("one.csv", "nodot", "view", 1, "unqualified")]
    )
