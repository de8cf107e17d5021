from pathlib import Path
from urllib.parse import urlparse

import pytest

from schemaferry.model import HISTORY_COLUMNS
from schemaferry.plans.maintenance import Archive, audit, compact
from tests.support import at, to_multiset, failure, make_history_df, logged

RESOLVED_FAILURES = [failure("a"), failure("a"), failure("a", 1, pass_number=1)]
RETAINED_ROWS = [
    logged("a", 5, pass_number=2),
    failure("a", 2, pass_number=2),
    failure("a", 4, pass_number=-1),
    failure("b"),
    failure(None, ddl_output=None),
]


@pytest.fixture
def stop_at_swap(spark, monkeypatch):
    """Return a function that interrupts the job once, just before its n-th SET LOCATION statement."""

    def inject_failure(n):
        swap_statements, original_sql = [], spark.sql

        def patched_sql(statement, **kwargs):
            if "SET LOCATION" in statement:
                swap_statements.append(statement)
                if len(swap_statements) == n:
                    raise InterruptedError
            return original_sql(statement, **kwargs)

        monkeypatch.setattr(spark, "sql", patched_sql)

    return inject_failure


@pytest.fixture(params=["by pass", "unpartitioned"])
def filled(request, spark, history):
    if request.param == "unpartitioned":
        spark.sql(f"CREATE DATABASE {history.name.database}")
        make_history_df(spark, []).select(HISTORY_COLUMNS[::-1]).write.saveAsTable(
            str(history.name)
        )
    for _ in range(2):
        history.append(make_history_df(spark, RESOLVED_FAILURES + RETAINED_ROWS))
    return history


def assert_folder_matches_table(history):
    table_dir = Path(urlparse(history.folders().home).path)
    active_files = {Path(urlparse(file).path) for file in history.read().inputFiles()}
    assert set(table_dir.rglob("*.parquet")) == active_files
    assert to_multiset(
        history.spark.read.parquet(str(table_dir)).select(HISTORY_COLUMNS)
    ) == to_multiset(history.read())


def test_compaction_preserves_rows_and_allows_appends(spark, filled):
    columns = spark.table(str(filled.name)).columns
    result = compact(filled)
    assert (
        result.files_before
        > result.files_after
        == (4 if filled.folders().is_by_pass else 1)
    )
    retired_dir = Path(urlparse(result.retired_folder).path)
    assert len(list(retired_dir.rglob("*.parquet"))) >= result.files_before
    assert compact(filled).retired_folder is None
    filled.append(make_history_df(spark, RETAINED_ROWS))
    assert to_multiset(filled.read()) == to_multiset(
        2 * RESOLVED_FAILURES + 3 * RETAINED_ROWS
    )
    assert spark.table(str(filled.name)).columns == columns
    assert_folder_matches_table(filled)


def test_large_partition_is_compacted_into_multiple_files(spark, history):
    history.append(make_history_df(spark, [logged()] * 600).repartition(12))
    total_bytes = sum(file.file_size for file in history.folders().files().collect())
    result = compact(history, target_file_bytes=total_bytes // 5)
    assert 1 < result.files_after <= 6
    assert history.read().count() == 600


def test_compaction_supports_orc(spark, history):
    history.table_format = "orc"
    history.append(
        make_history_df(spark, RESOLVED_FAILURES + RETAINED_ROWS).repartition(8)
    )
    assert compact(history).files_after == 4
    assert to_multiset(history.read()) == to_multiset(RESOLVED_FAILURES + RETAINED_ROWS)


def test_unsupported_partitioning_raises_and_leaves_table_unchanged(spark, history):
    spark.sql(f"CREATE DATABASE {history.name.database}")
    make_history_df(spark, RESOLVED_FAILURES + RETAINED_ROWS).write.saveAsTable(
        str(history.name), partitionBy="db"
    )
    for job in (compact, lambda table: Archive(table).take_resolved_failures(at(100))):
        with pytest.raises(ValueError, match="unpartitioned or partitioned by pass"):
            job(history)
    assert to_multiset(history.read()) == to_multiset(RESOLVED_FAILURES + RETAINED_ROWS)


@pytest.mark.parametrize("swap", [1, 2, 3])
def test_interrupted_compaction_preserves_rows(spark, filled, stop_at_swap, swap):
    stop_at_swap(swap)
    with pytest.raises(InterruptedError):
        compact(filled)
    filled.append(make_history_df(spark, RETAINED_ROWS))
    assert to_multiset(filled.read()) == to_multiset(
        2 * RESOLVED_FAILURES + 3 * RETAINED_ROWS
    )
    assert compact(filled).files_after == (4 if filled.folders().is_by_pass else 1)
    assert to_multiset(filled.read()) == to_multiset(
        2 * RESOLVED_FAILURES + 3 * RETAINED_ROWS
    )
    assert_folder_matches_table(filled)


@pytest.mark.parametrize("swap", [1, 2])
def test_archiving_is_idempotent_after_interruption(filled, stop_at_swap, swap):
    archive = Archive(filled)
    stop_at_swap(swap)
    with pytest.raises(InterruptedError):
        archive.take_resolved_failures(at(3))
    for _ in range(2):
        archive.take_resolved_failures(at(3))
        assert to_multiset(archive.read()) == to_multiset(2 * RESOLVED_FAILURES)
        assert to_multiset(filled.read()) == to_multiset(2 * RETAINED_ROWS)
    assert_folder_matches_table(filled)


def test_late_duplicate_of_archived_row_is_also_archived(spark, filled):
    archive = Archive(filled)
    archive.take_resolved_failures(at(3))
    filled.append(make_history_df(spark, RESOLVED_FAILURES))
    archive.take_resolved_failures(at(3))
    assert to_multiset(archive.read()) == to_multiset(3 * RESOLVED_FAILURES)
    assert to_multiset(filled.read()) == to_multiset(2 * RETAINED_ROWS)


def test_audit_deduplicates_history_and_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        logged("a"),
        logged("b"),
        logged("b"),
        logged("*"),
        logged("c", error_message=""),
    ]
    result = audit(make_history_df(spark, rows), str(tmp_path))
    assert to_multiset(result.clean) == to_multiset([logged("a"), logged("b")])
    assert to_multiset(
        result.quarantine.select("object", "problem", "copies")
    ) == to_multiset(
        [("b", "repeated", 2), ("*", "bad_name", 1), ("c", "result_mismatch", 1)]
    )
