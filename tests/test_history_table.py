import pytest

from schemaferry.model import HISTORY_COLUMNS, HISTORY_SCHEMA
from schemaferry.operators.status import get_pass_failures
from schemaferry.sources.history_table import HistoryTable, RunMetadata
from schemaferry.sources.table_names import TableName
from schemaferry.workspace import unique_name
from tests.support import (
    at,
    to_multiset,
    get_executed_plan,
    failure,
    make_history_df,
    logged,
    settings,
    write_parquet,
)

ROWS = [
    logged(),
    logged(),
    failure(None, pass_number=-1, ddl_output=None, process=""),
    failure(),
]


@pytest.mark.parametrize(
    "name", ["", "history", "a.b.c.d", "a..b", "a.b; DROP TABLE c", "a.`b"]
)
def test_table_name_requires_two_or_three_valid_parts(name):
    with pytest.raises(ValueError, match="database.table"):
        TableName.parse(name)


def test_table_name_supports_quoted_identifiers():
    name = TableName.parse("main.`my.``db`.history")
    assert name.parts == ("main", "my.`db", "history")
    assert name.database == "`main`.`my.``db`"


def test_catalog_qualified_name_resolves_to_same_table(spark, history):
    assert not history.exists()
    HistoryTable(spark, f"spark_catalog.{history.name}").append(
        make_history_df(spark, ROWS)
    )
    assert to_multiset(history.read()) == to_multiset(ROWS)


def test_append_resolves_columns_by_name(spark, history):
    history.append(make_history_df(spark, ROWS).select(HISTORY_COLUMNS[::-1]))
    history.append(make_history_df(spark, ROWS).select(sorted(HISTORY_COLUMNS)))
    assert to_multiset(history.read()) == to_multiset(ROWS * 2)


def test_append_rejects_entire_batch_with_missing_column(spark, history):
    history.append(make_history_df(spark, ROWS))
    with pytest.raises(ValueError, match="catalog"):
        history.append(make_history_df(spark, ROWS).drop("catalog"))
    assert to_multiset(history.read()) == to_multiset(ROWS)


def test_appends_to_existing_table_with_different_format_and_column_order(
    spark, history
):
    spark.sql(f"CREATE DATABASE {history.name.database}")
    existing_df = make_history_df(spark, ROWS).select(sorted(HISTORY_COLUMNS))
    existing_df.write.format("orc").saveAsTable(str(history.name))
    history.append(make_history_df(spark, ROWS))
    assert to_multiset(history.read()) == to_multiset(ROWS * 2)


def test_rerun_scan_prunes_partitions_and_ddl_column(spark, history):
    history.append(make_history_df(spark, ROWS))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(get_pass_failures(history.read(), 0))
    assert "= 0)" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert "EqualTo(result,Failure)" in plan
    assert "ddl_output" not in plan


@pytest.fixture
def placed_history(spark, tmp_path):
    """Create an empty history table at ``tmp_path / "history"``."""
    history = HistoryTable(
        spark, f"{unique_name('test')}.history", database_location=str(tmp_path)
    )
    history.create()
    return history


def test_uncommitted_files_from_interrupted_append_are_ignored(
    spark, placed_history, tmp_path
):
    task_dir = tmp_path / "history" / "_temporary" / "0" / "task_20240304_0001_m_000000"
    write_parquet(
        task_dir / "pass_number=0" / "part-0.parquet", HISTORY_SCHEMA, [logged()]
    )
    placed_history.append(make_history_df(spark, [logged()]))
    assert to_multiset(placed_history.read()) == to_multiset([logged()])


def test_committed_files_from_interrupted_run_are_visible(
    spark, placed_history, tmp_path, monkeypatch
):
    def commit_then_fail(*_, **__):
        write_parquet(
            tmp_path / "history/pass_number=0/part-0.parquet",
            HISTORY_SCHEMA,
            [logged()],
        )
        raise InterruptedError

    monkeypatch.setattr(
        "schemaferry.sources.history_table.insert_into", commit_then_fail
    )
    with pytest.raises(InterruptedError):
        placed_history.log(
            RunMetadata("ddl_extraction", 0, at()), make_history_df(spark, [logged()])
        )
    assert to_multiset(placed_history.read()) == to_multiset([logged()])


def test_logs_run_to_unpartitioned_table(spark, history):
    spark.sql(f"CREATE DATABASE {history.name.database}")
    make_history_df(spark, [logged("old")]).write.saveAsTable(str(history.name))
    report = history.log(
        RunMetadata("ddl_extraction", 0, at()), make_history_df(spark, [logged("new")])
    )
    assert str(report) == "ddl_extraction pass 0: 1 objects, 0 failed"
    assert to_multiset(history.read()) == to_multiset([logged("old"), logged("new")])
    assert not history.folders().is_by_pass
