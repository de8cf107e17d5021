"""Processing many small list files must not launch one Spark task per file."""

import pytest

from schemaferry.model import (
    DATABASES_SCHEMA,
    DICTIONARY_SCHEMA,
    LIST_LINES_SCHEMA,
    REPLIES_SCHEMA,
)
from schemaferry.sources.folders import Folder
from schemaferry.sources.list_files import read_list_folder, write_list_lines
from schemaferry.sources.recorded import RecordedDefinitions
from schemaferry.sources.warehouse import Warehouse
from schemaferry.streaming.list_desk import ListFileProcessor
from schemaferry.streaming.replay import replay_lists
from tests.support import to_multiset, make_df, get_job_group_metrics


def make_list_lines_df(spark, file_names):
    lines = [(name, 1, "object,object_type") for name in file_names]
    lines += [(name, 2, f"db.t{i},table") for i, name in enumerate(file_names)]
    return make_df(spark, LIST_LINES_SCHEMA, lines)


def test_list_files_in_one_batch_are_processed_by_few_tasks(spark, history, tmp_path):
    warehouse = Warehouse(
        make_df(spark, DATABASES_SCHEMA, []),
        make_df(spark, DICTIONARY_SCHEMA, [("db", "t0", "T", None, None)]),
        RecordedDefinitions(
            make_df(spark, REPLIES_SCHEMA, [("db", "t0", "table", 1, ["x"], None)])
        ),
    )
    processor = ListFileProcessor(warehouse, history, str(tmp_path))
    queries = []

    def start_query(input_dir):
        queries.append(processor.start(input_dir))
        return queries[-1]

    file_names = [f"{i}.csv" for i in range(600)]
    replay_lists(make_list_lines_df(spark, file_names), start_query, deliveries=1)
    assert to_multiset(
        processor.receipts().select("list_file", "object")
    ) == to_multiset((name, f"t{i}") for i, name in enumerate(file_names))
    assert (
        0
        < get_job_group_metrics(spark, queries[0].runId)["numCompleteTasks"]
        < len(file_names) / 4
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_special_list_file_names_round_trip(spark, tmp_path, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda self: None)
    file_names = [
        "../up",
        "_hid",
        ".hid",
        "a b+c%41",
        "*",
        "[x]:{y}",
        "é😀",
        "x._COPYING_",
        "x.gz",
    ]
    write_list_lines(make_list_lines_df(spark, file_names), str(tmp_path / "lists"))
    assert to_multiset(read_list_folder(spark, str(tmp_path / "lists"))) == to_multiset(
        (name, f"db.t{i}", "table") for i, name in enumerate(file_names)
    )
