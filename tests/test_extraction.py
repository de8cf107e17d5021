from dataclasses import replace

import pytest

from schemaferry.model import DATABASES_SCHEMA, DICTIONARY_SCHEMA, REPLIES_SCHEMA
from schemaferry.operators.inventory import build_inventory, get_objects_in_databases
from schemaferry.plans.extraction import (
    Extraction,
    ExtractionMode,
    choose_extraction_mode,
)
from schemaferry.queries.rehearsal import make_hourly_clock
from schemaferry.sources.recorded import ReplayedDefinitions
from schemaferry.sources.warehouse import Warehouse
from tests.support import to_multiset, failure, make_df, make_history_df, logged


@pytest.fixture
def extraction(spark, history):
    """Build an extraction job backed by replayed responses.

    ``flaky`` succeeds on the second attempt and ``slow`` on the third; ``denied`` always fails.
    """
    names = ["fine", "flaky", "slow", "denied"]
    responses = [
        ("db", "fine", "table", 1, ["one", "two"], None),
        ("db", "flaky", "table", 1, None, "busy"),
        ("db", "flaky", "table", 2, ["text"], None),
        ("db", "slow", "table", 1, None, "busy"),
        ("db", "slow", "table", 3, ["text"], None),
        ("db", "denied", "table", 1, None, "no rights"),
    ]
    warehouse = Warehouse(
        make_df(spark, DATABASES_SCHEMA, [("db", "D", "root")]),
        make_df(
            spark, DICTIONARY_SCHEMA, [("db", name, "T", None, None) for name in names]
        ),
        ReplayedDefinitions(make_df(spark, REPLIES_SCHEMA, responses)),
    )
    return Extraction(warehouse, history, clock=make_hourly_clock())


def list_file(folder, name, *lines):
    path = folder / f"{name}.csv"
    path.write_text("\n".join(["object,object_type", *lines]))
    return str(path)


def summary(report):
    return report.run.pass_number, report.objects, report.failures


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (None, (ExtractionMode.GENERIC, 0)),
        ([], (ExtractionMode.GENERIC, 0)),
        ([logged(pass_number=-1), logged(pass_number=3)], (ExtractionMode.GENERIC, 0)),
        ([logged(process="transpile")], (ExtractionMode.GENERIC, 0)),
        (
            [logged(), logged(process="transpile", pass_number=9)],
            (ExtractionMode.RERUN, 1),
        ),
        ([logged(None), failure(pass_number=4)], (ExtractionMode.RERUN, 5)),
    ],
)
def test_extraction_mode_depends_on_history_and_include_list(
    spark, history, rows, expected
):
    if rows is not None:
        history.append(make_history_df(spark, rows))
    assert choose_extraction_mode(history, has_include_list=False) == expected
    assert choose_extraction_mode(history, has_include_list=True) == (
        ExtractionMode.SELECTIVE,
        -1,
    )


def test_rerun_without_failures_appends_nothing_and_reuses_pass_number(
    extraction, tmp_path
):
    exclude_path = list_file(tmp_path, "exclude", "db.denied,table", "db.slow, table ")
    reports = [extraction.run(exclude_path=exclude_path) for _ in range(4)]
    assert list(map(summary, reports)) == [(0, 2, 1), (1, 1, 0), (2, 0, 0), (2, 0, 0)]
    assert extraction.history.read().count() == 3


def test_rerun_ignores_exclude_list(extraction, tmp_path):
    extraction.run()
    assert summary(
        extraction.run(exclude_path=list_file(tmp_path, "all", "db.*,"))
    ) == (1, 3, 2)


def test_exclude_wildcard_does_not_match_objects_missing_from_dictionary(
    extraction, tmp_path
):
    include_path = list_file(
        tmp_path, "include", "db.*,table", "db.fine,table", "db.new.v2,view"
    )
    extraction.run(include_path, list_file(tmp_path, "exclude", "db. * ,   "))
    assert to_multiset(
        extraction.history.read().select("object", "pass_number")
    ) == to_multiset([("new.v2", -1)])


def test_invalid_entries_are_written_to_rejects_table_with_reason(
    spark, extraction, tmp_path
):
    include_path = list_file(
        tmp_path, "include", "nodot,table", "db.fine,", "db.fine,", "db.fine,table"
    )
    report = extraction.run(
        include_path, list_file(tmp_path, "exclude", "db.fine,Table")
    )
    rejects_df = spark.table(str(extraction.history.name.sibling("rejects")))
    assert summary(report) == (-1, 1, 0)
    assert to_multiset(
        rejects_df.select("list_name", "entry", "copies", "verdict")
    ) == to_multiset(
        [
            ("include", "nodot", 1, "unqualified"),
            ("include", "db.fine", 2, "no_type"),
            ("exclude", "db.fine", 1, "unknown_type"),
        ]
    )


def test_resumed_first_pass_appends_only_remaining_objects_once(spark, extraction):
    existing_rows = [logged("fine"), failure("flaky")]
    extraction.history.append(make_history_df(spark, existing_rows))
    assert summary(extraction.first_pass()) == (0, 2, 2)
    assert summary(extraction.first_pass()) == (0, 0, 0)
    assert to_multiset(existing_rows) <= to_multiset(extraction.history.read())


def test_reruns_stop_when_a_pass_recovers_no_objects(extraction):
    assert extraction.rerun_until_settled() == []
    extraction.run()
    assert list(map(summary, extraction.rerun_until_settled())) == [
        (1, 3, 2),
        (2, 2, 1),
        (3, 1, 1),
    ]


def test_run_reports_truncated_definitions(extraction):
    assert str(extraction.run()).endswith(
        "3 failed, 1 stored with only their first reply row"
    )


def test_all_reply_rows_stores_definitions_without_truncation(extraction):
    Extraction(extraction.warehouse, extraction.history, all_reply_rows=True).run()
    assert (
        extraction.history.read().where("object = 'fine'").first().ddl_output
        == "onetwo"
    )


def test_interrupted_first_pass_preserves_completed_batches(extraction, monkeypatch):
    job = replace(extraction, instalments=3)
    original_log = extraction.history.log
    batch_reports = []

    def log_until_interrupted(run, outcomes):
        if any(report.objects for report in batch_reports):
            raise InterruptedError
        batch_reports.append(original_log(run, outcomes))
        return batch_reports[-1]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.history, "log", log_until_interrupted)
        job.first_pass()
    processed_count = job.history.read().count()
    assert 0 < processed_count < 4
    with pytest.warns(UserWarning, match="first pass stopped midway"):
        job.run()
    assert job.first_pass().objects == 4 - processed_count
    assert job.history.read().select("object").distinct().count() == 4


def test_repair_logs_only_definitions_that_differ_from_source(extraction):
    extraction.run()
    repaired_df = extraction.history.rows_of(extraction.repair_pass().run)
    assert to_multiset(
        repaired_df.select("object", "ddl_output", "result")
    ) == to_multiset([("fine", "onetwo", "Success")])
    assert extraction.repair_pass().objects == 0


def test_filters_objects_by_type_and_database(spark):
    databases_df = make_df(
        spark, DATABASES_SCHEMA, [("a", "D", "root"), ("u", "U", "root")]
    )
    rows = [
        (db, f"{kind}1  ", kind, None, None) for db in ("a ", "u") for kind in "TVI"
    ]
    dictionary_df = make_df(spark, DICTIONARY_SCHEMA, rows)
    user_db_df = make_df(spark, "db string", [("u",)])
    assert to_multiset(
        build_inventory(databases_df, dictionary_df, ["view"])
    ) == to_multiset([("a", "V1", "view")])
    assert to_multiset(
        get_objects_in_databases(dictionary_df, user_db_df, ["table"])
    ) == to_multiset([("u", "T1", "table")])
    assert to_multiset(
        get_objects_in_databases(dictionary_df, user_db_df)
    ) == to_multiset([("u", "T1", "table"), ("u", "V1", "view")])
