"""Test reports on small datasets against manually computed results."""

from schemaferry.model import DICTIONARY_SCHEMA, LIST_SCHEMA
from schemaferry.operators.coverage import find_stale_deployments
from schemaferry.operators.definitions import (
    get_current_definitions,
    build_definition_versions,
)
from schemaferry.operators.lists import count_wildcard_objects
from tests.support import at, to_multiset, failure, make_df, make_history_df, logged


def test_deployment_is_stale_when_source_object_is_altered_or_dropped(spark):
    def make_apply_row(name, hours, catalog="live", row_factory=logged):
        return row_factory(name, hours, process="ddl_apply", catalog=catalog)

    dictionary_rows = [
        ("db ", name, "T", None, at(5)) for name in ("altered", "same_instant")
    ]
    rows = [
        make_apply_row("altered", 1),
        make_apply_row("altered", 9, row_factory=failure),
    ]
    rows += [
        make_apply_row("altered", 9, "test"),
        make_apply_row("same_instant", 5),
        make_apply_row("dropped", 2),
    ]
    dictionary_df = make_df(spark, DICTIONARY_SCHEMA, dictionary_rows)
    result_df = find_stale_deployments(dictionary_df, make_history_df(spark, rows))
    assert to_multiset(result_df.drop("db", "object_type")) == to_multiset(
        [
            ("altered", "live", "altered", at(1), at(5)),
            ("dropped", "live", "dropped", at(2), None),
        ]
    )


def test_wildcard_counts_extractable_objects_by_case_sensitive_database_name(spark):
    entries = [
        ("a.*", None),
        (" a . * ", "view"),
        ("A.*", ""),
        ("b.t", "table"),
        ("b.t*", ""),
    ]
    dictionary_rows = [
        ("a  ", name, kind, None, None) for name, kind in ("tT", "vV", "iI")
    ]
    result_df = count_wildcard_objects(
        make_df(spark, LIST_SCHEMA, entries),
        make_df(spark, DICTIONARY_SCHEMA, dictionary_rows),
    )
    assert to_multiset(result_df) == to_multiset([("a", 2), ("A", 0)])


def test_definitions_break_ties_by_max_ddl_and_ignore_empty_or_failed_rows(spark):
    ddl_outputs = [(0, "b"), (1, "a"), (1, "c"), (2, "c"), (3, "b"), (3, "a"), (4, "")]
    rows = [logged(hours=hours, ddl_output=ddl) for hours, ddl in ddl_outputs]
    history_df = make_history_df(spark, [*rows, failure(hours=5, ddl_output="z")])
    assert to_multiset(get_current_definitions(history_df)) == to_multiset(
        [("db", "t", "table", "b", at(3))]
    )
    assert to_multiset(
        row[3:] for row in build_definition_versions(history_df).collect()
    ) == to_multiset(
        [(1, "b", at(0), at(1), 1), (2, "c", at(1), at(3), 2), (3, "b", at(3), None, 1)]
    )
