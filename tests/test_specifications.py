"""Check that each query with a SQL specification returns the same rows as that SQL."""

from importlib import import_module

import pytest

from schemaferry.queries.index import all_queries
from tests.support import assert_matches_sql


def get_queries_with_sql_specs():
    for name, query in all_queries().items():
        if sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("snapshot", ["awkward_snapshot", "sample_snapshot"])
@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql_specs()))
def test_query_matches_sql_spec(spark, request, snapshot, query, sql):
    snapshot_dir = request.getfixturevalue(snapshot)
    assert_matches_sql(query(spark, snapshot_dir), snapshot_dir, sql)
