from datetime import datetime
from sqlite3 import OperationalError

import pytest

from schemaferry.model import DATABASES_SCHEMA, DICTIONARY_SCHEMA, LIST_SCHEMA
from schemaferry.operators.fetch import fetch_definitions
from schemaferry.operators.inventory import build_inventory
from schemaferry.operators.scope import get_selected_scope
from schemaferry.plans.extraction import Extraction
from schemaferry.sources.connections import Connector, Credentials
from schemaferry.sources.live import (
    ALL_KINDS,
    JdbcListings,
    LiveDefinitions,
    create_live_warehouse,
)
from tests.fake_database import CREDENTIALS, FakeDatabase
from tests.support import to_multiset, get_executed_plan, make_df, settings

OBJECTS_SCHEMA = "db string, object string, object_type string"
LISTINGS = {
    "DatabasesV": [("shop  ", "D", "root"), ("someone", "U", "root")],
    "tablekind = 'T'": [
        ("shop ", f"t{n} ", "T", datetime(2020, 1, 1), None) for n in range(30)
    ],
    "tablekind = 'F'": [
        ("shop", "f", "F", None, None),
        ("someone", "g", "F", None, None),
    ],
}


def test_fetch_returns_responses_and_errors_as_rows(spark, tmp_path):
    responses = {
        '"long"': [("a\r\nb",), ("c",)],
        '"silent"': [],
        '"null"': [(None,)],
        '"locked"': RuntimeError("no rights"),
        '"mute"': RuntimeError(),
    }
    source = LiveDefinitions(FakeDatabase(tmp_path, responses).connector())
    objects_df = make_df(
        spark, OBJECTS_SCHEMA, [("db", name.strip('"'), "view") for name in responses]
    )
    assert to_multiset(
        fetch_definitions(objects_df, source).drop("db", "object_type")
    ) == to_multiset(
        [
            ("long", "a\n\nb", None, 1),
            ("silent", "", None, 0),
            ("null", "", None, 0),
            ("locked", "", "no rights", 0),
            ("mute", "", "", 0),
        ]
    )


def test_identifiers_are_quoted_to_prevent_sql_injection(spark, tmp_path):
    database = FakeDatabase(tmp_path)
    objects_df = make_df(
        spark,
        OBJECTS_SCHEMA,
        [("x; DROP y", 'a"; --', "udf"), ("db", "t", "table; DEL z")],
    )
    fetch_definitions(objects_df, LiveDefinitions(database.connector())).collect()
    assert sorted(database.statements()) == [
        'SHOW "table; DEL z" db."t"',
        'SHOW function "x; DROP y"."a""; --"',
    ]


def test_extraction_runs_each_query_once_and_limits_and_closes_sessions(
    spark, history, tmp_path
):
    database = FakeDatabase(
        tmp_path, {**LISTINGS, '"t7"': RuntimeError("no"), "SHOW": [("ddl",)]}
    )
    report = Extraction(
        create_live_warehouse(spark, database.connector(max_sessions=3)), history
    ).run()

    assert (report.objects, report.failures) == (31, 1)
    statements = database.statements()
    sessions = database.sessions()
    statements.remove(Connector.probe)
    assert len(statements) == len(set(statements)) == 31 + 1 + 5
    assert sum(events[1].startswith("SHOW") for events in sessions) <= 3
    assert all(events[0] == "OPEN" and events[-1] == "CLOSE" for events in sessions)


def test_listing_above_broadcast_threshold_is_not_broadcast(spark, tmp_path):
    names = [f"t{n}" for n in range(5_000)]
    responses = {"tablekind = 'T'": [("shop", name, "T", None, None) for name in names]}
    dictionary_df = create_live_warehouse(
        spark, FakeDatabase(tmp_path, responses).connector()
    ).dictionary
    include_df = make_df(
        spark, LIST_SCHEMA, [(f"{db}.*", None) for db in ["shop", *names]]
    )
    exclude_df = make_df(spark, LIST_SCHEMA, [("shop.t0", "table")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        scope_df = get_selected_scope(include_df, exclude_df, dictionary_df)
        assert "BroadcastExchange" not in get_executed_plan(scope_df)
        assert to_multiset(scope_df) == to_multiset(
            [("shop", name, "table") for name in names[1:]]
        )


@pytest.mark.parametrize("moment", ["OPEN", '"t7"'])
def test_connection_error_fails_run_without_leaking_credentials(
    spark, history, tmp_path, moment
):
    responses = {
        **LISTINGS,
        moment: ConnectionError(f"lost {CREDENTIALS.user}:{CREDENTIALS.password}"),
    }
    warehouse = create_live_warehouse(
        spark, FakeDatabase(tmp_path, responses).connector()
    )
    with pytest.raises(
        Exception, match=r"ConnectionError: lost \*\*\*:\*\*\*"
    ) as exc_info:
        Extraction(warehouse, history).run()
    assert CREDENTIALS.password not in str(exc_info.value)
    assert history.read().isEmpty()


@pytest.mark.parametrize("error", [OperationalError, TimeoutError, OSError])
def test_dropped_session_fails_run_without_writing_history(
    spark, history, tmp_path, error
):
    responses = {**LISTINGS, '"t7"': error("gone"), Connector.probe: error("gone")}
    warehouse = create_live_warehouse(
        spark, FakeDatabase(tmp_path, responses).connector()
    )
    with pytest.raises(Exception, match=f"{error.__name__}: gone"):
        Extraction(warehouse, history).run()
    assert history.read().isEmpty()


def test_operational_error_on_healthy_session_fails_only_affected_row(spark, tmp_path):
    connector = FakeDatabase(
        tmp_path, {'"b"': OperationalError("no rights")}
    ).connector(1)
    objects_df = make_df(
        spark, OBJECTS_SCHEMA, [("db", name, "table") for name in "abc"]
    )
    result_df = fetch_definitions(objects_df, LiveDefinitions(connector))
    assert dict(result_df.select("object", "error_message").collect()) == {
        "a": None,
        "b": "no rights",
        "c": None,
    }


def test_credentials_are_redacted_from_error_messages_and_repr(spark, tmp_path):
    message = f"{CREDENTIALS.user} denied, url=db?p=not%20a%20real/password&q=not+a+real%2Fpassword"
    connector = FakeDatabase(tmp_path, {"SHOW": RuntimeError(message)}).connector()
    objects_df = make_df(spark, OBJECTS_SCHEMA, [("db", "t", "table")])
    row = fetch_definitions(objects_df, LiveDefinitions(connector)).first()
    assert row.error_message == "*** denied, url=db?p=***&q=***"
    assert CREDENTIALS.password not in repr(connector)


def test_listings_over_jdbc(spark, tmp_path):
    # Use an embedded Derby database in the Spark JVM, with dummy credentials.
    url = "jdbc:derby:memory:listings;create=true"
    credentials = Credentials("reader", "made-up-secret")
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in [
        "CREATE TABLE DBC.DatabasesV (DatabaseName CHAR(30), DBKind CHAR(1), OwnerName CHAR(30))",
        "CREATE TABLE DBC.TablesV (DatabaseName CHAR(30), TableName CHAR(30), TableKind CHAR(1),"
        " RequestText VARCHAR(99), CreateTimestamp TIMESTAMP, LastAlterTimestamp TIMESTAMP)",
        "INSERT INTO DBC.DatabasesV VALUES ('Shop', 'D', 'root'), ('someone', 'U', 'root')",
        "INSERT INTO DBC.TablesV (DatabaseName, TableName, TableKind) VALUES"
        " ('Shop', 'a', 'T'), ('Shop', 'b', 'M'), ('Shop', 'c', 'I'), ('someone', 'd', 'T')",
    ]:
        connection.createStatement().execute(statement)
    connection.close()

    listings = JdbcListings(url, credentials)
    warehouse = create_live_warehouse(
        spark, FakeDatabase(tmp_path).connector(), listings
    )
    objects_df = build_inventory(warehouse.databases, warehouse.dictionary)
    assert to_multiset(objects_df) == to_multiset(
        [("Shop", "a", "table"), ("Shop", "b", "macro")]
    )
    assert warehouse.databases.columns == DATABASES_SCHEMA.fieldNames()
    assert warehouse.dictionary.columns == DICTIONARY_SCHEMA.fieldNames()
    assert warehouse.dictionary.rdd.getNumPartitions() == 5
    assert credentials.password not in get_executed_plan(objects_df) + repr(listings)
    all_kinds_warehouse = create_live_warehouse(
        spark, FakeDatabase(tmp_path).connector(), listings, ALL_KINDS
    )
    assert all_kinds_warehouse.dictionary.count() == 4
