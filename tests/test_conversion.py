"""Validate converted statements by parsing and executing them in Spark."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from schemaferry.functions import translation
from schemaferry.operators import conversion, deployment
from schemaferry.operators.conversion import convert_definitions
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.plans.deployment import STAGED, deploy, stage_release, transpile
from schemaferry.plans.targets import ConnectedTarget
from schemaferry.queries.common_sql import HISTORY
from schemaferry.queries.conversion import apply_definitions, transpile_definitions
from schemaferry.queries.dependencies_sql import DEFINITION_REFERENCES
from schemaferry.sources.snapshot import Snapshot
from tests.fake_database import FakeDatabase
from tests.support import to_multiset, make_history_df, logged, run_sql

CONVERTIBLE = {
    ("Price List", "table"): """CREATE SET TABLE Shop."Price List" ,NO FALLBACK (
        item# INTEGER NOT NULL, "net, (kg)" DECIMAL(9, 2) DEFAULT 1.50 TITLE 'It''s a \\ sign',
        note VARCHAR(9) CHARACTER SET LATIN NOT CASESPECIFIC COMPRESS ('a,b'), flag BYTEINT,
        seen TIMESTAMP(6) WITH TIME ZONE, wait INTERVAL DAY(2) TO SECOND(0), valid PERIOD(DATE),
        CONSTRAINT c CHECK (flag IS NOT NULL)) PRIMARY INDEX (item#);""",
    (
        "Best",
        "view",
    ): """-- who's best
        replace VIEW Shop.Best AS LOCKING ROW FOR ACCESS
        SEL a.item#, OREPLACE(a.note, '--', 'sel') AS note FROM shop."Price List" a
        QUALIFY ROW_NUMBER() OVER (PARTITION BY a.item# ORDER BY a."net, (kg)" DESC) = 1
        UNION ALL SEL 9, 'it''s \\ "x"' WHERE CHARS('ab') GT CAST(1 AS BYTEINT)
        MINUS SEL item#, note FROM "Shop"."Price List" QUALIFY RANK() OVER (ORDER BY item#) = 3;""",
    ("Twice", "udf"): """REPLACE FUNCTION Shop.Twice (x DECIMAL(18,2), y BYTEINT)
        RETURNS DECIMAL(18,2) LANGUAGE SQL DETERMINISTIC /* ; */ RETURN x * 2 + y;""",
    ("Load", "macro"): """CREATE MACRO Shop.Load (n INTEGER) AS (
        INS INTO Shop.Days (n, note) SEL n MOD 4, ':no;' FROM Shop.Days WHERE n = :n;
        COLLECT STATISTICS ON Shop.Days COLUMN (n););""",
    (
        "Empty",
        "procedure",
    ): "CREATE PROCEDURE Shop.Empty () BEGIN DEL Shop.Days ALL; END;",
    ("Days", "table"): """CREATE MULTISET TABLE Shop.Days (
        n INTEGER, note VARCHAR(9), since DATE NOT NULL DEFAULT DATE '2020-01-02');""",
    ("Last", "view"): """CREATE VIEW Shop.Last AS SEL TOP 1 d.n, d.since,
        CASE WHEN d.n IN (SEL MAX(n) FROM Shop.Days) AND d.n BETWEEN 1 AND (((((((9)))))))
        THEN COUNT(*) OVER () ELSE -1 END total FROM Shop.Days d ORDER BY d.n DESC;""",
}

# These definitions are synthetic; some are intentionally truncated.
INCONVERTIBLE = {
    ("CREATE TABLE a.b (x INTEGER, y", "table"): conversion.UNPARSEABLE_ERROR,
    (
        "CREATE PROCEDURE a.b () BEGIN DEL FROM a.c;",
        "procedure",
    ): conversion.UNPARSEABLE_ERROR,
    ("CREATE VIEW a.b AS SEL 'cut", "view"): conversion.UNPARSEABLE_ERROR,
    ("CREATE VIEW a.b AS SEL 1", "index"): conversion.UNPARSEABLE_ERROR,
    ("CREATE TABLE a.b (x ST_GEOMETRY)", "table"): conversion.UNSUPPORTED_TYPE_ERROR
    + "x ST_GEOMETRY",
    (
        'CREATE TABLE a.b ("x y" INT, x_y INT)',
        "table",
    ): conversion.COLUMN_COLLISION_ERROR,
    ("CREATE VIEW a.b AS SEL hashrow(x) FROM a.c;", "view"): conversion.NO_RULE_ERROR
    + "HASHROW",
    ("CREATE VIEW a.b AS SEL * FROM (SEL x FROM c QUALIFY y) z", "view"): (
        conversion.NO_RULE_ERROR + "QUALIFY"
    ),
    ("CREATE MACRO a.b AS (HELP TABLE a.c;);", "macro"): conversion.NO_RULE_ERROR
    + "HELP TABLE a.c",
    ("CREATE MACRO a.b AS (EXEC a.c(1););", "macro"): conversion.NO_RULE_ERROR + "CALL",
    ("CREATE GLOBAL TEMPORARY TABLE a.b (x INT)", "table"): conversion.TEMPORARY,
    (
        "CREATE FUNCTION a.b (x INT) RETURNS INT RETURN x/2;",
        "udf",
    ): conversion.NO_RULE_ERROR
    + "x/2",
    ("CREATE VIEW a.b AS SEL 1 FROM c x QUALIFY y ORDER BY x.a", "view"): (
        conversion.NO_RULE_ERROR + "QUALIFY"
    ),
    ("CREATE VIEW a.b AS SEL TOP 5 PERCENT x FROM c", "view"): conversion.NO_RULE_ERROR
    + "TOP",
}
INCONVERTIBLE |= {
    (f"CREATE VIEW a.b AS {body}", "view"): conversion.NO_RULE_ERROR + body
    for body in [
        "SELECT a/b FROM c",
        "SELECT CAST(s AS CHAR(2)) FROM c",
        "SELECT a**2 FROM c",
        "SELECT INDEX(s,'b') FROM c",
        "SELECT a FROM c WHERE a = 1 AND",
        "this is not sql at all",
    ]
}
INCONVERTIBLE |= {
    (f"CREATE TABLE a.b ({column})", "table"): conversion.NO_RULE_ERROR + column
    for column in [
        "x TIMESTAMP(0) NOT NULL DEFAULT CURRENT_TIMESTAMP(0)",
        "x INTEGER NOT NULL GENERATED ALWAYS AS IDENTITY",
    ]
}


def convert(spark, rows):
    return convert_definitions(
        get_current_definitions(make_history_df(spark, rows))
    ).collect()


@pytest.fixture(scope="module")
def statements(spark):
    spark.sql("CREATE DATABASE shop")
    rows = [
        logged(name, db="Shop", object_type=object_type, ddl_output=ddl)
        for (name, object_type), ddl in CONVERTIBLE.items()
    ]
    return {row.object: row.ddl_output for row in convert(spark, rows)}


def test_converted_tables_views_and_functions_work_in_spark(spark, statements):
    for name in ["Price List", "Best", "Twice"] * 2:
        spark.sql(statements[name])
    assert spark.table("shop.price_list").dtypes == [
        ("item_", "int"),
        ("net___kg_", "decimal(9,2)"),
        ("note", "string"),
        ("flag", "tinyint"),
        ("seen", "timestamp"),
        ("wait", "interval day to second"),
        ("valid", "struct<PERIOD_BEGIN:date,PERIOD_END:date>"),
    ]
    assert (
        spark.table("shop.price_list").schema[1].metadata["comment"] == "It's a \\ sign"
    )
    spark.sql(
        "INSERT INTO shop.price_list (item_, note) VALUES (1, 'a--b'), (2, 'removed')"
    )
    spark.sql(
        "INSERT INTO shop.price_list (item_, net___kg_, note) VALUES (1, 0.5, 'lighter')"
    )
    assert to_multiset(spark.table("shop.best")) == to_multiset(
        [(1, "aselb"), (9, 'it\'s \\ "x"')]
    )
    assert spark.sql("SELECT shop.twice(2.5, 1)").first()[0] == 6


def test_converts_macro_to_script_and_preserves_default_mod_and_top_semantics(
    spark, statements
):
    spark.sql(statements["Days"])
    spark.sql(statements["Last"])
    spark.sql("INSERT INTO shop.days (n) VALUES (7), (5)")
    spark.sql(statements["Load"], args={"n": 7})
    assert to_multiset(spark.table("shop.days").drop("since")) == to_multiset(
        [(7, None), (5, None), (3, ":no;")]
    )
    assert to_multiset(spark.table("shop.last")) == to_multiset(
        [(7, date(2020, 1, 2), 3)]
    )
    assert (
        statements["Empty"]
        == "BEGIN routine: BEGIN\n  DELETE FROM Shop.Days;\nEND; END"
    )


def test_dropped_table_properties_are_listed_in_comments(statements):
    comments = [
        line for line in statements["Price List"].splitlines() if line.startswith("--")
    ]
    assert [comment.removeprefix("-- Dropped: ") for comment in comments] == [
        "rule against duplicate rows",
        "fallback option",
        "case rules (text compares exactly)",
        "value compression",
        "check constraints",
        "indexes",
    ]


def test_conversion_errors_are_reported_per_row(spark):
    rows = [
        logged(ddl, object_type=object_type, ddl_output=ddl)
        for ddl, object_type in INCONVERTIBLE
    ]
    results = convert(spark, rows)
    assert {
        (row.object, row.object_type): row.error_message for row in results
    } == INCONVERTIBLE
    assert all(row.ddl_output is None for row in results)


def test_every_definition_is_logged_and_every_conversion_parses(spark, sample_snapshot):
    rows = transpile_definitions(spark, sample_snapshot).collect()
    definitions = run_sql(sample_snapshot, f"WITH {HISTORY} SELECT * FROM definitions")[
        1
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in definitions
    )
    converted = [row.ddl_output for row in rows if row.result == "Success"]
    assert len(converted) > 0.9 * len(rows)
    parser = spark._jsparkSession.sessionState().sqlParser()
    for statement in converted:
        parser.parsePlan(statement)


def test_incremental_transpile_converts_only_new_and_changed_definitions(
    spark, history
):
    def make_table_row(name, hours, column):
        return logged(
            name, hours, ddl_output=f"CREATE TABLE db.{name} ({column} INTEGER)"
        )

    rows = [make_table_row(name, 0, "a") for name in ("same", "changed", "new")]
    rows += [logged(name, 1, process="transpile") for name in ("same", "changed")]
    history.append(
        make_history_df(
            spark,
            [*rows, make_table_row("same", 2, "a"), make_table_row("changed", 2, "b")],
        )
    )
    converted = history.rows_of(transpile(history, pending_only=True).run)
    assert to_multiset(converted.select("object", "pass_number")) == to_multiset(
        [("changed", 1), ("new", 1)]
    )


def test_objects_are_released_in_dependency_order(spark, tiny_snapshot):
    rows = apply_definitions(spark, tiny_snapshot).collect()
    definitions = run_sql(tiny_snapshot, f"WITH {HISTORY} SELECT * FROM definitions")[1]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in definitions
    )
    waves = {
        (row.db.lower(), row.object.lower()): int(row.ddl_output.split()[-1])
        for row in rows
        if row.result != "Failure"
    }
    assert {row.result for row in rows} == {STAGED, "Failure"}
    dependencies = [
        dep
        for dep in run_sql(tiny_snapshot, DEFINITION_REFERENCES)[1]
        if dep[:2] in waves
    ]
    assert dependencies
    assert all(waves[dep[2:4]] < waves[dep[:2]] for dep in dependencies)


def test_staged_release_runs_in_spark_except_for_view_type_mismatches(
    spark, tiny_snapshot, tmp_path
):
    snapshot = Snapshot(spark, tiny_snapshot)
    session = spark.newSession()
    stage_release(snapshot.history, "lake", str(tmp_path), snapshot.databases)
    staged_rows = (
        spark.read.parquet(str(tmp_path / "statements")).orderBy("wave").collect()
    )
    failed_names = []
    for row in staged_rows:
        session.sql(f"CREATE SCHEMA IF NOT EXISTS `{row.target_db}`")
        try:
            session.sql(row.ddl_output)
        except AnalysisException as error:
            has_failed_dependency = any(
                f"`{name}`" in error.getMessage().lower() for name in failed_names
            )
            assert (
                "TYPE" in error.getCondition() or has_failed_dependency
            ), row.ddl_output
            failed_names.append(row.target_name)
    assert len(failed_names) <= 0.02 * len(staged_rows)


def test_release_excludes_routines_and_views_with_invalid_columns(spark, tmp_path):
    def make_view_row(name, body):
        return logged(
            name, object_type="view", ddl_output=f"CREATE VIEW db.{name} AS {body};"
        )

    error_prefix = deployment.BAD_VIEW
    expected = {
        logged("t", ddl_output="CREATE TABLE db.t (a INT, b INT)"): None,
        make_view_row("whole", "SEL * FROM db.t"): None,
        make_view_row("typo", "SEL x.a FROM db.whole x WHERE x.c = 1"): (
            error_prefix + "reads an unknown column: db.whole.c"
        ),
        make_view_row("uneven", "SEL a FROM db.t MINUS SEL * FROM db.whole"): (
            error_prefix + "combines SELECTs with different numbers of columns."
        ),
        make_view_row("twice", "SEL a, b AS a FROM db.t"): error_prefix
        + "has two columns of one name.",
        make_view_row("above", "SEL a FROM db.typo"): deployment.HELD_UP,
        logged(
            "m", object_type="macro", ddl_output="CREATE MACRO db.m AS (DEL db.t;);"
        ): (deployment.IS_SCRIPT),
    }
    log = stage_release(make_history_df(spark, expected), "lake", str(tmp_path))
    assert to_multiset(log.select("object", "error_message")) == to_multiset(
        (r[1], e) for r, e in expected.items()
    )


def test_only_deployable_statements_are_sent_to_target(spark, history, tmp_path):
    def make_view_row(name, source, hours=0):
        ddl = f"CREATE VIEW db.x AS SEL * FROM {source};"
        return logged(name, hours, object_type="view", ddl_output=ddl)

    expected = {
        make_view_row("base", "elsewhere"): None,
        make_view_row("top", "db.base"): None,
        make_view_row("refused", "db.base"): "no space",
        make_view_row("after_refused", "db.refused"): deployment.HELD_UP,
        make_view_row("long_after_refused", "db.after_refused"): deployment.HELD_UP,
        make_view_row("hen", "db.egg"): deployment.HELD_UP,
        make_view_row("egg", "db.hen"): deployment.HELD_UP,
        make_view_row("orphan", "db.gone"): deployment.LACKS_OBJECT + "db.gone",
        make_view_row("broken", "db.base SAMPLE 5"): deployment.NOT_CONVERTED,
        make_view_row("a_b", "elsewhere", hours=1): None,
        make_view_row("a b", "elsewhere"): deployment.NAME_TAKEN,
        make_view_row("after_loser", 'db."a b"'): deployment.HELD_UP,
    }
    history.append(make_history_df(spark, expected))
    database = FakeDatabase(tmp_path, {"`refused`": RuntimeError("no space")})
    report = deploy(
        history, ConnectedTarget("lake", database.connector(max_sessions=1))
    )

    outcomes = history.rows_of(report.run).select("object", "catalog", "error_message")
    assert to_multiset(outcomes) == to_multiset(
        (row[1], "lake", error) for row, error in expected.items()
    )
    assert (report.objects, report.failures) == (12, 9)
    sent = [statement.split("`")[-2:][0] for statement in database.statements()]
    assert sent == ["db", "a_b", "base", "refused", "SELECT 1", "top"]


def test_dependency_graph_is_pruned_to_edges_that_affect_waves(
    spark, tmp_path, monkeypatch
):
    def make_definition_row(object_type, name, body):
        ddl = f"CREATE {object_type} db.{name} {body};"
        return logged(name, object_type=object_type, ddl_output=ddl)

    rows = [make_definition_row("table", f"t{n}", "(a INT)") for n in range(10)]
    rows += [
        make_definition_row("macro", f"m{n}", f"AS (DEL db.t{n};)") for n in range(10)
    ]
    rows.append(make_definition_row("view", "v", "AS SEL t.a FROM db.t0 t"))
    graph_sizes = []
    original_propagate = deployment.propagate

    def propagate_spy(nodes, edges, rule):
        graph_sizes.append((nodes.count(), edges.count()))
        return original_propagate(nodes, edges, rule)

    monkeypatch.setattr(deployment, "propagate", propagate_spy)
    log = stage_release(make_history_df(spark, rows), "lake", str(tmp_path))
    assert to_multiset(
        log.select("object", "ddl_output", "error_message")
    ) == to_multiset(
        [(f"t{n}", "-- to be created in wave 0", None) for n in range(10)]
        + [(f"m{n}", None, deployment.IS_SCRIPT) for n in range(10)]
        + [("v", "-- to be created in wave 1", None)]
    )
    assert graph_sizes == [(2, 1)]


def test_common_type_lookup_matches_conversion_rules(spark, monkeypatch):
    suffixes = ["", "(9) NOT NULL", " FORMAT 'x'", "$", "S", "\nWITH TIME ZONE"]
    rows = [
        (f" {type_name}{suffix}",)
        for type_name in translation.COMMON_TYPES
        for suffix in suffixes
    ]
    declarations = spark.createDataFrame(rows, "text string")
    lookup_result = declarations.select("text", translation.spark_type(F.col("text")))
    monkeypatch.setattr(translation, "COMMON_TYPES", {"no type": "none"})
    assert to_multiset(lookup_result) == to_multiset(
        declarations.select("text", translation.spark_type(F.col("text")))
    )
