"""Tests for column lineage, data flows and renaming, using synthetic DDL (some of it truncated)."""

from schemaferry.operators.data_flows import extract_routine_data_flows
from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.renaming import assign_unique_target_names
from schemaferry.plans.exports import export_renamed
from tests.support import to_multiset, make_df, make_history_df, logged


def view(name, body, hours=0):
    return logged(
        name, hours, object_type="view", ddl_output=f"REPLACE VIEW db.{name} AS {body}"
    )


def test_data_flows_map_write_targets_to_sources(spark):
    ddl = """CREATE MACRO db.m AS ( -- DELETE FROM no.t;
        INS /* a */ INTO A."T;1" SEL EXTRACT(DAY FROM x.d), 'FROM no.t;' FROM a.s x, a.u
            JOIN (SEL 1 FROM A.S WHERE 1 IN (SEL k FROM a.deep)) y ON x.k = y.k;
        DEL a.t; delete from a.t WHERE a.t.k = 1;
        SEL * FROM a.read_only; INSERT INTO undotted SEL 1;
        UPD a.t FROM a.s SET k = a.s.k, j = a.s.j;
        MERGE INTO a.t USING a.s ON a.t.k = a.s.k WHEN MATCHED THEN UPDATE SET k = 1"""
    rows = [
        logged(object_type=object_type, ddl_output=ddl)
        for object_type in ("macro", "macro", "view")
    ]
    flows_df = extract_routine_data_flows(
        get_current_definitions(make_history_df(spark, rows))
    )
    assert to_multiset(
        flows_df.select("action", "target_object", "source_object", "writes")
    ) == to_multiset(
        [
            *(("insert", "t;1", source, 1) for source in ("s", "u", "deep")),
            ("delete", "t", None, 2),
            ("update", "t", "s", 1),
            ("merge", "t", "s", 1),
        ]
    )


def test_renaming_rewrites_only_object_references(spark, tmp_path):
    ddl = """DB."A b".col, db.a_b -- db.a_b
        'db.a_b' x.y "Db"."É#"."""
    rows = [
        logged("A b", ddl_output=ddl),
        logged("a_b", ddl_output="none"),
        logged("é#", db="DB"),
    ]
    result_df = export_renamed(make_history_df(spark, rows), str(tmp_path))
    renamed = {row.object: row[3:] for row in result_df.collect()}
    target_name = renamed["a b"][0]
    assert target_name.startswith("a_b_") and target_name.isidentifier()
    assert renamed == {
        "a b": (
            target_name,
            True,
            f"db.{target_name}.col, db.a_b -- db.a_b\n        'db.a_b' x.y db.__.",
            3,
        ),
        "a_b": ("a_b", False, "none", 0),
        "é#": ("__", False, "text", 0),
    }


def test_suffix_is_regenerated_on_name_collision(spark):
    def get_target_names(*object_names):
        objects_df = make_df(
            spark, "db string, object string", [("db", name) for name in object_names]
        )
        return dict(
            assign_unique_target_names(objects_df)
            .select("object", "target_name")
            .collect()
        )

    colliding_name = get_target_names("a b", "a-b")["a b"]
    target_names = get_target_names("a b", "a-b", colliding_name)
    assert (
        target_names[colliding_name] == colliding_name
        and len(set(target_names.values())) == 3
    )
