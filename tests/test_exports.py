from pathlib import Path

import pytest
from pyspark.sql import functions as F

from schemaferry.operators.definitions import get_current_definitions
from schemaferry.operators.lists import get_explicit_objects
from schemaferry.plans.exports import DefinitionsTable, ScriptExport, export_retry_list
from schemaferry.sources.folders import Folder
from schemaferry.sources.list_files import read_list
from tests.support import (
    to_multiset,
    failure,
    make_history_df,
    logged,
    force_multiple_partitions,
    task_totals,
)


def test_index_locates_every_definition_in_its_script(spark, tmp_path):
    ddl_by_object = {("big", f"t{n}"): f"é😀 {n}\r\n\n" * n for n in range(1, 60)}
    ddl_by_object |= {
        (db, "t"): f"text of {db}"
        for db in ["", "../up", "_hid", "a b", "a_b", "在" * 128]
    }
    rows = [
        logged(name, db=db, ddl_output=ddl) for (db, name), ddl in ddl_by_object.items()
    ]
    export = ScriptExport(spark, str(tmp_path))
    with force_multiple_partitions(spark):
        export.write(get_current_definitions(make_history_df(spark, rows)))

    def list_part_files(folder):
        return sorted(Path(export.scripts_folder, f"db={folder}").glob("part-*"))

    actual = {}
    for entry in export.index().collect():
        script = b"".join(
            part_file.read_bytes() for part_file in list_part_files(entry.folder)
        )
        ddl = script[entry.byte_offset :][: entry.byte_length + 2]
        actual[entry.db, entry.object] = ddl.decode()
    assert actual == {key: ddl + "\n\n" for key, ddl in ddl_by_object.items()}
    assert len(list_part_files("big")) > 1


def test_task_result_size_stays_small_with_many_output_folders(spark, tmp_path):
    def measure_result_bytes(num_databases):
        rows = [
            logged(f"t{n}", db=f"{'d' * 100}{n % num_databases}") for n in range(1000)
        ]
        export = ScriptExport(spark, str(tmp_path / str(num_databases)))
        with task_totals(spark) as metrics:
            export.write(get_current_definitions(make_history_df(spark, rows)))
        assert len(list(Path(export.scripts_folder).glob("db=*"))) == num_databases
        return metrics["resultSize"]

    assert measure_result_bytes(1000) - measure_result_bytes(4) < 100_000


def test_scripts_match_on_mounted_and_unmounted_storage(spark, tmp_path, monkeypatch):
    rows = [logged(f"t{n}", db=f"db {n % 3}", ddl_output=f"é {n}\r") for n in range(20)]
    export = ScriptExport(spark, str(tmp_path / "a b%20"))

    def export_and_read_scripts():
        export.write(get_current_definitions(make_history_df(spark, rows)))
        return {
            folder.name: b"".join(
                part_file.read_bytes() for part_file in sorted(folder.iterdir())
            )
            for folder in Path(export.scripts_folder).glob("db=*")
        }

    mounted_scripts = export_and_read_scripts()
    monkeypatch.setattr(Folder, "mounted_path", lambda self: None)
    assert len(mounted_scripts) == 3 and export_and_read_scripts() == mounted_scripts


def test_export_overwrites_previous_output(spark, tmp_path):
    export = ScriptExport(spark, str(tmp_path))
    for db in ("old", "new"):
        export.write(get_current_definitions(make_history_df(spark, [logged(db=db)])))
    assert [entry.db for entry in export.index().collect()] == ["new"]
    assert [folder.name for folder in Path(export.scripts_folder).glob("db=*")] == [
        "db=new"
    ]


def test_retry_list_round_trips_as_include_list(spark, tmp_path):
    names = ['say "x", y', "v.2", "año ", "two\nlines"]
    export_retry_list(
        make_history_df(spark, map(failure, names)), str(tmp_path / "retry")
    )
    objects_df = get_explicit_objects(read_list(spark, str(tmp_path / "retry")))
    assert to_multiset(objects_df) == to_multiset(
        ("db", name, "table") for name in names
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [logged("a", 5, ddl_output="a5"), logged("b", 1, ddl_output="b1")],
        [logged("a", 2, ddl_output="late"), logged("b", 1, ddl_output="b1, greater")],
        [failure("a", 9), logged("b", 9, ddl_output=""), logged("c", 3)],
    ]
    table = DefinitionsTable(spark, str(tmp_path))
    assert table.read().isEmpty()
    merged_rows = []
    for batch in batches + batches[::-1]:
        table.merge(make_history_df(spark, batch))
        merged_rows += batch
        assert to_multiset(table.read()) == to_multiset(
            get_current_definitions(make_history_df(spark, merged_rows))
        )


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    table = DefinitionsTable(spark, str(tmp_path))
    table.merge(make_history_df(spark, [logged("a")]))
    batch_df = make_history_df(spark, [logged("b"), logged("c")]).repartition(2)
    failing_expr = F.when(F.col("object") == "c", F.raise_error("stopped")).otherwise(
        "text"
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge(batch_df.withColumn("ddl_output", failing_expr))
    assert to_multiset(table.read().select("object")) == to_multiset([("a",)])
    table.merge(batch_df)
    assert DefinitionsTable(spark, str(tmp_path)).read().count() == 3


def test_repeated_merges_prune_only_versions_from_same_writer(spark, tmp_path):
    DefinitionsTable(spark, str(tmp_path)).merge(
        make_history_df(spark, [logged("earlier run")])
    )
    table = DefinitionsTable(spark, str(tmp_path))
    for i in range(12):
        table.merge(make_history_df(spark, [logged(str(i))]))
    assert table.read().count() == 13
    assert (
        len(list(tmp_path.iterdir())) <= 5 and (tmp_path / "edition-00000001").exists()
    )
