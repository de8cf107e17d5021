import re
from pathlib import Path

import pytest

from schemaferry.cli import main
from schemaferry.model import HISTORY_SCHEMA
from schemaferry.queries.index import all_queries
from schemaferry.sources.list_files import read_list
from tests.support import to_multiset, failure, logged, write_parquet

# Fake client module for a source database with one table. The credentials are dummy values.
FAKE_CLIENT_SOURCE = """
class Session:
    description = [("column",)]

    def __init__(self, host):
        self.host = host

    def cursor(self):
        return self

    def execute(self, statement):
        answers = {
            "DatabasesV": [("shop", "D", "root")],
            "'T'": [("shop", "t", "T", None, None)],
            "SHOW": [(f"{statement} on {self.host}",)],
        }
        self.rows = next((rows for key, rows in answers.items() if key in statement), [])

    def fetchall(self, size=None):
        rows, self.rows = self.rows, []
        return rows

    fetchmany = fetchall

    def close(self):
        pass


def connect(host, user, password):
    assert (user, password) == ("reader", "made-up")
    return Session(host)
"""

# The same source database, accessed through a JDBC bridge.
FAKE_JDBC_BRIDGE_SOURCE = f"""{FAKE_CLIENT_SOURCE}

def connect(class_name, url, properties, jars):
    assert properties == dict(user="reader", password="made-up", mode="x")
    return Session(" ".join([class_name, url, *jars]))
"""


@pytest.fixture
def run(spark, history, capsys):
    """Return a function that runs a CLI command against the test history and returns its stdout."""

    def run_command(name, *args):
        main([name, "--history", str(history.name), *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_migration(spark, history, run, tiny_snapshot, tmp_path):
    source_args = ["--snapshot", tiny_snapshot]
    assert run("extract", *source_args).startswith("ddl_extraction pass 0: ")
    assert run("extract", *source_args).startswith("ddl_extraction pass 1: ")

    run("export-retry-list", "--out", tmp_path / "retry")
    pending_count = read_list(spark, str(tmp_path / "retry")).count()
    output = run("extract", *source_args, "--include", tmp_path / "retry")
    assert output.startswith(f"ddl_extraction pass -1: {pending_count} objects")

    scripts_dir = run("export-scripts", "--out", tmp_path / "scripts").strip()
    assert any(Path(scripts_dir).glob("db=*/part-*"))
    assert "Staged" in run("deploy", "--catalog", "lake", "--out", tmp_path / "release")
    assert history.read().where("process = 'ddl_apply'").isEmpty()
    assert "files became" in run("compact")
    assert "ddl_extraction" in run("preview")

    run("snapshot", *source_args, "--out", tmp_path / "saved")
    main(
        [
            "query",
            "pass_summary",
            str(tmp_path / "saved"),
            "--out",
            str(tmp_path / "summary"),
        ]
    )
    summary = spark.read.parquet(str(tmp_path / "summary"))
    assert to_multiset(
        summary.select("process", "pass_number", "row_count")
    ) == to_multiset(history.read().groupBy("process", "pass_number").count())


def test_ingest_watch_audit_and_archive_commands(history, run, tmp_path, capsys):
    rows = [failure("a"), logged("a", 1, pass_number=1), logged("*")]
    write_parquet(tmp_path / "inbox" / "rows.parquet", HISTORY_SCHEMA, rows * 2)
    run("ingest", "--inbox", tmp_path / "inbox", "--state", tmp_path / "ingest")
    assert to_multiset(history.read()) == to_multiset(rows)

    main(
        [
            "watch",
            "status",
            "--inbox",
            str(tmp_path / "inbox"),
            "--state",
            str(tmp_path / "view"),
        ]
    )
    assert capsys.readouterr().out.count("Success") == 2
    assert "bad_name" in run("audit", "--out", tmp_path / "audit")
    assert "no longer used" in run("archive", "--before", "2024-04-01")
    assert to_multiset(history.read()) == to_multiset(rows[1:])


def test_client_module_gets_credentials_from_environment(
    spark, history, run, tmp_path, monkeypatch
):
    (tmp_path / "one_table_client.py").write_text(FAKE_CLIENT_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "one_table_client.py"))
    source_args = ["--client", "one_table_client", "--connect", "host=north"]
    monkeypatch.setenv("SCHEMAFERRY_SOURCE_USER", "reader")
    monkeypatch.delenv("SCHEMAFERRY_SOURCE_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="set SCHEMAFERRY_SOURCE_PASSWORD"):
        run("extract", *source_args)

    monkeypatch.setenv("SCHEMAFERRY_SOURCE_PASSWORD", "made-up")
    run("extract", *source_args)
    assert to_multiset(history.read().select("ddl_output")) == to_multiset(
        [('SHOW table shop."t" on north',)]
    )


def test_extracts_with_jdbc_driver_jar(spark, history, run, tmp_path, monkeypatch):
    (tmp_path / "one_table_bridge.py").write_text(FAKE_JDBC_BRIDGE_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "one_table_bridge.py"))
    monkeypatch.setenv("SCHEMAFERRY_SOURCE_USER", "reader")
    monkeypatch.setenv("SCHEMAFERRY_SOURCE_PASSWORD", "made-up")
    source_args = "--jdbc-class a.B --jdbc-url jdbc:a --jdbc-jar a.jar --jdbc-jar b.jar --jdbc mode=x"
    run("extract", *source_args.split(), "--jdbc-bridge", "one_table_bridge")
    assert (
        history.read().first().ddl_output
        == 'SHOW table shop."t" on a.B jdbc:a a.jar b.jar'
    )


def test_rejects_include_list_in_resume_mode(run, tiny_snapshot):
    with pytest.raises(SystemExit, match="does not go with"):
        run(
            "extract",
            "--snapshot",
            tiny_snapshot,
            "--mode",
            "resume",
            "--include",
            "list.csv",
        )


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == set(all_queries())


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
