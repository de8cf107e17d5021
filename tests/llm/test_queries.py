"""Tests for the columns that queries derive from operator output. All addresses are synthetic."""

import hashlib

import pytest
from pyspark.sql.types import StructType

from schemaferry.llm.__main__ import main
from tests.support import to_multiset, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given texts through the CLI."""

    def run_query(query, *texts):
        schema = StructType.fromDDL(
            "doc_id long, text string, spans int, labels int, score int"
        )
        rows = [(doc_id, text, 0, 0, 0) for doc_id, text in enumerate(texts)]
        write_parquet(tmp_path / "documents.parquet", schema, rows)
        main([query, str(tmp_path), str(tmp_path / "out")])
        return to_multiset(spark.read.parquet(str(tmp_path / "out")))

    return run_query


def test_personal_data_reports_counts_and_span_digest(run):
    spans = "email:2:13,ip:4:13,phone:14:29,card:15:29"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert run("personal_data", "😀 a@192.0.2.1 +41111111111114", None) == to_multiset(
        [(0, 1, 1, 1, 1, digest, spans, 0), (1, 0, 0, 0, 0, empty_digest, "", 0)]
    )


def test_license_scan_counts_pinned_phrases_and_reports_all_labels(run):
    texts = [
        "É CC-BY-NC-SA;\nunder THE mit_License, cc by nc",
        "écc by nc, Copyright 2020",
        None,
    ]
    assert run("license_scan", *texts) == to_multiset(
        [
            (0, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.8),
            (1, 5, 0, None, None, "", "copyright", 0.3),
            (2, 0, 0, None, None, "", "", 0.0),
        ]
    )
