"""Licence detection in text, using only built-in Spark functions."""

import json
import operator
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemaferry.llm.columns import document_key, split_with_matches
from schemaferry.llm.license_rules import RULES, Evidence, LicenseRule

CONFIDENCE = {
    Evidence.HINT: 0.3,
    Evidence.NAME: 0.8,
    Evidence.WORDING: 0.95,
    Evidence.TAG: 1.0,
}

# A word is a run of digits, a-z and non-ASCII characters.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]++"
_RULE_SCHEMA = "rule int, label string, keyword string, pattern string, evidence int, pinned boolean"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections`` (sorted by position) for each document.

    A detection has ``first_word`` and ``end_word`` (zero-based, end exclusive), ``label``,
    ``confidence`` and ``pinned``. It is suppressed if it overlaps a match with stronger evidence or
    is contained in one with equal evidence. Ties on identical spans go to the earlier rule.

    Texts are read once and never shuffled. A null text has no words and no detections. Duplicate
    rows produce one output row; distinct rows with the same id or a null id are scanned separately.
    """
    is_detection = F.col("rule").isNotNull() & (F.col("pinned") | ~_is_suppressed())
    confidence_map = F.create_map(
        *(F.lit(x) for e, c in CONFIDENCE.items() for x in (int(e), c))
    )
    detection = F.struct(
        "first_word",
        "end_word",
        "label",
        confidence_map[F.col("evidence")].alias("confidence"),
        "pinned",
    )
    return (
        _find_rule_matches(docs, rules)
        .withColumn("detection", F.when(is_detection, detection))
        .groupBy("document", "n_words")
        .agg(F.sort_array(F.collect_list("detection")).alias("detections"))
        .select("document.doc_id", "n_words", "detections")
    )


def _find_rule_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return all matches with word offsets. Unmatched documents get a row with a null ``rule``."""
    rules_df = _build_rule_table(docs.sparkSession, rules)
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
    )

    # Each word is preceded by exactly one space, so counting spaces gives a substring's word count.
    def count_words(col_name: str) -> Column:
        return F.octet_length(col_name) - F.octet_length(
            F.replace(col_name, F.lit(" "))
        )

    candidates_df = (
        docs.select(document_key().alias("document"), words.alias("words"))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.concat_ws(" ", F.lit(""), "words", F.lit("")).alias("line"),
            F.array_intersect("words", keywords).alias("keywords"),
        )
        .withColumn("keyword", F.explode_outer("keywords"))
        .join(F.broadcast(rules_df), "keyword", "left")
    )
    pieces = F.posexplode_outer(split_with_matches(F.col("line"), F.col("pattern")))
    match = F.struct(
        *("rule", "label", "evidence", "pinned", "number"),
        count_words("piece.gap").alias("skipped"),
        count_words("piece.match").alias("length"),
    )
    match_window = Window.partitionBy("document", "rule").orderBy("number")
    return (
        candidates_df.select("*", pieces.alias("number", "piece"))
        .select(
            "document",
            "n_words",
            F.when(F.col("piece.match").isNotNull(), match).alias("m"),
        )
        .distinct()
        .select("document", "n_words", "m.*")
        .repartition("document")
        .withColumn(
            "end_word", F.sum(F.col("skipped") + F.col("length")).over(match_window)
        )
        .withColumn("first_word", F.col("end_word") - F.col("length"))
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[LicenseRule]) -> DataFrame:
    """Build the rules DataFrame from a plan literal, so executors need no Python workers."""
    rows = [
        {**asdict(rule), "rule": rule_id, "pattern": f" (?:{rule.pattern})(?= )"}
        for rule_id, rule in enumerate(rules)
    ]
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{_RULE_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _is_suppressed() -> Column:
    """Return whether a match is suppressed by another match in the same document.

    Scans the matches in both directions, with a running bound for each evidence level.
    """
    start = F.col("first_word")
    end = F.col("end_word")
    evidence = F.col("evidence")
    doc_window = Window.partitionBy("document")
    preceding_window = doc_window.orderBy(start, end.desc(), "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reverse_window = doc_window.orderBy(start.desc())
    conditions = []
    for level in map(int, Evidence):
        is_equal = (evidence == level) & ~F.col("pinned")
        is_stronger = (evidence > level) & ~F.col("pinned")
        is_contained = F.max(F.when(is_equal, end)).over(preceding_window) >= end
        has_left_overlap = (
            F.max(F.when(is_stronger, end)).over(preceding_window) > start
        )
        has_right_overlap = F.min(F.when(is_stronger, start)).over(reverse_window) < end
        conditions.append(
            is_equal & (is_contained | has_left_overlap | has_right_overlap)
        )
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))
