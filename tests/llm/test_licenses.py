import random
import re

from schemaferry.llm.license_rules import RULES, Evidence, LicenseRule
from schemaferry.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, documents, text
from tests.support import to_multiset, get_executed_plan

STATEMENTS = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa"},
    "https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd"},
    "the GNU General Public License, version 3.": {"gpl-3"},
    "GNU Lesser GPL v2.1": {"lgpl-2.1"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    "AGPLv3 or MPL-2.0": {"agpl-3", "mpl-2"},
    "TOUS DROITS RÉSERVÉS": {"all-rights-reserved"},
    "The origin of this software must not be misrepresented;": {"zlib"},
    "Er kam mit dem Apache zur cc-Konferenz.": set(),
}


def tokenize(content):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").lower())


def brute_force_matches(content, rules):
    """Apply every rule to the full text without keyword prefiltering; resolve overlaps pairwise."""
    normalized = " ".join(["", *tokenize(content), ""])
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            index,
            rule,
        )
        for index, (rule, pattern) in enumerate(rules)
        for match in pattern.finditer(normalized)
    ]

    def suppresses(other, match):
        (other_start, other_end, other_index, other_rule), (start, end, index, rule) = (
            other,
            match,
        )
        if other_rule.pinned or rule.pinned or other == match:
            return False
        if other_rule.evidence == rule.evidence:
            return (
                other_start <= start
                and end <= other_end
                and ((other_start, other_end) != (start, end) or other_index < index)
            )
        return (
            other_rule.evidence > rule.evidence
            and other_start < end
            and start < other_end
        )

    unsuppressed = [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return sorted((start, end, rule.label) for start, end, _, rule in unsuppressed)


def assert_equals_brute_force(spark, texts, rules):
    compiled = [(rule, re.compile(f" (?:{rule.pattern})(?= )")) for rule in rules]
    detections = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), rules), "detections"
    )
    expected = {
        doc_id: brute_force_matches(content, compiled)
        for doc_id, content in enumerate(texts)
    }
    assert {
        doc_id: [hit[:3] for hit in hits] for doc_id, hits in detections.items()
    } == expected


def test_every_rule_pattern_contains_its_keyword():
    assert len(RULES) > 300
    assert [rule for rule in RULES if rule.keyword not in tokenize(rule.pattern)] == []


def test_labels_license_statements_without_python_udfs(spark):
    result_df = scan_licenses(documents(spark, enumerate(STATEMENTS)))
    detections = collect_by_id(result_df, "detections")
    assert {
        s: {hit.label for hit in detections[n]} for n, s in enumerate(STATEMENTS)
    } == STATEMENTS
    assert not re.search("EvalPython|MapIn", get_executed_plan(result_df))


def test_default_rules_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [*STATEMENTS, "cc by", "nc", "naïve", "x_y", "\n", "gpl", "2"]
    texts = [" ".join(rng.choices(fragments, k=6)) for _ in range(80)]
    assert_equals_brute_force(spark, texts, RULES)


def test_overlap_resolution_matches_pairwise_comparison(spark):
    rng = random.Random(6)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(24)]
    rules = [
        LicenseRule(
            f"r{n}",
            words[0],
            " ".join(words),
            rng.choice(list(Evidence)),
            pinned=n == 0,
        )
        for n, words in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abc", k=15)) for _ in range(60)]
    assert_equals_brute_force(spark, texts, rules)


def test_scan_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc by"),
        (3, "cc by"),
        (3, "é, cc by"),
    ]
    rows.append((4, f"{text(1, 200_000)} {'cc by ' * 5000}"))
    result_df = scan_licenses(documents(spark, rows))
    first_word_expr = "get(detections, 0).first_word"
    summary_df = result_df.selectExpr(
        "doc_id", "n_words", "size(detections)", first_word_expr
    )
    expected = [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (None, 2, 1, 0),
        (3, 2, 1, 0),
        (3, 3, 1, 1),
    ]
    assert to_multiset(summary_df) == to_multiset(
        [*expected, (4, 210_000, 5000, 200_000)]
    )
    assert scan_licenses(documents(spark, [])).count() == 0
