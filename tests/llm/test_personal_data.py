"""All addresses and numbers in this module are synthetic test data."""

import random
import re

from schemaferry.llm.personal_data import find_personal_data, mask_personal_data
from schemaferry.llm.queries import read_table
from tests.llm.corpus import collect_by_id, documents, text
from tests.support import to_multiset, get_executed_plan, make_df


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    addends = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(addends) % 10 == 0


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
]


def brute_force_spans(content):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, is_valid) in enumerate(RULES)
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def collect_discovered_values(spark, texts, seeds=None):
    spans_by_id = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts)), seeds), "spans"
    )
    return {
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, spans in spans_by_id.items()
        for span in spans
        if not span.is_seed
    }


def test_seed_spans_match_reference_regexes(spark):
    parts = [
        "a@b.example",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 555-0100",
        "😀",
    ]
    parts += ["192.0.2.1", "256.1.1.1", "0001.2.3.4", "9" * 30, *"éx7 \n.-+@_%  "]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "+41111111111114"]
    result = find_personal_data(documents(spark, enumerate(texts)))
    seeds = {
        i: [s[:3] for s in spans if s.is_seed]
        for i, spans in collect_by_id(result, "spans").items()
    }
    assert seeds == {
        doc_id: brute_force_spans(content) for doc_id, content in enumerate(texts)
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_patterns_discover_identifiers_over_two_iterations(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(12)]
    texts = [
        f"{text(n, 3)}. Call me on +1 202 555 01{n:02d} {text(n, 2)}" for n in range(40)
    ]
    texts += [f"call me on {number} {text(number, 2)}" for number in local_numbers]
    texts += [f"Our hotline: {number}" for number in [*local_numbers, "55.50.199"]]
    texts += [
        "It weighs 123456 grams",
        "call me on Monday",
        "Order 555-0177 has shipped",
    ]
    assert collect_discovered_values(spark, texts) == {
        (number, "phone") for number in [*local_numbers, "55.50.199"]
    }


def test_learns_from_custom_seeds_but_not_from_duplicates_or_near_matches(spark):
    staff_ids = [f"EMP-{n:05d}" for n in range(9)]
    texts = [f"staff number {number}." for number in staff_ids]
    texts += ["write to a@b.example now"] * 50 + ["write to room-123456 now"]
    texts += [f"seen at 192.0.2.{n}" for n in range(8)] + [
        f"seen at 999.0.2.{n}" for n in range(8)
    ]
    seeds = make_df(
        spark,
        "value string, kind string",
        [(number, "staff") for number in staff_ids[:8]],
    )
    discovered = collect_discovered_values(
        spark, [*texts, "seen at gate-123456"], seeds
    )
    assert discovered == {(number, "staff") for number in staff_ids}


def test_discovers_all_access_tokens_when_seeded_with_half(spark, sample_snapshot):
    docs = read_table(spark, sample_snapshot, "documents")
    texts = collect_by_id(docs, "text")
    tokens = sorted(
        set(re.findall(r'token = "([0-9a-f]{40})"', "\n".join(texts.values())))
    )
    seeds = make_df(
        spark, "value string, kind string", [(token, "token") for token in tokens[::2]]
    )
    discovered = {
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, spans in collect_by_id(
            find_personal_data(docs, seeds), "spans"
        ).items()
        for span in spans
        if not span.is_seed
    }
    assert len(tokens) > 10 and discovered == {(token, "token") for token in tokens}


def test_masking_handles_edge_cases(spark):
    long_runs = f"{'a' * 200_000} {'1' * 100_000} x{'.y' * 50_000} {'1 ' * 50_000}é"
    cases = [
        (1, "é😀 a@b.example, 192.0.2.1!", "é😀 <EMAIL>, <IP>!"),
        (1, "é😀 a@b.example, 192.0.2.1!", "é😀 <EMAIL>, <IP>!"),
        (1, "x a@192.0.2.1 y", "x <EMAIL> y"),
        (None, "4111111111111111", "<CARD>"),
        (2, "4111111111111112 in 2024", "4111111111111112 in 2024"),
        (3, None, None),
        (4, "", ""),
        (5, f"{long_runs} a@b.example", f"{long_runs} <EMAIL>"),
        (6, "é a@b.example " * 20_000, "é <EMAIL> " * 20_000),
    ]
    masked = mask_personal_data(documents(spark, [case[:2] for case in cases]))
    assert to_multiset(masked) == to_multiset(
        documents(spark, [case[::2] for case in cases])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
