"""Detect and mask personal data (PII) using only built-in Spark functions.

Well-formed email addresses, IP addresses, card numbers and international phone numbers serve as
seeds. Context patterns are learned from the surrounding words, and the reliable ones are used to
discover identifiers that no rule covers, such as a local phone number after "call me on".
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaferry.llm.bootstrap import BootstrapConfig, discover_instances
from schemaferry.llm.columns import document_key, split_with_matches
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _always_true(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class SeedRule:
    """A regex rule whose well-formed matches are seeds if valid and negative examples otherwise."""

    kind: str
    pattern: str
    is_well_formed: Callable[[Column], Column] = _always_true
    is_valid: Callable[[Column], Column] = _always_true


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long input.
SEED_RULES = [
    SeedRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SeedRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_has_valid_octets
    ),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _has_digit_count(14, 19), _passes_luhn),
    SeedRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digit_count(10, 15)),
]

# Candidates for discovery: a token containing a digit or an @, or space-separated digit groups.
_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9_.@+/-])(?=[A-Za-z_.+/-]*+[0-9@])\+?[A-Za-z0-9]++"
    r"(?:[_.@+/-][A-Za-z0-9]++|(?<=[0-9]) [0-9]++)*+"
)
_IDENTIFIER_LENGTH_RANGE = (6, 128)
_CANDIDATE_RULE_INDEX = len(SEED_RULES)
_CONTEXT_CHARS = 48
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, is_seed: boolean>>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` for every row of ``docs``.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, and ``is_seed``,
    which is true if a seed rule found it. Spans are ordered by start, then by rule. Each rule takes
    its leftmost non-overlapping matches and drops the invalid ones, so spans from different rules
    may overlap. Discovered spans never overlap other spans. Null texts have no spans, and duplicate
    rows get identical spans.

    ``seeds`` (``value``, ``kind``) adds known identifiers of any kind, such as employee IDs.
    """
    keys = docs.select(document_key().alias("document"))
    joined = join_skewed(keys, _find_spans(docs, seeds, settings), ["document"], "left")
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return joined.select("document.doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``docs`` with each detected span in ``text`` replaced by its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged into one mask. Texts with no spans (including nulls) and all other
    columns are unchanged. Texts without a digit or an @ are not shuffled.
    """
    candidate_docs = docs.where(_may_contain_identifier()).select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    text, spans = F.col("row.text"), F.col("spans")
    masked = F.when(spans.isNull(), text).otherwise(
        _mask_spans(F.col("wide"), spans, F.col("ends"))
    )
    return (
        join_skewed(
            candidate_docs, _find_spans(docs, seeds, settings), ["document"], "left"
        )
        .withColumn("wide", F.when(spans.isNotNull(), F.encode(text, "UTF-32")))
        .withColumn("ends", F.sort_array(spans["end"]))
        .select(F.inline(F.array(F.col("row").withField("text", masked))))
        .union(docs.where(~_may_contain_identifier()))
    )


def _may_contain_identifier() -> Column:
    return F.col("text").isNotNull() & F.col("text").rlike("[0-9@]")


def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return ``document`` and ``spans`` for each document with at least one span."""
    mentions = materialize(_find_mentions(docs))
    rule_matches = mentions.where(F.col("rule") != _CANDIDATE_RULE_INDEX)
    examples = rule_matches.select("value", "kind")
    if seeds is not None:
        examples = examples.union(seeds.select("value", "kind").dropna())
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
    identifiers = discover_instances(edges, examples, settings).select("value", "kind")

    candidates = mentions.where(F.col("rule") == _CANDIDATE_RULE_INDEX).drop("kind")
    discovered = join_skewed(candidates, identifiers, ["value"])
    spans = rule_matches.where("kind IS NOT NULL").unionByName(discovered)
    span = F.struct(
        "start",
        "end",
        "kind",
        (F.col("rule") != _CANDIDATE_RULE_INDEX).alias("is_seed"),
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )
    return spans.groupBy("document").agg(sorted_spans["span"].alias("spans"))


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds, negative examples and candidates with their offsets and context ``patterns``.

    Only seeds have a non-null ``kind``.
    """
    rule, value = F.col("rule"), F.col("value")
    is_well_formed = F.when(
        rule == _CANDIDATE_RULE_INDEX,
        F.length(value).between(*_IDENTIFIER_LENGTH_RANGE),
    )
    kind = F.when(rule == _CANDIDATE_RULE_INDEX, None)
    for index, seed_rule in enumerate(SEED_RULES):
        is_well_formed = is_well_formed.when(
            rule == index, seed_rule.is_well_formed(value)
        )
        kind = kind.when(
            rule == index, F.when(seed_rule.is_valid(value), seed_rule.kind)
        )
    mentions = _find_rule_matches(docs).where(is_well_formed).withColumn("kind", kind)

    def null_unless_seed(col_name: str) -> Column:
        return F.when(F.col("kind").isNotNull(), F.col(col_name))

    doc_window = Window.partitionBy("document")
    max_prev_seed_end = F.max(null_unless_seed("end")).over(doc_window.orderBy("start"))
    next_seed_start = F.min(null_unless_seed("start")).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (max_prev_seed_end > F.col("start")) | (
        next_seed_start < F.col("end")
    )
    return (
        mentions.withColumn("touches_seed", F.coalesce(overlaps_seed, F.lit(False)))
        .where("kind IS NOT NULL OR NOT touches_seed")
        .select(
            "document",
            "rule",
            "start",
            "end",
            "value",
            "kind",
            _context_patterns().alias("patterns"),
        )
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return every rule match with its offsets and the context ``before`` and ``after`` it."""
    patterns = [*(rule.pattern for rule in SEED_RULES), _IDENTIFIER_PATTERN]
    splits = F.array(
        *(split_with_matches(F.col("text"), F.lit(pattern)) for pattern in patterns)
    )
    gap = F.col("piece.gap")
    pieces = (
        docs.where(_may_contain_identifier())
        .select(document_key().alias("document"), splits.alias("cuts"))
        .select("document", F.posexplode("cuts").alias("rule", "pieces"))
        .where(F.size("pieces") > 1)
        .select("document", "rule", F.posexplode("pieces").alias("number", "piece"))
        .select(
            "document",
            "rule",
            "number",
            F.col("piece.match").alias("value"),
            F.length(gap).alias("skipped"),
            F.left(gap, F.lit(_CONTEXT_CHARS)).alias("opening"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
    )
    match_window = Window.partitionBy("document", "rule").orderBy("number")
    return (
        pieces.repartition("document")
        .withColumn(
            "end", F.sum(F.col("skipped") + F.length("value")).over(match_window)
        )
        .withColumn("after", F.lead("opening").over(match_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .where("value IS NOT NULL")
    )


def _context_patterns() -> Column:
    """Build context patterns from the words on the same line as a mention.

    The patterns are the two preceding words, one word on each side, and the preceding word with
    the mention's word shape.
    """

    def extract_context(col_name: str, pattern: str) -> Column:
        normalized = F.regexp_replace(
            F.regexp_replace(F.lower(col_name), "[0-9]+", "0"), r"\h+", " "
        )
        return F.nullif(F.regexp_extract(normalized, pattern, 0), F.lit(""))

    word, separator = r"[\p{L}0]++", r"[^\p{L}0\v]*+"
    one_before = extract_context("before", rf"{word}{separator}\z")
    two_before = extract_context("before", rf"{word}{separator}{word}{separator}\z")
    one_after = extract_context("after", rf"\A{separator}{word}")
    placeholder = F.lit("{}")
    return F.array_compact(
        F.array(
            F.concat(two_before, placeholder),
            F.concat(one_before, placeholder, one_after),
            F.concat(one_before, F.lit("{"), _word_shape(F.col("value")), F.lit("}")),
        )
    )


def _word_shape(value: Column) -> Column:
    """Return the word shape of a value, e.g. ``a-000`` for ``EMP-123``.

    Hash-like values such as ``9b0c`` become ``xxxx``, since their letter-digit order is random.
    """
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "0")
    is_hash_like = value.rlike("[0-9][A-Za-z]++[0-9]")
    return F.when(is_hash_like, F.regexp_replace(value, "[A-Za-z0-9]", "x")).otherwise(
        shape
    )


def _mask_spans(utf32_text: Column, spans: Column, ends: Column) -> Column:
    """Replace the spans in a text with masks. The input is UTF-32 for constant-time indexing.

    Span starts and ``ends`` are sorted independently, so the unmasked text is exactly the gaps
    between each start and the previous end.
    """

    def slice_text(start: Column, end: Column) -> Column:
        encoded = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

    def render_gap_and_mask(span: Column, index: Column) -> Column:
        prev_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
        mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(
            span["start"] >= prev_end,
            F.concat(slice_text(prev_end, span["start"]), mask),
        )

    suffix = slice_text(F.element_at(ends, -1), F.shiftright(F.length(utf32_text), 2))
    return F.concat_ws("", F.transform(spans, render_gap_and_mask), suffix)
