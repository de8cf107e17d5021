"""Spelling suggestions for list entries, without a cross join of entries and objects.

In small databases, each entry is compared with every object. In large ones, entries within one
edit of an object name are matched first, and only the remainder go through the two-edit search.

Each object name is split into segments. Two edits can affect at most two segments, so the text
before, between and after those two must appear unchanged in the misspelling. A hash of that
unchanged text (the signature) is the join key, and edit distance is computed only for the joined
pairs, with no false negatives. This follows Pass-Join (Li, Deng, Wang and Feng, VLDB 2011).

Numbered or dated names differ in just one or two segments, so many of them can share a signature.
For these hot signatures, a name and an entry are paired only if their edited segments become
equal after deleting up to two characters from each.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.model import WILDCARD
from schemaferry.operators.inventory import normalize_dictionary
from schemaferry.operators.lists import parse_entries
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import (
    materialize,
    materialize_counting,
    get_shuffle_partitions,
)

MAX_DISTANCE = 2

# With six segments, a signature covers two thirds of a name, which is more than the common
# prefixes and suffixes that naming conventions produce.
_NUM_SEGMENTS = 6
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))

# Possible length changes of the two edited segments, in characters.
_ZERO_LENGTH_DELTAS = [(0, 0)]
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    for second in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    if abs(first) + abs(second) <= MAX_DISTANCE
]

# Maximum Bloom filter size in 64-bit words, regardless of the number of list entries.
_FILTER_WORDS = 2**20


def suggest_names(
    entries: DataFrame, dictionary: DataFrame, max_block_size: int = 500
) -> DataFrame:
    """Suggest the closest object in the same database for each unmatched, non-wildcard entry.

    Returns (db, name, suggestion, distance). Distance is case-insensitive and ties go to the name
    that sorts first. Suggestion and distance are null if no object is within two edits.
    ``max_block_size`` is the number of names per database or signature above which a block is
    split further; it does not affect the results.
    """
    objects = normalize_dictionary(dictionary).select(
        "db", F.col("object").alias("name")
    )
    unmatched = materialize(
        parse_entries(entries)
        .where(F.col("name") != WILDCARD)
        .select("db", "name")
        .distinct()
        .join(objects, ["db", "name"], "left_anti")
    )
    candidates = materialize(
        _filter_to_entry_databases(unmatched, objects.toDF("db", "suggestion"))
    )
    large_dbs, counts = materialize_counting(
        candidates.groupBy("db").count().where(F.col("count") > max_block_size),
        large=F.lit(True),
    )
    small_db_candidates = join_skewed(candidates, large_dbs, ["db"], "left_anti")
    best = _select_best_suggestions(join_skewed(unmatched, small_db_candidates, ["db"]))
    if counts["large"]:
        best = best.union(
            _search_by_signature(
                _filter_to_entry_databases(large_dbs, unmatched),
                candidates,
                max_block_size,
            )
        )
    return unmatched.join(best, ["db", "name"], "left").select(
        "db", "name", "best.suggestion", "best.distance"
    )


def _search_by_signature(
    unmatched: DataFrame, candidates: DataFrame, max_block_size: int
) -> DataFrame:
    """Find the ``best`` suggestions with signature joins, where comparing all pairs is too costly."""
    near_matches = materialize(
        _select_best_suggestions(
            _find_single_edit_pairs(
                unmatched, _filter_to_entry_databases(unmatched, candidates)
            )
        )
    )
    remaining = materialize(unmatched.join(near_matches, ["db", "name"], "left_anti"))
    return near_matches.union(
        _select_best_suggestions(
            _find_candidate_pairs(
                remaining,
                _filter_to_entry_databases(remaining, candidates),
                max_block_size,
            )
        )
    )


def _filter_to_entry_databases(entries: DataFrame, objects: DataFrame) -> DataFrame:
    return join_skewed(objects, entries.select("db").distinct(), ["db"], "left_semi")


def _select_best_suggestions(pairs: DataFrame) -> DataFrame:
    """Return the ``best`` suggestion for each entry that has one within ``MAX_DISTANCE``."""
    distance = F.levenshtein(F.lower("name"), F.lower("suggestion"), MAX_DISTANCE)
    return (
        pairs.withColumn("distance", distance)
        .where("distance >= 0")
        .groupBy("db", "name")
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    )


def _find_single_edit_pairs(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (db, name, suggestion) pairs within one edit, so most entries skip the full search.

    Such names have the same prefix and suffix around a gap of at most one character. However
    similar the names are, the number sharing a signature is bounded by the alphabet size.
    """

    def generate_gap_signatures(names: DataFrame, column: str) -> DataFrame:
        text, position = F.lower(column), F.col("place")
        prefix = F.left(text, position)
        suffix = F.substr(text, position + F.col("gap") + 1)
        return (
            names.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(text))))
            .withColumn("gap", F.explode(F.lit([0, 1])))
            .select("db", column, F.xxhash64("db", prefix, suffix).alias("signature"))
        )

    entry_signatures = materialize(
        generate_gap_signatures(_repartition_for_explode(unmatched), "name")
    )
    candidate_signatures = _prefilter_by_signature(
        generate_gap_signatures(_repartition_for_explode(candidates), "suggestion"),
        entry_signatures,
    )
    return entry_signatures.join(
        candidate_signatures.hint("merge"), ["db", "signature"]
    )


def _prefilter_by_signature(
    candidate_signatures: DataFrame, entry_signatures: DataFrame
) -> DataFrame:
    """Filter candidates by ``signature`` without shuffling them, allowing a few false positives.

    Each name produces dozens of signatures, and few match an entry. The entry signatures may be
    too large to broadcast, so a Bloom filter of bounded size is broadcast instead.
    """
    word_index = F.pmod(F.shiftright("signature", 18), _FILTER_WORDS)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(signature, {shift}) & 63))"
        for shift in (0, 6, 12)
    ]
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = entry_signatures.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return candidate_signatures.join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    )


def _find_candidate_pairs(
    unmatched: DataFrame, candidates: DataFrame, max_block_size: int
) -> DataFrame:
    """Return all (db, name, suggestion) pairs within ``MAX_DISTANCE``, plus a few false positives."""
    entry_signatures = materialize(
        _generate_segment_signatures(
            _repartition_for_explode(unmatched), "name", _LENGTH_DELTAS
        ).distinct()
    )
    distinct_signatures = entry_signatures.select("signature").distinct()
    prefiltered = _prefilter_by_signature(
        _generate_segment_signatures(
            _repartition_for_explode(candidates), "suggestion", _ZERO_LENGTH_DELTAS
        ),
        entry_signatures,
    )
    candidate_signatures = materialize(
        join_skewed(prefiltered, distinct_signatures, ["signature"], "left_semi")
    )
    hot_signatures, counts = materialize_counting(
        candidate_signatures.groupBy("signature")
        .count()
        .where(F.col("count") > max_block_size),
        crowds=F.lit(True),
    )
    if not counts["crowds"]:
        return _join_on_signature(entry_signatures, candidate_signatures)

    unskewed_candidates = join_skewed(
        candidate_signatures, hot_signatures, ["signature"], "left_anti"
    )
    skewed_sides = [
        _with_deletion_signatures(
            join_skewed(side, hot_signatures, ["signature"], "left_semi")
        )
        for side in (entry_signatures, candidate_signatures)
    ]
    return _join_on_signature(entry_signatures, unskewed_candidates).unionByName(
        _join_on_signature(*skewed_sides)
    )


def _join_on_signature(
    entry_signatures: DataFrame, candidate_signatures: DataFrame
) -> DataFrame:
    """Join on signature, keeping pairs whose edited segments are within ``MAX_DISTANCE``."""
    candidates = candidate_signatures.withColumnRenamed("spoiled", "original")
    return (
        join_skewed(entry_signatures, candidates, ["db", "signature"])
        .where(F.levenshtein("spoiled", "original", MAX_DISTANCE) >= 0)
        .select("db", "name", "suggestion")
    )


def _generate_segment_signatures(
    names: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Split each name for every combination of edited segment pair and ``length_deltas``.

    ``signature`` hashes the unchanged text; ``spoiled`` concatenates the two edited segments.
    """
    first, second, first_delta, length = map(
        F.col, ["first", "second", "first_growth", "length"]
    )
    total_delta = first_delta + F.col("second_growth")

    def get_segment_start(segment: Column) -> Column:
        return (segment * length / _NUM_SEGMENTS).cast("int")

    offsets = {
        "first_start": get_segment_start(first),
        "first_end": get_segment_start(first + 1) + first_delta,
        "second_start": get_segment_start(second) + first_delta,
        "second_end": get_segment_start(second + 1) + total_delta,
        "text_end": length + total_delta,
    }
    bounds = pairwise([F.lit(0), *map(F.col, offsets)])
    substrings = [F.substring("text", start + 1, end - start) for start, end in bounds]
    signature = F.xxhash64("db", length, first, second, *substrings[0::2]).alias(
        "signature"
    )
    return (
        names.withColumn("text", F.lower(column))
        .select("*", _explode_pairs(_EDITED_SEGMENT_PAIRS, "first", "second"))
        .select("*", _explode_pairs(length_deltas, "first_growth", "second_growth"))
        .withColumn("length", F.length("text") - total_delta)
        .withColumns(offsets)
        .select("db", column, signature, F.concat(*substrings[1::2]).alias("spoiled"))
    )


def _with_deletion_signatures(names: DataFrame) -> DataFrame:
    """Refine ``signature`` with each way of deleting up to two characters from ``spoiled``."""
    variants = _repartition_for_explode(names).withColumns(
        {"place": F.lit(0), "rest": F.col("spoiled")}
    )
    for _ in range(MAX_DISTANCE):
        # The position after the last character means no deletion.
        positions = F.explode(F.sequence("place", F.length("rest")))
        shortened = F.overlay("rest", F.lit(""), F.col("place") + 1, 1)
        variants = variants.withColumn("place", positions).withColumn("rest", shortened)
    hashed_variants = variants.withColumn("signature", F.xxhash64("signature", "rest"))
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it could
    # wrongly choose a broadcast.
    return hashed_variants.select(names.columns).hint("merge")


def _repartition_for_explode(names: DataFrame) -> DataFrame:
    """Spread rows across all shuffle partitions before exploding them."""
    return names.repartition(get_shuffle_partitions(names.sparkSession), *names.columns)


def _explode_pairs(pairs: list[tuple[int, int]], left: str, right: str) -> Column:
    structs = [F.struct(F.lit(a).alias(left), F.lit(b).alias(right)) for a, b in pairs]
    return F.inline(F.array(structs))
