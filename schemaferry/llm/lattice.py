"""Subword segmentation with DataFrames: explode substrings, join the vocabulary and run Viterbi.

Summing the scores of a byte-pair encoding (BPE) model would give valid pieces, but not the ones the
model was trained with. Instead, a path's cost is the sorted list of the merges within its pieces,
and costs are compared lexicographically. Greedy BPE always applies the earliest available merge,
so its result is the path with the smallest list, which is exactly the path Viterbi finds.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.llm.pieces import MAX_WORD_CHARS, PieceModel

# Sentinel that ends every cost list, so a path with an extra merge sorts before one without it.
# Decoded as a merge, it removes the boundary at position 0, where no piece ends anyway.
_NO_MORE_MERGES = 2**31 - MAX_WORD_CHARS


def segment_words(
    words_df: DataFrame, model: PieceModel, key: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the token ``ids`` of each ``word``, which must have 1 to ``MAX_WORD_CHARS`` characters.

    ``key`` must uniquely identify a row and include ``word``. Input already partitioned by it is
    not shuffled. Non-key columns are carried on only one exploded row per word.
    """
    start, end = F.col("start"), F.col("end")
    non_key_cols = [name for name in words_df.columns if name not in key]
    edge = F.struct(start, end, _encode_span(start, end).alias("span"), "id", "merges")
    lattices_df = (
        _build_lattice_edges(words_df, model)
        .select(
            *key,
            *(F.when(end == 1, F.col(name)).alias(name) for name in non_key_cols),
            F.when(end > 1, edge).alias("edge"),
        )
        .groupBy(*key)
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in non_key_cols),
            F.collect_list("edge").alias("edges"),
        )
    )
    positions = F.sequence(F.lit(1), F.length("word"))
    merged_boundaries = F.transform(
        _viterbi(F.col("edges"), positions), lambda m: m % MAX_WORD_CHARS
    )
    paths_df = lattices_df.withColumn(
        "ends", F.array_except(positions, merged_boundaries)
    )
    return paths_df.select(*words_df.columns, _path_to_token_ids(model).alias("ids"))


def _build_lattice_edges(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return a row per multi-character piece in each word, plus one per word with ``end`` = 1."""
    max_piece_len = pc.max(pc.utf8_length(model.table["piece"])).as_py()
    start, end = F.col("start"), F.col("end")
    starts = F.sequence(
        F.greatest(end - max_piece_len, F.lit(0)), F.greatest(end - 2, F.lit(0))
    )
    return (
        words_df.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(starts))
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(
            F.broadcast(words_df.sparkSession.createDataFrame(model.table)),
            "piece",
            "left",
        )
        .where(F.col("id").isNotNull() | (end == 1))
    )


def _encode_span(start: Column, end: Column) -> Column:
    return end * MAX_WORD_CHARS + start


def _viterbi(edges: Column, positions: Column) -> Column:
    """Return the best path's cost by folding over a word's positions, keeping the minimum at each.

    Single-character steps have no merges, so they need no edges. A cost lists the boundaries that
    its path removes, so no backpointers are needed.
    """

    def append_best_cost(best_costs: Column, position: Column) -> Column:
        def compute_path_cost(edge: Column) -> Column:
            def append_merge(cost: Column, merge: Column) -> Column:
                return F.array_append(cost, merge + edge["start"])

            return F.sort_array(
                F.aggregate(edge["merges"], best_costs[edge["start"]], append_merge)
            )

        candidates = F.transform(
            F.filter(edges, lambda edge: edge["end"] == position), compute_path_cost
        )
        return F.array_append(
            best_costs, F.least(best_costs[position - 1], F.array_min(candidates))
        )

    initial_costs = F.array(F.array(F.lit(_NO_MORE_MERGES)))
    return F.element_at(F.aggregate(positions, initial_costs, append_best_cost), -1)


def _path_to_token_ids(model: PieceModel) -> Column:
    """Map the pieces delimited by ``ends`` to ids, with byte fallback for unknown characters."""
    char_pieces = model.table.filter(pc.utf8_length(pc.field("piece")) == 1).to_pydict()
    alphabet = F.lit("".join(char_pieces["piece"]))
    char_ids = F.from_json(F.lit(str(char_pieces["id"])), "array<int>")

    def encode_piece(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        char = F.substring("word", end, 1)
        edge_position = F.array_position("edges.span", _encode_span(start, end)).cast(
            "int"
        )
        piece_id = F.when(
            end - start > 1, F.element_at("edges", edge_position)["id"]
        ).otherwise(F.get(char_ids, F.instr(alphabet, char) - 1))
        hex_bytes = F.regexp_extract_all(F.hex(char), F.lit(".."), 0)
        byte_ids = F.transform(
            hex_bytes,
            lambda byte: F.conv(byte, 16, 10).cast("int") + model.first_byte_id,
        )
        is_known = (end - start > 1) | alphabet.contains(char)
        return F.when(is_known, F.array(piece_id)).otherwise(byte_ids)

    return F.flatten(F.transform("ends", encode_piece))
