import math
import random

import pytest
from pyspark.sql import functions as F

from schemaferry.llm import queries, queries_sql
from schemaferry.llm.top_k import SearchTilingConfig, quantize, top_k
from tests.support import assert_matches_sql, to_multiset, make_df


def make_vectors_df(spark, rows, element_type="long"):
    df = make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return df.withColumns(
        {name: F.lit(name) for name in ("block", "shard", "score", "best")}
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        yield from (
            (query_id, n + 1, i, -neg_score)
            for n, (neg_score, i) in enumerate(sorted(scores)[:k])
        )


@pytest.mark.parametrize("largest", [1, 10**5, 10**9])
def test_deep_merge_tree_handles_ties_and_large_values(spark, largest):
    rng = random.Random(9)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(3)]) for n in range(150)]
    query_vectors = make_vectors_df(spark, rows[::7])
    tiling = SearchTilingConfig(8, 20, 3)
    result = top_k(query_vectors, make_vectors_df(spark, rows), 12, tiling=tiling)
    assert to_multiset(result) == to_multiset(brute_force_top_k(rows[::7], rows, 12))


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    valid = [(1, [1.0, -0.01]), (2, [0.5]), (3, []), (4, [0.25, 0.25, 9.0])]
    invalid = [(5, None), (6, [None]), (7, [math.nan]), (8, [-math.inf]), (None, [1.0])]
    vectors = make_vectors_df(
        spark, [*valid, *invalid, valid[0], (2, [0.75])], "double"
    )
    assert to_multiset(top_k(vectors, vectors, 20)) == to_multiset(
        brute_force_top_k(valid, valid, 20)
    )

    quantized = vectors.withColumn("embedding", quantize(F.col("embedding"), 64))
    int_rows = [(n, [math.floor(64 * x) for x in vector]) for n, vector in valid]
    assert to_multiset(top_k(quantized, quantized, 20)) == to_multiset(
        brute_force_top_k(int_rows, int_rows, 20)
    )


def test_handles_empty_inputs_and_self_matches(spark):
    single = make_vectors_df(spark, [(1, [2])])
    empty = make_vectors_df(spark, [])
    assert [
        top_k(*inputs, 3).count()
        for inputs in ((single, single), (single, empty), (empty, single))
    ] == [0] * 3
    assert to_multiset(top_k(single, single, 3, exclude_self=False)) == to_multiset(
        [(1, 1, 1, 4)]
    )


def test_nearest_vectors_query_matches_reference_sql(spark, tiny_snapshot):
    result = queries.nearest_vectors(spark, tiny_snapshot)
    assert_matches_sql(result, tiny_snapshot, queries_sql.NEAREST_VECTORS)
