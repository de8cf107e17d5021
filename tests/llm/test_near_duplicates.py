import random
from itertools import combinations

import pyarrow as pa
import pytest

from schemaferry.llm import queries, queries_sql
from schemaferry.llm.minhash import MinHash
from schemaferry.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from schemaferry.llm.stars import connected_components
from schemaferry.llm.words import WordSpans
from tests.llm.corpus import documents, replace_words, generate_words, text
from tests.support import assert_matches_sql, to_multiset, make_df


def shingles(content, shingle_size):
    words = (content or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {doc_id: shingles(content, shingle_size) for doc_id, content in rows}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_component_roots(shingle_sets, edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


def test_word_hashes_match_iff_normalized_words_match():
    words = [
        "a",
        "a\0",
        "A",
        "é",
        "É",
        "abcdefgh",
        "abcdefghi",
        "x" * 40,
        "x" * 39 + "y",
    ]
    words += ["12345678abcdefghABCDEFGI", "12345678abcdefgiabcdefgh"]
    hashes = WordSpans(pa.array(["\t".join(words), "", " ".join(words)])).hashes()
    assert hashes.lengths().tolist() == [len(words), 0, len(words)]
    assert hashes[0].tolist() == hashes[2].tolist()
    assert len(set(hashes[0])) == len(words) - 1


def test_groups_match_brute_force_with_small_tiles(spark):
    rng = random.Random(1)
    base_words = generate_words(1, 120)
    passage = text(2, 60)
    long_doc_words = generate_words(3, 600)
    texts = [
        replace_words(base_words, rng.sample(range(120), 1 + n % 4), f"v{n}_")
        for n in range(120)
    ]
    texts += [f"{passage} {text(100 + n, 3 + n % 25)}" for n in range(100)]
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 400, 10)
    ]
    texts += [" ".join(base_words)] * 40 + [text(500 + n, 30) for n in range(20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicate_groups(
        documents(spark, rows), tiling=TilingConfig(16, 8, 1000)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_clusters(rows, 5))


def test_groups_match_brute_force_for_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(14)]
    long_doc_words = generate_words(4, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo ",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts += [
        " ".join(words[:13]),
        " ".join(words[:11]),
        " ".join(words[3:]),
        "x " * 50,
        "x " * 4,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_doc_words),
                replace_words(long_doc_words, {5, 149_999}),
            ]
        )
    )
    result_df = find_near_duplicate_groups(
        documents(spark, rows), MinHash(shingle_words=4)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_clusters(rows, 4))


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    text_a, text_b = text(1, 30), text(2, 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (3, None),
        (4, None),
        (5, text_b),
        (2, text_b),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, [(1, text_a), (None, text_a), (3, None), (4, None)])
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_minhash_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        MinHash(percent=0)


def test_connected_components_handles_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    result_df = connected_components(
        make_df(spark, "a long, b long", [*edges, *edges[:5], (None, 1)])
    )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert to_multiset(result_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_query_matches_reference_sql(spark, tiny_snapshot):
    result_df = queries.near_duplicates(spark, tiny_snapshot)
    assert_matches_sql(result_df, tiny_snapshot, queries_sql.NEAR_DUPLICATES)
