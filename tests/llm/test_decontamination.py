import numpy as np
import pytest

from schemaferry.llm import queries
from schemaferry.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from schemaferry.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    generate_words,
    text,
)
from tests.support import to_multiset, make_df, run_sql


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", list(rows))


def random_bits(count):
    return np.random.default_rng(count).integers(0, 2**64, count, dtype=np.uint64)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 12, 29, 64, 299, 300, 301, 1000])
def test_fingerprints_match_bitwise_majority(size):
    features = random_bits(300)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majorities = (
        2 * bits[start : start + size].sum(axis=0) > size for start in range(301 - size)
    )
    expected = [np.packbits(majority).view(np.uint64)[0] for majority in majorities]
    assert SlidingSimHash(features).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    fingerprints = random_bits(200)
    rng = np.random.default_rng(0)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, False)) for n in range(2000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.unique(HammingIndex(fingerprints, radius).search(probes), axis=0), expected
    )


def test_finds_offsets_of_variable_length_items_across_shards(spark):
    items = {length: text(length, length) for length in [*range(5, 70), 400]}
    rows = [
        (n, f"{text('a', n % 7)} {item} {text('b', n % 3)}")
        for n, item in items.items()
    ]
    config = LeakSearchConfig(slab_bytes=12_000)
    result_df = with_leaks(
        documents(spark, rows), benchmark(spark, items.items()), config
    )
    leaks = collect_by_id(result_df, "leaks")
    assert leaks == {n: [(n, n % 7, n, 1.0)] for n in items}


def test_sharding_preserves_results_for_edge_cases(spark):
    items = [text(n, 20) for n in range(12)]
    combined_text = " ".join(items)
    rows = [
        (1, combined_text),
        (1, combined_text),
        (1, "clean"),
        (None, items[3]),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, enumerate(items))
    sharded_df = with_leaks(docs_df, benchmark_df, LeakSearchConfig(slab_bytes=1500))
    assert sharded_df.columns == docs_df.columns
    assert to_multiset(sharded_df) == to_multiset(with_leaks(docs_df, benchmark_df))
    assert sorted(len(row.leaks) for row in sharded_df.collect()) == [
        0,
        0,
        0,
        1,
        12,
        12,
    ]


def test_drops_reformatted_and_edited_copies_and_keeps_clean_documents(spark):
    words = generate_words(1, 58)
    short_words = generate_words(2, 22)
    item = " ".join(words)
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "yes")]
    items.append((None, "Die große Straße führt weg"))
    contaminated = [
        f"{text(3, 200_000)} {item}",
        f"“{', '.join(words).upper()}”",
        f"{text(4, 9)} {replace_words(words, {30})} {text(5, 9)}",
        " ".join(short_words[:-1]),
        "DIE GROSSE STRASSE FÜHRT WEG!",
    ]
    clean = [
        None,
        "",
        "yes",
        "yes",
        *map(" ".join, (words[:25], words[25:], words[::-1])),
    ]
    docs_df = documents(spark, [(None, content) for content in contaminated + clean])
    result_df = drop_contaminated(
        docs_df, benchmark(spark, [*items, (5, " ".join(short_words))])
    )
    assert to_multiset(result_df) == to_multiset(
        documents(spark, [(None, content) for content in clean])
    )


def test_detects_single_edit_copies_with_high_recall(spark):
    items = {n: generate_words(n, 30 + n % 30) for n in range(200)}
    rows = [
        (n, f"{text(-n, 5)} {replace_words(words, {n % 29})} x y")
        for n, words in items.items()
    ]
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    assert drop_contaminated(
        documents(spark, rows), benchmark_df
    ).count() <= 0.05 * len(rows)


def test_shared_template_is_not_flagged_as_leak(spark):
    template = text("template", 60)
    benchmark_df = benchmark(
        spark, [(n, f"{template} {text(n, 8)}") for n in range(30)]
    )
    docs_df = documents(
        spark, [(1, f"{template} {text(99, 8)}"), (2, f"{template} {text(7, 8)}")]
    )
    assert collect_by_id(with_leaks(docs_df, benchmark_df), "leaks") == {
        1: [],
        2: [(7, 0, 68, 1.0)],
    }


def test_empty_tables(spark):
    rows = [(1, text(1, 20))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert drop_contaminated(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_query_finds_all_verbatim_matches(spark, sample_snapshot):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    _, verbatim = run_sql(sample_snapshot, sql)
    leaks = collect_by_id(queries.benchmark_leaks(spark, sample_snapshot), "leaks")
    detected = {(doc_id, leak.item_id) for doc_id in leaks for leak in leaks[doc_id]}
    assert (
        verbatim and set(verbatim) <= detected and len(detected) <= 1.2 * len(verbatim)
    )
