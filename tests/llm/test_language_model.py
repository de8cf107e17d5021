import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from schemaferry.llm import bloom, queries, queries_sql
from schemaferry.llm.arrays import Ragged, mix64
from schemaferry.llm.language_model import fit_language_model, score_documents
from tests.llm.corpus import collect_by_id, documents, generate_words, text
from tests.support import assert_matches_sql


def tokens(content):
    return [*(content or "").encode().lower().split(), "end"]


def brute_force_scores(train_texts, content, order, prior_weight):
    """Compute ``n_tokens, n_known, base_score, score`` assuming no Bloom filter false positives."""

    def get_ngrams(sequence, end):
        return [
            tuple(sequence[start : end + 1])
            for start in range(end, max(end - order, -1), -1)
        ]

    sequences = [["end", *tokens(train_text)] for train_text in train_texts]
    counts = Counter(
        ngram
        for sequence in sequences
        for i in range(1, len(sequence))
        for ngram in get_ngrams(sequence, i)
    )
    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1

    def quantize_count(ngram):
        return 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5 if counts[ngram] else 0

    sequence, score = ["end", *tokens(content)], 0
    for i in range(1, len(sequence)):
        unigram, *higher_order_ngrams = get_ngrams(sequence, i)
        prob = (quantize_count(unigram) + 0.1) / total
        for ngram in higher_order_ngrams:
            prob = (quantize_count(ngram) + prior_weight * prob) / (
                quantize_count(ngram[:-1]) + prior_weight
            )
        score += math.log10(prob)
    unigram_counts = [counts[(token,)] for token in tokens(content)]
    base_score = sum(math.log10((count + 0.1) / total) for count in unigram_counts)
    return len(unigram_counts), sum(map(bool, unigram_counts)), base_score, score


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    keys = mix64(np.arange(1, 40_001, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.7, 20_000)
    segment = bloom.build_segment(keys[:20_000], counts, 10)
    levels = bloom.read_levels(Ragged(segment, np.array([0, len(segment)])), keys)
    true_levels = [int(count).bit_length() for count in counts] + [0] * 20_000
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.03


@pytest.mark.parametrize(("order", "bound"), [(2, 1), (3, 1), (3, 10**9)])
def test_scores_match_brute_force_with_and_without_broadcast(spark, order, bound):
    rng = random.Random(8)
    words = generate_words(8, 40)
    train_texts = [" ".join(rng.choices(words, range(40), k=60)) for _ in range(30)]
    train_texts += [None, "", "É"]
    texts = [
        *train_texts[-6:],
        "unseen É é",
        train_texts[0].upper(),
        " ".join(words) * 2000,
    ]
    model = fit_language_model(
        documents(spark, enumerate(train_texts)), order, 2000, 1000
    )
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    broadcast_limits = {"max_broadcast_bytes": bound, "max_broadcast_words": 30 * bound}
    rows = score_documents(docs_df, model, 5.0, **broadcast_limits).collect()
    assert model.ngrams.segments > 1 and len(rows) == len(texts) + 1
    for doc_id, *scores in rows:
        assert scores == pytest.approx(
            brute_force_scores(train_texts, texts[doc_id or 0], order, 5.0)
        )


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    sentences = [text(n, 12) for n in range(20)]
    model = fit_language_model(documents(spark, enumerate(sentences * 30)))
    reversed_text = " ".join(sentences[0].split()[::-1])
    scores_df = score_documents(
        documents(spark, [(1, sentences[0]), (2, reversed_text)]), model
    )
    original_row, reversed_row = sorted(scores_df.collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score + 5


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    [row] = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert list(row) == pytest.approx([1, 3, 0, 0, 0])
    assert score_documents(documents(spark, []), model).count() == 0


def test_base_scores_match_reference_sql(spark, tiny_snapshot):
    docs_df = queries.read_table(spark, tiny_snapshot, "documents")
    result_df = score_documents(docs_df, fit_language_model(docs_df)).drop(
        "n_known", "score"
    )
    assert_matches_sql(result_df, tiny_snapshot, queries_sql.UNIGRAM_SCORES)


def test_query_excludes_held_out_documents_from_training(spark, tiny_snapshot):
    texts = collect_by_id(queries.read_table(spark, tiny_snapshot, "documents"), "text")
    train_tokens_by_id = {
        i: tokens(t) for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10
    }
    vocabulary = set().union(*train_tokens_by_id.values())
    for row in queries.language_model_scores(spark, tiny_snapshot).collect():
        assert row.held_out == (row.doc_id not in train_tokens_by_id)
        assert row.train_tokens == sum(map(len, train_tokens_by_id.values()))
        assert row.n_known == sum(
            token in vocabulary for token in tokens(texts[row.doc_id])
        )
