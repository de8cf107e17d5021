"""Text scoring with an n-gram language model whose counts are stored in a Bloom filter."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.llm import bloom
from schemaferry.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    factorize,
    to_list_array,
    make_text_udf,
)
from schemaferry.llm.columns import document_key
from schemaferry.llm.ngram_filter import (
    NgramFilter,
    build_filter,
    tokenize_with_boundaries,
    probe_filter,
)
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize

SMOOTHING_PSEUDOCOUNT = 0.1

_SCORES_TYPE = "struct<n_tokens: long, frequent_log_sum: double, rare_words: array<long>, score: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: n-gram counts, total training token count and vocabulary size."""

    ngrams: NgramFilter
    tokens: int
    vocabulary: int

    @property
    def smoothed_total(self) -> float:
        """The training token count, plus a pseudocount for each known word and the unknown word."""
        return self.tokens + SMOOTHING_PSEUDOCOUNT * (self.vocabulary + 1)


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_event: int = 10,
    ngrams_per_segment: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on all n-grams of up to ``order`` tokens in ``docs``.

    Null texts are treated as empty, and duplicate rows are counted each time. If ``docs`` is empty,
    every token is out of vocabulary and has probability 1. With ``bits_per_event=10``, about 2% of
    counts are overestimated by one quantisation level.
    """
    ngrams = build_filter(docs, order, bits_per_event, ngrams_per_segment)
    n_tokens, vocab_size = (
        ngrams.word_counts().agg(F.sum("count"), F.count("*")).first()
    )
    return LanguageModel(ngrams, n_tokens or 0, vocab_size)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    prior_weight: float = 1000.0,
    max_broadcast_bytes: int = 256 << 20,
    max_broadcast_words: int = 1 << 23,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each document.

    ``score`` is the log10 probability of the whole text, using counts from the Bloom filter:
    P(w | h) = (c(h w) + prior_weight * P(w | shorter h)) / (c(h) + prior_weight), recursing to a
    unigram model with add-0.1 smoothing. ``base_score`` uses only that unigram model, with exact
    counts. ``n_known`` is the number of in-vocabulary tokens.

    The filter is broadcast if it fits in ``max_broadcast_bytes``; otherwise it stays distributed
    and is probed in place. Exact counts are broadcast for words that make up at least
    1 / ``max_broadcast_words`` of the training tokens, so at most ``max_broadcast_words`` words.
    Rarer words are looked up with a join. Neither limit affects the result.

    Null texts are treated as empty and contain only the end token. Duplicate rows produce one
    output row; distinct rows with the same id or a null id are scored separately.
    """
    counts_df = model.ngrams.word_counts()
    is_frequent = F.col("count") >= math.ceil(model.tokens / max_broadcast_words)
    frequent = counts_df.where(is_frequent).toArrow().sort_by("word")
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent.columns]
    )
    score_udf = make_text_udf(
        partial(
            _score_texts,
            frequent=frequent_bc,
            total=model.smoothed_total,
            prior_weight=prior_weight,
        ),
        _SCORES_TYPE,
    )
    texts_df = docs.select(document_key().alias("document"), "text")
    with probe_filter(texts_df, model.ngrams, max_broadcast_bytes) as probed_df:
        scored_df = probed_df.select(
            "document", score_udf("text", "levels").alias("scores")
        )
        scored_df = materialize(scored_df.select("document", "scores.*").distinct())
    frequent_bc.destroy()
    return _add_rare_word_scores(
        scored_df, counts_df.where(~is_frequent), model.smoothed_total
    )


def _add_rare_word_scores(
    scored_df: DataFrame, counts_df: DataFrame, total: float
) -> DataFrame:
    """Complete the unigram score by joining the word counts that were not broadcast."""
    occurrences_df = scored_df.select("document", F.explode("rare_words").alias("word"))
    log_count = F.log10(F.col("count") + SMOOTHING_PSEUDOCOUNT)
    rare_scores_df = (
        join_skewed(occurrences_df, counts_df, ["word"])
        .groupBy("document")
        .agg(F.count("*").alias("rare_known"), F.sum(log_count).alias("rare_log_sum"))
    )
    n_unknown = F.size("rare_words") - F.col("rare_known")
    log_sum = (
        F.col("frequent_log_sum")
        + F.col("rare_log_sum")
        + n_unknown * math.log10(SMOOTHING_PSEUDOCOUNT)
    )
    return (
        scored_df.join(rare_scores_df, "document", "left")
        .fillna(0, ["rare_known", "rare_log_sum"])
        .select(
            "document.doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            (log_sum - F.col("n_tokens") * math.log10(total)).alias("base_score"),
            "score",
        )
    )


def _score_texts(
    texts: pa.Array,
    levels: pa.Array,
    frequent: Broadcast,
    total: float,
    prior_weight: float,
) -> pa.Array:
    padded_tokens = tokenize_with_boundaries(texts)
    is_token = padded_tokens.positions() > 0
    tokens = padded_tokens.where(is_token)
    levels = to_ragged_bytes(levels).values.reshape(len(padded_tokens.values), -1)
    probabilities = _smoothed_probabilities(levels, total, prior_weight)[is_token]

    frequent_words, frequent_counts = frequent.value
    words, word_indices = factorize(tokens.values.view(np.int64))
    counts = np.zeros(len(words))
    if len(frequent_words):
        positions = np.searchsorted(frequent_words, words).clip(
            max=len(frequent_words) - 1
        )
        counts = np.where(
            frequent_words[positions] == words, frequent_counts[positions], 0
        )
    log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING_PSEUDOCOUNT), 0)
    rare_words = Ragged(tokens.values.view(np.int64), tokens.offsets).where(
        counts[word_indices] == 0
    )
    fields = {
        "n_tokens": tokens.lengths(),
        "frequent_log_sum": tokens.sums(log_counts[word_indices]),
        "rare_words": to_list_array(rare_words),
        "score": tokens.sums(np.log10(probabilities)),
    }
    return pa.record_batch(fields).to_struct_array()


def _smoothed_probabilities(
    levels: np.ndarray, total: float, prior_weight: float
) -> np.ndarray:
    """Return each token's smoothed probability.

    N-gram counts are capped at their prefix and suffix counts to limit false positives.
    """
    counts = [bloom.dequantise_levels(levels[:, 0])]
    for higher_order in levels.T[1:]:
        upper_bound = np.minimum(counts[-1], np.roll(counts[-1], 1))
        counts.append(np.minimum(bloom.dequantise_levels(higher_order), upper_bound))
    probabilities = np.minimum((counts[0] + SMOOTHING_PSEUDOCOUNT) / total, 1)
    for lower_order, higher_order in pairwise(counts):
        context_counts = np.roll(lower_order, 1)
        probabilities = (higher_order + prior_weight * probabilities) / (
            context_counts + prior_weight
        )
    return probabilities
