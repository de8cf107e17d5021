import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schemaferry.llm import queries
from schemaferry.llm.language_id import (
    sum_trigram_vectors,
    fit_language_profiles,
    letter_bits,
    extract_letter_trigrams,
)
from schemaferry.llm.quality import dual_coordinate_descent, fit_quality_model
from tests.llm.corpus import collect_by_id, documents, generate_words, text
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"
SYLLABLES = {
    "aa": ("the", "ing", "an", "or"),
    "bb": ("sch", "ein", "ü"),
    "cc": ("но", "ски"),
}


def held_out_accuracy(predictions_df, labels_df, is_correct):
    eval_df = predictions_df.where("held_out").join(labels_df, "doc_id")
    return eval_df.agg(F.avg(is_correct.cast("int"))).first()[0]


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_words(seed, 40)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 40)][
        seed % 3
    ]


def test_coordinate_descent_maximizes_margin():
    feature_indices = [np.array([0]), np.array([1]), np.array([0, 2])]
    feature_values = [np.array(row, np.float32) for row in ([1], [1], [3, 1])]
    weights, bias = dual_coordinate_descent(
        feature_indices, feature_values, np.array([1.0, -1.0, 1.0]), cost=10
    )
    assert [*weights[:3], bias] == pytest.approx([1, -1, 0, 0], abs=0.1)


def test_quality_model_fits_bounded_sample_and_scores_edge_cases(spark):
    rows = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else text(n, 40))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
    ]
    edge_cases = [(400, None), (401, ""), (402, text(1, 200_000)), (None, "x"), rows[5]]
    docs_df = documents(spark, rows + edge_cases)
    model = fit_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=200
    )
    scores = collect_by_id(docs_df.withColumn("score", model.score(spark)), "score")
    assert all((scores[n] >= 0.7) == (n % 4 > 0) for n in range(300, 400))
    assert scores[400] == scores[401] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    score_col = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels)).score(
        spark
    )
    assert [row[0] for row in docs_df.select(score_col).collect()] == pytest.approx(
        [share] * 2
    )
    assert documents(spark, []).select(score_col).collect() == []


def test_quality_model_accuracy_on_held_out_documents(spark, sample_snapshot):
    labels_df = queries.read_table(spark, sample_snapshot, "labels")
    result_df = queries.quality_scores(spark, sample_snapshot)
    assert (
        held_out_accuracy(result_df, labels_df, F.col("predicted") == F.col("quality"))
        > 0.92
    )


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(character, rotations):
        bits = letter_bits(np.array([ord(character)], np.uint64), 256)
        return np.roll(
            1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int), 64 * rotations
        )

    normalized = f" ab été {text(1, 200)} "
    expected_trigrams = zip(normalized, normalized[1:], normalized[2:])
    expected = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in expected_trigrams
    )
    trigrams = extract_letter_trigrams(
        pa.array(["12", f"Ab, 3 ÉTÉ {text(1, 200)}", ""])
    )
    vectors = sum_trigram_vectors(trigrams.values, trigrams.owners(), 3, 256)
    assert vectors[1].tolist() == expected.tolist() and not vectors[::2].any()


def test_language_id_handles_unseen_texts_and_edge_cases(spark):
    def generate_text(lang, seed, count):
        return " ".join(generate_words(seed, count, SYLLABLES[lang]))

    rows = [(lang, generate_text(lang, n, 50)) for lang in SYLLABLES for n in range(5)]
    rows += [("tie", content) for lang, content in rows if lang == "bb"]
    rows += [(None, "xyz"), ("dd", None), ("dd", "123"), rows[0]]
    profiles = fit_language_profiles(make_df(spark, "lang string, text string", rows))
    cases = [(lang, generate_text(lang, 99, 6)) for lang in SYLLABLES]
    cases += [
        ("aa", generate_text("aa", 9, 200_000)),
        ("und", None),
        ("und", ""),
        ("und", "12 ² + 😀"),
    ]
    docs_df = documents(spark, enumerate(content for _, content in cases))
    predictions = collect_by_id(
        docs_df.withColumn("found", profiles.identify(spark)), "found"
    )
    assert profiles.languages == ["aa", "bb", "cc", "tie"]
    assert [predictions[n].lang for n in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(
        0 < score <= 1 or (lang, score) == ("und", 0)
        for lang, score in predictions.values()
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_df(spark, "lang string, text string", [])
    prediction_col = fit_language_profiles(empty_df).identify(spark)
    assert documents(spark, [(1, "abc")]).select(prediction_col).first()[0] == (
        "und",
        0,
    )
    assert empty_df.select(prediction_col).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_snapshot):
    docs_df = queries.read_table(spark, sample_snapshot, "documents")
    result_df = queries.languages(spark, sample_snapshot)
    assert (
        held_out_accuracy(result_df, docs_df, F.col("lang_pred") == F.col("lang"))
        > 0.95
    )
