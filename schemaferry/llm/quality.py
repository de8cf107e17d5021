"""A quality classifier: a linear SVM with naive Bayes log-count ratio features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012), and trained with the dual coordinate
descent method of Hsieh et al. (2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemaferry.llm.arrays import (
    Ragged,
    to_list_array,
    mix64,
    lengths_to_offsets,
    make_text_udf,
)
from schemaferry.llm.words import PRESERVE_CASE, WordSpans, distinct, hash_ngrams

NUM_FEATURES = 1 << 20

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1

# Word shapes preserve punctuation but reduce letters and digits to their character class.
_CHARACTER_CLASS = np.array(
    [
        ord(
            "a"
            if c > "\x7f" or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over binary n-gram features, scaled by ``ratios`` and then L2-normalized.

    ``weights`` and ``bias`` are calibrated so that the margin is the log-odds of label 1.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        broadcast_tables = spark.sparkContext.broadcast(
            (self.ratios * self.weights, self.ratios**2)
        )
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = extract_ngram_features(texts)
            dots, sq_norms = (
                features.sums(table[features.values])
                for table in broadcast_tables.value
            )
            return pa.array(
                _sigmoid(bias + dots / np.sqrt(np.maximum(sq_norms, 1e-12)))
            )

        return make_text_udf(predict_proba, "double")(text)


def extract_ngram_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct hashed word n-grams (n <= 2) and word-shape n-grams (n <= 3).

    A shape encodes the character class of a word's first and last byte, and whether it repeats the
    previous word. Shapes generalize capitalization, symbol and repetition signals to unseen words.
    """
    words = WordSpans(texts, PRESERVE_CASE)
    tokens = words.hashes()
    is_repeat = (tokens.values == np.roll(tokens.values, 1)) & (tokens.positions() > 0)
    first, last = (
        _CHARACTER_CLASS[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = Ragged(mix64(first << 16 | last << 8 | is_repeat), tokens.offsets)
    ngrams = [hash_ngrams(tokens, n) for n in (1, 2)]
    ngrams += [hash_ngrams(shapes, n) for n in (1, 2, 3)]
    indices = np.column_stack(
        [(ngram.values & NUM_FEATURES - 1).astype(np.int32) for ngram in ngrams]
    )
    return distinct(Ragged(indices.ravel(), tokens.offsets * len(ngrams)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_text_bytes: int = 48 << 20,
    cost: float = 0.5,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the matching documents.

    Training uses a deterministic, hash-based sample of full texts, capped at ``max_examples`` rows
    and ``max_text_bytes`` in total. ``cost`` is the SVM C parameter, which weights the hinge loss
    against the regularization term.

    Null ids, null labels and ids with conflicting labels are ignored, and rows are deduplicated.
    If either class has no examples, every text is scored with the smoothed prior of label 1.
    """
    features_udf = make_text_udf(
        lambda texts: to_list_array(extract_ngram_features(texts)), "array<int>"
    )
    sample_df = _sample_training_examples(docs, labels, max_examples, max_text_bytes)
    examples = sample_df.select(
        "draw", "good", features_udf("text").alias("features")
    ).toArrow()
    examples = examples.sort_by("draw")
    y = examples["good"].to_numpy()
    if y.all() or not y.any():
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, float(np.log((y.sum() + 1) / ((~y).sum() + 1)))
        )

    lengths = pc.list_value_length(examples["features"]).to_numpy()
    rows = list(
        Ragged(
            pc.list_flatten(examples["features"]).to_numpy(),
            lengths_to_offsets(lengths),
        )
    )
    slope, intercept = _fit_platt_scaling(_held_out_margins(rows, y, cost), y)
    model = _fit_svm(rows, y, cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the training sample as ``draw, good, text``. Only the sampled texts are shuffled."""
    valid_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where("least = most")
        .select("doc_id", (F.col("most") == 1).alias("good"))
    )
    texts_df = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("draw"))
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    sample_df = (
        texts_df.select("doc_id", "draw", text_bytes.alias("size"))
        .where(F.col("size") <= max_bytes)
        .distinct()
        .join(valid_labels_df, "doc_id")
        .orderBy("draw")
        .limit(max_examples)
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        .where(F.col("total") <= max_bytes)
        .select("draw", "good")
    )
    return (
        texts_df.join(F.broadcast(sample_df), "draw")
        .select("draw", "good", "text")
        .distinct()
    )


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of relative document frequency, positive over negative class.

    Both frequencies get the same additive smoothing, so an unseen feature has a log ratio of 0.
    """
    doc_freqs = np.zeros((2, NUM_FEATURES), np.float32)
    class_counts = np.maximum(np.bincount(y, minlength=2), 1)
    for features, label in zip(rows, y.astype(int)):
        doc_freqs[label, features] += 1 / class_counts[label]
    doc_freqs += max(1 / class_counts.min(), 0.01)
    return np.log(doc_freqs[1] / doc_freqs[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize 0.5 * squared norm + ``cost`` * hinge loss."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals, signs = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row_weights = weights.take(rows[i])
            gradient = signs[i] * (float(row_weights @ values[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[rows[i]] = row_weights + step * values[i]
                bias += step
                duals[i] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / max(float(np.linalg.norm(values)), 1e-6)


def _fit_svm(rows: list[np.ndarray], y: np.ndarray, cost: float) -> QualityModel:
    ratios = log_count_ratios(rows, y)
    values = [_scale_features(features, ratios) for features in rows]
    return QualityModel(
        ratios, *dual_coordinate_descent(rows, values, y * 2.0 - 1, cost)
    )


def _held_out_margins(rows: list[np.ndarray], y: np.ndarray, cost: float) -> np.ndarray:
    """Return each example's out-of-fold margin, using folds stratified by class."""
    folds = np.where(y, np.cumsum(y), np.cumsum(~y)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = _fit_svm([rows[i] for i in train_indices], y[train_indices], cost)
        for i in np.flatnonzero(folds == fold):
            margins[i] = (
                model.weights[rows[i]] @ _scale_features(rows[i], model.ratios)
                + model.bias
            )
    return margins


def _fit_platt_scaling(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method."""
    targets = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    design = np.column_stack((margins, np.ones_like(margins)))
    coefs = prior = np.array([2.0, 0.0])
    for _ in range(100):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + coefs - prior)
        coefs = coefs - step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
