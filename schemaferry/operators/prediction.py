"""Train classifiers on the migration history to predict which objects need manual intervention.

Each example is a set of terms. A chi-squared test selects the terms associated with the label, and
a logistic regression is fitted on their hashed, sparse vectors. Identical training examples are
first aggregated into one weighted row. No vocabulary is collected to the driver.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    error_code,
    failed,
    in_process,
    has_object_name,
)
from schemaferry.functions.sql_text import WORD, find_words
from schemaferry.model import FIRST_PASS, OBJECT_KEY, TRANSPILE
from schemaferry.operators.definitions import get_first_and_current_definitions
from schemaferry.operators.failures import get_retry_outcomes
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import (
    materialize,
    materialize_counting,
    release,
    allocate_work_folder,
)

# Terms whose hashes collide share a weight; no term is dropped.
_NUM_FEATURES = 2**16

# Most words in definitions are unrelated to the label. This is the chi-squared critical value
# for p = 0.001.
_MIN_WORD_CHI_SQUARED = 10.83

# L2 regularization keeps the weight finite for a term that occurs with only one label.
_REG_PARAM = 0.01
_MAX_ITERATIONS = 15

# Partial sums are merged in nondeterministic order, which affects the last digits of the weights.
_PROBABILITY_DIGITS = 6


def predict_retry_success(history: DataFrame) -> DataFrame:
    """Predict the ``probability`` of a successful retry for each failure after the first pass.

    The model is trained on the outcomes of the first retry. Features are the error code, the first
    word of the message and the object type. ``recovered`` is the actual outcome, if known.
    """
    message = F.coalesce("error_message", F.lit(""))
    terms = F.array(
        _feature_term("code", error_code(message)),
        _feature_term("kind", F.regexp_extract(message, r"\p{L}+", 0)),
        _feature_term("type", F.col("object_type")),
    )
    examples = get_retry_outcomes(history).select(
        *OBJECT_KEY,
        "pass_number",
        "recovered",
        terms.alias("terms"),
        (F.col("pass_number") == FIRST_PASS).alias("is_past"),
    )
    return _train_and_predict(examples, "recovered")


def predict_transpile_failure(history: DataFrame, learn_before: datetime) -> DataFrame:
    """Predict the ``probability`` that an object's first transpile attempt fails.

    The model is trained on objects first attempted before ``learn_before`` and scores all others.
    Features are the object type and the length and words of the first extracted DDL, excluding
    words in quotes, comments and dotted names. ``failed`` is the actual outcome, if known.
    """
    first_attempt = F.min(F.struct("timestamp", (~failed()).alias("passed")))
    attempts = (
        history.where(in_process(TRANSPILE) & has_object_name())
        .groupBy(OBJECT_KEY)
        .agg(first_attempt.alias("attempt"))
    )
    unqualified_word_pattern = rf"(?<!\.)(?=[A-Z]){WORD}(?!\.)"
    words = F.array_distinct(
        find_words(F.upper("first_text"), unqualified_word_pattern)
    )
    size_buckets = F.sequence(
        F.lit(0), F.floor(F.log2(F.length("first_text"))).cast("int")
    )
    size_terms = F.transform(
        size_buckets, lambda n: _feature_term("doublings", n.cast("string"))
    )
    terms = F.concat(
        words, size_terms, F.array(_feature_term("type", F.col("object_type")))
    )
    examples = (
        get_first_and_current_definitions(history)
        .join(attempts, OBJECT_KEY, "left")
        .select(
            *OBJECT_KEY,
            (~F.col("attempt.passed")).alias("failed"),
            terms.alias("terms"),
            (F.col("attempt.timestamp") < F.lit(learn_before))
            .eqNullSafe(True)
            .alias("is_past"),
        )
    )
    return _train_and_predict(examples, "failed", _MIN_WORD_CHI_SQUARED)


def _feature_term(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), value)


def _train_and_predict(
    examples: DataFrame, label_col: str, min_chi_squared: float = 0.0
) -> DataFrame:
    """Train on the labelled ``is_past`` examples and score those that are not ``is_past``.

    Falls back to the Laplace-smoothed positive rate if no term is significant.
    """
    is_training = F.col("is_past") & F.col(label_col).isNotNull()
    materialized, counts = materialize_counting(
        examples, total=is_training, hits=is_training & F.col(label_col)
    )
    total, positives = counts["total"], counts["hits"]
    scored = materialized.withColumn(
        "probability", F.lit((positives + 1) / (total + 2))
    )
    if 0 < positives < total:
        label = F.col(label_col).cast("double").alias("label")
        training_df = materialized.where(is_training).select("terms", label)
        significant_terms, selection_counts = materialize_counting(
            _select_significant_terms(training_df, total, positives, min_chi_squared),
            terms=F.lit(True),
        )
        if selection_counts["terms"]:
            filtered = materialize(_filter_terms(significant_terms, materialized))
            release(materialized)
            scored = _score_with_logistic_regression(
                filtered, filtered.where(is_training).select("terms", label)
            )
        release(significant_terms)
    return scored.where("NOT is_past").select(
        *examples.drop("terms", "is_past").columns,
        F.round("probability", _PROBABILITY_DIGITS).alias("probability"),
    )


def _select_significant_terms(
    training_df: DataFrame, total: int, positives: int, min_chi_squared: float
) -> DataFrame:
    """Return each ``term`` that a chi-squared test finds to be associated with the label."""
    positive_rate = positives / total
    count = F.count("*")
    deviation = F.greatest(
        F.abs(F.sum("label") - count * positive_rate) - 0.5, F.lit(0)
    )
    variance = count * positive_rate * (1 - positive_rate) * (1 - count / total)
    return (
        training_df.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.try_divide(deviation**2, variance).alias("evidence"))
        .where(F.col("evidence") >= min_chi_squared)
    )


def _filter_terms(significant_terms: DataFrame, examples: DataFrame) -> DataFrame:
    """Restrict each example's ``terms`` to the significant ones."""
    group_cols = examples.drop("terms").columns
    exploded = examples.select(*group_cols, F.explode_outer("terms").alias("term"))
    selected_terms = F.collect_set(F.when(F.col("evidence").isNotNull(), F.col("term")))
    return (
        join_skewed(exploded, significant_terms, ["term"], "left")
        .groupBy(group_cols)
        .agg(F.sort_array(selected_terms).alias("terms"))
    )


def _score_with_logistic_regression(
    examples: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Fit a logistic regression on ``training_df`` and add a ``probability`` to each example."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    aggregated = training_df.groupBy("terms", "label").count()
    weighted_examples = materialize(aggregated.sortWithinPartitions("terms", "label"))
    estimator = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
    )
    # Save and reload: a newly fitted model references its session, which can't go to executors.
    model_path = allocate_work_folder(examples.sparkSession, "model").path
    estimator.fit(hashing_tf.transform(weighted_examples)).save(model_path)
    release(weighted_examples)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hashing_tf.transform(examples)
    )
    return predictions.withColumn("probability", vector_to_array("probability")[1])
