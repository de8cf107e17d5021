"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.llm.decontamination import drop_contaminated
from schemaferry.llm.near_duplicates import drop_near_duplicates
from schemaferry.llm.personal_data import mask_personal_data
from schemaferry.llm.pieces import load_piece_model
from schemaferry.llm.quality import fit_quality_model
from schemaferry.llm.queries import QUALITY_THRESHOLD, read_table
from schemaferry.llm.tokenization import encode
from schemaferry.workspace import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Each row is scored on its text alone. Null text is treated as empty.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.where(
        fit_quality_model(training_docs, labels).score(spark) >= QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are clustered at 80% similarity of their five-word shingles. Rows with a null id
    or no words are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Both are null for null text."""
    encoded = encode(docs, load_piece_model())
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs
