"""Queries that apply each corpus operator to a full table from a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.llm import tokenization, warc
from schemaferry.llm.capture_index import build_capture_histories
from schemaferry.llm.columns import assign_fold
from schemaferry.llm.decontamination import with_leaks
from schemaferry.llm.language_id import fit_language_profiles
from schemaferry.llm.language_model import fit_language_model, score_documents
from schemaferry.llm.licenses import scan_licenses
from schemaferry.llm.minhash import MinHash
from schemaferry.llm.near_duplicates import find_near_duplicate_groups
from schemaferry.llm.personal_data import SEED_RULES, find_personal_data
from schemaferry.llm.pieces import load_piece_model
from schemaferry.llm.quality import fit_quality_model
from schemaferry.llm.top_k import quantize, top_k
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import allocate_work_folder

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_seed_spans(kind: str) -> Column:
        return F.size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_seed_spans(rule.kind).alias(f"n_{rule.kind}") for rule in SEED_RULES),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(seed_spans)).cast("long").alias("n_discovered"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with each match's item, span and similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_leaks"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect license mentions in each document. The base columns cover pinned phrases only."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    pinned = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(pinned).cast("long").alias("n_base"),
        F.array_min(pinned["first_word"]).alias("first_word"),
        F.array_max(pinned["first_word"]).alias("last_word"),
        format_labels(pinned).alias("base_labels"),
        format_labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read_table(spark, folder, "documents")
    hashed_df = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    return tokenization.encode(hashed_df, load_piece_model(), round_trip=True).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("text") == F.col("digest")).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~_is_held_out(0, of=10)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(0, of=10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~_is_held_out(2, of=4))
    )
    return docs.select(
        "doc_id",
        _is_held_out(2, of=4).alias("held_out"),
        model.score(spark).alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with profiles trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    profiles = fit_language_profiles(docs.where(~_is_held_out(1, of=3)))
    return docs.select("doc_id", profiles.identify(spark).alias("nearest")).select(
        "doc_id",
        _is_held_out(1, of=3).alias("held_out"),
        F.col("nearest.lang").alias("lang_pred"),
        "nearest.score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding by quantized inner product."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("embedding")
    )
    return top_k(vectors_df.where(F.col("vec_id") % 20 == 0), vectors_df, k=20)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's capture index entry."""
    archive_path = allocate_work_folder(spark, "archives").path
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    index_df = build_capture_histories(
        warc.read_archives(spark, archive_path, with_payloads=False)
    )
    responses_df = index_df.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.struct("page_id", "payload_bytes").alias("original"),
    )
    return join_skewed(index_df, responses_df.distinct(), ["refers_to"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url_key",
        "capture_no",
        "position",
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold. Null ids are always held out of training."""
    return F.coalesce(assign_fold(of) == fold, F.lit(True))
