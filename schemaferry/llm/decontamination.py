"""Detect and remove documents contaminated with evaluation benchmark items."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.llm.arrays import Ragged, to_list_array, make_text_udf
from schemaferry.llm.simhash import LEAK_TYPE, BenchmarkIndex, hash_normalized_words
from schemaferry.llm.words import distinct, ngrams
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize, release


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for benchmark leak detection.

    An item-sized window of a document is a candidate if its 64-bit SimHash is within Hamming
    distance ``radius`` of the item's. It is a leak if it contains at least ``min_similarity`` of
    the item's ``shingle_words``-word shingles by weight. Case and punctuation are ignored. A
    verbatim copy has distance 0 and is always found; an edited copy must be within the radius.

    The benchmark is broadcast in shards of about ``slab_bytes``, with one corpus scan per shard.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    slab_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"parameters out of range: {self}")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add or replace the column ``leaks``.

    The first benchmark shard is searched map-side, without a shuffle. Each additional shard
    materializes only its matches, and all of those are joined back in a single join.

    ``benchmark`` has columns ``item_id`` and ``text``. ``leaks`` lists the most similar passage
    per item (the first on ties) as ``item_id, first_word, n_words, similarity``. Each row is
    checked independently, regardless of its id; a null or empty text has no leaks. Duplicate items
    count once. Items that are null or shorter than a shingle never match, since such short
    sequences recur by chance.
    """
    items = materialize(_with_idf_weights(benchmark, config.shingle_words))
    # An item's entries in the Hamming tables use as much memory as 200 bytes of text.
    [total_bytes] = items.agg(F.sum(F.octet_length("text") + 200)).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / config.slab_bytes))

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        )
        return docs.sparkSession.sparkContext.broadcast(shard.toArrow())

    rows = docs.select(
        F.struct("*").alias("row"),
        _text_digest(),
        _find_shard_leaks(broadcast_shard(0), config).alias("leaks"),
    )
    if num_shards > 1:
        extra_leaks = _find_contaminated_texts(
            docs, map(broadcast_shard, range(1, num_shards)), config
        )
        rows = join_skewed(rows, extra_leaks, ["digest"], "left").withColumn(
            "leaks", F.coalesce(F.concat("leaks", "further"), "leaks")
        )
    release(items)
    annotated_row = F.col("row").withField(
        "leaks", F.sort_array(F.array_distinct("leaks"))
    )
    return rows.select(annotated_row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged."""
    annotated = with_leaks(
        docs.select("text", F.struct("*").alias("row")), benchmark, config
    )
    return annotated.where(F.size("leaks") == 0).select("row.*")


def _find_contaminated_texts(
    docs: DataFrame, shards: Iterable[Broadcast], config: LeakSearchConfig
) -> DataFrame:
    """Return the ``digest`` and leaks (``further``) of each text matching items in ``shards``."""
    shard_results = []
    for shard in shards:
        # explode_outer keeps Spark from inferring a filter on the leaks and running the UDF twice.
        leaks = docs.select(
            _text_digest(),
            F.explode_outer(_find_shard_leaks(shard, config)).alias("leak"),
        )
        shard_results.append(materialize(leaks.where("leak IS NOT NULL").distinct()))
        shard.destroy()
    by_digest = reduce(DataFrame.union, shard_results).groupBy("digest")
    contaminated = materialize(by_digest.agg(F.collect_list("leak").alias("further")))
    release(*shard_results)
    return contaminated


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _find_shard_leaks(shard: Broadcast, config: LeakSearchConfig) -> Column:
    index_args = config.shingle_words, config.radius, config.min_similarity
    index = None

    def find_leaks(texts: pa.Array) -> pa.Array:
        nonlocal index
        index = index or BenchmarkIndex(shard.value, *index_args)
        return index.leaks(texts)

    return make_text_udf(find_leaks, f"array<{LEAK_TYPE}>", chunk_bytes=1 << 17)("text")


def _with_idf_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Add each item's IDF ``weights`` in shingle order, dropping items without shingles."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles = distinct(ngrams(hash_normalized_words(texts), shingle_words))
        return to_list_array(Ragged(shingles.values.view(np.int64), shingles.offsets))

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    keyed = items.withColumn("key", F.struct("item_id", F.xxhash64("text")))
    exploded = keyed.select(
        "key",
        F.posexplode(make_text_udf(hash_shingles, "array<long>")("text")).alias(
            "at", "shingle"
        ),
    )
    weights = exploded.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    ordered_weights = F.sort_array(F.collect_list(F.struct("at", "weight")))["weight"]
    return (
        join_skewed(exploded, weights, ["shingle"])
        .groupBy("key")
        .agg(ordered_weights.alias("weights"))
        .join(keyed, "key")
        .drop("key")
    )
