"""Exact top-k inner product search using tiled matrix multiplication and a tree merge."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from schemaferry.llm.arrays import Ragged, lengths_to_offsets
from schemaferry.llm.columns import explode_range
from schemaferry.workspace import materialize_counting, get_shuffle_partitions

_QUERIES_PER_MATMUL = 64
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchTilingConfig:
    """Tile dimensions and merge fan-in. These settings do not affect the result."""

    queries_per_block: int = 16384
    vectors_per_shard: int = 16384
    lists_per_merge: int = 64


def quantize(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_valid_vector(vector), quantized)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: SearchTilingConfig = SearchTilingConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` largest inner products.

    Both inputs have ``vec_id`` and ``embedding``; neither is broadcast. Ties go to the smaller id.
    ``exclude_self`` skips the corpus row with the same id as the query. Integer vectors produce
    exact integer scores, clamped to the long range; other vectors produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter
    vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is used.
    """
    if k < 1 or tiling.lists_per_merge < 2:
        raise ValueError("k must be at least 1, and a merge must take at least 2 lists")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, num_blocks = _partition_vectors(
        queries, dtype, tiling.queries_per_block, "block"
    )
    corpus, num_shards = _partition_vectors(
        corpus, dtype, tiling.vectors_per_shard, "shard"
    )

    def replicate_to_tiles(df: DataFrame, num_copies: int, col_name: str):
        replicated_df = df.withColumn(col_name, explode_range(num_copies))
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_self)

    schema = (
        f"query_id long, shard long, best array<struct<loss: {dtype}, vec_id: long>>"
    )
    tiles = replicate_to_tiles(queries, num_shards, "shard").cogroup(
        replicate_to_tiles(corpus, num_blocks, "block")
    )
    hits_df = _tree_merge(
        tiles.applyInArrow(search, schema), num_shards, k, tiling.lists_per_merge
    )
    return hits_df.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - F.col("hit.loss")).alias("score"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _partition_vectors(
    df: DataFrame, dtype: str, partition_size: int, col_name: str
) -> tuple[DataFrame, int]:
    """Hash-partition the valid vectors by id, targeting ``partition_size`` rows per partition.

    Returns the vectors, with their partition id in ``col_name``, and the number of partitions.
    """
    valid_df = (
        df.where(F.col("vec_id").isNotNull() & _is_valid_vector(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )
    materialized_df, counts = materialize_counting(valid_df, rows=F.lit(True))
    num_partitions = max(1, math.ceil(counts["rows"] / partition_size))
    return (
        materialized_df.withColumn(
            col_name, F.pmod(F.xxhash64("vec_id"), num_partitions)
        ),
        num_partitions,
    )


def _tree_merge(hits_df: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's hit lists ``fan_in`` at a time so no group exceeds ``fan_in * k`` hits."""
    while num_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        hits_df = hits_df.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    return hits_df


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top ``k`` hits in one shard.

    ``loss`` is the negated score, so an ascending sort puts the best hit first.
    """
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    order = np.argsort(ids)
    queries = _to_matrix(block)
    vectors = _to_matrix(shard)[order]
    ids = ids[order]
    losses = [np.empty(0, queries.dtype)]
    hit_ids = [np.empty(0, np.int64)]
    for query_id, scores in zip(query_ids, _iter_inner_products(queries, vectors)):
        best = _top_k_indices(scores, k + exclude_self)
        best = best[ids[best] != query_id][:k] if exclude_self else best
        losses.append(-scores[best].astype(queries.dtype))
        hit_ids.append(ids[best])
    hits = pa.StructArray.from_arrays(
        [np.concatenate(losses), np.concatenate(hit_ids)], ["loss", "vec_id"]
    )
    offsets = np.cumsum(list(map(len, hit_ids)), dtype=np.int32)
    best = pa.ListArray.from_arrays(offsets, hits)
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": best})


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    vectors = Ragged(
        pc.list_flatten(table["embedding"]).to_numpy(), lengths_to_offsets(lengths)
    )
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), vectors.values.dtype)
    matrix[vectors.owners(), vectors.positions()] = vectors.values
    return matrix


def _iter_inner_products(queries: np.ndarray, vectors: np.ndarray):
    """Yield each query's scores, computed in the fastest dtype that loses no precision."""
    dim = min(queries.shape[1], vectors.shape[1])
    dtype = np.float64
    if queries.dtype.kind == "i":
        bound = dim * math.prod(
            np.abs(m, dtype=float).max(initial=0) for m in (queries, vectors)
        )
        dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
    queries, vectors = queries[:, :dim].astype(dtype), vectors[:, :dim].astype(dtype)
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        scores = queries[start : start + _QUERIES_PER_MATMUL] @ vectors.T
        if dtype is object:
            scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
        yield from scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest scores, highest first. Ties go to the lower index."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
