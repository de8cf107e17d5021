"""Build and query a log-frequency Bloom filter of all n-gram counts in a corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens
and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaferry.llm import bloom
from schemaferry.llm.arrays import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    factorize,
    iter_key_groups,
    iter_key_slices,
    limit_batch_bytes,
    lengths_to_offsets,
    pack_rows,
    iter_text_chunks,
    make_text_udf,
    unpacked,
)
from schemaferry.llm.words import WordSpans, ngrams, hash_ngrams
from schemaferry.workspace import materialize, release

_END_TOKEN = np.uint64(0xE7037ED1A0B428DB)
_NGRAMS_PER_FLUSH = 3_000_000
_BLOCK_BYTES = 4 << 20
_SEGMENT_SCHEMA = (
    "segment long, cells binary, size long, words array<long>, counts array<long>"
)

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NgramFilter:
    """A materialized n-gram Bloom filter. ``table`` has one row per non-empty segment."""

    table: DataFrame
    segments: int
    order: int

    def word_counts(self) -> DataFrame:
        """Return the exact ``count`` of each unigram, keyed by its hash (``word``)."""
        return self.table.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )


def build_filter(
    docs: DataFrame, order: int, bits_per_event: int, ngrams_per_segment: int
) -> NgramFilter:
    """Build a filter from the counts of all n-grams of up to ``order`` tokens, without pruning.

    Counts are pre-aggregated before the shuffle and n-grams are hash-partitioned into segments,
    so frequent n-grams do not cause skew.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select("text")
    # Assume about six bytes per word and separator. This estimate only affects task sizing.
    [total_bytes] = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 6)
    ).first()
    segments = max(
        1, math.ceil((total_bytes or 0) / 6 * max(order - 1, 1) / ngrams_per_segment)
    )
    count_ngrams = partial(_count_ngrams, order=order, segments=segments)
    table = materialize(
        texts.mapInArrow(
            count_ngrams, "segment long, keys binary, counts binary, of_words boolean"
        )
        .repartition(segments, "segment")
        .sortWithinPartitions("segment")
        .mapInArrow(
            partial(_build_segments, bits_per_event=bits_per_event), _SEGMENT_SCHEMA
        )
    )
    return NgramFilter(table, segments, order)


def probe_filter(
    rows: DataFrame, counts: NgramFilter, max_broadcast_bytes: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields ``rows`` with the frequency ``levels`` of each ``text``.

    ``levels`` has one byte per token from ``tokenize_with_boundaries`` and n-gram ending at that
    token. Filters of up to ``max_broadcast_bytes`` are broadcast. Larger filters stay partitioned,
    and the distinct n-grams in each block of texts are shuffled to their segments for lookup. Both
    strategies return the same levels.
    """
    limit_batch_bytes(rows.sparkSession)
    [n_cells] = counts.table.agg(F.sum("size")).first()
    probe = (
        _probe_broadcast
        if 8 * (n_cells or 0) <= max_broadcast_bytes
        else _probe_partitioned
    )
    return probe(rows, counts)


def tokenize_with_boundaries(texts: pa.Array) -> Ragged:
    """Tokenize each text with an end token on both sides. The leading one only provides context."""
    words = WordSpans(texts).hashes()
    tokens = np.full(len(words.values) + 2 * len(words), _END_TOKEN)
    tokens[np.arange(len(words.values)) + 2 * words.owners() + 1] = words.values
    return Ragged(tokens, words.offsets + 2 * np.arange(len(words) + 1))


def _count_ngrams(batches: _Batches, order: int, segments: int) -> _Batches:
    """Yield partial counts packed by segment, with unigrams separate from longer n-grams."""
    buffers: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def flush(is_unigram: bool) -> pa.RecordBatch:
        keys, counts = np.unique(
            np.concatenate(buffers[is_unigram]), return_counts=True
        )
        buffers[is_unigram].clear()
        packed = _pack_by_segment(segments, keys=keys, counts=counts.astype(np.uint32))
        return packed.append_column("of_words", pa.repeat(is_unigram, len(packed)))

    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            tokens = tokenize_with_boundaries(texts)
            buffers[True].append(tokens.values[tokens.positions() > 0])
            buffers[False].extend(
                ngrams(tokens, width).values for width in range(2, order + 1)
            )
            for is_unigram, keys in buffers.items():
                if sum(map(len, keys)) >= _NGRAMS_PER_FLUSH:
                    yield flush(is_unigram)
    yield from (flush(is_unigram) for is_unigram, keys in buffers.items() if keys)


def _pack_by_segment(segments: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Pack the arrays into binary columns, with one row per segment. ``keys`` must be sorted."""
    segment_ids, starts = np.unique(
        bloom.assign_segments(arrays["keys"], segments), return_index=True
    )
    offsets = np.append(starts, len(arrays["keys"]))
    columns = {
        name: to_binary_array(Ragged(values.view(np.uint8), offsets * values.itemsize))
        for name, values in arrays.items()
    }
    return pa.record_batch({"segment": segment_ids, **columns})


def _build_segments(batches: _Batches, bits_per_event: int) -> _Batches:
    def merge_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (
            to_ragged_bytes(partials[c].combine_chunks()).values
            for c in ("keys", "counts")
        )
        keys, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
        return keys, np.bincount(inverse, counts.view(np.uint32)).astype(np.int64)

    for partials in iter_key_groups(batches, "segment"):
        cells = bloom.build_segment(*merge_counts(partials), bits_per_event)
        words, counts = merge_counts(partials.filter(partials["of_words"]))
        yield pa.record_batch(
            {
                "segment": [partials["segment"][0].as_py()],
                "cells": [cells.tobytes()],
                "size": [len(cells)],
                "words": [words.view(np.int64)],
                "counts": [counts],
            }
        )


def _lookup_levels(
    texts: pa.Array, order: int, lookup: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Return each text's frequency levels, calling ``lookup`` on the distinct n-gram keys."""
    tokens = tokenize_with_boundaries(texts)
    levels = np.zeros((len(tokens.values), order), np.uint8)
    for width in range(1, order + 1):
        is_complete = tokens.positions() >= width - 1
        keys, inverse = factorize(hash_ngrams(tokens, width).values[is_complete])
        levels[is_complete, width - 1] = lookup(keys)[inverse]
    return to_binary_array(Ragged(levels.ravel(), tokens.offsets * order))


@contextmanager
def _probe_broadcast(rows: DataFrame, counts: NgramFilter) -> Iterator[DataFrame]:
    sizes = np.zeros(counts.segments, np.int64)
    order = counts.order
    for segment, size in counts.table.select("segment", "size").collect():
        sizes[segment] = size
    cells = Ragged(np.empty(sizes.sum(), np.uint64), lengths_to_offsets(sizes))
    for segment, data in counts.table.select("segment", "cells").toLocalIterator():
        cells[segment][:] = np.frombuffer(data, np.uint64)
    broadcast = rows.sparkSession.sparkContext.broadcast((cells.values, cells.offsets))

    def probe(texts: pa.Array) -> pa.Array:
        return _lookup_levels(
            texts, order, partial(bloom.read_levels, Ragged(*broadcast.value))
        )

    yield rows.withColumn("levels", make_text_udf(probe, "binary")("text"))
    broadcast.destroy()


@contextmanager
def _probe_partitioned(rows: DataFrame, counts: NgramFilter) -> Iterator[DataFrame]:
    packed = rows.mapInArrow(_pack_blocks, "rows binary")
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))
    build_requests = partial(_requests, order=counts.order, segments=counts.segments)
    requests = blocks.mapInArrow(
        build_requests, "segment long, data binary, block long"
    )
    responses = (
        requests.union(counts.table.select("segment", "cells", F.lit(None)))
        .repartition(counts.segments, "segment")
        .sortWithinPartitions("segment", "block")
        .mapInArrow(_process_lookup_requests, "block long, segment long, levels binary")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "levels")))["levels"].alias(
                "replies"
            )
        )
    )
    unpack = partial(_unpack_blocks, order=counts.order)
    schema = rows.withColumn("levels", F.lit(b"")).schema
    yield blocks.join(responses, "block").mapInArrow(unpack, schema)
    release(blocks)


def _pack_blocks(batches: _Batches) -> _Batches:
    for batch in batches:
        for rows, _ in iter_text_chunks(batch["text"], _BLOCK_BYTES):
            yield pa.record_batch({"rows": [pack_rows(batch[rows])]})


def _extract_texts_and_keys(
    block: pa.RecordBatch, order: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a block's texts and their distinct n-gram keys, sorted in segment order."""
    texts = block["text"].fill_null("").cast(pa.string())
    tokens = tokenize_with_boundaries(texts)
    keys = [ngrams(tokens, width).values for width in range(1, order + 1)]
    return texts, np.sort(factorize(np.concatenate(keys))[0])


def _requests(batches: _Batches, order: int, segments: int) -> _Batches:
    for batch in batches:
        for block_id, rows in zip(batch["block"], batch["rows"]):
            requests = _pack_by_segment(
                segments, keys=_extract_texts_and_keys(unpacked(rows), order)[1]
            )
            yield requests.append_column("block", pa.repeat(block_id, len(requests)))


def _process_lookup_requests(batches: _Batches) -> _Batches:
    """Process a stream of lookups. Each segment's cells come first, in a row with a null ``block``.

    Requests are probed in batches because each one holds fewer keys as the segment count grows.
    """
    segment_cache = {}
    for segment, requests in iter_key_slices(batches, "segment"):
        if not requests["block"][0].is_valid:
            segment_cache = {segment: requests["data"][0].as_py()}
            requests = requests[1:]
        if len(requests):
            levels = _read_segment(segment_cache.get(segment, b""), requests["data"])
            yield requests.select(["block", "segment"]).append_column("levels", levels)


def _read_segment(segment: bytes, requests: pa.Array) -> pa.Array:
    """Return the frequency levels for each request, one byte per key."""
    cells = np.frombuffer(segment, np.uint64)
    keys = to_ragged_bytes(requests)
    single_segment = Ragged(cells, np.array([0, len(cells)]))
    levels = bloom.read_levels(single_segment, keys.values.view(np.uint64))
    return to_binary_array(Ragged(levels, keys.offsets // 8))


def _unpack_blocks(batches: _Batches, order: int) -> _Batches:
    for batch in batches:
        for block, responses in zip(map(unpacked, batch["rows"]), batch["replies"]):
            texts, keys = _extract_texts_and_keys(block, order)
            key_levels = to_ragged_bytes(responses.values).values
            levels = _lookup_levels(
                texts,
                order,
                lambda query_keys: key_levels[np.searchsorted(keys, query_keys)],
            )
            yield block.append_column("levels", levels)
