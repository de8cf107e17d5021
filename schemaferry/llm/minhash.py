"""Executor-side near-duplicate detection: MinHash sketching and per-tile pairwise comparison."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from schemaferry.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    factorize,
    iter_key_groups,
    to_list_array,
    mix64,
)
from schemaferry.llm.words import build_shingle_sets

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: binary>"
BYTES_PER_MINIMUM = 2

_SIGNATURE_MISS_RATE = 1e-7
_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent`` / 100. A pair with similarity s shares no band with probability
    (1 - s ** band_rows) ** bands. With the defaults, this is below 5e-8 for every duplicate pair.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"parameters out of range: {self}")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return how many signature values must match, allowing a false negative rate of 1e-7."""
        n, p = self.hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= _SIGNATURE_MISS_RATE for probability in cdf)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of hashes."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        return to_list_array(
            Ragged(shingle_sets.values.view(np.int64), shingle_sets.offsets)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and MinHash signature."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        signatures = [row.tobytes() for row in self._signatures(shingle_sets)]
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths(), digests, signatures],
            ["n_shingles", "digest", "signature"],
        )

    def _signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Return 16 bits of each set's minimum under each multiply-add universal hash function."""
        factors, addends = mix64(
            np.arange(1, 2 * self.hashes + 1, dtype=np.uint64)
        ).reshape(2, -1)
        non_empty = np.flatnonzero(shingle_sets.lengths())
        minima = np.zeros((len(shingle_sets), self.hashes), np.uint64)
        hashed = np.empty_like(shingle_sets.values)
        for column, (factor, addend) in enumerate(zip(factors | 1, addends)):
            np.multiply(shingle_sets.values, factor, out=hashed)
            hashed += addend
            minima[non_empty, column] = np.minimum.reduceat(
                hashed, shingle_sets.offsets[non_empty]
            )
        return mix64(minima).astype(np.uint16)

    def verify_signatures(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each document in a tile, yield the primary groups that contain candidate matches.

        A candidate is in the other block, has a different ``party`` and primary group (``home``),
        and has a similar signature. Emitting groups instead of individual matches keeps the output
        from growing with the number of pairs.
        """
        min_matches = self.least_agreement()
        for tile in iter_key_groups(batches, "tile"):
            doc_ids, groups, components, subgroups, blocks = (
                tile[name].to_numpy()
                for name in ("doc_id", "home", "component", "party", "block")
            )
            signature_bytes = to_ragged_bytes(tile["signature"].combine_chunks()).values
            signatures = signature_bytes.view(np.uint16).reshape(len(doc_ids), -1)
            left, right = (
                np.flatnonzero(blocks == block)
                for block in (blocks.min(), blocks.max())
            )
            is_similar = (
                _count_pairwise_matches(signatures[left], signatures[right])
                >= min_matches
            )
            is_eligible = (subgroups[left, None] != subgroups[right]) & (
                groups[left, None] != groups[right]
            )
            rows, columns = np.nonzero(is_similar & is_eligible)
            if len(rows):
                unique_groups, group_codes = np.unique(groups, return_inverse=True)
                has_candidate = np.zeros((len(doc_ids), len(unique_groups)), bool)
                has_candidate[left[rows], group_codes[right[columns]]] = True
                has_candidate[right[columns], group_codes[left[rows]]] = True
                doc_idx, group_idx = np.nonzero(has_candidate)
                yield pa.record_batch(
                    [
                        doc_ids[doc_idx],
                        components[doc_idx],
                        groups[doc_idx],
                        unique_groups[group_idx],
                    ],
                    ["doc_id", "node", "home", "other_home"],
                )

    def confirm_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare full shingle sets per tile and link each node to its component's smallest node."""
        for tile in (
            group.sort_by("node") for group in iter_key_groups(batches, "tile")
        ):
            shingle_sets = build_shingle_sets(
                tile["text"].combine_chunks().cast(pa.string()), self.shingle_words
            )
            intersections = _intersection_sizes(shingle_sets)
            unions = (
                shingle_sets.lengths()[:, None] + shingle_sets.lengths() - intersections
            )
            nodes = tile["node"].to_numpy()
            roots = nodes[
                _label_components(100 * intersections >= self.percent * unions)
            ]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    [nodes[is_non_root], roots[is_non_root]], ["node", "root"]
                )


def _count_pairwise_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching columns between each row of ``left`` and each row of ``right``."""
    left, right = left.T.copy(), right.T.copy()
    counts = np.zeros((left.shape[1], right.shape[1]), np.uint16)
    step = max(1, _CELLS_PER_CHUNK // counts.size)
    for start in range(0, len(left), step):
        matches = (
            left[start : start + step, :, None] == right[start : start + step, None, :]
        )
        counts += matches.sum(axis=0, dtype=np.uint16)
    return counts


def _intersection_sizes(shingle_sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product, chunked by column."""
    _, shingle_ids = factorize(shingle_sets.values)
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    rows = shingle_sets.owners()[mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = is_shared.sum()
    step = max(1, _CELLS_PER_CHUNK // len(shingle_sets))
    for start in range(0, n_shared, step):
        in_chunk = (columns >= start) & (columns < start + step)
        chunk = np.zeros((len(shingle_sets), min(step, n_shared - start)), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (chunk @ chunk.T).astype(np.int64)
    np.fill_diagonal(sizes, shingle_sets.lengths())
    return sizes


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component.

    The ``adjacency`` matrix must be reflexive and symmetric.
    """
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
