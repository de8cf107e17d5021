"""Executor-side decontamination: sliding-window SimHash, Hamming search and match verification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schemaferry.llm.arrays import Ragged, lengths_to_offsets
from schemaferry.llm.words import NO_PUNCTUATION, WordSpans, distinct, ngrams

LEAK_TYPE = "struct<item_id: long, first_word: long, n_words: long, similarity: double>"

_LEAK = pa.struct(
    {
        "item_id": "int64",
        "first_word": "int64",
        "n_words": "int64",
        "similarity": "float64",
    }
)
_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOWS_PER_STEP = 4096


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Return a case-insensitive hash of each alphanumeric token."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return WordSpans(normalized, NO_PUNCTUATION).hashes()


class SlidingSimHash:
    """SimHash over sliding windows of feature hashes, by majority vote on each of the 64 bits.

    A window's 64 counters are stored as bit planes and summed with a ripple-carry adder. Its counts
    are the sum of two shorter windows, so each additional window size costs about one addition.
    """

    def __init__(self, features: np.ndarray):
        self._counts = {1: [features]}

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``size`` features."""
        planes = self._counts_of(size)
        majority = np.zeros_like(planes[0])
        for bit, plane in enumerate(planes):
            majority = majority & plane if size // 2 >> bit & 1 else majority | plane
        return majority

    def _counts_of(self, size: int) -> list[np.ndarray]:
        if size not in self._counts:
            head_size = max(
                (size + 1) // 2, *(cached for cached in self._counts if cached < size)
            )
            head_planes = [
                plane[: head_size - size] for plane in self._counts_of(head_size)
            ]
            tail_planes = [
                plane[head_size:] for plane in self._counts_of(size - head_size)
            ]
            self._counts[size] = _add_bit_planes(head_planes, tail_planes)[
                : size.bit_length()
            ]
        return self._counts[size]


def _add_bit_planes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    """Add two numbers stored as bit planes, least significant first. ``right`` may be shorter."""
    planes = [left[0] ^ right[0]]
    carry = left[0] & right[0]
    for left_plane, right_plane in zip(left[1:], right[1:]):
        partial_sum = left_plane ^ right_plane
        planes.append(partial_sum ^ carry)
        carry = left_plane & right_plane | partial_sum & carry
    for left_plane in left[len(right) :]:
        planes.append(left_plane ^ carry)
        carry = left_plane & carry
    return [*planes, carry]


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` of a query (Norouzi et al., 2012).

    Fingerprints are split into four 16-bit blocks. Any two within the radius differ by at most
    ``radius // 4`` bits in some block, so each is indexed under all block values in that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, lengths_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, fingerprint index) pairs within the radius, possibly duplicated."""
        pairs = [np.empty((0, 2), np.int64)]
        for keys, (occupied, offsets, entries) in zip(_blocks(queries), self._tables):
            hits = np.flatnonzero(occupied.take(keys))
            for start in range(0, len(hits), _WINDOWS_PER_STEP):
                batch = hits[start : start + _WINDOWS_PER_STEP]
                starts = offsets.take(keys[batch])
                sizes = offsets[1:].take(keys[batch]) - starts
                bounds = lengths_to_offsets(sizes)
                candidates = entries.take(
                    np.arange(bounds[-1]) + (starts - bounds[:-1]).repeat(sizes)
                )
                diff_bits = queries[batch].repeat(sizes) ^ self.fingerprints.take(
                    candidates
                )
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self.radius)
                if len(matches):
                    query_indices = batch[
                        np.searchsorted(bounds, matches, side="right") - 1
                    ]
                    pairs.append(np.column_stack((query_indices, candidates[matches])))
        return np.concatenate(pairs)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def window_size(num_features: int) -> int:
    """Round ``num_features`` down to one of a series of odd window sizes about 20% apart.

    Items of similar length share a window size, so each text needs only a few scans.
    """
    size = 1
    while (next_size := max(size + 2, int(size * 1.2) - 1 | 1)) <= num_features:
        size = next_size
    return size


class BenchmarkIndex:
    """Finds the passages of a text that match benchmark items.

    Fingerprints are computed over word bigrams, and each item is indexed by its first and last
    window. Shingles are IDF-weighted by log(1 + items / items containing the shingle), which
    downweights boilerplate.
    """

    def __init__(
        self, items: pa.Table, shingle_words: int, radius: int, min_similarity: float
    ):
        self.shingle_words = shingle_words
        self.min_similarity = min_similarity
        self.item_ids = items["item_id"].to_pylist()
        words = hash_normalized_words(items["text"].combine_chunks().cast(pa.string()))
        self.item_words = words.lengths()
        self.shingles = distinct(ngrams(words, shingle_words))
        self.weights = Ragged(
            pc.list_flatten(items["weights"]).to_numpy(), self.shingles.offsets
        )

        entries_by_size: dict[int, list[tuple]] = {}
        for item, bigrams in enumerate(ngrams(words, 2)):
            size = window_size(len(bigrams))
            hashes = SlidingSimHash(bigrams).fingerprints(size)
            entries_by_size.setdefault(size, []).extend(
                (hashes[i], item, i) for i in {0, len(hashes) - 1}
            )
        self.by_size = {}
        for size, entries in entries_by_size.items():
            hashes, item_indices, starts = map(np.array, zip(*entries))
            self.by_size[size] = HammingIndex(hashes, radius), item_indices, starts

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching passage for each benchmark item found in each text."""
        words = hash_normalized_words(texts)
        matches: list[dict] = [{} for _ in range(len(texts))]
        for row, item, start in self._candidates(ngrams(words, 2)).tolist():
            first_word = max(start, 0)
            passage = words[row][first_word : start + self.item_words[item]]
            similarity = self._similarity(item, passage)
            if (
                similarity >= self.min_similarity
                and similarity > matches[row].get(item, [0])[-1]
            ):
                matches[row][item] = (
                    self.item_ids[item],
                    first_word,
                    len(passage),
                    similarity,
                )
        return pa.array([list(leaks.values()) for leaks in matches], pa.list_(_LEAK))

    def _candidates(self, bigrams: Ragged) -> np.ndarray:
        """Return sorted candidate rows of (text index, item index, start word in the text)."""
        lengths = bigrams.lengths()
        simhash = SlidingSimHash(bigrams.values)
        candidates = [np.empty((0, 3), np.int64)]
        for size, (index, items, starts) in self.by_size.items():
            window, entry = index.search(simhash.fingerprints(size)).T
            row = np.searchsorted(bigrams.offsets, window, side="right") - 1
            start = window - bigrams.offsets[row]
            alignments = np.column_stack((row, items[entry], start - starts[entry]))
            candidates.append(alignments[start + size <= lengths[row]])

            # A text slightly shorter than the window may still contain most of an item.
            for row in np.flatnonzero(
                (lengths < size) & (lengths >= self.min_similarity * size)
            ):
                _, entry = index.search(
                    SlidingSimHash(bigrams[row]).fingerprints(int(lengths[row]))
                ).T
                candidates.extend([[row, item, 0]] for item in items[entry])
        return np.unique(np.concatenate(candidates), axis=0)

    def _similarity(self, item: int, passage: np.ndarray) -> float:
        """Return the weighted fraction of the item's shingles contained in the passage."""
        passage_shingles = ngrams(
            Ragged(passage, np.array([0, len(passage)])), self.shingle_words
        ).values
        weights = self.weights[item]
        return float(
            weights[np.isin(self.shingles[item], passage_shingles)].sum()
            / weights.sum()
        )
