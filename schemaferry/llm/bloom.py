"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to the level 1 + floor(log2 c) and stored as the events (key, 1) to
(key, level). A lookup probes successive levels until one is absent, so a level is never
underestimated, and the probability of overestimating it by d decays exponentially in d.

The filter is partitioned by key hash into segments that are built independently. All bits of an
event are in the same 64-bit word, so each probe takes a single memory access.
"""

import numpy as np

from schemaferry.llm.arrays import Ragged, ragged_arange, mix64

MAX_LEVEL = 63

_BITS_SET_PER_EVENT = 5
_LEVEL_SALTS = mix64(np.arange(1, MAX_LEVEL + 1, dtype=np.uint64))


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    midpoints = np.concatenate(([0], 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5))
    return midpoints[levels]


def assign_segments(keys: np.ndarray, segments: int) -> np.ndarray:
    """Return the segment index of each key. The mapping preserves key order."""
    return ((keys >> 32) * segments >> 32).view(np.int64)


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Build one segment as an array of 64-bit words, sized for its number of events."""
    levels = quantise_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_event // 64 + 1, np.uint64)
    indices, masks = _locate_bits(
        np.repeat(keys, levels) + _LEVEL_SALTS[ragged_arange(levels)], len(words)
    )
    np.bitwise_or.at(words, indices, masks)
    return words


def read_levels(segments: Ragged, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key. Keys whose segment is empty in ``segments`` get 0."""
    levels = np.zeros(len(keys), np.uint8)
    segment_ids = assign_segments(keys, len(segments))
    starts = segments.offsets[segment_ids]
    sizes = segments.lengths().view(np.uint64)[segment_ids]
    active = np.flatnonzero(sizes)
    for salt in _LEVEL_SALTS:
        indices, masks = _locate_bits(keys[active] + salt, sizes[active])
        active = active[segments.values[starts[active] + indices] & masks == masks]
        if not len(active):
            break
        levels[active] += 1
    return levels


def _locate_bits(
    events: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's word index (from the upper 32 hash bits) and bit mask (the lower 32)."""
    hashes = mix64(events)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
