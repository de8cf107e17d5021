"""Tokenize batches of texts and compute 64-bit hashes of their words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schemaferry.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    ragged_arange,
    mix64,
    lengths_to_offsets,
)

_SPACE = ord(" ")
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Byte translation tables for tokenization. Any byte mapped to a space is a word delimiter.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in LOWER_CASE)


class WordSpans:
    """Word start and end offsets for a batch of texts stored in a single byte buffer."""

    def __init__(self, texts: pa.Array, translation_table: bytes = LOWER_CASE):
        delimited = to_ragged_bytes(pc.binary_join_element_wise(texts, "", " "))
        padded = delimited.values.tobytes().translate(translation_table) + b" " * 8
        self.data = np.frombuffer(padded, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, delimited.offsets)

    def hashes(self) -> Ragged:
        """Hash each word over its full length, returning one row of hashes per text."""
        lengths = self.ends - self.starts
        hashes = (
            self._eight_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            block_counts = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, block_counts)
            offsets = 8 * ragged_arange(block_counts) + 8
            tail = self._eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            tail = mix64(tail + offsets.view(np.uint64) * _GOLDEN_RATIO)
            hashes[long_word_idx] += np.add.reduceat(
                tail, lengths_to_offsets(block_counts)[:-1]
            )
        return Ragged(mix64(hashes), self.offsets)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(tokens: Ragged, ngram_size: int) -> Ragged:
    """Hash the n-gram ending at each token, including partial n-grams at the start of a row."""
    row_starts = tokens.offsets[:-1][tokens.lengths() > 0]
    hashes = tokens.values
    for _ in range(ngram_size - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[row_starts] = 0
        hashes = mix64(prefix_hashes * _GOLDEN_RATIO + tokens.values)
    return Ragged(hashes, tokens.offsets)


def ngrams(tokens: Ragged, ngram_size: int) -> Ragged:
    """Hash each complete n-gram of ``ngram_size`` tokens."""
    return hash_ngrams(tokens, ngram_size).where(tokens.positions() >= ngram_size - 1)


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_first_occurrence = sorted_rows.values != np.roll(sorted_rows.values, 1)
    is_first_occurrence[rows.offsets[:-1][rows.lengths() > 0]] = True
    return sorted_rows.where(is_first_occurrence)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct word shingle hashes of each text.

    A nonempty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = WordSpans(texts).hashes()
    min_end_pos = np.repeat(
        np.minimum(words.lengths(), shingle_size) - 1, words.lengths()
    )
    return distinct(
        hash_ngrams(words, shingle_size).where(words.positions() >= min_end_pos)
    )
