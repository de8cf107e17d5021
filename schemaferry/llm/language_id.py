"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
maps to a random vector of +1 and -1. A trigram vector is the product of its letter vectors, each
rotated by its position. Trigram vectors are summed per text, and text vectors per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaferry.llm.arrays import (
    Ragged,
    factorize,
    mix64,
    lengths_to_offsets,
    iter_text_chunks,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_TRIGRAMS_PER_CHUNK = 256
_BYTE_AS_SIGNS = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype("f4")


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted ``languages``, sorted by name, and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of each text's closest ``lang`` and its cosine similarity ``score``.

        Ties are broken by name order, and negative similarities are clipped to 0. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if no language was fitted.
        """
        prototypes_bc = spark.sparkContext.broadcast(self.prototypes)
        labels = np.array([*self.languages, UNDETERMINED])

        def predict_languages(texts: pa.Array) -> pa.Array:
            prototypes = prototypes_bc.value
            trigrams = extract_letter_trigrams(texts)
            label_ids = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            if len(prototypes):
                dimensions = prototypes.shape[1]
                vectors = sum_trigram_vectors(
                    trigrams.values, trigrams.owners(), len(texts), dimensions
                )
                similarities = _l2_normalize(vectors) @ prototypes.T
                label_ids = np.where(
                    trigrams.lengths() > 0, similarities.argmax(axis=1), label_ids
                )
                scores = similarities.max(axis=1).clip(0, 1).round(9)
            return pa.StructArray.from_arrays(
                [labels[label_ids].tolist(), scores], ["lang", "score"]
            )

        return make_text_udf(
            predict_languages, "struct<lang: string, score: double>", 1 << 17
        )(text)


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing and normalising its text vectors.

    Each task pre-aggregates to one vector per language, so a dominant language causes no skew.
    Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each time.
    Cosine similarity noise is about ``dimensions ** -0.5``, so closely related languages need more
    dimensions.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], 1 << 20):
                langs = batch["lang"][rows].dictionary_encode()
                trigrams = extract_letter_trigrams(texts)
                group_ids = np.repeat(langs.indices.to_numpy(), trigrams.lengths())
                vectors = sum_trigram_vectors(
                    trigrams.values, group_ids, len(langs.dictionary), dimensions
                )
                for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
                    totals[lang] = totals.get(lang, 0) + vector.astype(np.int64)
        for lang, vector in totals.items():
            if vector.any():
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    profile_table = (
        docs.where("lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(aggregate_partition, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if profile_table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = (
        pc.list_flatten(profile_table["vector"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageProfiles(
        profile_table["lang"].to_pylist(), _l2_normalize(vectors.astype(float))
    )


def extract_letter_trigrams(texts: pa.Array) -> Ragged:
    """Return each text's trigrams, with the three code points packed into one integer.

    Texts are lowercased and padded with a space at both ends. Each run of non-letters is then
    collapsed into a single space.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_alphabetic = np.bincount(code_points) > 0
    is_alphabetic[is_alphabetic] = [
        chr(cp).isalpha() for cp in np.flatnonzero(is_alphabetic)
    ]
    is_letter = is_alphabetic.take(code_points)

    offsets = lengths_to_offsets(np.array(list(map(len, padded))))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    letters = Ragged(np.where(is_letter, code_points, _SPACE), offsets).where(keep_mask)
    codes = letters.values.astype(np.uint64)
    keys = (
        codes << _CODE_POINT_BITS | np.roll(codes, -1)
    ) << _CODE_POINT_BITS | np.roll(codes, -2)
    rows = [row[:-2] for row in Ragged(keys, letters.offsets)]
    return Ragged(
        np.concatenate(rows), lengths_to_offsets(np.maximum(letters.lengths() - 2, 0))
    )


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each code point to a bit-packed vector (1 encodes -1), avoiding a lookup table."""
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    return mix64(code_points[:, None] << 32 | lanes)


def sum_trigram_vectors(
    trigrams: np.ndarray, group_ids: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Return the exact sum of the trigram vectors in each of ``n_groups`` groups."""
    keys, key_indices = factorize(trigrams)
    cells, cell_indices = factorize(key_indices.astype(np.int64) * n_groups + group_ids)
    order = np.argsort(cells)
    cells = cells[order]
    cell_counts = np.bincount(cell_indices)[order]

    shifts = _CODE_POINT_BITS * np.arange(3, dtype=np.uint64)[:, None]
    code_points, letter_ids = factorize(
        (keys >> shifts & (1 << _CODE_POINT_BITS) - 1).ravel()
    )
    rotated = [
        np.roll(letter_bits(code_points, dimensions), shift, axis=1)
        for shift in range(3)
    ]

    # float32 sums integers exactly up to 2 ** 24.
    sums = np.zeros(
        (n_groups, dimensions), np.float32 if len(trigrams) < 1 << 24 else np.float64
    )
    for start in range(0, len(keys), _TRIGRAMS_PER_CHUNK):
        last, middle, first = letter_ids.reshape(3, -1)[
            :, start : start + _TRIGRAMS_PER_CHUNK
        ]
        packed = rotated[2][first] ^ rotated[1][middle] ^ rotated[0][last]
        vectors = _BYTE_AS_SIGNS.take(packed.view(np.uint8), axis=0).reshape(
            -1, dimensions
        )
        chunk = slice(
            *np.searchsorted(
                cells, [start * n_groups, (start + len(packed)) * n_groups]
            )
        )
        weights = np.zeros((len(packed), n_groups), sums.dtype)
        weights.ravel()[cells[chunk] - start * n_groups] = cell_counts[chunk]
        sums += weights.T @ vectors
    return sums.astype(np.float64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
