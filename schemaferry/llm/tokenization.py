"""SentencePiece encoding and decoding of whole documents.

Joining every word of a corpus to its pieces would shuffle the corpus twice, with a hot key for
each common word. Instead, documents are packed into dictionary-encoded blocks, and only the
dictionary words go through lattice segmentation. Their token ids are joined back to the blocks,
which are stored in a bucketed table and never shuffled.
"""

import math
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from schemaferry.llm.arrays import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    iter_key_groups,
    limit_batch_bytes,
    lengths_to_offsets,
    pack_rows,
    slice_by_size,
    iter_text_chunks,
    unpacked,
)
from schemaferry.llm.lattice import segment_words
from schemaferry.llm.pieces import MAX_WORD_CHARS, PieceModel, find_piece_boundaries
from schemaferry.workspace import (
    get_shuffle_partitions,
    unique_name,
    allocate_work_folder,
)

_BLOCK = "block long, words array<string>, pages array<binary>"
_PAGE_BYTES = 1 << 20
_BLOCKS_PER_DISTRICT = 1024
_WORDS_PER_TASK = 80_000
_IDS_PER_STEP = 1 << 19
_PAIR_CLASSES = 2048


def encode(
    docs: DataFrame,
    model: PieceModel,
    round_trip: bool = False,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``token_ids`` (overwritten if it already exists).

    Null text yields null and empty text yields an empty array. The ids match the SentencePiece
    library for any text or word length, with one exception: a literal U+2581 is encoded as bytes
    rather than treated as a space, so that it also decodes losslessly.

    With ``round_trip``, the output includes a ``text`` column decoded from the ids in the same
    pass. This avoids the second Python worker per task that ``decode`` would need.
    """
    limit_batch_bytes(docs.sparkSession)
    input_df = docs.drop("token_ids")
    pack = partial(_pack_blocks, cutter=WordSplitter(model), block_bytes=block_bytes)
    blocks = _write_bucketed_table(input_df.mapInArrow(pack, _BLOCK))
    joined_df = blocks.drop("words").join(
        _build_block_vocabularies(blocks, model).hint("merge"), "block", "left"
    )
    token_ids_field = StructField("token_ids", ArrayType(IntegerType()))
    schema = StructType([*input_df.drop("text").schema, token_ids_field])
    if round_trip:
        unpack = partial(_unpack_blocks, decoder=_make_decoder(model))
        return joined_df.mapInArrow(unpack, schema.add("text", "string"))
    return joined_df.mapInArrow(_unpack_blocks, schema)


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array decodes to null.

    Control ids produce no text. Null ids, out-of-vocabulary ids and invalid UTF-8 bytes decode to
    U+FFFD.
    """
    return F.arrow_udf(_make_decoder(model), "string")(token_ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.concat_arrays(
        [model.surfaces, pa.array(["\N{REPLACEMENT CHARACTER}".encode()])]
    )
    prefix = model.prefix
    unknown_id = len(model.surfaces)

    def decode_chunk(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        pieces = to_ragged_bytes(
            surfaces.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        text_bytes = Ragged(
            pieces.values, pieces.offsets[lengths_to_offsets(_list_lengths(rows))]
        )
        texts = [
            str(data, "utf-8", "replace").removeprefix(prefix) for data in text_bytes
        ]
        return pa.array(
            texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
        )

    def decode_in_chunks(rows: pa.Array) -> pa.Array:
        chunks = slice_by_size(_list_lengths(rows), _IDS_PER_STEP)
        return pa.concat_arrays([decode_chunk(rows[chunk]) for chunk in chunks])

    return decode_in_chunks


class WordSplitter:
    """Splits texts into words of up to ``MAX_WORD_CHARS`` characters without changing the encoding.

    Splits fall between characters that are not adjacent in any piece. Runs that are still too long
    are split at piece boundaries.
    """

    def __init__(self, model: PieceModel):
        self.prefix = model.prefix
        self.ranks = model.ranks()
        pairs = {
            piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)
        }
        self.joined_pairs = self._pair_keys(_to_code_points("".join(pairs)))[::2]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts and the offset of each text's first word."""
        prefixed = [text and self.prefix + text for text in texts.to_pylist()]
        concatenated = "".join(prefixed)
        text_starts = lengths_to_offsets(np.array(list(map(len, prefixed))))
        is_joined = np.zeros(_PAIR_CLASSES**2, bool)
        is_joined[self.joined_pairs] = True

        is_boundary = np.ones(len(concatenated) + 1, bool)
        is_boundary[1:-1] = ~is_joined.take(
            self._pair_keys(_to_code_points(concatenated))
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(long_runs := np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARS)):
            for start, end in zip(boundaries[long_runs], boundaries[long_runs + 1]):
                is_boundary[start:end][
                    list(self._seams(concatenated[start:end]))
                ] = True
            boundaries = np.flatnonzero(is_boundary)

        data = np.frombuffer(f"{concatenated} ".encode(), np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        words = to_binary_array(Ragged(data, character_starts[boundaries])).view(
            pa.string()
        )
        return words, np.searchsorted(boundaries, text_starts)

    def _seams(self, run: str) -> Iterator[int]:
        boundaries = find_piece_boundaries(run, self.ranks)
        split_pos = 0
        while len(run) - split_pos > MAX_WORD_CHARS:
            split_pos = boundaries[
                bisect_right(boundaries, split_pos + MAX_WORD_CHARS) - 1
            ]
            yield split_pos

    @staticmethod
    def _pair_keys(code_points: np.ndarray) -> np.ndarray:
        """Hash each pair of adjacent code points. A collision only skips a possible split."""
        classes = code_points & _PAIR_CLASSES - 1
        return classes[:-1] * _PAIR_CLASSES + classes[1:]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], cutter: WordSplitter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, storing each text as a list of dictionary-encoded words."""
    pages, buffered_bytes = [], 0
    for batch in batches:
        for rows, texts in iter_text_chunks(
            batch["text"], min(_PAGE_BYTES, block_bytes)
        ):
            words, offsets = cutter(texts)
            page = batch[rows]
            encoded = pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                words.dictionary_encode(),
                mask=page["text"].is_null(),
            )
            # Copy the columns so that the source batch and its text buffers can be freed.
            pages.append(
                (page.drop_columns("text").take(np.arange(len(page))), encoded)
            )
            buffered_bytes += page.nbytes
            if buffered_bytes >= block_bytes:
                yield _block(pages)
                pages, buffered_bytes = [], 0
    if pages:
        yield _block(pages)
    pages.clear()
    # The Python worker outlives the task, so release memory the executor needs for the lattice.
    pa.default_memory_pool().release_unused()


def _block(pages: list[tuple[pa.RecordBatch, pa.ListArray]]) -> pa.RecordBatch:
    """Build a block of compressed pages that share a dictionary sorted by descending frequency."""
    unified = (
        pa.chunked_array([encoded.values for _, encoded in pages])
        .unify_dictionaries()
        .chunks
    )
    words, counts = unified[0].dictionary, 0
    for chunk in unified:
        counts += np.bincount(chunk.indices, minlength=len(words))
    by_frequency = [("count", "descending"), ("word", "ascending")]
    order = pc.sort_indices(pa.table({"count": counts, "word": words}), by_frequency)
    word_ranks = np.argsort(order).astype(np.int32)

    def serialize_page(
        other_cols: pa.RecordBatch, encoded: pa.ListArray, chunk: pa.Array
    ) -> bytes:
        planes = _to_byte_planes(word_ranks[chunk.indices])
        texts = pa.ListArray.from_arrays(
            encoded.offsets, planes, mask=encoded.is_null()
        )
        return pack_rows(
            pa.record_batch(
                [*other_cols.columns, texts], [*other_cols.schema.names, "text"]
            )
        )

    return pa.record_batch(
        {
            "block": [uuid.uuid4().int >> 65],
            "words": pa.ListArray.from_arrays([0, len(words)], words.take(order)),
            "pages": [
                [serialize_page(*page, chunk) for page, chunk in zip(pages, unified)]
            ],
        }
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split int32 values into byte planes, least significant first, to improve compression."""
    return values.view(np.uint8).reshape(-1, 4).T.ravel().view(np.int32)


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.view(np.uint8).reshape(4, -1).T.ravel().view(np.int32)


def _write_bucketed_table(blocks: DataFrame) -> DataFrame:
    """Store blocks in a scratch table that can be joined on ``block`` without a shuffle."""
    spark = blocks.sparkSession
    table_name = unique_name("blocks")
    writer = blocks.write.bucketBy(get_shuffle_partitions(spark), "block")
    folder = allocate_work_folder(spark, "blocks")
    writer.saveAsTable(table_name, "parquet", path=folder.path, compression="zstd")
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _build_block_vocabularies(blocks: DataFrame, model: PieceModel) -> DataFrame:
    """Return the token ids of every word in each block's dictionary.

    Each word is segmented once per group of blocks, which bounds the size of its aggregation.
    Each task handles one group, so it emits a few large batches regardless of corpus size.
    """
    num_blocks, num_words = blocks.agg(F.count("*"), F.sum(F.size("words"))).first()
    num_groups = max(1, math.ceil(num_blocks / _BLOCKS_PER_DISTRICT))
    num_tasks = max(
        get_shuffle_partitions(blocks.sparkSession),
        math.ceil((num_words or 0) / _WORDS_PER_TASK),
    )
    tasks_per_group = math.ceil(num_tasks / num_groups)
    task_id = F.col("block") % num_groups * tasks_per_group + F.pmod(
        F.xxhash64("word"), tasks_per_group
    )
    words_df = (
        blocks.select("block", F.posexplode("words").alias("slot", "word"))
        .withColumn("task", task_id.cast("int"))
        .repartitionById(num_groups * tasks_per_group, "task")
        .groupBy("word", "task")
        .agg(F.collect_list(F.struct("block", "slot")).alias("uses"))
    )
    return (
        segment_words(words_df, model, key=["word", "task"])
        .select(F.inline("uses"), "ids")
        .sortWithinPartitions("block", "slot")
        .mapInArrow(_pack_segmented_words, "block long, parcel binary")
        .groupBy("block")
        .agg(F.collect_list("parcel").alias("lexicon"))
    )


def _pack_segmented_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's segmented words into one row per block."""
    for entries in iter_key_groups(batches, "block"):
        payload = pack_rows(entries.drop_columns("block"))
        yield pa.record_batch(
            {"block": [entries["block"][0].as_py()], "parcel": [payload]}
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
    decoder: Callable[[pa.Array], pa.Array] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into rows, concatenating the token ids of each row's words."""
    for batch in batches:
        for payloads, pages in zip(batch["lexicon"], batch["pages"]):
            vocabulary = pa.array([], pa.list_(pa.int32()))
            if payloads.is_valid:
                entries = pa.concat_batches(map(unpacked, payloads.values))
                vocabulary = entries.sort_by("slot")["ids"]
            for page in map(unpacked, pages.values):
                texts = page["text"]
                ids = vocabulary.take(_from_byte_planes(texts.values.to_numpy()))
                offsets = ids.offsets.take(texts.offsets)
                token_ids = pa.ListArray.from_arrays(
                    offsets, ids.values, mask=texts.is_null()
                )
                rows = page.append_column("token_ids", token_ids).drop_columns("text")
                yield (
                    rows.append_column("text", decoder(token_ids)) if decoder else rows
                )
