"""NumPy and Arrow utilities for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return ragged_arange(self.lengths())

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one element per value."""
        return np.bincount(self.owners(), weights, len(self))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous row, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Convert a string or binary array without nulls to a ragged array of bytes."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return Ragged(np.empty(0, np.uint8), offsets)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[strings.offset]
    return Ragged(np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets)


def to_binary_array(rows: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array; the inverse of ``to_ragged_bytes``."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def to_list_array(rows: Ragged) -> pa.Array:
    return pa.ListArray.from_arrays(rows.offsets.astype(np.int32), rows.values)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row."""
    boundaries = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks to limit memory usage.

    Individual texts are never split. Nulls become empty strings.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 64, chunk_bytes):
        yield rows, texts[rows].cast(pa.string())


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``kernel`` on chunks of a text column and any extra columns."""

    def apply(texts, *extra_cols):
        chunks = iter_text_chunks(texts, chunk_bytes)
        results = [
            kernel(chunk, *(col[rows] for col in extra_cols)) for rows, chunk in chunks
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def iter_key_slices(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key value, rows) for each run of rows with the same integer ``key`` in a batch."""
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            yield int(keys[start]), batch[start:end]


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield a table for each run of rows with the same integer ``key``. Runs may span batches."""
    for _, slices in groupby(iter_key_slices(batches, key), itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in slices])


def pack_rows(rows: pa.RecordBatch | pa.Table) -> bytes:
    """Serialize rows to a compressed Arrow IPC stream, which greatly reduces shuffle size."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_batches(pa.ipc.open_stream(value.as_buffer(), options=options))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark's default suits narrow rows. With whole documents, every worker would hold several
    copies of batches that are tens of megabytes each.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
