"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from schemaferry.llm.arrays import limit_batch_bytes
from schemaferry.operators.skew import join_skewed
from schemaferry.sources.folders import Folder
from schemaferry.workspace import materialize, release

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_SUFFIX = ".warc.gz"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 512

# The last byte of one gzip member and the first of the next. May also occur inside a member.
_MEMBER_DELIMITER = b"\x00\x1f"

# Make Spark's text reader stream the raw compressed bytes, split on the member delimiter.
_RAW_READ_OPTIONS = {
    "pathGlobFilter": f"*{_SUFFIX}",
    "lineSep": _MEMBER_DELIMITER.decode(),
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": _SUFFIX,
    # The same setting under its key in the shaded Hadoop client bundled with PySpark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": _SUFFIX,
}


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new folder.

    ``fetched_at`` is the capture timestamp, either a column of ``pages`` or a constant.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the
    smallest id becomes the response record and the rest become revisit records. Ties are broken
    by earliest timestamp, then smallest URL, and null ids sort last. Duplicate rows are kept and
    produce identical records. A null ``html`` or URL is written as empty, and a null timestamp
    as the Unix epoch.

    Each record is a separate gzip member, which allows random access by offset.
    """
    capture = F.struct(
        F.col("page_id").isNull().alias("is_anonymous"),
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.unix_seconds(F.lit(fetched_at).cast("timestamp")), F.lit(0)).alias(
            "seconds"
        ),
        F.coalesce("url", F.lit("")).alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .select("content", "capture")
        .groupBy("content")
        .agg(F.min("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = join_skewed(captures, originals, ["content"], "left").select(
        "capture", "original", "payload"
    )
    # Spark's text writer commits files safely on any file system, but appends a line separator
    # to each row. Use NUL as the separator, so it doubles as each gzip member's final zero byte.
    lines = records.mapInArrow(_serialize_records, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    release(originals)

    output_dir = Folder(pages.sparkSession, folder)
    for name in output_dir.children():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / (name.removesuffix(".txt") + _SUFFIX)
            )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder's ``*.warc.gz`` files; see RECORD_SCHEMA.

    For responses, the digest (base32 SHA-1) and size are computed from the payload. For revisits,
    the digest comes from the header and ``refers_to`` is the original response's ``record_id``.
    ``offset`` and ``length`` locate the record's gzip member. A corrupt archive fails the job.

    A single task streams each archive one member at a time, so archives need not fit in memory.
    """
    schema = (
        RECORD_SCHEMA if with_payloads else RECORD_SCHEMA.remove(len(RECORD_SCHEMA) - 1)
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for (path, size), file_rows in groupby(chunk_rows, itemgetter(0, 1)):
            records = _parse_archive(
                unquote(path.rpartition("/")[2]), size, map(itemgetter(2), file_rows)
            )
            while rows := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    limit_batch_bytes(spark)
    return (
        spark.read.load(folder, "text", **_RAW_READ_OPTIONS)
        .select(
            "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
        )
        .mapInArrow(parse_partition, from_arrow_schema(schema))
    )


def _serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each row as a gzip member, omitting the final byte, which the writer appends."""
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            lines = []
            for row in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                member = gzip.compress(_build_record(**row), compresslevel=3, mtime=0)
                # The final byte is the high byte of the uncompressed size, which is nonzero
                # from 16 MiB up. In that case, append an empty member to end on a zero byte.
                padding = gzip.compress(b"", mtime=0) if member[-1] else b""
                lines.append((member + padding)[:-1])
            yield pa.record_batch({"line": lines})


def _build_record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _payload_digest(payload)
    record_id, date, uri = _capture_identity(capture, digest)
    is_revisit = original is not None and original != capture
    http_head = f"{_HTTP_HEAD}\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        refers_to_headers = [
            "WARC-Refers-To",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Target-URI",
        ]
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers.update(zip(refers_to_headers, _capture_identity(original, digest)))
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _capture_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, date and URI. The id is deterministic across task retries."""
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"])
    record_key = f"{capture['page_id']} {date} {digest} {uri}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", date, uri


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_archive(
    archive: str, file_size: int, chunks: Iterable[bytes]
) -> Iterator[dict]:
    offset = 0
    for member, end_offset in _iter_gzip_members(chunks):
        for headers, block in _split_records(member):
            if headers["warc-type"] in ("response", "revisit"):
                location = {
                    "archive": archive,
                    "offset": offset,
                    "length": end_offset - offset,
                }
                yield location | _record_to_row(headers, block)
        offset = end_offset
    if offset != file_size:
        raise ValueError(f"{archive} is cut off in the record at {offset}")


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and end offset of each complete gzip member.

    ``chunks`` holds the raw bytes of one file, split on ``_MEMBER_DELIMITER``.
    """
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    bytes_read = 0
    for index, chunk in enumerate(chunks):
        data = _MEMBER_DELIMITER + chunk if index else chunk
        bytes_read += len(data)
        while data:
            parts.append(decompressor.decompress(data))
            data = decompressor.unused_data
            if decompressor.eof:
                yield b"".join(parts), bytes_read - len(data)
                decompressor = zlib.decompressobj(wbits=31)
                parts = []


def _split_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    start = 0
    while start < len(data):
        header_end = data.index(_BLANK_LINE, start)
        lines = (
            line.partition(":")
            for line in data[start:header_end].decode().split("\r\n")
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["content-length"])
        yield headers, data[block_start:block_end]
        start = block_end + len(_BLANK_LINE)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    row = {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }
    if row["record_type"] == "response":
        payload = block.partition(_BLANK_LINE)[2]
        row.update(
            payload_digest=_payload_digest(payload),
            payload_bytes=len(payload),
            payload=payload,
        )
    return row
