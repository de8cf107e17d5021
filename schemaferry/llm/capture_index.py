"""An index of web captures by URL key and time, built by a distributed external merge sort.

Each task sorts its captures into runs and splits them at shared range boundaries (splitters).
One loser tree per key range merges the slices. Splitters are full sort keys, so a heavily skewed
URL, such as one with a third of all captures, is spread over many ranges. Per-range summaries
provide the offsets needed to number its captures across ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaferry.llm import loser_tree
from schemaferry.llm.arrays import (
    ragged_arange,
    iter_key_groups,
    lengths_to_offsets,
    pack_rows,
    unpacked,
)
from schemaferry.workspace import materialize, materialize_counting, release

_CAPTURE_COLUMNS = [
    "url",
    "page_id",
    "record_id",
    "record_type",
    "refers_to",
    "payload_digest",
    "payload_bytes",
    "archive",
    "offset",
    "length",
]
_SAMPLES_PER_RANGE = 16

# Limit the size of the broadcast splitters. Once _MAX_RANGES is reached, ranges grow instead.
_MAX_RANGES = 100_000
_MAX_BOUNDARY_CHARS = 512


def url_key(url: Column) -> Column:
    """A URL in the sort-friendly form of web archives, as in ``org,example)/a?x=1&y=2``.

    The key is in lower case, with the host reversed and the query's arguments sorted. Scheme,
    log-in, ``www``, default port, fragment and closing slash are left out. Null counts as empty.
    """
    cleaned = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "")
    pattern = (
        r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?(\[[^\]]*\]|[^/?#:]*)"
        r"(?::(?:80|443)(?![^/?#]))?([^/?#]*)([^?#]*)\??([^#]*)"
    )
    host, port, path, query = (
        F.regexp_extract(cleaned, pattern, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )


def build_capture_histories(
    records: DataFrame, captures_per_range: int = 20_000
) -> DataFrame:
    """Rank the records from ``warc.read_archives`` globally and number each URL's captures.

    Adds ``url_key``, the 14-digit ``timestamp``, the 0-based ``position`` in the whole index and
    the 1-based ``capture_no`` within the URL key. Ties are broken by archive and offset, and
    duplicate rows are kept. Null URLs and dates are treated as empty. Payloads are dropped.
    """
    digits = F.regexp_replace(F.coalesce("date", F.lit("")), "[^0-9]", "")
    captures = records.select(
        url_key(F.col("url")).alias("url_key"),
        F.rpad(digits, 14, "0").alias("timestamp"),
        *_CAPTURE_COLUMNS,
    )
    sort_key = F.concat_ws(
        " ", "url_key", "timestamp", "archive", F.lpad("offset", 19, "0")
    )
    keyed, counts = materialize_counting(
        captures.withColumn("key", sort_key), rows=F.lit(True)
    )
    captures_per_range = max(
        captures_per_range, math.ceil(counts["rows"] / _MAX_RANGES)
    )
    num_ranges = max(1, math.ceil(counts["rows"] / captures_per_range))
    splitters = records.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(keyed, captures_per_range)
    )

    schema_ddl = captures.schema.toDDL()
    merged = materialize(
        keyed.sortWithinPartitions("key")
        .mapInArrow(
            partial(_partition_sorted_runs, splitters=splitters),
            "range long, piece binary",
        )
        .repartition(num_ranges, "range")
        .sortWithinPartitions("range")
        .mapInArrow(
            _merge_ranges, f"{schema_ddl}, range long, position long, capture_no long"
        )
    )
    release(keyed)
    capture_offset = F.when(
        F.col("url_key") == F.col("first_key"), F.col("carried")
    ).otherwise(0)
    return merged.join(_compute_range_offsets(merged), "range").select(
        (F.col("position") + F.col("start")).alias("position"),
        (F.col("capture_no") + capture_offset).alias("capture_no"),
        *captures.columns,
    )


def _sample_range_boundaries(captures: DataFrame, captures_per_range: int) -> list[str]:
    """Return about one boundary key per range, evenly spaced in a sorted sample.

    The boundaries affect only partition balance, not correctness. The sample has a few keys per
    range and the number of ranges is bounded, so a single task can rank it.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE / captures_per_range)
    step = round(fraction * captures_per_range)
    keys = captures.select(F.left("key", F.lit(_MAX_BOUNDARY_CHARS)).alias("key"))
    rank = F.row_number().over(Window.orderBy("key"))
    bounds = (
        keys.sample(fraction, seed=0)
        .withColumn("rank", rank)
        .where(F.col("rank") % step == 0)
    )
    return sorted(row.key for row in bounds.collect())


def _partition_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Split each sorted batch at the range boundaries and serialize each slice into one row."""
    for run in batches:
        start = 0
        for range_id, keys in groupby(
            run["key"].to_pylist(), partial(bisect_right, splitters.value)
        ):
            run_slice = run.slice(start, len(list(keys)))
            yield pa.record_batch(
                {"range": [range_id], "piece": [pack_rows(run_slice)]}
            )
            start += run_slice.num_rows


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted slices of each range and number the captures within that range."""
    for rows in iter_key_groups(batches, "range"):
        slices = list(map(unpacked, rows["piece"]))
        starts = lengths_to_offsets(np.array(list(map(len, slices)))).tolist()
        runs = [
            zip(batch["key"].to_pylist(), count(start))
            for batch, start in zip(slices, starts)
        ]
        merged = pa.concat_batches(slices).take(
            [row for _, row in loser_tree.merge(runs)]
        )
        capture_counts = [
            len(list(group)) for _, group in groupby(merged["url_key"].to_pylist())
        ]
        yield (
            merged.drop_columns("key")
            .append_column("range", pa.repeat(rows["range"][0], merged.num_rows))
            .append_column("position", pa.array(np.arange(merged.num_rows)))
            .append_column(
                "capture_no", pa.array(ragged_arange(np.array(capture_counts)) + 1)
            )
        )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count the captures that precede each range, both in total and for its first URL key."""
    last_row = F.max(F.struct("position", "url_key", "capture_no"))
    summaries = merged.groupBy("range").agg(
        F.count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        last_row.alias("last"),
    )
    range_window = Window.orderBy("range")
    running_count = F.sum("last.capture_no").over(
        Window.partitionBy("last.url_key").orderBy("range")
    )
    continues_key = F.lag("last.url_key").over(range_window) == F.col("first_key")
    return summaries.withColumn("so_far", running_count).select(
        "range",
        "first_key",
        (F.sum("size").over(range_window) - F.col("size")).alias("start"),
        F.when(continues_key, F.lag("so_far").over(range_window))
        .otherwise(0)
        .alias("carried"),
    )
