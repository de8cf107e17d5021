import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schemaferry.llm import capture_index, loser_tree, queries
from schemaferry.llm.capture_index import build_capture_histories, url_key
from schemaferry.llm.warc import read_archives, write_archives
from tests.support import (
    at,
    to_multiset,
    make_df,
    force_multiple_partitions,
    settings,
    write_parquet,
)

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp"


def round_trip_archives(spark, folder, rows, **options):
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": F.lit(1), "capture": F.lit(2)}
    )
    write_archives(pages, str(folder), F.col("fetched_at"), **options)
    return read_archives(spark, str(folder))


def foreign_member(payload):
    """Simulate a third-party WARC response as an uncompressed gzip member, so its bytes appear verbatim."""
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: u\r\n"
        f"WARC-Date: 2024-03-04T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compresslevel=0)


@pytest.mark.parametrize("ways", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_matches_stable_sort(ways):
    rng = random.Random(ways)
    runs = [
        sorted(
            map(rng.choice([int, float]), rng.choices(range(9), k=rng.randint(0, 9)))
        )
        for _ in range(ways)
    ]
    assert repr(list(loser_tree.merge(runs))) == repr(sorted(sum(runs, [])))


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://WWW.Example.org:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://guest@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a b": "org,example)/ab",
        None: ")/",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected


def test_records_round_trip_and_are_readable_by_offset(spark, tmp_path):
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    large_html = "x" * (17 << 20)
    rows = [
        (2, "http://a.example/\r\nX: y", warc_like, at(1)),
        (1, None, warc_like, None),
    ]
    rows += [(None, "n", warc_like, None), (3, "u", None, at()), (4, "u", "", at())]
    rows.append((5, "v", large_html, at()))
    records = round_trip_archives(
        spark, tmp_path / "a", [*rows, rows[0]], min_revisit_bytes=1
    ).collect()
    by_page = {record.page_id: record for record in records}
    assert len(records) == 7
    payloads = {page: record.payload for page, record in by_page.items()}
    assert payloads == {
        1: warc_like.encode(),
        2: None,
        None: None,
        3: b"",
        4: b"",
        5: large_html.encode(),
    }
    assert by_page[2].refers_to == by_page[None].refers_to == by_page[1].record_id
    assert by_page[2].url == "http://a.example/%0D%0AX:%20y"
    assert (by_page[2].date, by_page[1].date) == (
        "2024-03-04T01:00:00Z",
        "1970-01-01T00:00:00Z",
    )
    for record in records:
        member = (tmp_path / "a" / record.archive).read_bytes()[record.offset :][
            : record.length
        ]
        decompressed = gzip.decompress(member)
        assert (
            decompressed.startswith(b"WARC/1.1\r\n")
            and record.record_id.encode() in decompressed
        )


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n")[:-4])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_archive_truncated_one_byte_into_a_member_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        foreign_member(b"whole") + foreign_member(b"lost")[:1]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_streams_third_party_archive_in_multiple_batches(spark, tmp_path):
    rng = random.Random(7)
    payloads = [bytes(rng.choices(b"\x00\x00\x1f\x8b\n", k=n * 37)) for n in range(60)]
    payloads += [rng.randbytes(1 << 20), bytes(200_000)]
    members = list(map(foreign_member, payloads))
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    low_size_limits = {
        "spark.sql.sources.binaryFile.maxLength": "65536",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.execution.arrow.maxBytesPerBatch": "16k",
    }
    with settings(spark, low_size_limits):
        records = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [record.payload for record in records] == payloads
    assert [record.length for record in records] == list(map(len, members))
    assert {record.archive for record in records} == {"a crawl.warc.gz"}


def test_key_range_size_is_bounded_with_many_shuffle_partitions(spark):
    keys = spark.range(4000).select(F.lpad("id", 4, "0").alias("key"))
    with force_multiple_partitions(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "100"}
    ):
        boundaries = [
            0,
            *map(int, capture_index._sample_range_boundaries(keys, 200)),
            4000,
        ]
    assert all(0 < end - start <= 400 for start, end in pairwise(boundaries))


def test_hot_url_captures_are_numbered_consecutively_across_ranges(spark, tmp_path):
    rng = random.Random(10)
    urls = [
        f"http://h{rng.randint(0, 30) if n % 3 else 15}.example/" for n in range(600)
    ]
    rows = [
        (n, url, f"page {n % 50}", at(rng.randint(0, 40))) for n, url in enumerate(urls)
    ]
    records = round_trip_archives(spark, tmp_path / "a", rows, records_per_file=40)
    index = sorted(build_capture_histories(records, captures_per_range=32).collect())
    assert [row.position for row in index] == list(range(600))
    assert index == sorted(
        index, key=lambda r: (r.url_key, r.timestamp, r.archive, r.offset)
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]


@pytest.mark.parametrize("htmls", [[], ["b", "é", "b", None, "", "b"]])
def test_web_archive_query_links_duplicate_payloads_to_first_page(
    spark, tmp_path, htmls
):
    schema = StructType.fromDDL("page_id long, url string, html string")
    write_parquet(
        tmp_path / "pages.parquet", schema, [(n, None, h) for n, h in enumerate(htmls)]
    )
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_page_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    result = queries.web_archive(spark, str(tmp_path))
    assert to_multiset(row[:5] for row in result.collect()) == to_multiset(expected)
