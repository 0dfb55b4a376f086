"""Tests for WARC round trips and recovery of intact records. All pages and corruption are synthetic."""

import gzip
import io
import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.catalog import read_reference_sql
from tallyhouse.llm import queries
from tallyhouse.llm.warc.locations import arrow_uri
from tallyhouse.llm.warc.reader import read_archives, resolve_revisits
from tallyhouse.llm.warc.records import encode_record
from tallyhouse.llm.warc.salvage import scan_range
from tallyhouse.llm.warc.writer import write_archives
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns, write_table
from tests.support.compare import assert_rows_equal, connect_duckdb

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(payload):
    return encode_record({"WARC-Type": "resource"}, payload)


def scan(data):
    return list(scan_range(io.BytesIO(data), len(data), 0, len(data)))


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset:][1:]


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 999),
    st.integers(0, 400),
    st.binary(max_size=9),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, target_idx, offset, num_removed, inserted
):
    payloads = [Random(seed).randbytes(60) for seed in range(5)]
    chunks = [
        gzip.compress(record(payload), mtime=0) if compressed else record(payload)
        for payload in payloads
    ]
    offset %= len(chunks[target_idx])
    chunks[target_idx] = (
        chunks[target_idx][:offset]
        + inserted
        + chunks[target_idx][offset + num_removed :]
    )
    extents = scan(b"".join(chunks))
    recovered = [ext.record.payload for ext in extents if ext.record]
    assert recovered in (payloads, payloads[:target_idx] + payloads[target_idx + 1 :])
    assert [ext.offset + ext.length for ext in extents] == [
        *(ext.offset for ext in extents[1:]),
        sum(map(len, chunks)),
    ]


def test_recovers_records_from_single_member_gzip():
    payloads = [b"a" * 20_000_000, b"b" * 3_000_000, b"c"]
    bad_record = record(b"lost").replace(b"Length: 4", b"Length: 2000000")
    extents = scan(
        gzip.compress(
            record(payloads[0])
            + bad_record
            + record(payloads[1])
            + record(payloads[2]),
            1,
        )
    )
    assert [ext.damage or ext.record.payload for ext in extents] == [
        *payloads,
        "bad_length",
    ]


@pytest.mark.parametrize(
    ("size", "level", "split_bytes"),
    [(100, 9, 1 << 20), (100, 0, 999), (50_000, 9, 300_000)],
)
def test_truncated_gzip_member_yields_each_complete_record_once(
    spark, tmp_path, size, level, split_bytes
):
    payloads = [Random(seed).randbytes(size) for seed in range(60)]
    gzipped = gzip.compress(b"".join(map(record, payloads)), level)
    truncated = gzipped[: len(gzipped) * 7 // 11]
    (tmp_path / "cut.warc.gz").write_bytes(truncated)
    num_complete = len(zlib.decompressobj(wbits=31).decompress(truncated)) // len(
        record(payloads[0])
    )
    records_df, gaps_df = read_archives(spark, str(tmp_path), split_bytes)
    assert num_complete > 30
    assert_rows_equal(
        records_df.select("payload"),
        [(payload,) for payload in payloads[:num_complete]],
    )
    (gap,) = gaps_df.collect()
    assert (gap.offset + gap.length, gap.damage) == (len(truncated), "truncated")
    assert gap.offset == records_df.selectExpr("max(offset + length)").first()[0]
    assert gap.length < 2 * len(record(payloads[0]))


@pytest.mark.parametrize("digests", [True, False])
def test_corrupt_gzip_member_yields_only_digest_verified_records(digests):
    payloads = [Random(seed).randbytes(20_000).hex().encode() for seed in range(8)]
    content = b"".join(map(record, payloads))
    gzipped = gzip.compress(
        content if digests else content.replace(b"WARC-Block-Digest", b"Remark")
    )
    extents = scan(
        corrupt_byte(gzipped, len(gzipped) * 11 // 16) + gzip.compress(record(b"next"))
    )
    assert [ext.damage or ext.record.payload for ext in extents] == [
        *payloads[: 5 * digests],
        "bad_gzip",
        b"next",
    ]


def test_arrow_uri_converts_hadoop_s3_schemes():
    uris = ["s3a://crawl/a", "s3n://crawl/a", "hdfs://node/s3a://a", "file:/a"]
    assert list(map(arrow_uri, uris)) == ["s3://crawl/a", "s3://crawl/a", *uris[2:]]


def test_parses_records_from_third_party_writers():
    header = b"WARC/1.0\r\nwarc-type: response\r\nNote: folded\r\n  line\r\nContent-Type: application/http\r\n"
    digest = b"WARC-Payload-Digest: sha1:a9993e364706816aba3e25717850c26c9cd0d89d\r\n"
    raw_record = (
        header
        + digest
        + b"Content-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n"
    )
    good, bad = scan(raw_record + raw_record.replace(b"\nabc", b"\nabd"))
    assert (good.record.headers["note"], good.record.payload, bad.damage) == (
        "folded line",
        b"abc",
        "bad_digest",
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_reports_exact_gap_ranges_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    plain = record(b"plain")
    inner = record(b"inner") * 3
    gzipped = gzip.compress(plain)
    gzipped_inner = gzip.compress(inner) * 2
    layouts = {
        "odd name é%.warc": [
            (b"junk before", "no_record"),
            (record(inner), inner),
            (
                plain.replace(b"Length: 5", b"Length: 9") + b"WARC/1.0\r\nmore junk",
                "bad_length",
            ),
            (plain, b"plain"),
            (plain.replace(b"plain", b"plane"), "bad_digest"),
            (plain, b"plain"),
            (plain[:31], "bad_header"),
            (record(b""), b""),
            (plain[:-6], "truncated"),
        ],
        "b.warc.gz": [
            (corrupt_byte(gzipped, -6), "bad_gzip"),
            (gzip.compress(record(gzipped_inner), 0), gzipped_inner),
            (bytes(300), "no_record"),
            (gzipped, b"plain"),
            (gzip.compress(b"no record in here"), "no_record"),
            (gzipped, b"plain"),
            (gzipped[:-3], "truncated"),
        ],
        "empty.warc": [],
    }
    expected = []
    for name, chunks in layouts.items():
        with (tmp_path / name).open("wb") as file:
            expected += [
                (name[-2:], file.tell(), file.write(data), outcome)
                for data, outcome in chunks
            ]
    records_df, gaps_df = read_archives(spark, str(tmp_path), split_bytes)
    actual = [
        *records_df.select("file", "offset", "length", "payload").collect(),
        *gaps_df.collect(),
    ]
    assert_rows_equal([(file[-2:], *rest) for file, *rest in actual], expected)


def test_revisit_of_corrupt_response_stays_unresolved(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        [(3, "a b\r\n", "x" * 1000), (2, "c", "x" * 1000), (1, "d", "y")],
        PAGE_SCHEMA,
    )
    assert (
        write_archives(
            with_conflicting_columns(pages_df).coalesce(1), str(tmp_path / "with space")
        )
        == 3
    )
    (archive,) = (tmp_path / "with space").iterdir()
    assert b"WARC-Target-URI: a%20b%0D%0A\r\n" in gzip.decompress(archive.read_bytes())
    archive.write_bytes(corrupt_byte(archive.read_bytes(), 60))
    records_df, gaps_df = read_archives(spark, str(archive))
    resolved_df = resolve_revisits(records_df, "payload").select(
        "url", "record_type", "original.payload"
    )
    assert_rows_equal(resolved_df, [("c", "revisit", None), ("d", "response", b"y")])
    assert_rows_equal(gaps_df.select("offset"), [(0,)])


def test_query_matches_reference_sql_on_edge_case_pages(cluster_like, tmp_path):
    threshold_body = "é" * 500
    bodies = [
        None,
        "",
        threshold_body,
        threshold_body,
        "x" * 999,
        "x" * 999,
        "\0\r\n\r\nWARC/1.0\r\n\r\n",
        "long " * 600_000,
    ]
    rows = [
        (page_id, None if page_id % 2 else "https://example.org/é\0", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        rows[2],
        rows[3],
        (None, "", threshold_body),
        (None, "u" * 3_000_000, "z" * 1000),
        (None, None, "z" * 1000),
    ]
    rows += [(page_id, "hot", "h" * 2000) for page_id in range(100, 700)]
    write_table(tmp_path, "pages", rows, PAGE_SCHEMA)
    result = queries.archived_pages(cluster_like, str(tmp_path)).collect()
    assert_rows_equal(
        result,
        connect_duckdb(str(tmp_path))
        .sql(read_reference_sql(queries.archived_pages))
        .fetchall(),
    )
    assert Counter(row.refers_to for row in result) == {None: 11, 3: 3, 699: 599}
