from __future__ import annotations

import gzip
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, sample_dir
from tillhouse.llm.warc import archived_pages, read_warc, resolve_revisits, write_warc
from tillhouse.llm.warc_records import (
    GZIP_MAGIC,
    Archive,
    Record,
    encode,
    http_headers_and_payload,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# These pages and the corrupt archives below are synthetic test data.
PAGES = [
    (5, "https://example.org/late", "é" * 50),
    (3, "https://example.org/first?q=ü ö\r\nWARC-Type: forged", "é" * 50),
    (9, None, "é" * 50),
    (1, "https://example.org/small", "x" * 99),
    (2, "https://example.org/small", "x" * 99),
    (4, "", None),
    (6, "https://example.org/empty", ""),
    (
        7,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08",
    ),
    (8, "https://example.org/long", generate_text(8, 300_000)),
]


def make_gzip_member(block: bytes, stored: bool = False) -> bytes:
    compressed = encode({"WARC-Type": "resource"}, block)
    return gzip.compress(gzip.decompress(compressed), 0) if stored else compressed


def read_in_ranges(data: bytes, size: int) -> list[tuple]:
    archive = Archive(io.BytesIO(data), len(data))
    records = [
        record
        for start in range(0, len(data), size)
        for record in archive.records(start, start + size)
    ]
    return [(record.end - record.start, bool(record.headers)) for record in records]


@pytest.mark.parametrize("size", [7, 100, 4096, 10**6])
def test_each_record_is_read_once_even_with_nested_archives(size):
    inner = make_gzip_member(b"inner") * 3
    members = [
        make_gzip_member(b""),
        make_gzip_member(
            GZIP_MAGIC * 9 + inner + gzip.compress(b"no record"), stored=True
        ),
        make_gzip_member(b"a"),
    ]
    members += [
        make_gzip_member(random.Random(1).randbytes(70_000)),
        make_gzip_member(inner, stored=True),
        make_gzip_member(b"last"),
    ]
    assert read_in_ranges(b"".join(members), size) == [
        (len(data), True) for data in members
    ]


@pytest.mark.parametrize("size", [1, 60, 10**6])
def test_reports_corruption_once_and_reads_surrounding_records(size):
    valid_member = make_gzip_member(b"sound")
    parts = [
        b"junk",
        valid_member,
        valid_member[:-6] + b"\xff" + valid_member[-5:],
        valid_member,
        valid_member,
        valid_member[:-3],
    ]
    assert read_in_ranges(b"".join(parts), size) == [
        (len(part), part == valid_member) for part in parts
    ]


@given(st.lists(st.integers(0, 6), max_size=14), st.integers(900, 90_000))
@settings(deadline=None, database=None)
def test_range_reads_match_sequential_scan(part_indices, size):
    noise = random.Random(3).randbytes(80_000)
    small = make_gzip_member(noise[:900])
    large = make_gzip_member(noise)
    nested = make_gzip_member(small * 3, stored=True)
    long_nested = make_gzip_member(small * 150, stored=True)
    parts = [
        small,
        large,
        nested,
        long_nested,
        small[:-9],
        long_nested[:-9],
        noise[:50],
    ]
    data = b"".join(parts[index] for index in part_indices)
    assert read_in_ranges(data, size) == read_in_ranges(data, len(data) + 1)


def test_range_read_lookback_is_bounded_despite_earlier_corruption():
    class SeekTrackingFile(io.BytesIO):
        def seek(self, offset: int) -> int:
            offsets.append(offset)
            return super().seek(offset)

    rng, size = random.Random(2), 200_000
    data = b"".join(
        make_gzip_member(rng.randbytes(4000))[: -9 if n % 5 == 0 else None]
        for n in range(3000)
    )
    for start in range(0, len(data), size):
        offsets = []
        assert list(
            Archive(SeekTrackingFile(data), len(data)).records(start, start + size)
        )
        assert start - min(offsets) < len(data) / 5


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            b"3\r\nabc\r\nA;name=value\r\n0\r\n\r\n12345\r\n0\r\nTrailer: x\r\n\r\n",
            b"abc0\r\n\r\n12345",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined by the crawler", b"<p>joined by the crawler"),
        (
            b"3\r\nabc\r\nFFFFFFFFFFFFFFFFFF\r\ncut",
            b"3\r\nabc\r\nFFFFFFFFFFFFFFFFFF\r\ncut",
        ),
    ],
)
def test_decodes_chunked_body_only_when_declared_and_complete(body, expected):
    def parse_response(content_type: str, headers: str) -> tuple:
        return http_headers_and_payload(
            Record(0, 0, {"content-type": content_type}, headers.encode() + body)
        )

    plain = "HTTP/1.1 200 OK"
    chunked = "HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked"
    assert parse_response("application/http", f"{chunked}\r\n\r\n") == (
        chunked,
        expected,
    )
    assert parse_response("application/http", f"{plain}\r\n\r\n") == (plain, body)
    assert parse_response("text/plain", "") == (None, body)


def test_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    rows = [*PAGES, PAGES[1], (None, None, "é" * 50), (None, None, None)]
    output_dir = str(tmp_path / "crawl 100%")
    assert write_warc(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)).repartition(2),
        output_dir,
    ) == len(rows)
    records = read_warc(spark, output_dir)
    assert collect_multiset(
        read_warc(spark, output_dir, split_bytes=999).drop("headers")
    ) == collect_multiset(records.drop("headers"))
    assert collect_multiset(records.select("record_type")) == {
        ("revisit",): 3,
        ("response",): len(rows) - 3,
    }
    pages = resolve_revisits(records, "payload").selectExpr(
        "bigint(try_element_at(headers, 'page-id'))", "payload"
    )
    assert collect_multiset(pages) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, rows, PAGE_SCHEMA), output_dir)


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_responses_and_revisits_match_reference_sql(spark, tmp_path, rows):
    pq.write_table(
        create_df(spark, rows, PAGE_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), "archived_pages", str(tmp_path), "pages"
    )


def test_sample_pages_match_reference_sql(spark):
    assert_matches_sql(
        archived_pages(spark, sample_dir("sf0.01")),
        "archived_pages",
        sample_dir("sf0.01"),
        "pages",
    )
