"""Encoding and decoding of WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import numpy as np

GZIP_MAGIC = b"\x1f\x8b\x08"

_END_OF_HEADERS = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_FRAMING = 31
_MAX_HEADER_BYTES = 1 << 24
_STEP_BYTES, _READ_AHEAD = 1 << 13, 1 << 20
# Deflate keeps bytes verbatim only in stored blocks, which start with their 16-bit length and its complement.
_STORED_HEADER_BYTES = 4
_LONGEST_STORED_BLOCK = 65_535
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A record spanning archive bytes `start` to `end`. Header names are lowercase; a corrupt region has no headers."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _END_OF_HEADERS + block + _END_OF_HEADERS,
        4,
        mtime=0,
    )


def http_headers_and_payload(record: Record) -> tuple[str | None, bytes]:
    """Return the HTTP head (start line and headers) and dechunked body, or (None, block) for a non-HTTP record."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return None, record.block
    head, _, body = record.block.partition(_END_OF_HEADERS)
    return head.decode("latin-1"), (
        _decode_chunked_body(body) if _CHUNKED.search(head) else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body that is not validly chunked is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return body


class _RecordHeader(NamedTuple):
    headers: dict[str, str]
    block: slice


def _parse_record_header(content: bytearray) -> _RecordHeader | None:
    """Parse a record's headers and locate its block. Return None if incomplete; raise ValueError if malformed."""
    end = content.find(_END_OF_HEADERS, 0, _MAX_HEADER_BYTES)
    has_version_prefix = any(
        version.startswith(content[: len(version)]) for version in _VERSIONS
    )
    if not has_version_prefix or end < 0 and len(content) >= _MAX_HEADER_BYTES:
        raise ValueError("no WARC headers")
    if end < 0:
        return None
    lines = (
        content[:end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if "warc-type" not in headers or not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record needs a type and a length")
    block_start = end + len(_END_OF_HEADERS)
    return _RecordHeader(
        headers, slice(block_start, block_start + int(headers["content-length"]))
    )


class Archive:
    """Random-access reader for an open archive of `size` bytes."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in a byte range, even if they extend past its end.

        A corrupt region is emitted by the range that owns the preceding record, or by the first range if there is none.
        """
        offset = self._entry_point(start, end)
        should_emit = start == 0
        while offset < self._size and (offset < end or should_emit):
            record = self._decode(offset)
            if record and offset >= end:
                return
            should_emit = offset >= start if record else should_emit
            record = record or Record(
                offset, self._next_member(offset + 1, self._size), {}, b""
            )
            if should_emit:
                yield record
            offset = record.end

    def _entry_point(self, start: int, end: int) -> int:
        """Return the offset of a top-level record from which to scan forward to a range's records.

        A payload may embed another archive verbatim, whose members also decode. While the candidate may be
        nested, the search restarts with double the lookback distance.
        """
        lookback = 0
        while start > lookback:
            candidate = self._next_member(start - lookback, end)
            if candidate == self._size or not self._may_be_nested(candidate):
                return candidate
            lookback = max(2 * lookback, _LONGEST_STORED_BLOCK)
        return 0

    def _may_be_nested(self, start: int) -> bool:
        """Return whether decoding consecutive records from `start` fails within a possible enclosing stored block."""
        window_start = max(start - _STORED_HEADER_BYTES - _LONGEST_STORED_BLOCK, 0)
        window = np.frombuffer(
            self._read(window_start, start - window_start), np.uint8
        ).astype(np.int64)
        lengths = window[:-1] | window[1:] << 8
        block_offsets = np.flatnonzero(
            lengths[:-2] + lengths[2:] == _LONGEST_STORED_BLOCK
        )
        offset = start
        block_end = (
            window_start + block_offsets + _STORED_HEADER_BYTES + lengths[block_offsets]
        ).max(initial=0)
        while offset <= block_end and offset < self._size:
            record = self._decode(offset)
            if not record:
                return True
            offset = record.end
        return False

    def _next_member(self, start: int, end: int) -> int:
        """Return the offset of the first valid record in a range, or the archive size if there is none."""
        while start < end:
            magic_idx = self._read(start, _STEP_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if (
                magic_idx >= 0
                and start + magic_idx < end
                and self._decode(start + magic_idx)
            ):
                return start + magic_idx
            start += magic_idx + 1 if magic_idx >= 0 else _STEP_BYTES
        return self._size

    def _decode(self, start: int) -> Record | None:
        """Decode the record at `start`, or return None if its headers, length or checksum are invalid."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        offset = start
        header = None
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
                header = header or _parse_record_header(content)
            except (zlib.error, ValueError):
                return None
            if (
                not compressed
                or header
                and len(content) > header.block.stop + len(_END_OF_HEADERS)
            ):
                return None
        if not header or content[header.block.stop :] != _END_OF_HEADERS:
            return None
        return Record(
            start,
            offset - len(decompressor.unused_data),
            header.headers,
            bytes(content[header.block]),
        )

    def _read(self, start: int, size: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if start < self._buffer_start or min(start + size, self._size) > buffer_end:
            self._file.seek(start)
            self._buffer, self._buffer_start = self._file.read(_READ_AHEAD), start
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + size
        ]
