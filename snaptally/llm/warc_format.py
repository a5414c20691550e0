"""Read and write WARC 1.1 files as streams of chunks, without buffering whole records."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
GZIP_CONTAINER = 16 + zlib.MAX_WBITS
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20


class Chunk(NamedTuple):
    """A slice of a record's payload. The length and digest are cumulative through this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes
    bytes_so_far: int | None = None
    digest_so_far: str | None = None


def field_pattern(name: str) -> str:
    """Return a regex that captures the value of a record's header field."""
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def write_records(chunks: Iterable[Chunk], sink: BinaryIO, level: int) -> int:
    """Write one gzip member per record, and return the record count.

    Chunks must be sorted by record id and chunk number. Duplicates are skipped. Missing chunks or
    an incorrect declared length raise ``ValueError``.
    """
    record_count, previous = 0, None
    for chunk in chunks:
        if previous and chunk[:2] == previous[:2]:
            continue
        if previous is None or previous.is_last:
            expected_key = chunk.record_id, 0
            compressor = zlib.compressobj(level, wbits=GZIP_CONTAINER)
            sink.write(compressor.compress(chunk.warc_head.encode() + chunk.http_head))
            remaining_bytes = _block_length(chunk.warc_head) - len(chunk.http_head)
        else:
            expected_key = previous.record_id, previous.chunk_no + 1
        remaining_bytes -= len(chunk.data)
        if chunk[:2] != expected_key or (chunk.is_last and remaining_bytes):
            raise ValueError(
                f"the chunks of record {expected_key[0]} do not add up to it"
            )
        sink.write(compressor.compress(chunk.data))
        if chunk.is_last:
            sink.write(compressor.compress(RECORD_END) + compressor.flush())
            record_count += 1
        previous = chunk
    if previous and not previous.is_last:
        raise ValueError(
            f"the chunks of record {previous.record_id} do not add up to it"
        )
    return record_count


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or gzipped archive. An empty payload yields one empty chunk."""
    stream = io.BufferedReader(source, 1 << 16)
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while raw_header := _read_header(stream, MAX_HEADER_BYTES):
        if not raw_header.strip():
            continue
        header = raw_header.decode(errors="replace")
        record_id = _get_header_field(header, "WARC-Record-ID")
        block_length = _block_length(header)
        is_http = (
            _get_header_field(header, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(block_length, MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_length = block_length - len(http_header)
        hasher = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(payload_length, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_length)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"record {record_id} is cut short")
            hasher.update(data)
            running_digest = b32encode(hasher.digest()).decode()
            yield Chunk(
                record_id,
                chunk_no,
                end == payload_length,
                header,
                http_header,
                data,
                end,
                running_digest,
            )


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first empty one, stopping at ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _get_header_field(header: str, name: str) -> str:
    match = re.search(field_pattern(name), header)
    return match[1].strip() if match else ""


def _block_length(header: str) -> int:
    length = _get_header_field(header, "Content-Length")
    if not (header.startswith("WARC/") and length.isdecimal()):
        raise ValueError(f"not the head of a WARC record: {header[:40]!r}")
    return int(length)
