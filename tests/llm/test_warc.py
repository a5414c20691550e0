"""Tests that WARC archives round-trip byte for byte in bounded memory."""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snaptally.llm import warc
from snaptally.llm.definitions import PAGE_RECORDS_SQL
from snaptally.llm.queries import archived_pages
from snaptally.llm.warc_format import Chunk, read_records, write_records
from snaptally.llm.warc_pages import PAGE_ID_FIELD, page_chunks
from tests.compare import assert_tables_equal, rows
from tests.llm.corpora import prose, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 4, 8)
LONG_TEXT = prose(1, 100_000) + "é😀"
# Synthetic value that mimics a WARC record header, used as both a payload and a URL.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_header(length: int) -> str:
    return f"WARC/1.0\r\nwarc-record-id: <urn:a>\r\ncontent-length: {length}\r\n\r\n"


def index(archives_df):
    return warc.build_record_index(
        warc.read_chunks(archives_df),
        warc.extract_header_field(PAGE_ID_FIELD).cast("long"),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    edge_cases = [
        (1, "http://a/", None),
        (2, None, ""),
        (3, "http://é/", LONG_TEXT),
        (4, FAKE_WARC_HEADER, FAKE_WARC_HEADER),
    ]
    edge_cases += [
        (None, "", LONG_TEXT),
        (5, "http://b/", "x"),
        (5, "http://b/", "x"),
        (-6, "http://c/", "x"),
    ]
    pages_df = spark.createDataFrame(edge_cases, PAGE_SCHEMA).withColumns(
        {"payload": F.lit(1), "record_id": F.lit(2)}
    )
    folder = tmp_path_factory.mktemp("archives")
    warc.write_archives(
        page_chunks(pages_df, CAPTURED_AT, chunk_bytes=1001), str(folder)
    )
    return folder


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, folder):
    def make_row(page_id, html, refers_to=None):
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            record_type,
            len(html.encode()),
            sha1_base32(html.encode()),
            refers_to,
            True,
        )

    assert rows(
        index(warc.list_archives(spark, str(folder))).drop("record_id", "url")
    ) == [
        *[
            make_row(None, LONG_TEXT, 3),
            make_row(-6, "x", 5),
            make_row(1, "", 2),
            make_row(2, ""),
        ],
        *[make_row(3, LONG_TEXT), make_row(4, FAKE_WARC_HEADER), make_row(5, "x")],
    ]


def test_files_are_valid_warc_with_deduplicated_payloads(folder):
    content = b"".join(gzip.decompress(path.read_bytes()) for path in folder.iterdir())
    assert content.count(LONG_TEXT.encode()) == 1
    while content:
        headers, content = content.split(b"\r\n\r\n", 1)
        version, *lines = headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2024-04-08T00:00:00Z")
        assert ("WARC-Profile" in headers) == (headers["WARC-Type"] == "revisit")
        length = int(headers["Content-Length"])
        assert (
            content.startswith(b"HTTP/1.1 200") and content[length:][:4] == b"\r\n\r\n"
        )
        content = content[length + 4 :]


def test_chunks_have_running_digests_and_can_be_rewritten(spark, folder, tmp_path):
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(folder)), chunk_bytes=50_000
    )
    payload = b""
    for chunk in (
        chunks_df.filter(warc.extract_header_field(PAGE_ID_FIELD) == "3")
        .orderBy("chunk_no")
        .collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 50_000 and chunk.is_last == (
            payload == LONG_TEXT.encode()
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            sha1_base32(payload),
        )
    assert payload == LONG_TEXT.encode()
    copied_archives_df = warc.write_archives(chunks_df, str(tmp_path / "copy"))
    assert_tables_equal(
        warc.read_chunks(copied_archives_df, chunk_bytes=50_000), chunks_df
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path / "copy"))


def test_small_payloads_can_skip_deduplication_and_empty_input_writes_no_files(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, "u", html) for n, html in enumerate("aaéé")], PAGE_SCHEMA
    )
    archives_df = warc.write_archives(
        page_chunks(pages_df, CAPTURED_AT, 2), str(tmp_path / "some")
    )
    assert rows(index(archives_df), "label", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]
    archives_df = warc.write_archives(
        page_chunks(pages_df.limit(0), CAPTURED_AT), str(tmp_path / "none")
    )
    assert archives_df.collect() == index(archives_df).collect() == []


def test_large_record_streams_in_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(1 << 16), 2048
    chunks = (
        Chunk(
            "a",
            n,
            n == num_chunks - 1,
            make_warc_header(num_chunks << 16),
            b"",
            chunk_data,
        )
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as sink:
        assert write_records(chunks, sink, level=1) == 1
    with open(tmp_path / "huge.warc.gz", "rb") as source:
        assert (
            sum(len(chunk.data) for chunk in read_records(source, 1 << 16)) == 128 << 20
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 << 20


def test_reads_uncompressed_archives_and_raises_on_corrupt_records():
    [chunk] = read_records(io.BytesIO(f"{make_warc_header(3)}abc\r\n\r\n".encode()), 10)
    assert (chunk.record_id, chunk.http_head, chunk.data) == ("<urn:a>", b"", b"abc")
    # Deliberately corrupted for the test.
    for corrupt_record in (f"{make_warc_header(30)}abc", "<html>\r\n\r\n"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_record.encode()), 10))
    for overrides in ({"chunk_no": 1}, {"is_last": False}, {"data": b"ab"}):
        with pytest.raises(ValueError, match="do not add up"):
            write_records([chunk._replace(**overrides)], io.BytesIO(), level=1)


def test_sample_pages_round_trip(spark, sample_folder):
    result_df = archived_pages(spark, sample_folder)
    assert_tables_equal(
        result_df.drop("payload_digest", "intact"),
        run_sql(sample_folder, PAGE_RECORDS_SQL),
    )
    assert set(rows(result_df, "intact")) == {(True,)}
