"""Convert web pages to a WARC chunk table with deduplicated payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import bind_once, materialize_and_clean_shuffles
from snaptally.llm.warc import CHUNK_BYTES
from snaptally.operators.joins import join_skewed_aggregate

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"

# The base-32 alphabets used by Spark and by RFC 4648, respectively.
RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunked record per page (``page_id``, ``url``, ``html``), dated ``captured_at`` (UTC).

    Among pages with the same payload of ``min_revisit_bytes`` or more, the one with the largest id
    is a response and the others are revisits of it. The id is stored in the ``Page-ID`` field.

    Null html is an empty payload, a null id sorts lowest and is omitted from the header, and a
    null or empty url becomes ``about:blank``. Line breaks in urls are percent-encoded. Rows equal
    in all three columns are one record. Other columns are ignored; empty input gives no chunks.
    """
    records = _with_record_id(pages)
    payload = F.col("payload")
    original_id = F.col("original_id")
    stored_payload = F.when(original_id.isNull(), payload).otherwise(F.lit(b""))
    http_header = F.format_string(HTTP_HEAD, F.length(payload)).cast("binary")
    fields = {
        "WARC-Type": F.when(original_id.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), bind_once(F.sha1(payload), _hex_to_base32)
        ),
        "WARC-Refers-To": original_id,
        "WARC-Profile": F.when(original_id.isNotNull(), REVISIT_PROFILE),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(stored_payload)).cast(
            "string"
        ),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]

    def split_into_chunks(data: Column) -> Column:
        last_chunk_no = F.greatest(
            F.ceil(F.length(data) / chunk_bytes) - 1, F.lit(0)
        ).cast("int")
        return F.transform(
            F.sequence(F.lit(0), last_chunk_no),
            lambda chunk_no: F.struct(
                chunk_no.alias("chunk_no"),
                (chunk_no == last_chunk_no).alias("is_last"),
                F.substring(data, chunk_no * chunk_bytes + 1, chunk_bytes).alias(
                    "data"
                ),
            ),
        )

    with_headers = records.join(
        _find_revisits(records, min_revisit_bytes), "record_id", "left"
    ).select(
        "record_id",
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")).alias(
            "warc_head"
        ),
        http_header.alias("http_head"),
        stored_payload.alias("stored"),
    )
    return with_headers.select(
        "record_id",
        "warc_head",
        "http_head",
        F.inline(split_into_chunks(F.col("stored"))),
    )


def _with_record_id(pages: DataFrame) -> DataFrame:
    """Add a content-derived UUID as ``record_id``, so ids are deterministic across task retries."""
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    record_hash = F.sha2(
        F.concat_ws("\n", "content", "url", F.col("page_id").cast("string")), 256
    )
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return hashed_pages.withColumn(
        "record_id",
        F.regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"),
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Find each revisit's ``original_id``, matching payloads by SHA-256, as SHA-1 can collide."""
    eligible = records.filter(F.length("payload") >= min_bytes)
    digests = materialize_and_clean_shuffles(
        eligible.select("content", "page_id", "record_id")
    )
    originals = digests.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id"))["record_id"].alias("original_id")
    )
    matched = join_skewed_aggregate(digests, originals, ["content"]).select(
        "record_id", "original_id"
    )
    return materialize_and_clean_shuffles(
        matched.filter(F.col("record_id") != F.col("original_id")).distinct()
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    digits = F.concat(*[F.lpad(group, 8, "0") for group in groups])
    return F.translate(digits, RADIX_32_DIGITS, BASE32_DIGITS)
