"""Read and write web archives as a chunk table, with one row per payload chunk of each record.

Both directions stream chunks, so a record of any size needs only a few chunks in memory at a
time. Tasks open the files through Arrow's file systems: a shared disk, HDFS or
an object store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.llm.warc_format import Chunk, field_pattern, read_records, write_records
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.sources.folders import Folder

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 4 << 20

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
WRITTEN_COLUMNS = CHUNK_SCHEMA.names[:6]


def write_archives(chunks: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write a chunk table to an empty folder, gzipped at ``level``; return ``path``, ``records``.

    Each file is renamed to its final path only once complete, and a retried task uses the same
    path, so a lost executor leaves no partial or duplicate archive. Chunks are deduplicated,
    other columns are ignored, and an empty table writes nothing.
    """
    if Folder(chunks.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            fs, output_dir = _resolve_file_system(folder)
            fs.create_dir(output_dir)
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as sink:
                record_count = write_records(chain([first_row], rows), sink, level)
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch(
                {
                    "path": [f"{folder.rstrip('/')}/{file_name}"],
                    "records": [record_count],
                }
            )

    partitioned = chunks.select(*WRITTEN_COLUMNS).repartition("record_id")
    partitioned = partitioned.sortWithinPartitions("record_id", "chunk_no")
    return materialize_and_clean_shuffles(
        partitioned.mapInArrow(write_partition, "path string, records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in the ``path`` column into a chunk table, with about one task per file.

    Every chunk carries its record's headers, and the cumulative length and base32 SHA-1 of the
    payload through that chunk. A corrupt file raises an error that includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, path = _resolve_file_system(location)
            with fs.open_input_stream(path, compression=None) as source:
                try:
                    yield from _batch_chunks(read_records(source, chunk_bytes))
                except (ValueError, EOFError, zlib.error) as error:
                    raise ValueError(f"{location} is damaged: {error}") from error

    paths = archives.select("path").dropna()
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def extract_header_field(name: str, header_col: str = "warc_head") -> Column:
    """Return the value of a record's header field, or null if it is missing or empty."""
    return F.nullif(
        F.rtrim(F.regexp_extract(header_col, field_pattern(name), 1)), F.lit("")
    )


def build_record_index(chunks: DataFrame, label: Column) -> DataFrame:
    """Return one row per record, resolving revisits to the payload of the record they refer to.

    ``label`` identifies a record, for example via :func:`extract_header_field`. Returns
    ``record_id``, ``label``, ``record_type``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` (a label) and ``intact``: whether the computed payload digest matches the declared
    one, or null if either is missing.
    """
    records = materialize_and_clean_shuffles(
        chunks.where("is_last").select(
            "record_id",
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Target-URI").alias("url"),
            extract_header_field("WARC-Refers-To").alias("original_id"),
            F.upper(extract_header_field("WARC-Payload-Digest")).alias("declared"),
            F.struct(label.alias("label"), "bytes_so_far", "digest_so_far").alias(
                "own"
            ),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("own").alias("payload")
    )
    revisits = join_skewed_aggregate(
        records.where(is_revisit), originals, ["original_id"], "left"
    )
    return revisits.unionByName(
        non_revisits.withColumn("payload", F.col("own"))
    ).select(
        "record_id",
        "own.label",
        "record_type",
        "url",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        F.when(is_revisit, F.col("payload.label")).alias("refers_to"),
        (F.col("declared") == F.concat(F.lit("SHA1:"), "payload.digest_so_far")).alias(
            "intact"
        ),
    )


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(location.rstrip("/").replace("s3a://", "s3://", 1))


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), CHUNK_SCHEMA)
