"""Jobs that run each corpus operator on a directory of Parquet tables with default parameters.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). See each operator's docstring for how it
handles nulls, duplicate rows and other edge cases.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.llm import bpe, warc
from snaptally.llm.frames import read_table
from snaptally.llm.jaccard_join import near_duplicate_groups
from snaptally.llm.language_model import fit_language_model, score_documents
from snaptally.llm.line_dedup import remove_repeated_chunks
from snaptally.llm.mixing import plan_mix, assign_cyclic_weights
from snaptally.llm.pii import pseudonymize
from snaptally.llm.quality import fit_quality_model, quality_score
from snaptally.llm.top_k import quantize, top_k_search
from snaptally.llm.warc_pages import PAGE_ID_FIELD, page_chunks
from snaptally.scratch import new_scratch_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with other tokenizers."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_tokens(documents, tokenizer_dir).select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model, holding out a seventh from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, using each document at most twice."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_RATIO,
        MAX_REPEATS,
    )


def best_matches(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose ID is a multiple of ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``output_dir`` or shared scratch, then read them back and index them."""
    chunks = page_chunks(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    archives = warc.write_archives(
        chunks, output_dir or new_scratch_path(spark, "archives")
    )
    page_id = warc.extract_header_field(PAGE_ID_FIELD).cast("long")
    return warc.build_record_index(warc.read_chunks(archives), page_id).select(
        F.col("label").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type", "refers_to", "intact"),
    )


def with_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``. The directory defaults to $TOKENIZER_DIR."""
    vocabulary_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = bpe.Vocabulary.load(vocabulary_dir / TOKENIZER_FILE)
    tokenized = documents.withColumn(
        "token_ids", bpe.round_trip(documents.sparkSession, "text", vocabulary)
    )
    ids = F.col("token_ids.token_ids")
    decoded = F.col("token_ids.decoded")
    return tokenized.withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids).cast("long"), "decoded": decoded}
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
