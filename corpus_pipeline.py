"""Pipeline that turns raw documents into a tokenized, source-weighted training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output, and there is no limit on text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.llm.frames import read_table, materialize_and_clean_shuffles
from snaptally.llm.jaccard_join import drop_near_duplicates
from snaptally.llm.line_dedup import remove_repeated_chunks
from snaptally.llm.mixing import mix_sources, assign_cyclic_weights
from snaptally.llm.quality import fit_quality_model, quality_score
from snaptally.llm.queries import (
    MIN_QUALITY,
    MAX_REPEATS,
    MIX_RATIO,
    SOURCE_WEIGHTS,
    with_tokens,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Scores depend only on the text, and null text is treated as empty. If there are no labels,
    all documents are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of two or more lines, and drop documents this leaves empty.

    ``n_chars`` is recomputed for shortened texts. Duplicate rows and texts that were already null
    or empty are kept.
    """
    other_columns = F.struct("*").dropFields("text")
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", other_columns.alias("rest"))
    )
    is_unchanged = F.col("removed_chunks") == 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduped_df.filter(is_unchanged | (F.col("text") != ""))
    return filtered_df.select([expr.alias(name) for name, expr in columns.items()])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows that
    share an id are deduplicated to one. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows so that each source has its target share of the word count.

    Null is treated as a separate source, and rows with no words are dropped.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RATIO, MAX_REPEATS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its text round-trips. Null text is treated as empty."""
    return with_tokens(docs.select("doc_id", "source", "text")).select(
        *("doc_id", "source", "n_tokens", "token_ids"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
