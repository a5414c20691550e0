"""Build shingle sets and block them into candidate regions for a similarity join.

Unrelated texts are all at Jaccard distance 1 from each other and from any pivot, so the triangle
inequality cannot separate them. Prefix filtering can: under any global ordering, sets with enough
overlap share one of their first few shingles. It is used here to partition the corpus into
initial regions for the metric join, with no pairwise comparisons and no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from snaptally.llm.batches import (
    list_array,
    lengths_to_offsets,
    split_words,
    split_text_batches,
)
from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.operators.joins import join_skewed_aggregate

# Odd multiplier used to combine a shingle's word hashes into a single hash.
WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Extend each probe beyond the required prefix length by this fraction of the minimum overlap, so
# that a few shingles shared by chance do not make a document a near-duplicate candidate.
PROBE_MARGIN = Fraction(1, 8)


def shingle_sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, sorted ``shingles`` and their ``digest``.

    Most documents have too many unshared shingles to be similar to any other. A probe of about a
    quarter of each set detects these documents, which get empty ``shingles`` and a null ``digest``.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text"
    ).dropna(subset="doc_id")

    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = hashed_shingles(batch["text"], width)
            candidate_sets = [
                (
                    shingles[:0]
                    if n_unshared > _max_unshared_shingles(len(shingles), threshold)
                    else shingles
                )
                for shingles, n_unshared in zip(
                    sets, batch["unshared"].fill_null(0).to_pylist()
                )
            ]
            digests = [
                xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in candidate_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": _sets_to_list_array(candidate_sets),
                }
            )

    # Ignore the unshared count for duplicate IDs, since it is aggregated over all their rows.
    return materialize_and_clean_shuffles(
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.count("*").alias("rows"))
        .join(_count_unshared_probe_shingles(texts, width, threshold), "doc_id", "left")
        .select(
            "doc_id",
            "text",
            F.when(F.col("rows") == 1, F.col("count")).alias("unshared"),
        )
        .mapInArrow(
            build_shingle_sets,
            "doc_id long, n_shingles long, digest binary, shingles array<long>",
        )
    )


def assign_candidate_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to regions so each similar pair shares a ``region``, at most one as ``guest``.

    With shingles ordered rarest first, the first one shared by two similar sets falls in a prefix
    of the larger set and a shorter prefix of the smaller, non-guest set. Boilerplate sorts last and
    generates no candidates. Shingles with the same minimum ``doc_id`` form one region.
    """
    postings = sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")

    def is_in_prefix(overlap_ratio: Fraction) -> Column:
        return (
            F.col("remaining") * overlap_ratio.denominator
            >= F.col("n_shingles") * overlap_ratio.numerator
        )

    prefix_postings = materialize_and_clean_shuffles(
        join_skewed_aggregate(postings, shared_counts, ["shingle"])
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(is_in_prefix(threshold))
        .withColumn("guest", ~is_in_prefix(2 * threshold / (1 + threshold)))
        .select("shingle", "doc_id", "n_shingles", "guest")
    )
    shingle_regions = (
        prefix_postings.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("region"),
            ((F.count("*") > 1) & ~F.every("guest")).alias("met"),
        )
        .filter("met")
    )
    members = join_skewed_aggregate(
        prefix_postings, shingle_regions, ["shingle"]
    ).groupBy("region", "doc_id", "n_shingles")
    return members.agg(F.every("guest").alias("guest"))


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words yields a single shingle. A text with no words yields none.
    """
    words = split_words(texts)
    vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
    )

    offsets = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingle_hashes = (
            shingle_hashes * WORD_HASH_MULTIPLIER + padded[position : position - width]
        )

    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    signed_hashes = shingle_hashes.view(np.int64)
    return [
        _sorted_unique(signed_hashes[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(sets), [len(shingles) for shingles in sets])


def _ceil_fraction(size: int, fraction: Fraction) -> int:
    return -(-size * fraction.numerator // fraction.denominator)


def _probe_size(size: int, threshold: Fraction) -> int:
    """Return the probe length. Probes of similar sets overlap by at least the smaller margin."""
    min_overlap = _ceil_fraction(size, threshold)
    return size - min_overlap + _ceil_fraction(min_overlap, PROBE_MARGIN)


def _max_unshared_shingles(size: int, threshold: Fraction) -> int:
    min_match_size = _ceil_fraction(size, threshold)
    return _probe_size(size, threshold) - _ceil_fraction(
        _ceil_fraction(min_match_size, threshold), PROBE_MARGIN
    )


def _count_unshared_probe_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Count the shingles in each document's probe that appear in no other document's probe."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = hashed_shingles(batch["text"], width)
            probes = [
                shingles[: _probe_size(len(shingles), threshold)] for shingles in sets
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "probe": _sets_to_list_array(probes)}
            )

    return materialize_and_clean_shuffles(
        texts.mapInArrow(build_probes, "doc_id long, probe array<long>")
        .select("doc_id", F.explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("doc_id") == F.col("last_id"))
        .groupBy("doc_id")
        .count()
    )
