"""A byte-level text quality classifier that is language-agnostic and needs no tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName
from snaptally.llm.batches import slice_texts
from snaptally.llm.byte_network import CHUNK_BYTES, PADDING, ByteNetwork, byte_chunks

TRAINING_CHUNKS_PER_TEXT = 8
TEXTS_PER_CLASS_AND_STEP = 16
CHUNKS_PER_TEXT_AND_STEP = 2
TRUNCATION_RATE = 0.25
LEARNING_RATE = 0.01


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Samples up to ``max_examples`` labeled documents by hash and represents each as eight evenly
    spaced chunks, so training needs 4 KB per example regardless of the corpus.
    The model does not depend on row order or partitioning.

    Null labels and labels without a matching document are ignored, duplicate rows count once, and
    null text is treated as empty. If either class is missing, the model predicts the smoothed
    fraction of positive examples for every text, which is 0.5 if there are no examples.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(sample_hash, "quality")
        .limit(max_examples)
    )

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sample_evenly_spaced_chunks(text).tobytes()
                for text in _to_utf8_bytes(texts)
            ],
            pa.binary(),
        )

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            sample_hash.alias("lot"), "quality", sample_chunks("text").alias("chunks")
        )
        .distinct()
        .orderBy("lot", "quality", "chunks")
        .limit(max_examples)
    )
    examples_by_class: tuple[list[np.ndarray], list[np.ndarray]] = [], []
    for _, quality, chunks in examples.collect():
        examples_by_class[quality].append(
            np.frombuffer(chunks, np.int16).reshape(-1, CHUNK_BYTES)
        )
    return _train(*examples_by_class, steps, np.random.default_rng(seed))


def quality_score(text: ColumnOrName, model: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, computed over all its bytes.

    Rows are scored independently, a few chunks at a time, so identical texts get identical scores,
    texts may be any length, and other columns have no effect. Null text is scored as empty.
    """

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_texts(texts):
                yield pa.array(model.probabilities(_to_utf8_bytes(texts[batch_slice])))

    return score_texts(text)


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def _sample_evenly_spaced_chunks(text: bytes) -> np.ndarray:
    chunks = byte_chunks(text)
    midpoints = (np.arange(TRAINING_CHUNKS_PER_TEXT) + 0.5) / TRAINING_CHUNKS_PER_TEXT
    return chunks[(midpoints * len(chunks)).astype(int)]


def _train(
    negatives: list[np.ndarray],
    positives: list[np.ndarray],
    steps: int,
    rng: np.random.Generator,
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then correct the bias for the true class prior."""
    model = ByteNetwork.untrained(rng)
    labels = np.repeat(np.float32([0, 1]), TEXTS_PER_CLASS_AND_STEP)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1 if negatives and positives else 0):
        bags = np.concatenate(
            [_sample_bags(negatives, rng), _sample_bags(positives, rng)]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            model, model.gradient(bags, labels), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    model.output_bias[0] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return model


def _sample_bags(examples: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """Sample chunks from random examples, truncating some so the model learns short texts."""
    count = TEXTS_PER_CLASS_AND_STEP
    chunk_indices = rng.integers(
        TRAINING_CHUNKS_PER_TEXT, size=(count, CHUNKS_PER_TEXT_AND_STEP)
    )
    example_indices = rng.integers(len(examples), size=count)
    bags = np.stack(
        [
            examples[example_idx][chunk_idx]
            for example_idx, chunk_idx in zip(example_indices, chunk_indices)
        ]
    )
    is_truncated = rng.random(count) < TRUNCATION_RATE
    lengths = np.where(
        is_truncated, CHUNK_BYTES ** rng.uniform(0.3, 1, count), CHUNK_BYTES
    )
    return np.where(np.arange(CHUNK_BYTES) < lengths[:, None, None], bags, PADDING)
