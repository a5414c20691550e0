"""Tests for the byte network's gradient and the classifier's accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaptally.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    byte_chunks,
)
from snaptally.llm.quality import fit_quality_model, quality_score
from snaptally.llm.queries import quality_scores
from tests.llm.corpora import make_documents_df, prose, read_sample_rows

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    # Generate synthetic spam.
    return prose(seed, words).replace(" ", "$$$ ")


def score_texts(spark, model, texts):
    scores_df = make_documents_df(spark, list(enumerate(texts))).select(
        quality_score("text", model)
    )
    return [row[0] for row in scores_df.collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(n, (prose if n % 2 else junk)(n, 80)) for n in range(60)]
    texts += [(60, None), (None, "no id"), (1, prose(1, 80))]
    labels = [(n, n % 2) for n in range(60)] + [
        (60, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"quality": F.lit("clash"), "lot": F.lit(0)}
    )
    return docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, steps=60)


@pytest.mark.parametrize("length", [FILTER_WIDTH, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    def sliding_windows(symbols):
        return {
            tuple(symbols[n : n + FILTER_WIDTH])
            for n in range(len(symbols) - FILTER_WIDTH + 1)
        }

    data = np.random.default_rng(length).bytes(length)
    assert sliding_windows(data) <= set().union(
        *map(sliding_windows, byte_chunks(data).tolist())
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *[rng.normal(0, 0.2, w.shape) for w in ByteNetwork.untrained(rng)]
    )
    texts = [rng.bytes(CHUNK_BYTES + 50) for _ in range(2)]
    labels = np.array([0, 1])
    gradients = network.gradient(
        np.stack([byte_chunks(text) for text in texts]), labels
    )
    for name, weights, grad in zip(network._fields, network, gradients):
        step = 1e-7 * rng.normal(size=weights.shape)
        perturbed = [
            network._replace(**{name: weights + sign * step}) for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            -np.log(abs(1 - labels - n.probabilities(texts))).mean() for n in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-3
        ), name


def test_scores_full_text_of_unseen_edge_case_and_long_documents(spark, model):
    mostly_spam = f"{prose(100, 20_000)} {junk(101, 180_000)}"
    texts = [prose(102, 50), prose(102, 50), junk(103, 50), mostly_spam, None, ""]
    (
        good_score,
        duplicate_score,
        spam_score,
        long_spam_score,
        null_score,
        empty_score,
    ) = score_texts(spark, model, texts)
    assert good_score == duplicate_score > 0.9
    assert spam_score < 0.1 and long_spam_score < 0.1
    assert 0 < null_score == empty_score < 1
    assert score_texts(spark, model, []) == []


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_quality_model(*[df.repartition(5) for df in labelled], steps=60)
    assert all(map(np.array_equal, model, refit_model))


def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labelled):
    docs_df, labels_df = labelled
    positive_only_model = fit_quality_model(
        docs_df, labels_df.filter("quality = 1"), max_examples=8
    )
    assert score_texts(spark, positive_only_model, ["a", junk(1, 9)]) == pytest.approx(
        [0.9, 0.9]
    )
    assert score_texts(
        spark, fit_quality_model(make_documents_df(spark, []), labels_df), ["a"]
    ) == [0.5]


def test_sample_corpus_meets_min_recall_on_held_out_labels(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(sample_folder, "labels")
    }
    predictions = quality_scores(spark, sample_folder).collect()
    assert len(predictions) == len(read_sample_rows(sample_folder, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        is_correct = [
            r.predicted == label
            for r in predictions
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
