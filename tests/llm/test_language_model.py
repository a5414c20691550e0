"""Tests for HMM recursions against path enumeration, and the model against a unigram baseline."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaptally.llm.definitions import UNIGRAM_SCORES_SQL
from snaptally.llm.hmm import Hmm
from snaptally.llm.language_model import fit_language_model, score_documents
from snaptally.llm.queries import language_model_scores
from tests.compare import assert_tables_equal, rows
from tests.llm.corpora import make_documents_df, prose, run_sql


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    hmm = Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 1]]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, hmm))
    for sequence in sequences:
        path_probs = {
            path: hmm.start[path[0]]
            * math.prod(
                hmm.transition[state_pair] for state_pair in itertools.pairwise(path)
            )
            * hmm.emission[path, sequence].prod()
            for path in itertools.product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            states = np.array(path)
            posterior = probability / likelihoods[-1]
            counts.start[path[0]] += posterior
            np.add.at(counts.transition, (states[:-1], states[1:]), posterior)
            np.add.at(counts.emission, (states, sequence), posterior)

    packed = np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )
    assert hmm.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    for actual, expected in zip(hmm.expected_counts(*packed), counts):
        assert actual == pytest.approx(expected)


def test_single_state_matches_unigram_model_for_frequent_rare_and_unknown_words(spark):
    train_df = make_documents_df(spark, [(1, "a A a b"), (2, "b\tc c É"), (2, None)])
    model = fit_language_model(train_df, states=1, passes=1, max_frequent_words=2)
    texts = [(1, "A b c É é"), (2, None), (3, " \n"), (None, "c"), (4, "a"), (4, "a")]
    conflicting_df = make_documents_df(spark, texts).withColumns(
        {"row": F.lit(0), "score": F.lit("x")}
    )
    actual = rows(score_documents(conflicting_df, model))

    # The training data has 11 tokens (5 distinct), including 3 end-of-document tokens.
    numerators = [3 * 4, 4 * 3 * 3 * 2 * 1 * 4, 4, 4, 4 * 4, 4 * 4]
    assert [row[:3] for row in actual] == [
        (None, 2, 2),
        (1, 6, 5),
        (2, 1, 1),
        (3, 1, 1),
        *[(4, 2, 2)] * 2,
    ]
    for (_, n_tokens, _, base_score, score), numerator in zip(actual, numerators):
        assert [base_score, score] == pytest.approx(
            [math.log10(numerator / 17**n_tokens)] * 2
        )


def test_model_learns_word_order_and_scores_long_texts(spark):
    rng = random.Random(0)

    def make_sentences(count, order=("the a", "cat dog bird", "runs sleeps")):
        return " ".join(
            rng.choice(word_class.split()) for _ in range(count) for word_class in order
        )

    train_df = make_documents_df(
        spark, [(n, make_sentences(40)) for n in range(50)]
    ).repartition(3)
    model = fit_language_model(train_df, passes=14)
    reversed_order = ("runs sleeps", "cat dog bird", "the a")
    texts = [
        (1, make_sentences(30_000)),
        (2, make_sentences(30_000, reversed_order)),
        (3, prose(1, 90_000)),
    ]
    (base_score, ordered_score), (_, reversed_score), (_, out_of_domain_score) = [
        row[3:] for row in rows(score_documents(make_documents_df(spark, texts), model))
    ]
    assert (
        0
        > ordered_score
        > 0.9 * base_score
        > reversed_score
        > out_of_domain_score
        > -math.inf
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    [(_, n_tokens, n_known, base_score, score)] = rows(
        score_documents(make_documents_df(spark, [(1, "a")]), model)
    )
    assert (model.train_tokens, n_tokens, n_known, base_score) == (0, 2, 0, 0.0)
    assert -math.inf < score < 0
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_sample_corpus_baseline_matches_sql_and_model_outperforms_it(
    spark, sample_folder
):
    scores_df = language_model_scores(spark, sample_folder)
    assert_tables_equal(
        scores_df.drop("score"), run_sql(sample_folder, UNIGRAM_SCORES_SQL)
    )
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert scores_df.filter("held_out").agg(gain_per_token).first()[0] > 0.2
