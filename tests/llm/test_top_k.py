"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from snaptally.llm.definitions import BEST_MATCHES_SQL
from snaptally.llm.queries import best_matches
from snaptally.llm.top_k import quantize, top_k_search
from tests.compare import assert_tables_equal, rows
from tests.llm.corpora import run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    matches = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        )
        matches += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(matches)


def run_top_k_search(spark, queries, candidates, k, **options):
    input_dfs = [
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (queries, candidates)
    ]
    conflicting_dfs = [
        df.withColumns({"row": F.lit(0), "score": F.lit("x")}) for df in input_dfs
    ]
    return rows(top_k_search(*conflicting_dfs, k, **options))


def test_matches_brute_force_with_many_tiles_few_bins_and_many_ties(spark):
    rng = random.Random(0)
    vectors = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(300)]
    vectors += [(n, [3, 3, -3, 3]) for n in range(300, 450)]
    rng.shuffle(vectors)
    actual = run_top_k_search(spark, vectors[:90], vectors, 7, bins=4, block_size=64)
    assert actual == brute_force_top_k(vectors[:90], vectors, 7)


@pytest.mark.parametrize("k, exclude_self", [(2, True), (50, False)])
def test_handles_edge_case_vectors(spark, k, exclude_self):
    valid_vectors = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (4, [1, 2, 3]),
        (-5, [-1] * 9000),
    ]
    vectors = [*valid_vectors, (None, [9, 9]), (6, None), (7, [9, None])]
    actual = run_top_k_search(spark, vectors, vectors, k, exclude_self=exclude_self)
    assert actual == brute_force_top_k(valid_vectors, valid_vectors, k, exclude_self)


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = [(n, [2**30, n]) for n in range(1, 6)]
    assert run_top_k_search(
        spark, vectors[:2], vectors, 2, bins=2**16
    ) == brute_force_top_k(vectors[:2], vectors, 2)


@pytest.mark.parametrize(
    "queries, candidates", [([], [(1, [1])]), ([(1, [1])], []), [[(1, [1])]] * 2]
)
def test_returns_no_rows_for_empty_input_or_only_self_matches(
    spark, queries, candidates
):
    assert run_top_k_search(spark, queries, candidates, 3) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001, 0.0], [1.0, None], [math.nan], [-math.inf], None, []]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    actual = [row[0] for row in vectors_df.select(quantize("v", 256)).collect()]
    assert actual == [[255, -1, 0], None, None, None, None, []]


def test_best_matches_for_sample_embeddings_equal_reference_sql(spark, sample_folder):
    assert_tables_equal(
        best_matches(spark, sample_folder), run_sql(sample_folder, BEST_MATCHES_SQL)
    )
