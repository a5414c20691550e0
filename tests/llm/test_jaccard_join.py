"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaptally.llm import voronoi
from snaptally.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from snaptally.llm.jaccard_space import find_similar_pairs
from snaptally.llm.queries import near_duplicate_components
from tests.compare import rows
from tests.llm.corpora import make_documents_df, prose, read_sample_rows, split_words

SMALL_CAPACITY = 12_000


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    ratios = (
        (a, b, Fraction(n, len(sets[a]) + len(sets[b]) - n))
        for a, b, n in overlaps
        if n
    )
    return [(a, b, float(ratio)) for a, b, ratio in ratios if ratio >= threshold]


def brute_force_groups(
    texts: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in brute_force_pairs(sets, threshold):
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted((doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets)


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Return near duplicates, an overlap chain, texts sharing boilerplate, and unrelated texts."""
    rng = random.Random(0)

    def mutate_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            f"x{rng.randrange(9)}" if n in positions else w for n, w in enumerate(words)
        )

    cluster_words = prose(1, 120).split()
    chain_words = prose(2, 900).split()
    texts = [mutate_words(cluster_words, rng.randrange(5)) for _ in range(150)]
    texts += [
        " ".join(chain_words[start : start + 80])
        for start in rng.sample(range(800), 250)
    ]
    texts += [f"{prose(3, 90)} {prose(100 + n, n // 2)}" for n in range(60)]
    texts += [prose(200 + n, n) for n in range(30)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)]),
)
def test_pivot_recursion_finds_each_pair_once_and_skips_guest_only_pairs(
    seed, threshold
):
    rng = np.random.default_rng(seed)
    spans = zip(rng.integers(0, 60, 90), rng.integers(15, 25, 90))
    sets = [np.arange(start, start + length) for start, length in spans]
    is_guest = rng.random(len(sets)) < rng.random()
    actual = [
        (min(a, b), max(a, b), s)
        for a, b, s in zip(*find_similar_pairs(sets, is_guest, threshold))
    ]
    expected = brute_force_pairs(dict(enumerate(map(set, sets))), threshold)
    assert sorted(actual) == [
        pair for pair in expected if not is_guest[list(pair[:2])].all()
    ]


def test_voronoi_join_matches_brute_force_from_single_region(spark):
    sets = {n: list(range(n, n + 40 + n % 7)) for n in range(300)}
    shingles_df = spark.createDataFrame(
        list(sets.items()), "doc_id long, shingles array<long>"
    )
    members_df = shingles_df.selectExpr(
        "0L region", "doc_id", "bigint(size(shingles)) n_shingles", "false guest"
    )
    pairs_df = voronoi.voronoi_join(
        members_df, shingles_df, Fraction(4, 5), False, SMALL_CAPACITY
    )
    expected = brute_force_pairs(
        {n: set(values) for n, values in sets.items()}, Fraction(4, 5)
    )
    assert {(min(a, b), max(a, b), s) for a, b, s in rows(pairs_df)} == set(expected)


def test_finds_all_similar_pairs_between_equivalence_classes(spark, tangled):
    sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in tangled}
    min_ids = {s: doc_id for doc_id, s in sorted(sets.items(), reverse=True) if s}
    membership_df, pairs_df = jaccard_join(
        make_documents_df(spark, tangled), capacity=SMALL_CAPACITY
    )
    assert rows(membership_df) == sorted(
        (n, len(s), min_ids.get(s, n)) for n, s in sets.items()
    )
    assert rows(pairs_df) == brute_force_pairs(
        {n: sets[n] for n in min_ids.values()}, Fraction(4, 5)
    )


def test_near_duplicate_groups_match_brute_force(spark, tangled):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, tangled), 4, 0.85, SMALL_CAPACITY
    )
    assert rows(groups_df.drop("class_id")) == brute_force_groups(
        tangled, 4, Fraction(85, 100)
    )


def test_dense_cluster_is_connected_through_pivots_without_tiling(spark, monkeypatch):
    tile_inputs, original_tiles = [], voronoi._tiles
    monkeypatch.setattr(
        voronoi,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )
    cluster_df = make_documents_df(
        spark, [(n, f"{prose(1, 100)} page{n}") for n in range(3000)]
    )
    assert set(rows(near_duplicate_groups(cluster_df), "component_id")) == {(0,)}
    assert tile_inputs[0].count() == 0


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    long = prose(1, 150_000)
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (5, "a\tB "),
        (6, "a b c"),
    ]
    texts += [
        (7, "É"),
        (8, "é"),
        (9, prose(2, 9)),
        (10, prose(2, 8)),
        (11, prose(2, 6)),
    ]
    texts += [
        (12, long),
        (13, f"{long} end"),
        (14, f"{long} {prose(3, 50_000)}"),
        (15, "z"),
    ]
    docs_df = make_documents_df(
        spark, [*texts, (15, "a b"), (None, "a b"), (None, "a b")]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("row", "rank", "component_id")}
    )
    expected = brute_force_groups(texts, 5, Fraction(4, 5))
    assert rows(near_duplicate_groups(docs_df).drop("class_id")) == expected
    assert [group for _, _, group in expected] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
        15,
    ]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [n for (n,) in rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        *sorted({g for _, _, g in expected}),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_folder):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_folder, "documents")
    ]
    groups_df = near_duplicate_components(spark, sample_folder).drop("class_id")
    assert rows(groups_df) == brute_force_groups(texts, 4, Fraction(85, 100))
