"""Tests for source mixing: hand-computed targets and dependent rounding guarantees."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaptally.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from snaptally.llm.queries import source_mix
from tests.compare import rows
from tests.llm.corpora import make_documents_df, read_sample_rows, split_words


def make_weights_df(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight int"
    )


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for group in rows_by_source.values():
        assert group[0].source_size == sum(row.size for row in group)
        abs_error = abs(sum(row.taken for row in group) - group[0].target)
        assert abs_error <= max(row.size for row in group) / 2 + 0.01


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a10", "a9", "é", "～", "😀", None]
    docs_df = make_documents_df(
        spark, [(1, "", source) for source in sources[::-1] * 2]
    )
    assert dict(rows(assign_cyclic_weights(docs_df, [5, 2, 1]))) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 100, "d": 50, "unweighted": 20}
    docs_df = make_documents_df(
        spark, [(n, "w " * 10, s) for s in sizes for n in range(sizes[s] // 10)]
    )
    plan_rows = plan_mix(
        docs_df, make_weights_df(spark, a=5, b=3, c=2, d=1, absent=9)
    ).collect()
    # Source a's share (100 of 220 words) exceeds its cap; so does b's (100 of the remaining 200).
    targets = {"a": 20, "b": 80, "c": 80, "d": 40, "unweighted": 0}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert_near_targets(plan_rows)


def test_deep_rounding_tree_meets_target_without_bias_regardless_of_partitioning(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [(n, "w " * rng.choice([1, 7, 60]), "hot") for n in range(6000)]
    )
    mix_args = make_weights_df(spark, hot=1), 1.3, 2
    plan_df = plan_mix(docs_df, *mix_args, fan_in=16)
    assert_near_targets(plan_df.collect())
    mean_copies = [mean for _, mean in rows(plan_df.groupBy("size").avg("copies"))]
    assert mean_copies == pytest.approx([1.3] * 3, abs=0.04)
    assert rows(plan_mix(docs_df.repartition(7), *mix_args, fan_in=16)) == rows(plan_df)
    assert rows(plan_mix(docs_df, *mix_args, seed=1, fan_in=16)) != rows(plan_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [(1, None, "a"), (2, "", "blank"), (None, "x y", None), (None, "z", None)]
    texts += [
        (3, "x y z", "a"),
        (3, "x y z", "a"),
        (3, "x y z", "b"),
        (4, "w " * 300_000, "b"),
    ]
    extra_cols = {
        name: F.lit(name) for name in ("key", "size", "row", "copies", "n", "unit")
    }
    docs_df = make_documents_df(spark, texts).withColumns(extra_cols)
    mix_args = assign_cyclic_weights(docs_df, [5, 2, 1]), 1.75
    assert rows(
        plan_mix(docs_df, *mix_args), "doc_id", "size", "source_size", "copies"
    ) == [
        *[(None, 1, 3, 2), (None, 2, 3, 2), (1, 0, 6, 0), (2, 0, 0, 0)],
        *[(3, 3, 6, 2), (3, 3, 6, 2)],
        (3, 3, 300_003, pytest.approx(1.5, abs=0.5)),
        (4, 300_000, 300_003, 2),
    ]
    planned_copies = Counter()
    for doc_id, source, copies in rows(
        plan_mix(docs_df, *mix_args), "doc_id", "source", "copies"
    ):
        planned_copies[doc_id, source] += copies
    mixed_df = mix_sources(docs_df, *mix_args)
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df, "doc_id", "source")) == planned_copies


def test_empty_input_returns_empty_plan(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_sample_corpus_mix_meets_targets(spark, sample_folder):
    sizes = {
        r["doc_id"]: len(split_words(r["text"]))
        for r in read_sample_rows(sample_folder, "documents")
    }
    plan_rows = source_mix(spark, sample_folder).collect()
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes.items())
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert max(row.copies for row in plan_rows) == 2
    assert_near_targets(plan_rows)
