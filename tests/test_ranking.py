"""Tests for ranking within large groups, using Python sorting as the reference."""

import random

import pytest

from snaptally.operators.ranking import (
    latest_per_group,
    top_n_with_share,
    with_row_number,
)
from tests.builders import make_df
from tests.compare import rows


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(11)
    groups = rng.choices(["hot", "a", "z"], weights=[8, 1, 1], k=2_000)
    values = [rng.randrange(5) for _ in groups]
    numbered_df = with_row_number(
        make_df(spark, group=groups, value=values, id=range(len(groups))),
        ["group"],
        ["value", "id"],
    )

    expected = []
    for group in sorted(set(groups)):
        group_rows = sorted(
            (values[n], n) for n, key in enumerate(groups) if key == group
        )
        expected += [
            (group, *row, row_number, len(group_rows))
            for row_number, row in enumerate(group_rows, 1)
        ]
    assert rows(numbered_df) == expected


@pytest.mark.parametrize(
    "group, expected",
    [
        (["group"], [("a", 1, 0.4), ("b", 2, 0.4), ("d", 1, 1.0)]),
        ([], [("a", 2, 0.2), ("d", 1, 0.5)]),
    ],
)
def test_share_denominator_includes_items_outside_top_n(spark, group, expected):
    unit = 10**18 // 2
    totals_df = make_df(
        spark, group="xxxy", item="bacd", amount=[n * unit for n in (4, 4, 2, 10)]
    )
    ranked_df = top_n_with_share(totals_df, group, "item", "amount", 2)

    assert rows(ranked_df, "item", "rank", "share") == expected
    assert max(rows(ranked_df, "amount")) == (10 * unit,)


def test_latest_per_group_preserves_nulls(spark):
    runs_df = make_df(spark, group="aaa", time=[None, 1, 2], note=["x", "y", None])
    assert rows(latest_per_group(runs_df, ["group"], ["time"])) == [("a", 2, None)]
