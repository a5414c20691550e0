"""Tests for SQL statement text and execution plan listings against hand-computed results."""

from textwrap import dedent

import pytest

from snaptally.operators import plan_history, plan_listings, texts
from snaptally.operators.statements import cursor_deltas
from tests.builders import at, make_fleet, make_series, make_snapshots
from tests.compare import rows

STEP_COLUMNS = ("step_id", "parent_id", "depth", "operation", "object_name", "cost")


def plan_step_rows(*steps) -> list[dict]:
    return [dict(zip(STEP_COLUMNS, step)) for step in steps]


def test_text_pieces_are_deduplicated_and_require_matching_snapshot(spark):
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(10) + make_snapshots(11, instance_number=2),
        text_pieces=[
            {"piece": 1, "sql_text": "from t", "last_snap_id": 1},
            {"piece": 0, "sql_text": "select a ", "last_snap_id": 1},
            {"piece": 2, "sql_text": " where b", "last_snap_id": 9},
        ],
    )
    assert rows(texts.statement_text(fleet)) == [
        ("a", "q1", "select a from t", 2, True)
    ]
    assert rows(
        texts.statement_text_pieces(fleet), "position", "piece", "last_snap_time"
    ) == [
        (1, 0, at(11)),
        (2, 1, at(11)),
    ]


def test_long_text_is_reassembled_without_truncation(spark):
    text = " ".join(f"ü{number}😀\n" for number in range(20_000))
    offsets = enumerate(range(0, len(text), 64))
    pieces = [
        {"piece": n, "sql_text": text[i : i + 64], "last_snap_id": 1}
        for n, i in offsets
    ]
    fleet = make_fleet(
        spark, snapshots=make_snapshots(10), text_pieces=pieces[::-1] * 2
    )
    assert rows(texts.statement_text(fleet), "sql_text", "complete") == [(text, True)]


@pytest.fixture
def two_plans(spark):
    uses = [(7, 10), (7, 12), (8, 11)]
    return make_fleet(
        spark,
        plan_usage=[
            {"plan_hash_value": plan, "last_active_time": at(hour)}
            for plan, hour in uses
        ],
        plan_steps=plan_step_rows(
            (0, None, 0, "SELECT", None, 12_345),
            (1, 0, 1, "HASH JOIN", None, None),
            (2, 1, 2, "FULL SCAN", "orders", 4),
            (4, 3, 3, "INDEX SCAN", "ix", 2),
        ),
    )


def test_plans_are_listed_with_last_active_time(two_plans):
    expected_lines = [
        "SELECT (cost=12345)",
        "  HASH JOIN",
        "    FULL SCAN orders (cost=4)",
        "      INDEX SCAN ix (cost=2)",
    ]
    plans = plan_listings.statement_plans(two_plans)

    assert rows(plans) == [
        ("a", "q1", 7, at(12), "\n".join(expected_lines)),
        ("a", "q1", 8, at(11), None),
    ]
    numbered_lines = rows(
        plan_listings.plan_lines(plans), "line_no", "plan_table_output"
    )
    assert numbered_lines == list(enumerate(expected_lines, 1))


def test_native_plan_report_includes_table_outline_and_missing_steps_note(two_plans):
    expected_report = """\
        SQL_ID q1
        Plan hash value: 7

        ---------------------------------------
        | Id | Operation     | Name   |  Cost |
        ---------------------------------------
        |  0 | SELECT        |        | 12345 |
        |  1 |  HASH JOIN    |        |       |
        |  2 |   FULL SCAN   | orders |     4 |
        |  4 |    INDEX SCAN | ix     |     2 |
        ---------------------------------------

        Outline (derived from the steps, not stored by the database)
        ------------------------------------------------------------
          LEADING("orders" "ix")
          USE_HASH(@1)
          FULL("orders")
          INDEX("ix")

        Note
        ----
          - steps not stored: 3"""
    assert rows(
        plan_listings.native_plan_report(two_plans), "plan_hash_value", "report"
    ) == [
        (7, dedent(expected_report)),
        (8, "SQL_ID q1\nPlan hash value: 8\n\nNo steps are stored for this plan."),
    ]


def test_cursor_deltas_are_attributed_to_latest_preceding_plan(spark):
    totals = [(1, 1_000), (2, 9_000), (3, 10_000), (4, 11_000), (5, 15_000)]
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(10, 11, 12, 13, 14),
        sql_counters=[
            {"snap_id": n, "executions": n, "elapsed_time": us} for n, us in totals
        ],
        plan_usage=make_series("plan_hash_value", [..., ..., 7, ..., 8, 7]),
    )
    assert rows(plan_history.plan_regressions(cursor_deltas(fleet), fleet)) == [
        ("a", "q1", 7, 2, 1.0, 1.0),
        ("a", "q1", 8, 1, 4.0, 4.0),
    ]
    changes = plan_history.plan_changes(fleet)
    assert rows(changes, "snap_id", "previous_snap_id", "new_plan", "seen_before") == [
        (5, 3, 8, False),
        (6, 5, 7, True),
    ]
