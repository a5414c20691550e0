"""Tests for statement deltas and their reports against hand-calculated results."""

import random
from itertools import accumulate

import pytest

from snaptally.model import STATEMENT_COUNTERS
from snaptally.operators import statement_reports as reports
from snaptally.operators.drilldowns import statement_detail
from snaptally.operators.statement_rankings import (
    statement_server_outliers,
    top_statements,
)
from snaptally.operators.statements import statement_deltas, statement_deltas_literal
from snaptally.period import Period
from tests.builders import (
    WHOLE_DAY,
    at,
    make_df,
    make_fleet,
    make_tables_with_restart,
    make_series,
    make_snapshots,
)
from tests.compare import rows


def compute_one_hour_deltas(spark, cursors):
    """Compute deltas for cursors that all first appear between 10:00 and 11:00."""
    samples = [{"snap_id": 2, "executions": 1, **cursor} for cursor in cursors]
    return statement_deltas(
        make_fleet(spark, snapshots=make_snapshots(10, 11), sql_counters=samples)
    )


@pytest.mark.parametrize(
    "derive, executions, until_three",
    [
        (statement_deltas, [(2, 60), (3, 40), (5, 40), (6, 30), (7, 5)], (170, 43)),
        (
            statement_deltas_literal,
            [(2, 160), (3, 40), (5, -150), (6, 30), (7, -75)],
            (230, 77),
        ),
    ],
)
def test_deltas_across_instance_restart_and_cursor_reload(
    spark, derive, executions, until_three
):
    samples = make_series("executions", [100, 160, 200, 10, 50, 80, 5])
    deltas = derive(
        make_fleet(spark, **make_tables_with_restart(16), sql_counters=samples)
    )

    assert rows(deltas, "snap_id", "executions") == executions
    top_df = top_statements(deltas, Period(at(0), at(15)))
    assert rows(top_df, "executions", "exec_per_hour") == [until_three]


def test_period_deltas_look_back_only_to_instance_startup(spark):
    snapshots = make_snapshots(10, 11, 35, 59, 83, 107)
    for snapshot in snapshots[2:]:
        snapshot["startup_time"] = at(30)
    fleet = make_fleet(
        spark,
        snapshots=snapshots,
        instances=[{}, {"startup_time": at(30)}],
        sql_counters=make_series("executions", [1, 2, 5, ..., 9, 20]),
    )
    assert rows(
        statement_deltas(fleet, Period(at(80), at(90))), "time", "executions"
    ) == [(at(83), 4)]


def test_deltas_recover_increments_from_cumulative_counters(spark):
    rng = random.Random(3)
    increments = {
        name: [rng.randrange(1, 2**55) for _ in range(12)]
        for name in STATEMENT_COUNTERS
    }
    totals = zip(*[accumulate(values) for values in increments.values()])
    samples = [
        {"snap_id": i, **dict(zip(increments, row))} for i, row in enumerate(totals, 1)
    ] * 3
    rng.shuffle(samples)
    fleet = make_fleet(
        spark, snapshots=make_snapshots(*range(10, 22)), sql_counters=samples
    )

    expected = list(zip(range(1, 13), *increments.values()))[1:]
    assert rows(statement_deltas(fleet), "snap_id", *STATEMENT_COUNTERS) == expected


def test_reload_resets_all_counters_and_other_decreases_stay_negative(spark):
    samples = [
        {"snap_id": 1, "executions": 5, "elapsed_time": 50, "sorts": 9},
        {"snap_id": 2, "executions": 6, "elapsed_time": None, "sorts": 7},
        {"snap_id": 3, "executions": 7, "elapsed_time": 70, "sorts": 8},
        {"snap_id": 4, "executions": 8, "elapsed_time": 10, "sorts": 9},
    ]
    fleet = make_fleet(
        spark, snapshots=make_snapshots(10, 11, 12, 13), sql_counters=samples
    )
    assert rows(
        statement_deltas(fleet), "snap_id", "executions", "elapsed_time", "sorts"
    ) == [
        (2, 1, None, -2),
        (3, 1, 70, 1),
        (4, 8, 10, 9),
    ]


def test_execution_rates_must_exceed_one_per_second(spark):
    samples = make_series("executions", accumulate([1, 3_600, 3_601, 9_000]))
    fleet = make_fleet(
        spark, snapshots=make_snapshots(10, 11, 12, 13), sql_counters=samples
    )
    rates = reports.execution_rate(statement_deltas(fleet), WHOLE_DAY)

    assert rows(rates, "time", "exec_per_s") == [(at(12), 1), (at(13), 3)]
    assert rows(reports.peak_execution_rate(rates)) == [("a", "unknown", 3, 0)]


def test_recent_period_starts_after_midnight_of_previous_day(spark):
    times = make_df(spark, time=[at(-24), at(-23), at(15), at(16)])
    recent_period = Period.ending(at(15), days=30).recent()
    assert rows(times.filter(recent_period.contains())) == [(at(-23),), (at(15),)]


def test_hourly_rate_sums_intervals_across_cursors(spark):
    cursors = [
        {"address": address, "executions": 100, "fetches": 0} for address in "xy"
    ]
    top_df = top_statements(compute_one_hour_deltas(spark, cursors), WHOLE_DAY)
    assert rows(
        top_df, "label", "executions", "exec_per_hour", "rows_per_fetch", "rate_band"
    ) == [("unknown", 200, 100, None, 1)]


def test_top_statements_breaks_ties_by_lowest_sql_id(spark):
    sql_ids = [f"q{i:03}" for i in range(101)]
    deltas = compute_one_hour_deltas(
        spark, [{"sql_id": sql_id, "elapsed_time": 5} for sql_id in reversed(sql_ids)]
    )
    top_df = top_statements(deltas, WHOLE_DAY)
    assert rows(top_df, "rank", "sql_id") == list(enumerate(sql_ids[:-1], 1))


@pytest.mark.parametrize("unknown_first, winner", [(False, "timed"), (True, "untimed")])
def test_top_statements_null_elapsed_time_ordering(spark, unknown_first, winner):
    deltas = compute_one_hour_deltas(
        spark, [{"sql_id": "timed", "elapsed_time": 5}, {"sql_id": "untimed"}]
    )
    assert rows(top_statements(deltas, WHOLE_DAY, 1, unknown_first), "sql_id") == [
        (winner,)
    ]


def test_statement_detail_returns_row_per_server_for_unknown_sql_id(spark):
    detail = statement_detail(
        compute_one_hour_deltas(spark, [{}]), make_fleet(spark), "nothing", WHOLE_DAY
    )
    assert rows(detail) == [("a", None, None, None, None, 0, None, 0, None)]


def test_outlier_detection_exceeds_double_precision(spark):
    large_count = 3 * 10**11
    deltas = make_df(
        spark,
        server="abcde",
        sql_id="qqqqq",
        executions=[3, 3, 3, large_count, large_count],
        elapsed_time=[1, 2, 10**7, 2 * 10**18, 2 * 10**18 + 1],
    )
    outliers = statement_server_outliers(deltas).filter("outlier")
    assert rows(outliers, "server", "servers") == [("e", 5)]
