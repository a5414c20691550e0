"""Tests for active session metrics against hand-computed values."""

from datetime import datetime

import pytest

from snaptally.model import CPU_STATISTIC
from snaptally.operators import activity_reports as reports
from snaptally.operators.activity import (
    event_activity,
    event_activity_literal,
    wait_deltas,
)
from snaptally.operators.intervals import snapshot_intervals
from snaptally.period import Period
from tests.builders import (
    WHOLE_DAY,
    at,
    make_fleet,
    make_tables_with_restart,
    make_series,
    make_snapshots,
)
from tests.compare import rows


def wait_counter_rows(seconds, **common_fields) -> list[dict]:
    micros = [
        value if value in (..., None) else round(value * 1_000_000) for value in seconds
    ]
    return make_series("time_waited_micro", micros, **common_fields)


@pytest.fixture
def one_busy_hour(spark):
    events = [
        ("read", "User I/O", 1_800),
        ("sync", "Commit", 360),
        ("latch", "Concurrency", 36),
        ("sleep", "Idle", 7_200),
    ]
    return make_fleet(
        spark,
        snapshots=make_snapshots(10, 11),
        event_names=[
            {"event_id": n, "wait_class": event[1]} for n, event in enumerate(events)
        ],
        wait_counters=[
            sample
            for n, (event, _, seconds) in enumerate(events)
            for sample in wait_counter_rows([0, seconds], event_id=n, event=event)
        ],
        stat_counters=make_series("value", [0, 270_000], name=CPU_STATISTIC)
        + make_series("value", [0, 540_000]),
    )


@pytest.mark.parametrize(
    "derive, residual, cpu_class",
    [(event_activity, 0.14, 0.89), (event_activity_literal, 0.6, 1.35)],
)
def test_computes_sessions_per_event_and_wait_class(
    one_busy_hour, derive, residual, cpu_class
):
    activity_df = derive(one_busy_hour)

    assert rows(activity_df, "event", "wait_class", "status", "sessions") == [
        ("CPU", "CPU", "Active", 0.75),
        ("Other DB time", "CPU", "Active", residual),
        ("read", "User I/O", "Active", 0.5),
        ("sleep", "Idle", "Inactive", 2.0),
        ("sync", "Commit", "Active", 0.1),
    ]
    assert rows(reports.activity_by_wait_class(activity_df, WHOLE_DAY)) == [
        ("a", at(11), "CPU", cpu_class, 0.75),
        ("a", at(11), "Commit", 0.1, 0.1),
        ("a", at(11), "User I/O", 0.5, 0.5),
    ]


def test_filters_wait_classes_by_prefix_and_always_excludes_idle(one_busy_hour):
    report_df = reports.activity_by_wait_class(
        event_activity(one_busy_hour), WHOLE_DAY, ["C", "Idle"]
    )
    assert rows(report_df, "wait_class") == [("CPU",), ("Commit",)]


def test_lower_floor_includes_events_exactly_at_default_floor(one_busy_hour):
    assert ("latch", 0.01) in rows(
        event_activity(one_busy_hour, floor=0), "event", "sessions"
    )


def test_only_literal_activity_includes_interval_spanning_restart(spark):
    waits = wait_counter_rows([100, 460, 820, 1_540, 1_900, 1_900])
    fleet = make_fleet(spark, **make_tables_with_restart(), wait_counters=waits)

    assert rows(event_activity(fleet), "snap_id", "sessions") == [
        (2, 0.1),
        (3, 0.1),
        (5, 0.1),
    ]
    assert (4, 0.2) in rows(event_activity_literal(fleet), "snap_id", "sessions")


def test_missing_sample_extends_rate_interval(spark):
    waits = wait_counter_rows([0, ..., 720])
    fleet = make_fleet(spark, snapshots=make_snapshots(10, 11, 12), wait_counters=waits)

    assert rows(event_activity(fleet), "elapsed_s", "sessions") == [(3_600, 0.1)]
    assert rows(event_activity_literal(fleet), "elapsed_s", "sessions") == [
        (3_600, 0.2)
    ]


def test_uses_samples_before_period_as_baselines(spark):
    waits = wait_counter_rows([0, 360, 1_080])
    fleet = make_fleet(spark, snapshots=make_snapshots(10, 11, 12), wait_counters=waits)
    report_df = reports.activity_by_wait_class(
        event_activity(fleet), Period(at(12), at(13))
    )
    assert rows(report_df, "time", "sessions") == [(at(12), 0.2)]


def test_dst_transition_does_not_inflate_elapsed_time(spark):
    times = [datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 3, 30)]
    fleet = make_fleet(
        spark,
        servers=[{"time_zone": "Europe/Zurich"}],
        snapshots=make_series("snap_time", times),
    )
    assert rows(
        snapshot_intervals(fleet), "snap_id", "local_elapsed_s", "elapsed_s", "valid"
    ) == [
        (1, None, None, False),
        (2, 7_200, 3_600, True),
    ]


@pytest.mark.parametrize(
    "db_time_s, slow_wait_s, residual",
    [
        (1_036, 27, [0.29]),
        (1_036, 27.000001, [0.28]),
        (46, 27, []),
        (46, 26.999999, [0.01]),
    ],
    ids=[
        "exactly a half",
        "just under a half",
        "exactly the floor",
        "just over the floor",
    ],
)
def test_residual_is_exact_across_different_interval_lengths(
    spark, db_time_s, slow_wait_s, residual
):
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(10, 12, 13),
        wait_counters=wait_counter_rows([0, ..., slow_wait_s])
        + wait_counter_rows([0, 0, 1], event="other"),
        stat_counters=make_series("value", [0, 0, db_time_s * 100]),
    )
    assert [
        sessions for (sessions,) in rows(event_activity(fleet), "sessions")
    ] == residual


def test_handles_resets_and_nulls_independently_per_counter(spark):
    samples = wait_counter_rows([5, 9, 2, None, 7])
    for sample, total_waits in zip(samples, [1, 3, 4, 4, 2]):
        sample["total_waits"] = total_waits
    fleet = make_fleet(
        spark, snapshots=make_snapshots(10, 11, 12, 13, 14), wait_counters=samples * 2
    )

    assert rows(wait_deltas(fleet), "snap_id", "waits", "waited_us", "avg_wait_ms") == [
        (2, 2, 4_000_000, 2_000.0),
        (3, 1, 2_000_000, 2_000.0),
        (4, 0, None, None),
        (5, 2, None, None),
    ]


def test_hourly_resampling_preserves_total_db_time(spark):
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(10.5, 13),
        wait_counters=wait_counter_rows([0, 18_000]),
    )
    assert rows(reports.hourly_activity(event_activity(fleet)), "hour", "sessions") == [
        (at(10), 1.0),
        (at(11), 2.0),
        (at(12), 2.0),
    ]


def test_clones_with_same_dbid_are_reported_separately(spark):
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(10, 11) + make_snapshots(10, 12, server="clone"),
        event_names=[{}, {"server": "clone", "wait_class": "Commit"}],
        wait_counters=wait_counter_rows([0, 360])
        + wait_counter_rows([720, 7_920], server="clone"),
    )
    assert rows(event_activity(fleet), "server", "wait_class", "sessions") == [
        ("a", "User I/O", 0.1),
        ("clone", "Commit", 1.0),
    ]
