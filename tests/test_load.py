"""Tests for load episodes, alerts and the diagnosis of synthetic incidents."""

from itertools import accumulate

import pytest

from snaptally.model import INSTANCE_KEY
from snaptally.operators import load
from snaptally.operators.incidents import incident_diagnosis
from snaptally.sources.fleet import Fleet
from tests.builders import (
    at,
    make_fleet,
    make_tables_with_restart,
    make_series,
    make_snapshots,
)
from tests.compare import rows

HOUR_CS, HOUR_US = 360_000, 3_600_000_000


def cumulative_totals(hourly_values, unit: int) -> list[int]:
    """Return running totals of the hourly values, starting from a baseline of 1, scaled by `unit`."""
    return [round(total * unit) for total in accumulate([1, *hourly_values])]


@pytest.fixture
def loads(spark):
    samples = make_series(
        "value", cumulative_totals([5, 6, 0, 7, 4, 5, 2, 1, 3], HOUR_CS)
    )
    fleet = make_fleet(spark, **make_tables_with_restart(19), stat_counters=samples)
    return load.loads(load.statistic_deltas(fleet))


def test_episode_ends_on_restart_or_low_load(loads):
    assert rows(
        load.load_episodes(loads).drop("server", "dbid", "instance_number")
    ) == [
        (2, 3, 2, at(10), at(12), 6.0, 5.5),
        (5, 5, 1, at(13), at(14), 7.0, 7.0),
        (7, 7, 1, at(15), at(16), 5.0, 5.0),
    ]


def test_alert_persists_across_restarts_and_clears_with_hysteresis(loads):
    assert rows(load.load_alerts(loads), "snap_id", "state") == [
        (2, "raised"),
        (9, "cleared"),
    ]
    with pytest.raises(ValueError):
        load.load_alerts(loads, raise_above=1, clear_below=2)


def cursor_rows(sql_id: str, executions, sessions) -> list[dict]:
    samples = make_series("executions", cumulative_totals(executions, 1), sql_id=sql_id)
    return [
        {**row, "elapsed_time": us}
        for row, us in zip(samples, cumulative_totals(sessions, HOUR_US))
    ]


def test_injected_cause_ranks_first_for_each_spike(spark):
    def make_hourly(baseline, **spikes) -> list:
        """Return 19 hourly baseline values; `at<snap_id>` overrides the hour ending at that snapshot."""
        return [spikes.get(f"at{snap_id}", baseline) for snap_id in range(2, 21)]

    db_time = cumulative_totals(
        make_hourly(2, at2=9, at6=9, at7=9, at8=9, at10=9, at14=9, at18=9), HOUR_CS
    )
    fleet = make_fleet(
        spark,
        snapshots=make_snapshots(*[8.25 + hour for hour in range(20)]),
        stat_counters=[
            sample for sample in make_series("value", db_time) if sample["snap_id"] != 7
        ],
        wait_counters=make_series(
            "time_waited_micro",
            cumulative_totals(make_hourly(1), HOUR_US),
            event="always there",
        )
        + make_series(
            "time_waited_micro",
            cumulative_totals(make_hourly(0, at6=7, at7=7, at8=7), HOUR_US),
            event="lock",
        ),
        sql_counters=cursor_rows(
            "popular", make_hourly(10, at10=150), make_hourly(0.5, at10=7.5)
        )
        + cursor_rows("replanned", make_hourly(10), make_hourly(0.5, at14=7.5)),
        plan_usage=[
            {"sql_id": sql_id, "snap_id": snap_id, "plan_hash_value": snap_id}
            for sql_id, snap_ids in {"replanned": (3, 15), "popular": (3, 10)}.items()
            for snap_id in snap_ids
        ],
    )
    top_causes_df = incident_diagnosis(fleet).where("rank = 1")
    assert rows(
        top_causes_df, "first_snap_id", "last_snap_id", "cause_kind", "cause", "share"
    ) == [
        (2, 2, "restart", "2024-01-10 08:00:00", 0.875),
        (6, 8, "wait_event", "lock", 1.0),
        (10, 10, "statement", "popular", 1.0),
        (14, 14, "plan_change", "replanned", 1.0),
        (18, 18, "unexplained", None, None),
    ]


def test_spike_causes_have_consecutive_ranks_by_descending_excess(
    spark, awkward_folder
):
    causes = (
        incident_diagnosis(Fleet.from_folder(spark, awkward_folder))
        .toArrow()
        .to_pandas()
    )
    spikes = causes.sort_values("rank").groupby([*INSTANCE_KEY, "first_snap_id"])

    assert len(spikes) > 10
    assert (causes.mean_sessions > causes.usual_sessions).all()
    for _, spike in spikes:
        assert list(spike["rank"]) == list(range(1, len(spike) + 1))
        assert spike.excess_sessions.dropna().is_monotonic_decreasing


def get_spike_causes(spark, **tables) -> list[tuple]:
    """Return the ranked causes of a one-hour spike from 1 to 6 sessions in a 29-hour series."""
    db_time = make_series("value", cumulative_totals([1] * 19 + [6] + [1] * 9, HOUR_CS))
    fleet = make_fleet(
        spark, snapshots=make_snapshots(*range(10, 40)), stat_counters=db_time, **tables
    )
    return rows(incident_diagnosis(fleet), "rank", "cause", "excess_sessions")


def test_spike_is_not_attributed_to_sparsely_sampled_steady_workload(spark):
    def downsample(samples: list[dict]) -> list[dict]:
        return [sample for sample in samples if sample["snap_id"] in (1, 21)]

    spike_rows = cursor_rows("planted", [1] * 29, [0] * 19 + [5] + [0] * 9)
    steady_rows = downsample(cursor_rows("steady", [1] * 29, [0.5] * 29))
    wait_rows = downsample(
        make_series("time_waited_micro", cumulative_totals([0.3] * 29, HOUR_US))
    )
    causes = get_spike_causes(
        spark, sql_counters=spike_rows + steady_rows, wait_counters=wait_rows
    )
    assert causes == [(1, "planted", 5.0)]


def test_ranks_all_causes_without_truncation(spark):
    samples = [
        row
        for n in range(1, 31)
        for row in cursor_rows(f"q{n}", [1] * 20, [0] * 19 + [n / 128])
    ]
    causes = get_spike_causes(spark, sql_counters=samples)
    assert causes == [(31 - n, f"q{n}", n / 128) for n in range(30, 0, -1)]
