"""Tests for reports on a small synthetic fleet against hand-computed results.

Server a is a two-instance cluster in UTC whose first instance was restarted at 08:00. Server b is a
single instance in Tokyo that shares a host with that instance. Server c is down and has no data.
"""

import inspect
from itertools import accumulate

import pytest

from snaptally.model import CPU_STATISTIC
from snaptally.plans.catalog import REPORTS
from snaptally.sources.schemas import SERVER_TABLES
from tests.ahead import run_cases
from tests.builders import WHOLE_DAY, at, make_series, make_snapshots, write_fleet
from tests.compare import rows

HOUR, MINUTE_US = 3_600, 60_000_000
DAY = at(0).date()
SECOND = {"instance_number": 2}
B = {"server": "b"}


def stat_counter_rows(sessions: list[float], **fields) -> list[dict]:
    return make_series(
        "value", [int(x * HOUR * 100) for x in accumulate([0, *sessions])], **fields
    )


def wait_counter_rows(
    sessions: list[float], waits_per_hour: int, **fields
) -> list[dict]:
    time_waited_us = [x * HOUR * 10**6 for x in accumulate([0, *sessions])]
    samples = make_series("time_waited_micro", time_waited_us, **fields)
    return [
        {**sample, "total_waits": sample["snap_id"] * waits_per_hour}
        for sample in samples
    ]


def cursor_row(snap_id: int, executions: int, minutes: int, **fields) -> dict:
    return {
        "snap_id": snap_id,
        "executions": executions,
        "elapsed_time": minutes * MINUTE_US,
        **fields,
    }


def plan(plan_hash: int, operation: str, object_name: str) -> list[dict]:
    steps = [
        {"operation": "SELECT"},
        {"operation": operation, "object_name": object_name},
    ]
    return [
        {"plan_hash_value": plan_hash, "step_id": n, "depth": n, **step}
        for n, step in enumerate(steps)
    ]


SALES_DATABASE = {"db_name": "sales", "version": "19", "platform_name": "Linux"}
FLEET = {
    "servers": [
        {},
        {**B, "time_zone": "Asia/Tokyo"},
        {"server": "c", "error_message": "down"},
    ],
    "current_instance": [{}, B],
    "instances": [
        {**SALES_DATABASE, "startup_time": at(-16), "version": "18", "host_name": "h0"},
        {**SALES_DATABASE, "host_name": "h1"},
        {**SALES_DATABASE, **SECOND, "host_name": "h2"},
        {**B, "db_name": "hr", "platform_name": "Linux", "host_name": "h1"},
    ],
    "snapshots": [
        {"snap_id": 0, "snap_time": at(7), "startup_time": at(-16)},
        *make_snapshots(10, 11, 12, 13, 14),
        *make_snapshots(10, 11, **SECOND),
        *make_snapshots(19, 20, **B),
    ],
    "event_names": [
        {},
        {"event_id": 2, "wait_class": "Idle"},
        {"event_id": 3, "wait_class": "Lock"},
    ],
    "wait_counters": [
        *wait_counter_rows([1, 2, 3, 29], 1_000),
        *wait_counter_rows([5], 1, event="sleep", event_id=2),
        *wait_counter_rows([5], 10, event="lock", event_id=3, **SECOND),
    ],
    "stat_counters": [
        *stat_counter_rows([2, 3, 4, 30]),
        *stat_counter_rows([1, 1, 1, 1], name=CPU_STATISTIC),
        *stat_counter_rows([13], **SECOND),
        *stat_counter_rows([0.5], **B),
        *stat_counter_rows([0.5], name=CPU_STATISTIC, **B),
        {"snap_id": 0, "name": "commits", "value": 500},
        *make_series("value", [90, None, 40, 40], name="commits"),
    ],
    "sql_counters": [
        cursor_row(1, 10, 0, disk_reads=0, loads=1, text_subset="select 1"),
        cursor_row(2, 20, 1, disk_reads=4, loads=2, text_subset="select 1"),
        cursor_row(5, 50, 3, disk_reads=10, loads=3, text_subset="select 1"),
        cursor_row(5, 10, 1, loads=2, parse_calls=99, sql_id="q2"),
        cursor_row(2, 5, 4, loads=1, parse_calls=100, collected_at=at(11.5), **B),
        cursor_row(9, 6, 5, **B),
    ],
    "text_pieces": [
        {"piece": n, "sql_text": text, "last_snap_id": 5}
        for n, text in enumerate(["select ", "1"])
    ],
    "plan_usage": [
        {"snap_id": 2, "plan_hash_value": 7, "last_active_time": at(11)},
        {"snap_id": 5, "plan_hash_value": 8, "last_active_time": at(14)},
    ],
    "plan_steps": plan(7, "INDEX SCAN", "ix") + plan(8, "FULL SCAN", "t"),
}

SUPPLIED_TABLES_BY_SERVER = {
    "a": set(SERVER_TABLES) - {"command_names"},
    "b": {
        "current_instance",
        "instances",
        "snapshots",
        "stat_counters",
        "sql_counters",
    },
    "c": set(),
}
EXPECTED_SUBTOTALS = {
    None: [(None, 52.5, 2), ("CPU", 12.5, 2), ("Lock", 5, 1), ("User I/O", 35, 1)],
    "19": [(None, 52, 1), ("CPU", 12, 1), ("Lock", 5, 1), ("User I/O", 35, 1)],
    "unknown": [(None, 0.5, 1), ("CPU", 0.5, 1)],
}
EXPECTED_VIEW_ROW_COUNTS = {
    "instance_history": (2, 1, 0),
    "all_instances": (3, 1, 0),
    "event_activity": (11, 1, 0),
    "event_activity_by_host": (11, 1, 0),
    "statement_deltas": (3, 1, 0),
    "statement_plans": (2, 0, 0),
    "statement_text_pieces": (2, 0, 0),
}

SERVERS_BY_TAG = {"19": ["a"], "Linux": ["a", "b"], "18": []}
REPORTS_BY_TAG = [
    "activity_by_wait_class",
    "execution_rate",
    "top_statements",
    "statement_profile",
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = write_fleet(tmp_path_factory.mktemp("example"), **FLEET)
    defaults = {"period": WHOLE_DAY, "as_of": at(20), "database": "example"}

    def run_report(name: str, **options) -> list[tuple]:
        accepted_keys = (
            defaults.keys() & inspect.signature(REPORTS[name]).parameters.keys()
        )
        return rows(
            REPORTS[name](
                spark,
                folder,
                **{key: defaults[key] for key in accepted_keys},
                **options,
            )
        )

    return run_report


@pytest.fixture(scope="module")
def answers(request, report):
    options_by_report = {"collection_lag": {"servers": ["b"]}}
    return run_cases(
        request, lambda name: report(name, **options_by_report.get(name, {})), "name"
    )


@pytest.fixture(scope="module")
def by_tag_and_by_name(request, report):
    def run_with_each_filter(name: str, tag: str):
        return report(name, tag=tag), report(name, servers=SERVERS_BY_TAG[tag])

    return run_cases(request, run_with_each_filter, "name", "tag")


@pytest.mark.parametrize("tag", SERVERS_BY_TAG)
@pytest.mark.parametrize("name", REPORTS_BY_TAG)
def test_tag_filter_selects_servers_by_current_tags(by_tag_and_by_name, name, tag):
    by_tag, by_name = by_tag_and_by_name[name, tag].result()
    assert by_tag == by_name
