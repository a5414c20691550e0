"""Tests for fleet store ingestion, replacement, server retirement, validation and purging."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snaptally.operators.intervals import timed_snapshots
from snaptally.period import Period
from snaptally.plans import activity, statements
from snaptally.plans.defaults import LAST_DAY
from snaptally.plans.definitions import sql_definition
from snaptally.sources import registration, validation
from tests.builders import (
    WHOLE_DAY,
    at,
    make_fleet,
    make_series,
    make_snapshots,
    write_fleet,
)
from tests.compare import assert_tables_equal, rows, run_sql
from tests.stops import stopped_before_commit_to

TABLES = ["snapshots", "stat_counters", "current_instance"]


@pytest.fixture
def two_servers(spark):
    return make_fleet(
        spark,
        servers=[{}, {"server": "b"}],
        snapshots=make_snapshots(10, 11) * 2 + make_snapshots(10, server="b"),
        stat_counters=make_series("value", [1, 2])
        + make_series("value", [3], server="b"),
    )


def test_ingest_retry_after_failure_is_idempotent(store, two_servers):
    with stopped_before_commit_to("raw/stat_counters"):
        registration.ingest(store, two_servers, TABLES)
    registration.ingest(store, two_servers, TABLES)
    ingest_log = registration.ingest(store, two_servers, TABLES)

    assert [count for _, _, count, _ in rows(ingest_log)] == [1, 2, 2, 0, 1, 1]
    for name in TABLES:
        assert_tables_equal(store.fleet().table(name), two_servers.table(name))


def test_incremental_ingest_keeps_history_and_updates_metadata(
    spark, store, two_servers
):
    registration.ingest(store, two_servers, TABLES)
    updated_fleet = make_fleet(
        spark,
        servers=[{}, {"server": "b", "error_message": "timed out"}],
        current_instance=[{"instance_number": 2}],
        snapshots=make_snapshots(10, 11, 12)[1:] + make_snapshots(10, 11, server="b"),
    )
    ingest_log = registration.ingest(store, updated_fleet, TABLES)

    assert rows(ingest_log.filter("dataset = 'snapshots'")) == [
        ("a", "snapshots", 3, ""),
        ("b", "snapshots", 1, "timed out"),
    ]
    assert rows(store.raw("current_instance").read()) == [("a", 1, 2)]


@pytest.mark.parametrize(
    "replace, snap_ids, statistics", [(True, [9], 0), (False, [1, 2, 9], 2)]
)
def test_reregistering_server_replaces_or_merges_rows(
    spark, store, two_servers, replace, snap_ids, statistics
):
    registration.ingest(store, two_servers, TABLES)
    new_snapshots = [
        {"server": server, "snap_id": 9, "snap_time": at(20)} for server in "ab"
    ]
    source = make_fleet(spark, snapshots=new_snapshots)
    for _ in range(2):
        report = registration.register_server(store, source, "a", replace, TABLES)

    view_df = spark.sql("SELECT server, snap_id FROM raw_snapshots")
    assert rows(view_df) == [*[("a", snap_id) for snap_id in snap_ids], ("b", 1)]
    assert (
        store.raw("stat_counters").read().filter("server = 'a'").count() == statistics
    )
    assert set(rows(report, "server", "added")) == {("a", True), ("b", False)}


@pytest.fixture
def source(tmp_path) -> str:
    """Write two servers, each with execution deltas of 2, 7 and 5 on three different days."""
    tables = {"servers": [], "instances": [], "snapshots": [], "sql_counters": []}
    for server in "ab":
        tables["servers"] += [{"server": server}]
        tables["instances"] += [{"server": server}]
        tables["snapshots"] += make_snapshots(10, 11, 35, 83, server=server)
        tables["sql_counters"] += make_series(
            "executions", [1001, 1003, 1010, 1015], server=server
        )
    return write_fleet(tmp_path / "source", **tables)


EXPECTED_DELTAS = [
    (server, *delta) for server in "ab" for delta in [(2, 2), (3, 7), (4, 5)]
]


def read_report_rows(spark, store) -> list[tuple]:
    history = statements.statement_history(spark, store, period=Period(at(0), at(999)))
    return rows(history, "server", "snap_id", "executions")


def read_view_rows(spark) -> list[tuple]:
    return rows(
        spark.newSession().table("statement_deltas"), "server", "snap_id", "executions"
    )


def test_partial_dataset_without_raw_tables_raises(spark, store, source):
    statements.statement_deltas(spark, source, ["a"], store=store.location)
    assert statements.statement_history(spark, store, ["a"], WHOLE_DAY).count() == 1
    with pytest.raises(ValueError, match="lacks days of server 'b'"):
        read_report_rows(spark, store)


def test_retired_server_is_removed_from_all_tables_and_views(spark, store, two_servers):
    registration.ingest(store, two_servers, TABLES)
    store.save_dataset("times", timed_snapshots(two_servers))
    report = registration.retire_servers(store, ["a", "never there"])

    assert ("a", "snapshots", 2, 0, True) in rows(report)
    assert not any(("a",) in rows(table.read(), "server") for table in store.tables())
    assert rows(spark.table("raw_servers"), "server") == [("b",)]
    assert rows(registration.retire_servers(store, ["a"])) == rows(
        report.filter("NOT dropped")
    )


def test_rejected_samples_are_quarantined_with_a_reason(spark, store):
    samples = make_series("value", [5, None, 7]) * 2 + make_series(
        "value", [1], server="stray"
    )
    fleet = make_fleet(spark, snapshots=make_snapshots(10, 11), stat_counters=samples)
    validation.validate(store, fleet)
    accepted = validation.read_accepted(store, "stat_counters")
    rejected = validation.read_quarantined(store, "stat_counters")

    assert rows(accepted) == [("a", 1, 1, 1, "DB time", 5, at(23))]
    assert rows(rejected, "snap_id", "verdict", "repeats") == [
        (1, "unregistered", 0),
        (2, "null_value", 1),
        (3, "no_snapshot", 1),
    ]


def test_reports_on_stored_datasets_match_reports_on_raw_tables(
    spark, store, awkward_folder
):
    activity.event_activity(spark, awkward_folder, store=store.location)
    statements.statement_deltas(spark, awkward_folder, store=store.location)
    statements.statement_deltas(spark, awkward_folder, ["db", ""], store=store.location)
    activity.event_activity(
        spark, awkward_folder, period=LAST_DAY, store=store.location
    )

    for report in (
        activity.activity_by_wait_class,
        activity.hourly_activity,
        statements.top_statements,
        statements.period_comparison,
        statements.module_workload,
        statements.daily_statement_rollup,
    ):
        assert_tables_equal(
            report(spark, store),
            run_sql(awkward_folder, sql_definition(report.__name__)),
        )


def test_rollup_overwrites_only_days_in_period(spark, store, tmp_path):
    def run_rollup(name: str, totals: list, period: Period | None) -> None:
        snapshots = make_snapshots(9, 10, 34, 58)
        samples = make_series("executions", totals)
        source = write_fleet(tmp_path / name, snapshots=snapshots, sql_counters=samples)
        statements.daily_statement_rollup(
            spark, source, period=period, store=store.location
        )

    run_rollup("first", [1, 2, 4, 8], None)
    run_rollup("corrected", [1, 11, 31, ...], Period(at(47), at(49)))

    stored_df = store.read_dataset(statements.ROLLUP_DATASET)
    assert rows(stored_df, "day", "executions") == [
        (at(0).date(), 1),
        (at(24).date(), 20),
    ]
