"""Tests that incremental jobs match batch reports regardless of order, batching or failures."""

import random
from collections import Counter
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snaptally.model import SNAPSHOT_KEY
from snaptally.operators import activity, load, statements
from snaptally.operators.ranking import latest_per_group
from snaptally.operators.statement_rankings import daily_top_statements
from snaptally.plans.activity import hourly_activity
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import POLLED_TABLES
from snaptally.sources.store import FleetStore
from snaptally.streaming.activity import (
    ActivityJob,
    LoadAlertsJob,
    StatisticFeedJob,
    WaitDeltasJob,
)
from snaptally.streaming.arrivals import CompletenessJob, CountersJob
from snaptally.streaming.job import read_streams
from snaptally.streaming.statements import (
    PlanCatalogJob,
    StatementDeltasJob,
    TopStatementsJob,
    TrackedStatementDeltasJob,
)
from tests.ahead import run_cases
from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    at,
    make_fleet,
    make_raw_df,
    make_series,
    make_snapshots,
)
from tests.compare import assert_tables_equal, rows
from tests.stops import stopped_before_commit_to

BATCH_REPORTS = {
    WaitDeltasJob: activity.wait_deltas,
    ActivityJob: activity.event_activity,
    LoadAlertsJob: lambda fleet: load.load_alerts(
        load.loads(load.statistic_deltas(fleet))
    ),
    StatementDeltasJob: statements.statement_deltas,
    TrackedStatementDeltasJob: statements.statement_deltas,
    TopStatementsJob: lambda fleet: daily_top_statements(
        statements.cursor_deltas(fleet)
    ),
}


class StreamSourceDir:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder) -> None:
        self.spark = spark
        self.folder = folder
        self.files = 0

    def drop(self, **tables: list[dict]) -> dict:
        for name, new_rows in tables.items():
            self.files += 1
            path = self.folder / name / f"{self.files}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(name, new_rows), path)
        return read_streams(self.spark, str(self.folder), list(tables))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamSourceDir:
    return StreamSourceDir(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def polled() -> dict[str, list[dict]]:
    tables = generate_edge_case_tables(seed=1)
    return {name: tables[name] for name in POLLED_TABLES}


@pytest.fixture(scope="module")
def drained(request, spark, tmp_path_factory, polled, awkward_folder):
    """Return job results after three batches of out-of-order rows; the second fails and is retried."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(job_type):
        source_dir = StreamSourceDir(spark, root / job_type.name)
        job = job_type(FleetStore(spark), Fleet.from_folder(spark, awkward_folder))
        fail_write = Mock(side_effect=RuntimeError("stopped by the test"))
        for batch_index in range(3):
            streams = source_dir.drop(
                **{name: polled[name][batch_index::3] for name in job.streamed}
            )
            if batch_index == 1:
                with (
                    patch.multiple(
                        job.output,
                        append=fail_write,
                        replace=fail_write,
                        upsert=fail_write,
                    ),
                    pytest.raises(StreamingQueryException, match="stopped by the test"),
                ):
                    job.drain(streams)
            job.drain(streams)
        return job.result()

    return run_cases(request, run_job, "job_type")


def deliver(job, batch_id: int, **tables: list[dict]) -> None:
    spark = job.store.spark
    batch_dfs = {
        name: make_raw_df(spark, name, tables.get(name, [])) for name in job.streamed
    }
    job.deliver(batch_id, batch_dfs)


@pytest.mark.parametrize("job_type", BATCH_REPORTS)
def test_streaming_result_matches_batch_result(
    spark, drained, awkward_folder, job_type
):
    fleet = Fleet.from_folder(spark, awkward_folder)
    result = drained[(job_type,)].result().drop("changed_in")
    assert_tables_equal(result, BATCH_REPORTS[job_type](fleet).select(result.columns))


@pytest.mark.parametrize("job_type", [CountersJob])
def test_samples_are_deduplicated_across_batches(drained, polled, job_type):
    def get_distinct_samples(
        table: str, kind: str, name_col: str, value_col: str
    ) -> set[tuple]:
        return {
            (*map(row.get, SNAPSHOT_KEY), kind, row[name_col], row[value_col])
            for row in polled[table]
        }

    expected = get_distinct_samples(
        "wait_counters", "wait", "event", "time_waited_micro"
    )
    expected |= get_distinct_samples("stat_counters", "statistic", "name", "value")
    result = drained[(job_type,)].result()
    assert rows(result, *SNAPSHOT_KEY, "kind", "name", "value") == sorted(expected)


@pytest.mark.parametrize("job_type", [CompletenessJob])
def test_completeness_counts_every_row_once(drained, polled, job_type):
    def count_distinct_rows(table: str) -> Counter:
        distinct_rows = {tuple(row.items()): row for row in polled[table]}
        return Counter(
            tuple(map(row.get, SNAPSHOT_KEY)) for row in distinct_rows.values()
        )

    table_counts = [count_distinct_rows(table) for table in job_type.streamed]
    expected = [
        (
            *key,
            *[counts[key] for counts in table_counts],
            all(counts[key] for counts in table_counts),
        )
        for key in sorted(set().union(*table_counts))
    ]
    assert (
        rows(drained[(job_type,)].result().drop("first_collected", "last_collected"))
        == expected
    )


def test_incremental_result_matches_full_recompute_after_each_batch(spark, store):
    rng = random.Random(2)
    snapshots = make_snapshots(10, 34, 58, 30, 82, 106, 130, 154)
    samples = [
        sample
        for cursor in range(30)
        for sample in make_series("executions", range(10, 90, 10), sql_id=f"q{cursor}")
        if rng.random() < 0.5
    ]
    job = TrackedStatementDeltasJob(store, make_fleet(spark))
    arrival_order = [
        ({1, 2, 4, 5}, {1, 4, 5, 7}),
        ({6, 8}, {3, 8}),
        ({3}, {6}),
        ({7}, {2}),
    ]
    received_rows = {"snapshots": [], "sql_counters": []}
    for batch_id, (snapshot_ids, sample_ids) in enumerate(arrival_order, 1):
        new_rows = {
            "snapshots": [row for row in snapshots if row["snap_id"] in snapshot_ids],
            "sql_counters": [row for row in samples if row["snap_id"] in sample_ids],
        }
        deliver(job, batch_id, **new_rows)
        received_rows = {
            name: received_rows[name] + new_rows[name] for name in new_rows
        }
        expected = statements.statement_deltas(make_fleet(spark, **received_rows))
        assert_tables_equal(job.result().drop("changed_in"), expected)


def test_late_snapshot_updates_or_deletes_next_delta(spark, store):
    first, second, third, fourth, fifth, sixth = make_snapshots(10, 11, 12, 13, 15, 15)
    job = TrackedStatementDeltasJob(store, make_fleet(spark))
    samples = make_series("executions", [100, 160, 200, 210, ..., 250])

    deliver(job, 1, snapshots=[first, third, fourth, sixth], sql_counters=samples)
    assert rows(job.result(), "snap_id", "executions") == [(3, 100), (4, 10), (6, 40)]
    for _ in range(2):
        deliver(job, 2, snapshots=[second, fifth], sql_counters=samples[3:])
    assert rows(job.result(), "snap_id", "executions", "changed_in") == [
        (2, 60, 2),
        (3, 40, 2),
        (4, 10, 1),
    ]


def test_in_order_batch_reads_one_baseline_regardless_of_history_length(spark, store):
    revise_calls = []

    class SpyJob(WaitDeltasJob):
        def revise(self, samples, first_day, batch):
            revise_calls.append((first_day, rows(samples, "snap_id")))
            super().revise(samples, first_day, batch)

    samples = make_series("total_waits", range(30))
    job = SpyJob(
        store, make_fleet(spark, snapshots=make_snapshots(*range(10, 730, 24)))
    )
    deliver(job, 1, wait_counters=samples[:20])
    deliver(job, 2, wait_counters=samples[-1:])

    assert revise_calls[-1] == (at(706).date(), [(20,), (30,)])
    assert rows(job.result(), "snap_id", "waits")[-1] == (30, 10)


def test_store_reports_include_newly_merged_rows(spark, store):
    tables = {
        "snapshots": make_snapshots(10, 11),
        "stat_counters": make_series("value", [0, 720_000]),
    }
    deliver(ActivityJob(store, make_fleet(spark)), 1, **tables)
    assert rows(hourly_activity(spark, store)) == [("a", at(10), "CPU", 2.0)]


def test_plan_catalog_extends_time_ranges_and_ignores_replays(store):
    job = PlanCatalogJob(store)
    deliver(job, 1, plan_usage=[{"last_active_time": at(12)}, {"sql_id": "q2"}])
    with pytest.raises(ValueError, match="not the next"):
        deliver(job, 3)
    deliver(job, 2, plan_usage=[{"last_active_time": at(9)}, {}])
    deliver(job, 3)
    deliver(job, 1, plan_usage=[{"sql_id": "q3"}])

    assert rows(job.result()) == [
        ("a", "q1", 7, at(9), at(12), 1, 2),
        ("a", "q2", 7, None, None, 1, 1),
    ]


def test_statistic_feed_appends_corrections_for_late_samples(spark, store):
    job = StatisticFeedJob(
        store, make_fleet(spark, snapshots=make_snapshots(10, 11, 12, 13, 14))
    )
    totals = make_series(
        "value", [2**62 + value for value in (100, 160, 200, 260, 300)]
    )
    first, second, third, fourth, fifth = [
        {**row, "collected_at": at(9 + row["snap_id"])} for row in totals
    ]
    for batch_id, samples in enumerate(
        [[first, third, fourth], [second, fourth], [fifth]], 1
    ):
        deliver(job, batch_id, stat_counters=samples)

    assert rows(job.result(), "snap_id", "revision", "delta", "correction") == [
        (2, 1, 60, 60),
        (3, 1, 100, 100),
        (3, 2, 40, -60),
        (4, 1, 60, 60),
        (5, 1, 40, 40),
    ]


@pytest.mark.parametrize("job_type", [StatisticFeedJob])
def test_latest_revisions_of_out_of_order_feed_match_batch_result(
    spark, drained, awkward_folder, job_type
):
    latest_df = latest_per_group(
        drained[(job_type,)].result(), [*SNAPSHOT_KEY, "name"], ["revision"]
    )
    expected = load.statistic_deltas(Fleet.from_folder(spark, awkward_folder))
    assert_tables_equal(
        *[df.select(load.STATISTIC_DELTA_COLUMNS) for df in (latest_df, expected)]
    )


def test_delta_is_emitted_once_its_snapshot_is_loaded(spark, store):
    snapshots = make_snapshots(10, 11, 12, 13)
    samples = make_series("executions", [1, 3, 10, 15])
    lookup_tables = ["servers", "instances", "command_names", "snapshots"]
    store.load(make_fleet(spark, snapshots=snapshots[:2]), lookup_tables)
    job = StatementDeltasJob(store)
    deliver(job, 1, sql_counters=samples[:3])
    store.load(make_fleet(spark, snapshots=snapshots), ["snapshots"])
    with stopped_before_commit_to("datasets/statement_deltas"):
        deliver(job, 2, sql_counters=samples[3:])
    deliver(job, 2, sql_counters=samples[3:])
    assert rows(job.result(), "snap_id", "executions") == [(2, 2), (3, 7), (4, 5)]


def test_late_fleet_snapshot_shortens_next_interval_for_all_statements(spark, store):
    first, second, third = make_snapshots(10, 11, 12)
    samples = make_series("executions", [1, 3]) + make_series(
        "executions", [1, ..., 5], sql_id="other"
    )
    for batch_id, snapshots in enumerate([[first, third], [first, second, third]], 1):
        job = StatementDeltasJob(store, make_fleet(spark, snapshots=snapshots))
        deliver(job, batch_id, sql_counters=samples if batch_id == 1 else [])
    assert rows(job.result(), "sql_id", "elapsed_s") == [
        ("other", 3_600),
        ("q1", 3_600),
    ]


def test_instance_run_resumes_after_apparent_restart(spark, store):
    snapshots = make_snapshots(10, 34, 58, 82, 106)
    snapshots[2]["startup_time"] = at(50)
    job = WaitDeltasJob(store, make_fleet(spark))
    samples = make_series("total_waits", [1, 3, 1, 10, 15])
    for batch_id, batch_slice in enumerate([slice(0, 2), slice(2, 3), slice(3, 5)], 1):
        tables = {
            "snapshots": snapshots[batch_slice],
            "wait_counters": samples[batch_slice],
        }
        job.deliver(
            batch_id,
            {
                name: make_raw_df(spark, name, new_rows)
                for name, new_rows in tables.items()
            },
        )
        if batch_id == 2:
            assert rows(
                job.state("samples").read().filter("year(day) = 9999"), "snap_id"
            ) == [(3,)]
    assert rows(job.result(), "snap_id", "waits") == [(2, 2), (4, 7), (5, 5)]


def test_rows_scanned_per_batch_do_not_grow_with_history(spark):
    def count_scanned_rows(days: int) -> int:
        """Count state rows scanned by a batch, given daily restarts and 20 events sampled twice a day."""
        hours = [24 * day + hour for day in range(days) for hour in (10, 11)]
        snapshots = [
            {**row, "startup_time": at(h // 24 * 24)}
            for row, h in zip(make_snapshots(*hours), hours)
        ]
        samples = [
            row
            for i in range(20)
            for row in make_series("total_waits", hours, event=f"e{i}")
        ]
        job = WaitDeltasJob(FleetStore(spark), make_fleet(spark, snapshots=snapshots))
        deliver(job, 1, wait_counters=samples[:-1])
        with patch.object(
            job, "_stored_ends", wraps=job._stored_ends
        ) as stored_ends_spy:
            deliver(job, 2, wait_counters=samples[-1:])
        recent_df = stored_ends_spy.call_args.args[0]
        recent_df.collect()
        scans = recent_df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )

    assert count_scanned_rows(3) == count_scanned_rows(30) > 0
