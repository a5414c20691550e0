"""Tests for the number of shuffles per job, which determines disk usage."""

from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from snaptally.model import CURSOR_SAMPLE_KEY, SNAPSHOT_KEY
from snaptally.operators.lanes import (
    SALT_COLUMN,
    repartition_by_instance,
    repartition_and_join,
)
from snaptally.plans import activity, dashboards, inventory, statements
from snaptally.sources import polling
from snaptally.sources.connections import Connection
from snaptally.sources.fleet import Fleet
from snaptally.streaming import statements as jobs
from snaptally.streaming.arrivals import CompletenessJob
from snaptally.streaming.job import read_streams
from tests.builders import (
    WHOLE_DAY,
    at,
    make_raw_df,
    make_series,
    make_snapshots,
    write_fleet,
)
from tests.compare import assert_tables_equal, rows

EXPECTED_DELTAS = [(2, 2), (3, 7)]


def count_shuffles(dfs: list[DataFrame], column: str) -> int:
    """Count the shuffles that include the column, excluding those inside cached plans."""

    def count_exchanges(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_exchanges(node.executedPlan())
        is_match = (
            node.nodeName() == "Exchange"
            and node.schema().getFieldIndex(column).isDefined()
        )
        children = node.children()
        return is_match + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    assert dfs
    return sum(
        count_exchanges(df.select("*")._jdf.queryExecution().executedPlan())
        for df in dfs
    )


@pytest.fixture
def moved(monkeypatch):
    """Return a function that tracks shuffles of a column during Parquet writes.

    It returns a getter for the shuffle count of each output path, optionally filtered by folder.
    """

    def track_shuffles(column: str):
        counts = defaultdict(int)
        original_write = DataFrameWriter.parquet

        def write_spy(writer, path, **options):
            counts[path] += count_shuffles([writer._df], column)
            original_write(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        return lambda folder="": [
            count for path, count in counts.items() if folder in path
        ]

    return track_shuffles


@pytest.fixture
def source(tmp_path) -> str:
    """Write a fleet with execution deltas of 2 and 7, a wait counter reset and duplicate samples."""
    return write_fleet(
        tmp_path / "source",
        instances=[{"version": "19"}],
        snapshots=make_snapshots(10, 11, 12),
        sql_counters=make_series("executions", [1, 3, 10]) * 2,
        wait_counters=make_series(
            "time_waited_micro", [0, 7_200_000_000, 3_600_000_000]
        )
        * 2,
    )


@pytest.fixture
def fleet(spark, source) -> Fleet:
    return Fleet.from_folder(spark, source)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "key", [SNAPSHOT_KEY, CURSOR_SAMPLE_KEY], ids=["snapshot", "sample"]
)
def test_repartition_and_join_matches_plain_join(spark, key, how):
    records = [
        row
        for i in range(20)
        for row in make_series("executions", [1, 2, 3], sql_id=f"q{i}")
    ]
    samples_df = make_raw_df(spark, "sql_counters", records * 2)
    keys_df = make_raw_df(
        spark, "sql_counters", [*records[:30:3], *records[1::3], {"snap_id": 9}]
    )
    lookup_df = keys_df.select(
        *key, F.when(F.col("snap_id") > 1, "late").alias("note")
    ).distinct()
    expected = samples_df.join(lookup_df, key, how)
    assert_tables_equal(
        repartition_and_join(samples_df, lookup_df, key, how).select(expected.columns),
        expected,
    )


def test_repartition_by_instance_spreads_cursors_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    samples = [
        row
        for i in range(100)
        for row in make_series("executions", [1, 2], sql_id=f"q{i}")
    ]
    salted_df = repartition_by_instance(make_raw_df(spark, "sql_counters", samples))
    assignments = set(
        rows(
            salted_df.withColumn("task", F.spark_partition_id()),
            "sql_id",
            SALT_COLUMN,
            "task",
        )
    )
    assert (
        len(assignments) == 100
        and len({partition_id for *_, partition_id in assignments}) > 2
    )


def test_tracked_deltas_job_writes_samples_without_extra_shuffle(store, fleet, moved):
    job = jobs.TrackedStatementDeltasJob(store, fleet)
    shuffle_counts = moved("text_subset")
    job.deliver(1, {name: fleet.raw(name) for name in job.streamed})

    assert rows(job.state("samples").read(), "snap_id") == [(1,), (2,), (3,)]
    assert (
        shuffle_counts(".samples/rows")
        == shuffle_counts(f"datasets/{job.name}/rows")
        == [0]
    )


def test_deltas_job_writes_deltas_without_extra_shuffle(store, fleet, moved):
    job = jobs.StatementDeltasJob(store, fleet)
    shuffle_counts = moved("text_subset")
    job.deliver(1, {"sql_counters": fleet.raw("sql_counters")})

    assert rows(job.result(), "snap_id", "executions") == EXPECTED_DELTAS
    assert shuffle_counts("datasets/statement_deltas/rows") == [0]


def test_event_activity_shuffles_samples_once(spark, source, moved):
    shuffle_counts = moved("event")
    assert rows(activity.event_activity(spark, source), "snap_id", "sessions") == [
        (2, 2),
        (3, 1),
    ]
    assert shuffle_counts() == [1]


def test_export_computes_cursor_deltas_once_for_all_reports(spark, source):
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        exported = dashboards.export_dashboards_by_tag(spark, source, period=WHOLE_DAY)

    input_files = [
        " ".join(call.args[0]._df.inputFiles()) for call in write_spy.call_args_list
    ]
    assert sum("sql_counters" in files for files in input_files) == 1
    assert {("statement_profile", "q1"), ("top_statements", "q1")} <= set(
        rows(exported, "report", "label")
    )


def test_top_statements_job_writes_deltas_without_extra_shuffle(store, fleet, moved):
    job = jobs.TopStatementsJob(store, fleet)
    shuffle_counts = moved("address")
    job.deliver(1, {"sql_counters": fleet.raw("sql_counters")})

    assert rows(job.state("deltas").read(), "snap_id", "executions") == EXPECTED_DELTAS
    assert shuffle_counts(".deltas/rows") == [0]


def test_first_poll_shuffles_samples_once(store, source, moved):
    polling.register_source(store, "a", Connection(source))
    shuffle_counts = moved("text_subset")
    assert rows(polling.poll(store, ["sql_counters"]), "new_rows", "stored_rows") == [
        (3, 3)
    ]
    assert shuffle_counts("raw/sql_counters/rows") == [1] and sum(shuffle_counts()) == 1


def test_counter_resets_shuffles_once_and_ignores_duplicates(spark, source, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    resets = inventory.counter_resets(spark, source)
    assert rows(resets, "snap_id", "counter", "previous_snap_id") == [
        (3, "time_waited_micro", 2)
    ]
    assert (
        count_shuffles([resets], "text_subset")
        == count_shuffles([resets], "event")
        == 1
    )


def test_statement_deltas_shuffles_samples_once(spark, source, moved):
    shuffle_counts = moved("text_subset")
    assert (
        rows(statements.statement_deltas(spark, source), "snap_id", "executions")
        == EXPECTED_DELTAS
    )
    assert shuffle_counts() == [1]


def test_completeness_job_selects_only_keys_and_shuffles_once(
    spark, store, fleet, moved, tmp_path
):
    job = CompletenessJob(store)
    input_dir = str(tmp_path / "inbox")
    for name in job.streamed:
        fleet.raw(name).write.parquet(f"{input_dir}/{name}")
    shuffle_counts = moved("address")
    with patch.object(job, "merge", wraps=job.merge) as merge_spy:
        job.drain(read_streams(spark, input_dir, job.streamed))

    assert merge_spy.call_args.args[0]["sql_counters"].columns == [
        *CURSOR_SAMPLE_KEY,
        "collected_at",
    ]
    assert rows(job.result(), "wait_rows", "sql_rows") == [(1, 1)] * 3
    assert shuffle_counts(".seen/rows") == [1]


def test_rollup_shuffles_samples_once(spark, source, moved):
    shuffle_counts = moved("text_subset")
    rollup = statements.daily_statement_rollup(spark, source)
    assert rows(rollup, "samples", "executions") == [(2, 9)]
    assert shuffle_counts() == [1]


def test_rollup_adds_one_shuffle_for_daily_aggregation(spark, store, source, moved):
    shuffle_counts = moved("sql_id")
    for period in (None, WHOLE_DAY):
        rollup = statements.daily_statement_rollup(
            spark, source, None, period, store.location
        )
        assert rows(rollup, "samples", "cursors", "executions") == [(2, 1, 9)]
    assert shuffle_counts("daily_statement_rollup/rows") == [2, 2]


def test_statement_history_shuffles_samples_once(spark, source, moved):
    shuffle_counts = moved("text_subset")
    history = statements.statement_history(spark, source, period=WHOLE_DAY)
    assert rows(history, "recency", "executions") == [(1, 7), (2, 2)]
    assert shuffle_counts() == [1]
