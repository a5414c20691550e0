"""Tests for the Spark physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from snaptally.operators import statements as deltas
from snaptally.period import Period
from snaptally.plans import activity, execution_plans, load, statements
from snaptally.scratch import materialize, new_scratch_path
from snaptally.sources.fleet import Fleet
from tests.builders import at, make_fleet, make_series, make_snapshots, write_fleet
from tests.compare import rows


@pytest.fixture
def explain(set_conf, capsys):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    set_conf("spark.sql.debug.maxToStringFields", 1_000)

    def get_physical_plan(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@pytest.mark.parametrize(
    "report",
    [
        activity.activity_by_wait_class,
        activity.activity_subtotals,
        activity.top_wait_events,
        load.host_load,
        statements.top_statement_drilldown,
        statements.top_statements_by_resource,
        statements.fleet_top_statements,
        execution_plans.full_scan_objects,
    ],
)
def test_reports_avoid_python_udfs_forced_broadcasts_and_repeated_counter_scans(
    spark, sample_folder, explain, report
):
    plan = explain(report(spark, sample_folder))

    assert not re.search("Python|InPandas|Cartesian|Broadcast", plan)
    for table in ("sql_counters", "wait_counters", "stat_counters"):
        assert len(find_file_scans(plan, table)) <= 1


def test_statement_history_reuses_materialized_deltas(spark, sample_folder, explain):
    plan = explain(statements.statement_history(spark, sample_folder))
    assert not find_file_scans(plan, "sql_counters") and "lag(" not in plan


def test_single_day_report_sorts_only_in_range_samples_and_baselines(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(deltas, "difference_cursors", captured_dfs.append)
    samples = make_series("executions", range(1, 11)) * 2 + make_series(
        "executions", [1, 2], sql_id="rare"
    )
    fleet = make_fleet(
        spark, snapshots=make_snapshots(*range(10, 250, 24)), sql_counters=samples
    )
    deltas.cursor_deltas(fleet, Period(at(170), at(180)))
    assert rows(captured_dfs[0], "sql_id", "snap_id") == [
        ("q1", 7),
        ("q1", 8),
        ("rare", 2),
    ]


def test_top_statements_avoids_shuffled_hash_join_and_pushes_down_executions_filter(
    spark, sample_folder, capsys
):
    report_df = statements.top_statements(spark, sample_folder)
    report_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" not in plan and "GreaterThan(executions,0)" in plan


def test_append_evaluates_each_row_once(spark, store):
    call_count = spark.sparkContext.accumulator(0)
    server_udf = F.udf(lambda row_id: call_count.add(1) or f"s{row_id % 3}")
    store.dataset("counted", None).append(
        spark.range(100).select(server_udf("id").alias("server"))
    )
    assert call_count.value == 100


def test_all_sixteen_counters_share_one_window(spark, sample_folder, explain):
    plan = explain(statements.statement_deltas_literal(spark, sample_folder))
    windows = [
        line for line in plan.splitlines() if "Window [" in line and "sql_id" in line
    ]
    assert [window.count("lag(") for window in windows] == [16]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_folder, explain):
    report_df = statements.statement_profile(spark, sample_folder, ["one"], sql_id="q")
    (scan,) = find_file_scans(explain(report_df), "sql_counters")

    assert "EqualTo(server,one)" in scan and "EqualTo(sql_id,q)" in scan
    assert "java_exec_time" not in scan and "collected_at" not in scan
    (scan,) = find_file_scans(
        explain(load.load_episodes(spark, sample_folder)), "stat_counters"
    )
    assert "EqualTo(name,DB time)" in scan


@pytest.mark.parametrize(
    "report", [statements.top_statements, statements.top_statements_by_resource]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_folder, explain, report
):
    assert re.search(
        r"WindowGroupLimit \[server.*Partial", explain(report(spark, sample_folder))
    )


@pytest.mark.parametrize(
    "report, table",
    [
        (execution_plans.statement_plans, "plan_usage"),
        (statements.module_workload, "sql_counters"),
    ],
    ids=["one plan for all statements", "all statements in one snapshot"],
)
def test_skewed_join_key_is_split_across_tasks(
    spark, tmp_path, set_conf, explain, report, table
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    skewed_rows = [
        {"snap_id": 2, "sql_id": f"q{i}", "executions": 1} for i in range(5_000)
    ]
    tables = {
        table: skewed_rows,
        "snapshots": make_snapshots(10, 11),
        "plan_steps": [{"step_id": 0}],
    }
    report_df = report(spark, write_fleet(tmp_path, **tables))

    assert report_df.collect()
    assert "skew=true" in explain(report_df)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_folder, explain
):
    plan = explain(Fleet.from_folder(spark, sample_folder).table("sql_counters"))
    assert re.findall(r"\w+Aggregate|Exchange|FileScan", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]


def test_reports_on_store_prune_day_partitions(spark, store, awkward_folder, explain):
    statements.statement_deltas(spark, awkward_folder, store=store.location)
    plan = explain(statements.top_statements(spark, store, ["db"]))
    (scan,) = find_file_scans(plan, "statement_deltas")

    assert re.search(r"PartitionFilters: \[[^\]]*day >= 2024-04-07", scan)
    assert "EqualTo(server,db)" in scan and "lag(" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
