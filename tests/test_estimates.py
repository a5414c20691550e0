"""Accuracy tests for sketches and models against exact results and held-out data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaptally.operators import load, models, sketches
from snaptally.plans import activity as activity_plans
from snaptally.plans import load as load_plans
from snaptally.plans import statements as statement_plans
from snaptally.plans.definitions import sql_definition
from tests.builders import at, make_df, make_fleet, make_series, make_snapshots
from tests.compare import assert_tables_equal, rows, run_sql

SHARE_COLUMNS = ["cpu_share", "io_share", "commit_share", "other_share"]


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_timed_deltas(folder: str) -> list[dict]:
    deltas_sql = f"SELECT * FROM ({sql_definition('statement_deltas')})"
    return run_sql(
        folder, f"{deltas_sql} WHERE executions > 0 AND elapsed_time > 0"
    ).to_pylist()


def assert_percentiles(estimates, values: list[float], rank_error: float) -> None:
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        min_rank = max(1, math.floor((quantile - rank_error) * count))
        max_rank = min(count, math.ceil((quantile + rank_error) * count))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_latency_percentiles_are_within_rank_error(spark, folder):
    latencies = defaultdict(list)
    for delta in query_timed_deltas(folder):
        latencies[delta["sql_id"]].append(
            delta["elapsed_time"] / delta["executions"] / 1000
        )
    actual = rows(statement_plans.approx_latency_percentiles(spark, folder))

    assert [row[:2] for row in actual] == sorted(
        (key, len(values)) for key, values in latencies.items()
    )
    for sql_id, _, *estimates in actual:
        assert_percentiles(estimates, latencies[sql_id], 0.01)


def test_load_percentiles_are_within_rank_error(spark, folder):
    loads = defaultdict(list)
    for row in run_sql(folder, sql_definition("loads")).to_pylist():
        for scope in (row["server"], None):
            loads[scope].append(row["sessions"])
    actual = rows(load_plans.approx_load_percentiles(spark, folder))

    assert {row[:3] for row in actual} == {
        (key, len(values), max(values)) for key, values in loads.items()
    }
    for server, _, _, *estimates in actual:
        assert_percentiles(estimates, loads[server], 0.005)


def test_percentiles_stay_accurate_after_merging_many_sketches(spark):
    count = 300_000
    loads_df = spark.range(count, numPartitions=50).select(
        F.lit("hot").alias("server"),
        (F.col("id") * 7_919 % count / 1.0).alias("sessions"),
    )
    for _, _, _, *estimates in rows(sketches.load_percentiles(loads_df)):
        assert_percentiles(estimates, list(range(count)), 0.005)


def test_approx_distinct_statements_are_within_tolerance_for_all_grouping_sets(
    spark, folder
):
    exact_sql = f"""
        SELECT server, time::DATE AS day, count(DISTINCT sql_id) AS statements
        FROM sql_counters
        JOIN ({sql_definition("timed_snapshots")}) USING (server, dbid, instance_number, snap_id)
        GROUP BY CUBE (server, day)"""
    exact_counts = {
        (row["server"], row["day"]): row
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    actual = rows(statement_plans.approx_distinct_statements(spark, folder))

    assert len(actual) == len(exact_counts)
    for server, day, estimate in actual:
        assert estimate == pytest.approx(
            exact_counts[server, day]["statements"], rel=0.05, abs=2
        )


def test_overall_distinct_count_deduplicates_statements_across_days(spark):
    samples_df = spark.range(300_000).select(
        F.lit("a").alias("server"),
        F.lit(1).alias("dbid"),
        F.lit(1).alias("instance_number"),
        F.when(F.col("id") < 150_000, 1).otherwise(2).alias("snap_id"),
        (F.col("id") % 200_000).cast("string").alias("sql_id"),
    )
    fleet = make_fleet(spark, snapshots=make_snapshots(10, 34)).with_tables(
        sql_counters=samples_df
    )
    estimates_df = sketches.distinct_statements(
        sketches.daily_statement_sketches(fleet)
    )
    actual = [
        count
        for _, count in rows(estimates_df.where("server IS NULL"), "day", "statements")
    ]
    assert actual == pytest.approx([200_000, 150_000, 150_000], rel=0.05)


def test_forecast_outperforms_mean_baseline_on_held_out_data(spark, sample_folder):
    expected_sql = f"""
        WITH loads AS ({sql_definition("loads")}), trained AS (
            SELECT server, dbid, instance_number, avg(sessions) AS baseline FROM loads
            WHERE time <= TIMESTAMP '2024-04-07 12:00:00'
            GROUP BY ALL HAVING count(DISTINCT time::DATE) >= 4)
        SELECT server, dbid, instance_number, snap_id, time, sessions AS actual, baseline
        FROM loads JOIN trained USING (server, dbid, instance_number)
        WHERE time > TIMESTAMP '2024-04-07 12:00:00'"""
    forecast = load_plans.load_forecast(spark, sample_folder).toArrow()
    assert_tables_equal(
        forecast.drop_columns("predicted"), run_sql(sample_folder, expected_sql)
    )

    actual, baseline, predicted = (
        forecast[name].to_numpy() for name in forecast.column_names[-3:]
    )
    assert (predicted >= 0).all()
    assert np.mean(abs(predicted - actual) < abs(baseline - actual)) >= 0.7


def test_forecast_ignores_outliers_and_does_not_leak_future_data(spark):
    hours = range(9, 9 + 6 * 24)

    def predict_hourly_load(last_day_factor: int) -> dict[int, float]:
        sessions = [(8 if 8 < hour % 24 <= 18 else 1) for hour in hours]
        sessions[42] = 500
        sessions[-24:] = [last_day_factor * value for value in sessions[-24:]]
        totals = np.cumsum(sessions) * 360_000
        fleet = make_fleet(
            spark,
            snapshots=make_snapshots(*hours),
            stat_counters=make_series("value", totals.tolist()),
        )
        loads_df = load.loads(load.statistic_deltas(fleet))
        forecast_df = models.load_forecast(loads_df, fleet, at(hours[-25]))
        return {
            time.hour: value for time, value in rows(forecast_df, "time", "predicted")
        }

    baseline = predict_hourly_load(1)
    assert (baseline[3], baseline[13]) == (1.0, 8.0)
    assert predict_hourly_load(50) == baseline


def test_workload_clusters_are_compact_and_shares_are_exact(spark, folder):
    expected_sql = f"""
        SELECT server, dbid, instance_number,
               sum(weight * (wait_class = 'CPU')::INT) / sum(weight) AS cpu_share,
               sum(weight * (wait_class = 'User I/O')::INT) / sum(weight) AS io_share,
               sum(weight * (wait_class = 'Commit')::INT) / sum(weight) AS commit_share,
               sum(weight * (wait_class NOT IN ('CPU', 'User I/O', 'Commit'))::INT) / sum(weight)
                   AS other_share
        FROM (SELECT *, sessions * elapsed_s AS weight FROM ({sql_definition("event_activity")}))
        WHERE status = 'Active' GROUP BY ALL"""
    clustered = activity_plans.workload_clusters(spark, folder).toArrow()
    assert_tables_equal(
        clustered.drop_columns("cluster"), run_sql(folder, expected_sql)
    )

    points = clustered.select(SHARE_COLUMNS).to_pandas().values
    labels = clustered["cluster"].to_numpy()
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_sq_dist = np.array(
        [sum((point - centroids[label]) ** 2) for point, label in zip(points, labels)]
    )
    nearest_sq_dist = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(centroids) == {0, 1, 2, 3}
    assert assigned_sq_dist == pytest.approx(nearest_sq_dist)
    assert assigned_sq_dist.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "classes, kinds", [(["CPU"], 1), (["CPU", "CPU", "Commit"], 2)]
)
def test_identical_workloads_share_cluster_with_fewer_points_than_clusters(
    spark, classes, kinds
):
    ones = [1] * len(classes)
    activity_df = make_df(
        spark,
        dbid=range(len(classes)),
        wait_class=classes,
        sessions=ones,
        elapsed_s=ones,
    ).withColumns({"server": F.lit("a"), "instance_number": F.lit(1)})
    actual = rows(models.workload_clusters(activity_df), "cpu_share", "cluster")
    assert len(set(actual)) == len({cluster for _, cluster in actual}) == kinds


def test_read_costs_match_least_squares_fit(spark, folder):
    features = defaultdict(list)
    for delta in query_timed_deltas(folder):
        read_counts = [delta["buffer_gets"], delta["disk_reads"]]
        if None not in read_counts and min(read_counts) >= 0:
            features[delta["server"]].append(
                np.array(read_counts) / delta["elapsed_time"]
            )
    actual = rows(statement_plans.statement_cost_model(spark, folder))

    assert [row[:2] for row in actual] == sorted(
        (key, len(values)) for key, values in features.items()
    )
    for server, num_samples, *costs in actual:
        assert costs == pytest.approx(
            np.linalg.lstsq(features[server], np.ones(num_samples))[0]
        )


def test_read_costs_are_null_when_features_are_collinear(spark):
    deltas_df = make_df(
        spark,
        server="aabb",
        executions=[1] * 4,
        elapsed_time=[50, 70, 50, 70],
        buffer_gets=[10, 30, 10, 30],
        disk_reads=[1, 3, 0, 0],
    )
    assert rows(models.statement_cost_model(deltas_df)) == [
        ("a", 2, None, None),
        ("b", 2, None, None),
    ]
