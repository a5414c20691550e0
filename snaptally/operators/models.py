"""Workload models: seasonal load forecasting, clustering and read cost regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    timestamp_ntz_literal,
    to_local,
)
from snaptally.functions.numbers import ratio
from snaptally.model import CPU_LABEL, INSTANCE_KEY, SNAPSHOT_KEY
from snaptally.operators.activity import counts_as_db_time
from snaptally.operators.activity_reports import busy_centiseconds
from snaptally.operators.intervals import with_time_zone
from snaptally.operators.statements import has_timed_executions
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet

HOURS_PER_DAY = 24

# Training intervals are extended by this many seconds on each side to smooth the hourly profile.
SEASONAL_SMOOTHING_S = 1_800

# Wait classes that get their own share column in a workload profile.
PROFILE_CLASSES = {
    "cpu_share": CPU_LABEL,
    "io_share": "User I/O",
    "commit_share": "Commit",
}

# The two predictors are treated as collinear if their relative determinant is at most this value.
COLLINEARITY_LIMIT = 1e-6


def _hours_of_day(margin_s: int = 0) -> Column:
    """Return the local hours of day that a load interval overlaps when padded by ``margin_s``."""
    end_s = epoch_seconds(to_local("time"))
    last_hour = F.floor((end_s + margin_s - 1) / SECONDS_PER_HOUR)
    first_hour = F.floor((end_s - F.col("span_s") - margin_s) / SECONDS_PER_HOUR)
    hours = F.sequence(
        F.greatest(first_hour, last_hour - (HOURS_PER_DAY - 1)), last_hour
    )
    return F.transform(hours, lambda hour: F.pmod(hour, F.lit(HOURS_PER_DAY)))


def load_forecast(
    loads_df: DataFrame, fleet: Fleet, training_cutoff: datetime, min_days: int = 4
) -> DataFrame:
    """Forecast load after ``training_cutoff`` from each instance's daily seasonality up to it.

    The seasonal profile is the median load per local hour of day, so it is robust to spikes and
    daylight saving time. A prediction is the profile's mean over the hours of the interval.
    ``baseline`` is the overall mean load, and the fallback for hours without training data.
    """
    loads_df = materialize(
        with_time_zone(loads_df, fleet).select(
            *SNAPSHOT_KEY, "time", "time_zone", "span_s", "sessions"
        )
    )
    is_training = F.col("time") <= timestamp_ntz_literal(training_cutoff)
    training_df = loads_df.filter(is_training)
    baselines_df = (
        training_df.groupBy(*INSTANCE_KEY)
        .agg(
            F.avg("sessions").alias("baseline"),
            F.count_distinct(F.col("time").cast("date")).alias("days"),
        )
        .filter(F.col("days") >= min_days)
    )
    seasonality_df = (
        training_df.withColumn("hour", F.explode(_hours_of_day(SEASONAL_SMOOTHING_S)))
        .groupBy(*INSTANCE_KEY, "hour")
        .agg(F.median("sessions").alias("usual"))
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "usual"))).alias(
                "rhythm"
            )
        )
    )
    expected_sum = F.aggregate(
        "hours",
        F.lit(0.0),
        lambda acc, hour: acc
        + F.coalesce(F.try_element_at("rhythm", hour), "baseline"),
    )
    return (
        loads_df.filter(~is_training)
        .join(baselines_df, INSTANCE_KEY)
        .join(seasonality_df, INSTANCE_KEY)
        .withColumn("hours", _hours_of_day())
        .select(
            *SNAPSHOT_KEY,
            "time",
            F.col("sessions").alias("actual"),
            "baseline",
            (expected_sum / F.size("hours")).alias("predicted"),
        )
    )


def workload_profiles(activity_df: DataFrame) -> DataFrame:
    """Return each instance's shares of database time in CPU, user I/O, commits and other waits."""
    wait_class = F.col("wait_class")
    busy_cs = busy_centiseconds()
    conditions = {name: wait_class == value for name, value in PROFILE_CLASSES.items()}
    conditions["other_share"] = ~wait_class.isin(*PROFILE_CLASSES.values())
    shares = [
        ratio(F.sum(F.when(condition, busy_cs).otherwise(0)), F.sum(busy_cs)).alias(
            name
        )
        for name, condition in conditions.items()
    ]
    return (
        activity_df.filter(counts_as_db_time() & (busy_cs > 0))
        .groupBy(*INSTANCE_KEY)
        .agg(*shares)
    )


def workload_clusters(
    activity_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return :func:`workload_profiles` with a k-means ``cluster`` assignment."""
    profiles_df = materialize(workload_profiles(activity_df))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", F.lit(0))
    feature_cols = [name for name in profiles_df.columns if name not in INSTANCE_KEY]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def statement_cost_model(deltas_df: DataFrame) -> DataFrame:
    """Estimate the microseconds per buffer get and per disk read on each server.

    The least-squares fit minimises the relative error of the predicted elapsed time. Its normal
    equations need only five sums per server. Both coefficients are null if buffer gets and disk
    reads are collinear.
    """
    gets = ratio("buffer_gets", "elapsed_time")
    reads = ratio("disk_reads", "elapsed_time")
    sum_g, sum_r = F.sum(gets), F.sum(reads)
    sum_gg = F.sum(gets * gets)
    sum_rr = F.sum(reads * reads)
    sum_gr = F.sum(gets * reads)
    determinant = sum_gg * sum_rr - sum_gr * sum_gr
    is_solvable = determinant > COLLINEARITY_LIMIT * sum_gg * sum_rr
    return (
        deltas_df.filter(
            has_timed_executions()
            & (F.col("buffer_gets") >= 0)
            & (F.col("disk_reads") >= 0)
        )
        .groupBy("server")
        .agg(
            F.count("*").alias("samples"),
            F.when(is_solvable, (sum_g * sum_rr - sum_r * sum_gr) / determinant).alias(
                "us_per_get"
            ),
            F.when(is_solvable, (sum_r * sum_gg - sum_g * sum_gr) / determinant).alias(
                "us_per_read"
            ),
        )
    )
