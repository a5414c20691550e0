"""Per-interval system statistics, and instance and host load derived from database time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import CENTIS_PER_SECOND, day_of, add_seconds
from snaptally.functions.numbers import in_units, ratio
from snaptally.model import (
    CPU_STATISTIC,
    DB_TIME_STATISTIC,
    INSTANCE_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from snaptally.operators.counters import counter_deltas
from snaptally.operators.intervals import timed_snapshots, with_snapshot
from snaptally.sources.fleet import Fleet

# Active session thresholds: an instance is overloaded above the first, recovered below the second.
HIGH_LOAD_THRESHOLD = 4.0
LOAD_RECOVERY_THRESHOLD = 2.0

STATISTIC_SERIES_KEY = ["name"]
STATISTIC_DELTA_COLUMNS = [
    *SNAPSHOT_KEY,
    "name",
    "time",
    "span_s",
    "delta",
    "per_second",
]


def statistic_samples(fleet: Fleet) -> DataFrame:
    """Return the cumulative ``value`` of each statistic per snapshot."""
    return fleet.table("stat_counters").select(*SNAPSHOT_KEY, "name", "value")


def with_rate(df: DataFrame) -> DataFrame:
    """Rename the already differenced ``value`` to ``delta`` and add its ``per_second`` rate."""
    deltas_df = df.withColumnRenamed("value", "delta")
    return deltas_df.withColumn("per_second", ratio("delta", "span_s"))


def compute_statistic_deltas(samples_df: DataFrame) -> DataFrame:
    """Compute deltas and rates from :func:`statistic_samples` already joined to their snapshots."""
    return with_rate(
        counter_deltas(samples_df, [*RUN_KEY, *STATISTIC_SERIES_KEY], ["value"])
    )


def statistic_deltas(fleet: Fleet) -> DataFrame:
    """Return the delta and rate of each statistic since its previous sample in the same run.

    The output contains :data:`STATISTIC_DELTA_COLUMNS` and the run's ``startup_time``.
    """
    samples_df = with_snapshot(statistic_samples(fleet), timed_snapshots(fleet))
    return compute_statistic_deltas(samples_df).select(
        *STATISTIC_DELTA_COLUMNS, "startup_time"
    )


def is_db_time() -> Column:
    """Return a predicate for database time rows, which is pushed down to the statistics scan."""
    return F.col("name") == DB_TIME_STATISTIC


def loads(deltas_df: DataFrame) -> DataFrame:
    """Return database time deltas with a non-null rate, adding that rate as active ``sessions``."""
    db_time_df = deltas_df.filter(is_db_time() & F.col("per_second").isNotNull())
    return db_time_df.withColumn("sessions", F.col("per_second") / CENTIS_PER_SECOND)


def with_episode_start(loads_df: DataFrame, is_high: Column) -> DataFrame:
    """Add ``first_snap_id``, the start of the run's current high-load episode, or null if none."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("snap_id")
    high_flag = F.col("high")
    is_episode_start = high_flag & ~F.lag(high_flag, default=False).over(run_window)
    return (
        loads_df.withColumn("high", is_high)
        .withColumn("opening", F.when(is_episode_start, F.col("snap_id")))
        .withColumn(
            "first_snap_id", F.when(high_flag, F.max("opening").over(run_window))
        )
        .drop("high", "opening")
    )


def summarize_episodes(labeled_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_episode_start` to one row per run and episode."""
    start_time = F.min_by(add_seconds("time", -F.col("span_s")), "snap_id")
    db_time_s = in_units(F.sum("delta"), CENTIS_PER_SECOND)
    return (
        labeled_df.dropna(subset="first_snap_id")
        .groupBy(*RUN_KEY, "first_snap_id")
        .agg(
            F.max("snap_id").alias("last_snap_id"),
            F.count("*").alias("intervals"),
            start_time.alias("start_time"),
            F.max_by("time", "snap_id").alias("end_time"),
            F.max("sessions").alias("peak_sessions"),
            (db_time_s / F.sum("span_s")).alias("mean_sessions"),
        )
    )


def load_episodes(
    loads_df: DataFrame, threshold: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Group consecutive loads above ``threshold`` into episodes, split by restarts but not gaps."""
    labeled_df = with_episode_start(loads_df, F.col("sessions") > threshold)
    return summarize_episodes(labeled_df).drop("startup_time")


def load_alerts(
    loads_df: DataFrame,
    raise_above: float = HIGH_LOAD_THRESHOLD,
    clear_below: float = LOAD_RECOVERY_THRESHOLD,
) -> DataFrame:
    """Return each instance's alert transitions to ``raised`` or ``cleared``, across restarts.

    Loads between the two thresholds leave the state unchanged (hysteresis). Once they are filtered
    out, a transition is any row whose state differs from the previous row's.
    """
    if clear_below > raise_above:
        raise ValueError("an alert cannot clear above the load that raises it")
    sessions = F.col("sessions")
    alert_state = F.when(sessions > raise_above, "raised").when(
        sessions < clear_below, "cleared"
    )
    instance_window = Window.partitionBy(*INSTANCE_KEY).orderBy("snap_id")
    return (
        loads_df.select(*SNAPSHOT_KEY, "time", alert_state.alias("state"), sessions)
        .dropna(subset="state")
        .withColumn(
            "state_before", F.lag("state", default="cleared").over(instance_window)
        )
        .filter(F.col("state") != F.col("state_before"))
        .drop("state_before")
    )


def daily_db_time(deltas_df: DataFrame) -> DataFrame:
    """Sum database time per instance and UTC day as ``db_time_s``."""
    return (
        deltas_df.filter(is_db_time() & F.col("delta").isNotNull())
        .groupBy(*INSTANCE_KEY, day_of())
        .agg(in_units(F.sum("delta"), CENTIS_PER_SECOND).alias("db_time_s"))
    )


def cluster_balance(deltas_df: DataFrame) -> DataFrame:
    """Return each instance's share of its database's time on days with at least two instances."""
    cluster_window = Window.partitionBy("server", "dbid", "day")
    return (
        daily_db_time(deltas_df)
        .select(
            *INSTANCE_KEY,
            "day",
            F.count("*").over(cluster_window).alias("instances"),
            "db_time_s",
            ratio("db_time_s", F.sum("db_time_s").over(cluster_window)).alias("share"),
        )
        .filter(F.col("instances") >= 2)
    )


def host_load(deltas_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Sum daily CPU and database time per host, attributing each run to the host it ran on."""

    def sum_seconds(statistic: str) -> Column:
        centiseconds = F.when(F.col("name") == statistic, F.col("delta")).otherwise(0)
        return in_units(F.sum(centiseconds), CENTIS_PER_SECOND)

    hosts_df = (
        fleet.table("instances")
        .select(*RUN_KEY, "host_name")
        .dropna(subset="host_name")
    )
    run_totals_df = (
        deltas_df.filter(F.col("name").isin(CPU_STATISTIC, DB_TIME_STATISTIC))
        .dropna(subset="delta")
        .groupBy(*RUN_KEY, "name", day_of())
        .agg(F.sum("delta").alias("delta"))
    )
    return (
        run_totals_df.join(hosts_df, RUN_KEY)
        .groupBy("host_name", "day")
        .agg(
            F.count_distinct(*INSTANCE_KEY).alias("instances"),
            sum_seconds(CPU_STATISTIC).alias("cpu_s"),
            sum_seconds(DB_TIME_STATISTIC).alias("db_time_s"),
        )
    )
