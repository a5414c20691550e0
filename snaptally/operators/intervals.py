"""Snapshot timestamps in UTC and the intervals between snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import SECONDS_PER_HOUR, seconds_between, to_utc
from snaptally.functions.numbers import ratio, decimal_sum
from snaptally.model import INSTANCE_KEY, RUN_KEY, SNAPSHOT_KEY
from snaptally.operators.counters import previous, with_previous
from snaptally.operators.lanes import repartition_and_join
from snaptally.operators.unions import union_datasets
from snaptally.period import Period
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import POLLED_TABLES

INTERVAL_COLUMNS = [
    *SNAPSHOT_KEY,
    "time",
    "previous_snap_id",
    "local_elapsed_s",
    "elapsed_s",
    "valid",
]


def with_time_zone(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Add each server's ``time_zone``, which is null for an unregistered server."""
    return df.join(
        fleet.table("servers").select("server", "time_zone"), "server", "left"
    )


def timed_snapshots(fleet: Fleet) -> DataFrame:
    """Return snapshots with their run's ``startup_time``, local ``snap_time`` and UTC ``time``."""
    return with_time_zone(fleet.table("snapshots"), fleet).select(
        *SNAPSHOT_KEY, "startup_time", "snap_time", to_utc("snap_time").alias("time")
    )


def within_one_run() -> Column:
    """Check whether the previous snapshot was taken after the current run started."""
    return previous("snap_time") > F.col("startup_time")


def with_intervals(snapshots: DataFrame) -> DataFrame:
    """Add the interval since the instance's previous snapshot to each timestamped snapshot.

    ``local_elapsed_s`` is the difference in server local time. ``elapsed_s`` is the actual duration,
    or null across a restart. An interval is ``valid`` if that duration is positive.
    """
    elapsed = F.when(within_one_run(), seconds_between(previous("time"), "time"))
    return with_previous(
        snapshots, INSTANCE_KEY, ["snap_id", "snap_time", "time"]
    ).withColumns(
        {
            "local_elapsed_s": seconds_between(previous("snap_time"), "snap_time"),
            "elapsed_s": elapsed,
            "valid": F.coalesce(elapsed > 0, F.lit(False)),
        }
    )


def snapshot_intervals(fleet: Fleet, period: Period | None = None) -> DataFrame:
    """Return each snapshot with its UTC time and the interval since the previous snapshot.

    If ``period`` is given, keep only the snapshots that deltas for those days can depend on.
    Overlapping runs are included from their start, since a baseline can be arbitrarily old.
    Snapshots before their run's first snapshot in those days are flagged as ``before_days``.
    """
    intervals = with_intervals(timed_snapshots(fleet))
    if period is None:
        return intervals
    snap_id = F.col("snap_id")
    run_window = Window.partitionBy(*RUN_KEY)
    snap_id_in_period = F.when(period.touches("time"), snap_id)
    flags = {
        "needed": snap_id <= F.max(snap_id_in_period).over(run_window),
        "before_days": snap_id < F.min(snap_id_in_period).over(run_window),
    }
    return intervals.withColumns(flags).filter("needed").drop("needed")


def with_snapshot(
    samples: DataFrame, snapshots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join samples to their snapshots to add the run and timestamp columns.

    The snapshot table grows with the fleet, so Spark picks the join strategy from its actual size.
    """
    return samples.join(snapshots, SNAPSHOT_KEY, how)


def repartition_with_snapshot(
    samples: DataFrame,
    snapshots: DataFrame,
    how: str = "inner",
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join like :func:`with_snapshot`, with a shuffle that delta computation and writes can reuse."""
    return repartition_and_join(
        samples, snapshots.dropna(subset=SNAPSHOT_KEY), SNAPSHOT_KEY, how, sized_by
    )


def collection_lag(
    fleet: Fleet,
    tables: Sequence[str] = POLLED_TABLES,
    late_after_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Measure the lag between snapshot time and collection time per server and table.

    Rows without a matching snapshot have no reference time and are counted as ``orphans``.
    """
    collection_times = {
        name: fleet.table(name).select(*SNAPSHOT_KEY, "collected_at") for name in tables
    }
    poll_counts = (
        union_datasets(collection_times)
        .groupBy(*SNAPSHOT_KEY, "dataset", "collected_at")
        .count()
    )
    lag = seconds_between("time", "collected_at")
    row_count = F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        with_snapshot(poll_counts, timed_snapshots(fleet), "left")
        .groupBy("server", "dataset")
        .agg(
            F.sum(row_count).alias("samples"),
            count_rows_where(lag > late_after_s).alias("late"),
            count_rows_where(lag.isNull()).alias("orphans"),
            ratio(
                decimal_sum(lag * row_count), count_rows_where(lag.isNotNull())
            ).alias("mean_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def snapshot_gaps(fleet: Fleet, tolerance: float = 1.5) -> DataFrame:
    """Find intervals longer than ``tolerance`` times the instance's median snapshot interval."""
    instance_window = Window.partitionBy(*INSTANCE_KEY)
    ordered_window = instance_window.orderBy("snap_id")
    gap_start = F.lag("time").over(ordered_window)
    gap = F.col("gap_s")
    return (
        timed_snapshots(fleet)
        .withColumns(
            {
                "gap_start": gap_start,
                "gap_end": F.col("time"),
                "gap_s": seconds_between(gap_start, "time"),
                "restarted": F.col("startup_time")
                != F.lag("startup_time").over(ordered_window),
            }
        )
        .withColumn("usual_s", F.median(F.when(gap > 0, gap)).over(instance_window))
        .filter(gap > tolerance * F.col("usual_s"))
        .select(*SNAPSHOT_KEY, "gap_start", "gap_end", "gap_s", "usual_s", "restarted")
    )
