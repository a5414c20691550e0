"""Database time reports. Sessions are summed as exact hundredths to avoid rounding errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    day_of,
    epoch_seconds,
    from_epoch_seconds,
    in_business_hours,
    to_local,
)
from snaptally.functions.numbers import (
    from_hundredths,
    in_units,
    ratio,
    to_hundredths,
    decimal_sum,
)
from snaptally.functions.text import starts_with_any
from snaptally.model import INSTANCE_KEY, RUN_KEY, SNAPSHOT_KEY, UNKNOWN
from snaptally.operators.activity import counts_as_db_time
from snaptally.operators.intervals import with_time_zone
from snaptally.operators.ranking import top_n, top_n_with_share
from snaptally.period import Period
from snaptally.sources.fleet import Fleet


def _total_sessions() -> Column:
    return from_hundredths(F.sum(to_hundredths("sessions")))


def _mean_and_peak() -> list[Column]:
    mean = _total_sessions() / F.count("*")
    return [mean.alias("mean_sessions"), F.max("sessions").alias("peak_sessions")]


def busy_centiseconds() -> Column:
    """Return the database time of an activity row, in centiseconds."""
    return to_hundredths("sessions") * F.col("elapsed_s")


def activity_by_wait_class(
    activity: DataFrame, period: Period, class_prefixes: Sequence[str] | None = None
) -> DataFrame:
    """Sum active sessions across instances by server, time and wait class.

    ``top_event_sessions`` is the class's largest single-event value, used to sort classes in charts.
    """
    filtered = activity.filter(period.contains() & counts_as_db_time())
    if class_prefixes is not None:
        filtered = filtered.filter(starts_with_any("wait_class", class_prefixes))
    return filtered.groupBy("server", "time", "wait_class").agg(
        _total_sessions().alias("sessions"),
        F.max("sessions").alias("top_event_sessions"),
    )


def peak_activity(class_activity: DataFrame) -> DataFrame:
    """Return the peak activity per server and wait class, and when it was first reached."""
    peaks = top_n(
        class_activity, ["server", "wait_class"], [F.desc("sessions"), "time"], 1
    )
    return peaks.select(
        "server",
        "wait_class",
        F.col("sessions").alias("peak_sessions"),
        F.col("time").alias("peak_time"),
    )


def business_hours_activity(class_activity: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute mean and peak activity inside and outside each server's local business hours."""
    business_hours = in_business_hours(to_local("time")).alias("business_hours")
    return (
        with_time_zone(class_activity, fleet)
        .groupBy("server", "wait_class", business_hours)
        .agg(F.count("*").alias("points"), *_mean_and_peak())
    )


def activity_by_tag(class_activity: DataFrame, tagged_servers: DataFrame) -> DataFrame:
    """Compute daily mean and peak activity per server tag."""
    return (
        class_activity.join(tagged_servers, "server")
        .groupBy("tag", day_of())
        .agg(F.count_distinct("server").alias("servers"), *_mean_and_peak())
    )


def hourly_activity(activity: DataFrame) -> DataFrame:
    """Prorate each interval across the UTC hours it overlaps, preserving total database time."""
    end, hour = F.col("end_s"), F.col("hour_s")
    start = end - F.col("elapsed_s")
    one_hour = F.lit(SECONDS_PER_HOUR).cast("long")
    overlap = F.least(end, hour + one_hour) - F.greatest(start, hour)
    return (
        activity.filter(counts_as_db_time())
        .withColumn("end_s", epoch_seconds("time"))
        .withColumn(
            "hour_s",
            F.explode(F.sequence(start - F.pmod(start, one_hour), end - 1, one_hour)),
        )
        .groupBy("server", from_epoch_seconds(hour).alias("hour"), "wait_class")
        .agg(
            (
                from_hundredths(F.sum(to_hundredths("sessions") * overlap)) / one_hour
            ).alias("sessions")
        )
    )


def activity_subtotals(activity: DataFrame, fleet: Fleet) -> DataFrame:
    """Aggregate fleet database time by version, platform and wait class, with all subtotals."""
    run_totals = (
        activity.filter(counts_as_db_time())
        .groupBy(*RUN_KEY, "wait_class")
        .agg(F.sum(busy_centiseconds()).alias("busy_cs"))
    )
    return (
        run_totals.join(fleet.table("instances"), RUN_KEY, "left")
        .fillna(UNKNOWN, ["version", "platform_name"])
        .cube("version", "platform_name", "wait_class")
        .agg(
            (from_hundredths(decimal_sum("busy_cs")) / SECONDS_PER_HOUR).alias(
                "session_hours"
            ),
            F.count_distinct("server").alias("servers"),
        )
    )


def activity_anomalies(activity: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find snapshots where a wait class's activity is far above its median for the instance.

    Distance is measured in median absolute deviations (MAD), which is robust to outliers. On values
    in hundredths, both the median and the MAD are multiples of 0.25, so the comparison is exact.
    """
    series_window = Window.partitionBy(*INSTANCE_KEY, "wait_class")
    excess = F.col("level") - F.col("median")
    mad = F.col("deviation")
    return (
        activity.filter(counts_as_db_time())
        .groupBy(*SNAPSHOT_KEY, "wait_class", "time")
        .agg(F.sum(to_hundredths("sessions")).alias("level"))
        .withColumn("median", F.median("level").over(series_window))
        .withColumn("deviation", F.median(F.abs(excess)).over(series_window))
        .filter((mad > 0) & (excess > mad_threshold * mad))
        .select(
            *SNAPSHOT_KEY,
            "wait_class",
            "time",
            from_hundredths("level").alias("sessions"),
            from_hundredths("median").alias("median_sessions"),
            from_hundredths("deviation").alias("deviation"),
        )
    )


def top_wait_events(wait_deltas: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` non-idle wait events per server and day, with their share of wait time."""
    daily_waits = (
        wait_deltas.filter(
            counts_as_db_time() & (F.col("waited_us") > 0) & F.col("waits").isNotNull()
        )
        .groupBy("server", day_of(), "event")
        .agg(F.sum("waits").alias("waits"), decimal_sum("waited_us").alias("waited_us"))
    )
    return top_n_with_share(
        daily_waits, ["server", "day"], "event", "waited_us", n
    ).select(
        "server",
        "day",
        "rank",
        "event",
        "waits",
        in_units("waited_us", MICROS_PER_SECOND).alias("waited_s"),
        (ratio("waited_us", "waits") / MICROS_PER_MILLI).alias("avg_wait_ms"),
        "share",
    )
