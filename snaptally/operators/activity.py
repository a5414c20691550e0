"""Compute average active sessions from cumulative wait, CPU and database time counters.

One active session is one second of database time per second of wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    MICROS_PER_CENTI,
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
)
from snaptally.functions.numbers import from_hundredths, integer_divide, ratio
from snaptally.model import (
    CPU_LABEL,
    CPU_STATISTIC,
    DB_TIME_STATISTIC,
    IDLE_CLASS,
    INSTANCE_KEY,
    RESIDUAL_LABEL,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from snaptally.operators.counters import counter_deltas, previous, with_previous
from snaptally.operators.intervals import (
    repartition_with_snapshot,
    snapshot_intervals,
    timed_snapshots,
    with_snapshot,
)
from snaptally.period import Period
from snaptally.sources.fleet import Fleet

# Rates at or below this many sessions are dropped as noise.
NOISE_FLOOR = 0.01

_CHART_COLUMNS = ["wait_class", "event", "status", "sessions"]
ACTIVITY_COLUMNS = [*SNAPSHOT_KEY, "time", "elapsed_s", *_CHART_COLUMNS]
STORED_ACTIVITY_COLUMNS = [*ACTIVITY_COLUMNS, "snap_time", "startup_time"]
WAIT_DELTA_COLUMNS = [
    *SNAPSHOT_KEY,
    "event",
    "wait_class",
    "time",
    "span_s",
    "waits",
    "waited_us",
]

# Keys that identify a series within a run. A wait event may share its name with a statistic.
WAIT_SERIES_KEY = ["event"]
TIME_SERIES_KEY = ["is_statistic", "event"]


def wait_samples(fleet: Fleet) -> DataFrame:
    """Return cumulative ``waits`` and ``waited_us``, with wait class, of each server's known events."""
    named_counters = fleet.table("wait_counters").join(
        fleet.table("event_names"), ["server", "event_id"]
    )
    return named_counters.select(
        *SNAPSHOT_KEY,
        "event",
        "wait_class",
        F.col("total_waits").alias("waits"),
        F.col("time_waited_micro").alias("waited_us"),
    )


def compute_wait_deltas(samples: DataFrame) -> DataFrame:
    """Compute deltas from :func:`wait_samples` already joined to their snapshots."""
    return counter_deltas(samples, [*RUN_KEY, *WAIT_SERIES_KEY], ["waits", "waited_us"])


def wait_deltas(fleet: Fleet) -> DataFrame:
    """Return wait count, wait time and mean wait since each event's previous sample in its run."""
    deltas = compute_wait_deltas(
        with_snapshot(wait_samples(fleet), timed_snapshots(fleet))
    )
    avg_wait_ms = ratio("waited_us", "waits") / MICROS_PER_MILLI
    return deltas.select(*WAIT_DELTA_COLUMNS, avg_wait_ms.alias("avg_wait_ms"))


def time_samples(fleet: Fleet) -> DataFrame:
    """Return the cumulative ``total`` for every wait event, CPU time and database time."""
    waits = wait_samples(fleet).select(
        *SNAPSHOT_KEY,
        F.lit(False).alias("is_statistic"),
        "event",
        "wait_class",
        F.col("waited_us").alias("total"),
    )
    name = F.col("name")
    statistics = (
        fleet.table("stat_counters")
        .filter(name.isin(CPU_STATISTIC, DB_TIME_STATISTIC))
        .select(
            *SNAPSHOT_KEY,
            F.lit(True).alias("is_statistic"),
            F.when(name == CPU_STATISTIC, CPU_LABEL)
            .otherwise(RESIDUAL_LABEL)
            .alias("event"),
            F.lit(CPU_LABEL).alias("wait_class"),
            F.col("value").alias("total"),
        )
    )
    return waits.unionByName(statistics)


def compute_session_activity(
    samples: DataFrame, floor: float = NOISE_FLOOR
) -> DataFrame:
    """Compute average active sessions from :func:`time_samples` already joined to their intervals.

    Database time is reduced to the residual after subtracting its snapshot's CPU and non-idle
    waits. Duplicate samples have a zero time span and are dropped.

    Each series is divided by the span since its own previous sample, so the residual is a sum
    of fractions with different denominators. To round it exactly, a rate is stored as ``whole``
    microseconds per second plus a ``fraction``, whose sum is rounded to remove floating-point error.
    """
    micros = _to_micros(F.col("total"))
    span = F.col("span_s")
    rates = (
        counter_deltas(samples, [*RUN_KEY, *TIME_SERIES_KEY], ["total"])
        .filter(F.col("valid") & (span > 0) & F.col("total").isNotNull())
        .withColumns(
            {"whole": integer_divide(micros, span), "fraction": micros % span / span}
        )
    )

    def compute_residual(part: str) -> Column:
        cpu_and_waits = _snapshot_sum(F.col(part), ~_is_db_time() & counts_as_db_time())
        return F.when(_is_db_time(), F.col(part) - cpu_and_waits).otherwise(F.col(part))

    whole = F.col("whole")
    fraction = F.rint(F.col("fraction") * 1e11) / 1e11
    return (
        rates.withColumns(
            {part: compute_residual(part) for part in ("whole", "fraction")}
        )
        .filter(whole - _micros_per_second(floor) + fraction > 0)
        .withColumns(
            {"status": _status(), "sessions": _to_sessions(whole + F.floor(fraction))}
        )
    )


def event_activity(
    fleet: Fleet, days: Period | None = None, floor: float = NOISE_FLOOR
) -> DataFrame:
    """Return average active sessions per valid interval and event. No delta spans a restart.

    Besides :data:`ACTIVITY_COLUMNS`, rows keep their local ``snap_time`` and ``startup_time``.
    If ``days`` is given, rows outside that period may be omitted.
    """
    table_names = ("wait_counters", "stat_counters")
    raw_samples = time_samples(fleet.with_copies(*table_names))
    raw_tables = [fleet.raw(name) for name in table_names]
    samples = repartition_with_snapshot(
        raw_samples, snapshot_intervals(fleet, days), sized_by=raw_tables
    )
    return compute_session_activity(samples, floor).select(STORED_ACTIVITY_COLUMNS)


def event_activity_literal(fleet: Fleet, floor: float = NOISE_FLOOR) -> DataFrame:
    """Compute :func:`event_activity` without corrections, to reconcile with plain SQL dashboards.

    Counters are differenced across restarts, every delta is divided by one interval measured in
    local time, and the database time row repeats the sum of the non-idle waits.
    """
    intervals = snapshot_intervals(fleet).select(
        *SNAPSHOT_KEY, "time", F.col("local_elapsed_s").alias("elapsed_s")
    )
    micros = _to_micros(F.col("total") - previous("total"))
    elapsed = F.col("elapsed_s")
    wait_micros = _snapshot_sum(micros, ~F.col("is_statistic") & counts_as_db_time())
    reported_micros = F.when(_is_db_time(), wait_micros).otherwise(micros)
    lagged_samples = with_previous(
        time_samples(fleet), [*INSTANCE_KEY, *TIME_SERIES_KEY], ["total"]
    )
    return (
        with_snapshot(lagged_samples, intervals)
        .filter((elapsed > 0) & (micros > _micros_per_second(floor) * elapsed))
        .withColumns(
            {
                "status": _status(),
                "sessions": _to_sessions(integer_divide(reported_micros, elapsed)),
            }
        )
        .select(ACTIVITY_COLUMNS)
    )


def event_activity_by_host(activity: DataFrame, fleet: Fleet) -> DataFrame:
    """Return activity for known runs, with database and host names, in server local time."""
    return activity.join(fleet.table("instances"), RUN_KEY).select(
        *SNAPSHOT_KEY,
        F.col("snap_time").alias("time"),
        "db_name",
        "host_name",
        *_CHART_COLUMNS,
    )


def counts_as_db_time() -> Column:
    """Return whether a row's wait class counts as database time."""
    return F.col("wait_class") != IDLE_CLASS


def _status() -> Column:
    return F.when(counts_as_db_time(), "Active").otherwise("Inactive")


def _is_db_time() -> Column:
    return F.col("is_statistic") & (F.col("event") == RESIDUAL_LABEL)


def _to_micros(delta: Column) -> Column:
    return F.when(F.col("is_statistic"), delta * MICROS_PER_CENTI).otherwise(delta)


def _micros_per_second(sessions: float) -> int:
    return round(sessions * MICROS_PER_SECOND)


def _snapshot_sum(value: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0)).over(
        Window.partitionBy(*SNAPSHOT_KEY)
    )


def _to_sessions(micros_per_second: Column) -> Column:
    """Convert a rate to sessions, rounded half up to two decimal places.

    Fractions of a microsecond cannot change the result.
    """
    micros_per_hundredth = MICROS_PER_SECOND // 100
    return from_hundredths(
        integer_divide(
            micros_per_second + micros_per_hundredth // 2, F.lit(micros_per_hundredth)
        )
    )
