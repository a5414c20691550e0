"""Convert cumulative cursor counters into per-interval deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.model import (
    CURSOR_KEY,
    CURSOR_SAMPLE_KEY,
    INSTANCE_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
    STATEMENT_COUNTERS,
    UNKNOWN,
)
from snaptally.operators.counters import previous, wide_counter_deltas
from snaptally.operators.intervals import (
    repartition_with_snapshot,
    snapshot_intervals,
    timed_snapshots,
    with_intervals,
    with_snapshot,
    within_one_run,
)
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.lanes import SALT_COLUMN
from snaptally.period import Period
from snaptally.sources.fleet import Fleet

STATEMENT_DELTA_COLUMNS = [
    *CURSOR_SAMPLE_KEY,
    "time",
    "elapsed_s",
    "db_name",
    "host_name",
    "command_name",
    "text_subset",
    "module",
    *STATEMENT_COUNTERS,
]

# Identifies a cursor's time series within a run.
CURSOR_SERIES_KEY = [*CURSOR_KEY, "text_subset"]

# A decrease in either counter means the cursor was evicted from the cache and reloaded.
RELOAD_DETECTION_COLUMNS = ["executions", "elapsed_time"]


def was_executed() -> Column:
    """Return a predicate matching samples or deltas with at least one execution."""
    return F.col("executions") > 0


def has_timed_executions() -> Column:
    """Return a predicate matching deltas with both executions and elapsed time to average."""
    return was_executed() & (F.col("elapsed_time") > 0)


def cursor_samples(fleet: Fleet) -> DataFrame:
    """Read the cumulative counters of cursors that have been executed."""
    return fleet.table("sql_counters", was_executed()).drop("collected_at")


def intervals_of_known_runs(fleet: Fleet, days: Period | None = None) -> DataFrame:
    """Return the intervals of recorded runs, with their database and host names.

    Intervals before a purge cutoff are marked invalid, as their remaining samples are only baselines.
    """
    interval_cols = [
        *RUN_KEY,
        "snap_id",
        "time",
        "elapsed_s",
        "valid",
        *(["before_days"] if days else []),
    ]
    intervals = (
        snapshot_intervals(fleet, days)
        .select(interval_cols)
        .join(_run_metadata(fleet), RUN_KEY)
    )
    return _invalidate_purged_intervals(intervals, fleet)


def difference_cursors(
    samples: DataFrame, counters: Sequence[str] = STATEMENT_COUNTERS
) -> DataFrame:
    """Compute deltas from :func:`cursor_samples` already joined to their intervals.

    Invalid intervals are dropped after differencing, so a run's first snapshot is its baseline.
    ``previous_time`` is the time of the cursor's previous sample, or null for a new cursor.
    Duplicate samples are adjacent in their series, and only the first produces a delta.
    """
    series_key = [*RUN_KEY, *CURSOR_SERIES_KEY]
    deltas = wide_counter_deltas(
        samples, series_key, counters, RELOAD_DETECTION_COLUMNS, ["time", "snap_id"]
    )
    is_duplicate = previous("snap_id").eqNullSafe(F.col("snap_id"))
    return deltas.filter(F.col("valid") & ~is_duplicate).drop(previous("snap_id"))


def cursor_deltas(fleet: Fleet, days: Period | None = None) -> DataFrame:
    """Compute :func:`statement_deltas` without the command name lookup, which few reports need.

    Without ``days``, samples are joined to snapshots in a way that can split any skewed snapshot.
    """
    if days is not None:
        return dealt_cursor_deltas(fleet, days)
    return difference_cursors(
        with_snapshot(cursor_samples(fleet), intervals_of_known_runs(fleet))
    )


def dealt_cursor_deltas(fleet: Fleet, days: Period | None = None) -> DataFrame:
    """Compute :func:`cursor_deltas` with a single shuffle, for jobs that use all counters."""
    return _compute_cursor_deltas(fleet, intervals_of_known_runs(fleet, days), days)


def with_command_lookup(intervals: DataFrame, fleet: Fleet) -> DataFrame:
    """Add a small ``commands`` lookup of the server's command types and names to each interval.

    Samples joined to these intervals can then resolve command names without another join.
    """
    entries = F.sort_array(F.collect_set(F.struct("command_type", "command_name")))
    commands = F.struct(
        entries.command_type.alias("types"), entries.command_name.alias("names")
    )
    commands_by_server = (
        fleet.table("command_names").groupBy("server").agg(commands.alias("commands"))
    )
    return join_skewed_aggregate(intervals, commands_by_server, ["server"], "left")


def resolve_command_names(samples: DataFrame) -> DataFrame:
    """Replace the ``commands`` lookup column, if present, with each sample's ``command_name``."""
    if "commands" not in samples.columns:
        return samples
    index = F.array_position("commands.types", F.col("command_type")).cast("int") - 1
    command_name = F.coalesce(F.get("commands.names", index), F.lit(UNKNOWN))
    return samples.withColumn("command_name", command_name).drop("commands")


def with_command_names(deltas: DataFrame, fleet: Fleet) -> DataFrame:
    """Join command names to cursor deltas and select :data:`STATEMENT_DELTA_COLUMNS`."""
    joined = deltas.join(
        fleet.table("command_names"), ["server", "command_type"], "left"
    )
    return joined.fillna({"command_name": UNKNOWN}).select(STATEMENT_DELTA_COLUMNS)


def statement_deltas(fleet: Fleet, days: Period | None = None) -> DataFrame:
    """Compute the deltas of all 16 counters per cursor and valid interval.

    Each delta is relative to the cursor's previous sample in the same run, however old. New or
    reloaded cursors use their full counter values. With ``days``, other days may be omitted.
    """
    intervals = with_command_lookup(intervals_of_known_runs(fleet, days), fleet)
    return _compute_cursor_deltas(fleet, intervals, days).select(
        STATEMENT_DELTA_COLUMNS
    )


def statement_deltas_literal(fleet: Fleet) -> DataFrame:
    """Compute uncorrected :func:`statement_deltas`, to reconcile with plain SQL dashboards.

    Invalid intervals are dropped before differencing and series span restarts. As a result, a run's
    first delta includes its baseline, and deltas after a restart or reload can be negative.
    """
    intervals = (
        with_intervals(timed_snapshots(fleet).join(_run_metadata(fleet), RUN_KEY))
        .withColumn("elapsed_s", F.col("local_elapsed_s"))
        .filter(within_one_run() & (F.col("elapsed_s") > 0))
        .select(
            *SNAPSHOT_KEY,
            "time",
            "elapsed_s",
            "db_name",
            "host_name",
            F.lit(True).alias("valid"),
        )
    )
    samples = with_snapshot(
        cursor_samples(fleet), _invalidate_purged_intervals(intervals, fleet)
    )
    deltas = wide_counter_deltas(
        samples, [*INSTANCE_KEY, *CURSOR_SERIES_KEY], STATEMENT_COUNTERS
    )
    return with_command_names(deltas.filter("valid"), fleet)


def _compute_cursor_deltas(
    fleet: Fleet, intervals: DataFrame, days: Period | None
) -> DataFrame:
    raw_samples = cursor_samples(fleet.with_copies("sql_counters"))
    samples = resolve_command_names(repartition_with_snapshot(raw_samples, intervals))
    return difference_cursors(
        samples if days is None else _deduplicate_with_baseline(samples)
    )


def _deduplicate_with_baseline(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and reduce each cursor's ``before_days`` samples to the latest one.

    A single aggregation within each salt bucket does both, which avoids sorting history by series.
    String columns go in the grouping key, as a string in the aggregation buffer would force a sort.
    """
    in_period = ~F.col("before_days")
    label_cols = [
        name for name in ("module", "command_name") if name in samples.columns
    ]
    source_cols = {"slot": "snap_id", **{name: name for name in label_cols}}
    keyed_samples = samples.withColumns(
        {name: F.when(in_period, F.col(source)) for name, source in source_cols.items()}
    ).drop("before_days")
    dedup_key = [
        *RUN_KEY,
        SALT_COLUMN,
        *CURSOR_SERIES_KEY,
        "db_name",
        "host_name",
        *label_cols,
        "slot",
    ]
    latest_exprs = [
        F.max_by(name, "snap_id").alias(name)
        for name in keyed_samples.columns
        if name not in dedup_key
    ]
    return keyed_samples.groupBy(dedup_key).agg(*latest_exprs).drop("slot")


def _invalidate_purged_intervals(intervals: DataFrame, fleet: Fleet) -> DataFrame:
    if fleet.purges is None:
        return intervals
    is_retained = F.coalesce(F.col("time") >= F.col("cutoff"), F.lit(True))
    with_cutoff = intervals.join(fleet.purges, "server", "left")
    return with_cutoff.withColumn("valid", F.col("valid") & is_retained).drop("cutoff")


def _run_metadata(fleet: Fleet) -> DataFrame:
    return fleet.table("instances").select(*RUN_KEY, "db_name", "host_name")
