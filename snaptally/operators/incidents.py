"""Load spike detection and root cause analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    CENTIS_PER_SECOND,
    MICROS_PER_SECOND,
    epoch_seconds,
    seconds_between,
    to_utc,
)
from snaptally.functions.numbers import in_units, ratio
from snaptally.functions.text import concat_parts
from snaptally.model import (
    CPU_LABEL,
    CPU_STATISTIC,
    INSTANCE_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from snaptally.operators import load
from snaptally.operators.activity import (
    compute_wait_deltas,
    counts_as_db_time,
    wait_samples,
)
from snaptally.operators.intervals import timed_snapshots, with_snapshot, with_time_zone
from snaptally.operators.plan_history import plan_changes
from snaptally.operators.ranking import latest_per_group
from snaptally.operators.statements import cursor_deltas, has_timed_executions
from snaptally.operators.unions import union_by_name
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet

# The share of a spike attributed to cold caches decays to zero this many seconds after startup.
WARM_UP_S = 7_200

# Excess sessions below this tolerance are treated as floating-point error.
MIN_EXCESS_EPSILON = 1e-9

_SPIKE_KEY = [*INSTANCE_KEY, "first_snap_id"]
_CAUSE_KEY = ["cause_kind", "cause"]


def incident_diagnosis(
    fleet: Fleet, factor: float = 3.0, min_excess: float = 1.0
) -> DataFrame:
    """Detect each instance's load spikes and rank candidate causes by their contribution.

    A spike is a contiguous period with load above ``factor`` times the instance's median and more
    than ``min_excess`` sessions above that median. Causes are ranked by ``excess_sessions`` over
    their baseline usage outside spikes; ``share`` is that value divided by the spike's total excess.
    A delta that spans missed samples is prorated, so only the overlap is attributed to the spike.

    ``cause_kind`` is ``wait_event``, ``cpu`` or ``statement``; ``plan_change`` for a statement
    whose excess comes mostly from slower executions after it switched plans; ``restart`` for a
    spike soon after a startup; and ``unexplained`` if nothing else applies. Events and statements
    measure the same database time, so shares of different kinds overlap.
    """
    stat_deltas = load.statistic_deltas(fleet)
    marked_loads = materialize(
        _mark_spikes(load.loads(stat_deltas), factor, min_excess)
    )
    spikes = materialize(_summarize_spikes(marked_loads))
    usage = _usage_per_spike(
        _time_consumers(fleet, stat_deltas),
        _build_spike_timelines(marked_loads, spikes),
    )
    candidate_causes = union_by_name(
        [
            _find_usage_above_baseline(usage, spikes, _plan_switches(fleet, spikes)),
            _recent_restarts(spikes, fleet),
        ]
    )
    rank_window = Window.partitionBy(*_SPIKE_KEY).orderBy(
        F.desc("excess_sessions"), *_CAUSE_KEY
    )
    ranked_causes = candidate_causes.withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return (
        spikes.join(ranked_causes, _SPIKE_KEY, "left")
        .fillna({"rank": 1, "cause_kind": "unexplained"})
        .select(
            *_SPIKE_KEY,
            "last_snap_id",
            "start_time",
            "end_time",
            "mean_sessions",
            "usual_sessions",
            "rank",
            *_CAUSE_KEY,
            "excess_sessions",
            ratio("excess_sessions", "spike_excess").alias("share"),
            "evidence",
        )
    )


def _mark_spikes(loads: DataFrame, factor: float, min_excess: float) -> DataFrame:
    median = F.median("sessions").over(Window.partitionBy(*INSTANCE_KEY))
    with_threshold = loads.withColumn(
        "limit", F.greatest(median * factor, median + min_excess)
    )
    return load.with_episode_start(with_threshold, F.col("sessions") > F.col("limit"))


def _summarize_spikes(marked_loads: DataFrame) -> DataFrame:
    """Summarize each spike and add its instance's baseline load outside spikes."""
    busy_s = in_units(F.sum("delta"), CENTIS_PER_SECOND)
    baseline = (
        marked_loads.filter(F.col("first_snap_id").isNull())
        .groupBy(*INSTANCE_KEY)
        .agg((busy_s / F.sum("span_s")).alias("usual_sessions"))
    )
    return (
        load.summarize_episodes(marked_loads)
        .join(baseline, INSTANCE_KEY)
        .withColumn("spike_s", seconds_between("start_time", "end_time"))
        .withColumn("spike_excess", F.col("mean_sessions") - F.col("usual_sessions"))
    )


def _time_consumers(fleet: Fleet, stat_deltas: DataFrame) -> DataFrame:
    """Return the seconds used by each wait event, the CPU and each cursor from ``start`` to ``end``."""

    def build_consumer_cols(
        kind: str, name: Column, busy_s: Column
    ) -> list[Column | str]:
        usage_cols = [
            F.lit(kind).alias("cause_kind"),
            name.alias("cause"),
            busy_s.alias("busy_s"),
        ]
        return [*RUN_KEY, *usage_cols, *_span_bounds()]

    waits = compute_wait_deltas(
        with_snapshot(wait_samples(fleet), timed_snapshots(fleet))
    )
    cursor_span = F.coalesce(seconds_between("previous_time", "time"), "elapsed_s")
    cursors = (
        cursor_deltas(fleet)
        .filter(has_timed_executions())
        .withColumn("span_s", cursor_span)
    )
    wait_cols = build_consumer_cols(
        "wait_event", F.col("event"), in_units("waited_us", MICROS_PER_SECOND)
    )
    cpu_cols = build_consumer_cols(
        "cpu", F.lit(CPU_LABEL), in_units("delta", CENTIS_PER_SECOND)
    )
    statement_cols = build_consumer_cols(
        "statement", F.col("sql_id"), in_units("elapsed_time", MICROS_PER_SECOND)
    )
    return union_by_name(
        [
            waits.filter(counts_as_db_time()).select(wait_cols),
            stat_deltas.filter(F.col("name") == CPU_STATISTIC).select(cpu_cols),
            cursors.select(*statement_cols, "executions"),
        ]
    ).filter(F.col("start") < F.col("end"))


def _span_bounds() -> list[Column]:
    end = epoch_seconds("time")
    return [(end - F.col("span_s")).alias("start"), end.alias("end")]


def _build_spike_timelines(marked_loads: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return each run's ``measured`` time range and spikes, for instances that have any spikes."""
    measured_range = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spike = F.struct(
        "first_snap_id",
        epoch_seconds("start_time").alias("start"),
        epoch_seconds("end_time").alias("end"),
    )
    return (
        marked_loads.select(*RUN_KEY, *_span_bounds())
        .groupBy(*RUN_KEY)
        .agg(measured_range.alias("measured"))
        .join(spikes, INSTANCE_KEY, "left_semi")
        .join(
            spikes.groupBy(*RUN_KEY).agg(F.collect_list(spike).alias("spikes")),
            RUN_KEY,
            "left",
        )
        .withColumn("spikes", F.coalesce("spikes", F.array()))
    )


def _usage_per_spike(consumers: DataFrame, timelines: DataFrame) -> DataFrame:
    """Compute each consumer's usage per spike, along with its baseline usage outside spikes.

    ``calm_s`` counts only non-spike time between a consumer's first and last sample in each run.
    Including unobserved time would understate the baseline of a rarely sampled consumer.
    """

    def seconds_until(interval: Column, time_col: str) -> Column:
        return F.greatest(
            F.least(F.col(time_col), interval["end"]) - interval["start"], F.lit(0)
        )

    def baseline_seconds_until(time_col: str) -> Column:
        measured_s = seconds_until(F.col("measured"), time_col)
        return F.aggregate(
            "spikes",
            measured_s,
            lambda acc, spike: acc - seconds_until(spike, time_col),
        )

    def build_segment(first_snap_id: Column, seconds: Column) -> Column:
        return F.struct(first_snap_id.alias("first_snap_id"), seconds.alias("seconds"))

    def compute_overlap(spike: Column) -> Column:
        return build_segment(
            spike["first_snap_id"],
            seconds_until(spike, "end") - seconds_until(spike, "start"),
        )

    baseline_segment = build_segment(
        F.lit(None).cast("long"), F.col("calm_to") - F.col("calm_from")
    )
    segments = F.array_append(F.transform("spikes", compute_overlap), baseline_segment)
    weight = F.col("seconds") / (F.col("end") - F.col("start"))
    is_baseline = F.col("first_snap_id").isNull()

    def sum_baseline(metric: str) -> Column:
        return F.sum(F.when(is_baseline, F.col(metric))).over(
            Window.partitionBy(*INSTANCE_KEY, *_CAUSE_KEY)
        )

    return (
        consumers.join(timelines, RUN_KEY)
        .withColumns(
            {
                "calm_from": baseline_seconds_until("start"),
                "calm_to": baseline_seconds_until("end"),
            }
        )
        .select(
            "*", F.inline(F.filter(segments, lambda segment: segment["seconds"] > 0))
        )
        .groupBy(*RUN_KEY, "first_snap_id", *_CAUSE_KEY)
        .agg(
            *[
                F.sum(F.col(name) * weight).alias(name)
                for name in ("busy_s", "executions")
            ],
            (F.max("calm_to") - F.min("calm_from")).alias("s"),
        )
        .withColumns(
            {
                f"calm_{name}": sum_baseline(name)
                for name in ("busy_s", "executions", "s")
            }
        )
        .filter(~is_baseline)
    )


def _plan_switches(fleet: Fleet, spikes: DataFrame) -> DataFrame:
    """Return each statement's latest plan change that may have occurred during each spike.

    Plans are sampled intermittently, so a change may first be observed after the spike has ended.
    Each change is matched to the latest spike that started before it was observed.
    """
    spike_starts = spikes.select(
        *INSTANCE_KEY,
        F.col("first_snap_id").alias("snap_id"),
        F.struct("first_snap_id", "last_snap_id").alias("spike"),
    )
    running_window = Window.partitionBy(*INSTANCE_KEY).orderBy("snap_id")
    latest_spikes = (
        fleet.table("snapshots")
        .join(spike_starts, SNAPSHOT_KEY, "left")
        .select(*SNAPSHOT_KEY, F.max("spike").over(running_window).alias("spike"))
    )
    changes_during_spikes = (
        plan_changes(fleet)
        .join(latest_spikes, SNAPSHOT_KEY)
        .filter(F.col("previous_snap_id") < F.col("spike.last_snap_id"))
        .select(
            *INSTANCE_KEY,
            "spike.first_snap_id",
            F.lit("statement").alias("cause_kind"),
            F.col("sql_id").alias("cause"),
            "snap_id",
            "old_plan",
            "new_plan",
        )
    )
    return latest_per_group(
        changes_during_spikes, [*_SPIKE_KEY, *_CAUSE_KEY], ["snap_id"]
    )


def _find_usage_above_baseline(
    usage: DataFrame, spikes: DataFrame, plan_switches: DataFrame
) -> DataFrame:
    spike_sessions = ratio("busy_s", "spike_s")
    baseline_sessions = F.coalesce(ratio("calm_busy_s", "calm_s"), F.lit(0.0))
    slowdown = ratio(
        ratio("busy_s", "executions"), ratio("calm_busy_s", "calm_executions")
    )
    slowdown_excess = spike_sessions - ratio(spike_sessions, slowdown)
    is_plan_regression = F.col("new_plan").isNotNull() & (
        2 * slowdown_excess > spike_sessions - baseline_sessions
    )
    evidence = F.when(
        is_plan_regression,
        F.format_string(
            "plan %d became %d, %.1f times as slow", "old_plan", "new_plan", slowdown
        ),
    ).otherwise(
        F.format_string(
            "%.2f sessions, usually %.2f", spike_sessions, baseline_sessions
        )
    )
    return (
        usage.join(spikes, _SPIKE_KEY)
        .filter(spike_sessions - baseline_sessions > MIN_EXCESS_EPSILON)
        .join(plan_switches, [*_SPIKE_KEY, *_CAUSE_KEY], "left")
        .select(
            *_SPIKE_KEY,
            F.when(is_plan_regression, "plan_change")
            .otherwise(F.col("cause_kind"))
            .alias("cause_kind"),
            "cause",
            (spike_sessions - baseline_sessions).alias("excess_sessions"),
            evidence.alias("evidence"),
        )
    )


def _recent_restarts(spikes: DataFrame, fleet: Fleet) -> DataFrame:
    uptime_s = F.col("age_s")
    return (
        with_time_zone(spikes, fleet)
        .withColumn("age_s", seconds_between(to_utc("startup_time"), "start_time"))
        .filter((uptime_s >= 0) & (uptime_s < WARM_UP_S))
        .select(
            *_SPIKE_KEY,
            F.lit("restart").alias("cause_kind"),
            F.col("startup_time").cast("string").alias("cause"),
            (F.col("spike_excess") * (1 - uptime_s / WARM_UP_S)).alias(
                "excess_sessions"
            ),
            concat_parts("began ", uptime_s, " seconds after startup").alias(
                "evidence"
            ),
        )
    )
