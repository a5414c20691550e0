"""Counter health checks: counter resets and cursor churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import seconds_between
from snaptally.functions.numbers import ratio, to_wide_decimal
from snaptally.model import (
    INSTANCE_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
    STATEMENT_KEY,
    STATEMENT_COUNTERS,
    UNKNOWN,
)
from snaptally.operators.counters import previous
from snaptally.operators.intervals import repartition_with_snapshot, timed_snapshots
from snaptally.operators.lanes import get_salt_columns
from snaptally.operators.statements import CURSOR_SERIES_KEY, cursor_deltas
from snaptally.operators.unions import union_by_name
from snaptally.sources.fleet import Fleet

RESET_COLUMNS = [
    *SNAPSHOT_KEY,
    *("kind", "name", "old_hash_value", "address", "counter", "time"),
    *("previous_snap_id", "span_s", "previous_value", "value"),
]


def counter_resets(fleet: Fleet) -> DataFrame:
    """Find counters that dropped below their last non-null value in the same run.

    Nulls neither trigger nor mask a reset. Unknown events and unexecuted cursors are included.
    """
    snapshots = timed_snapshots(fleet)

    def find_resets(
        kind: str, table: str, series_key: Sequence[str], counters: Sequence[str]
    ) -> DataFrame:
        decreases = _find_counter_decreases(
            repartition_with_snapshot(fleet.raw(table), snapshots),
            [*RUN_KEY, *series_key],
            counters,
        )
        return decreases.withColumns(
            {"kind": F.lit(kind), "name": F.col(series_key[0])}
        )

    return union_by_name(
        [
            find_resets(
                "wait", "wait_counters", ["event"], ["total_waits", "time_waited_micro"]
            ),
            find_resets("statistic", "stat_counters", ["name"], ["value"]),
            find_resets(
                "statement", "sql_counters", CURSOR_SERIES_KEY, STATEMENT_COUNTERS
            ),
        ]
    ).select(RESET_COLUMNS)


def _find_counter_decreases(
    samples: DataFrame, series_key: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Return one row for each counter that decreased in a sample.

    All counters share one sort, and only samples with a decrease are exploded. A duplicate sorts
    directly after its original, so it never registers as a decrease.
    """
    series_window = Window.partitionBy(
        "series_hash", *series_key, *get_salt_columns(samples)
    ).orderBy("snap_id")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_last_non_null(name: str) -> Column:
        sample = F.struct("snap_id", "time", F.col(name).alias("value"))
        return F.last(F.when(F.col(name).isNotNull(), sample), ignorenulls=True).over(
            preceding_window
        )

    def detect_decrease(name: str) -> Column:
        previous_sample = previous(name)
        details = F.struct(
            F.lit(name).alias("counter"),
            previous_sample["snap_id"].alias("previous_snap_id"),
            seconds_between(previous_sample["time"], "time").alias("span_s"),
            previous_sample["value"].alias("previous_value"),
            F.col(name).alias("value"),
        )
        return F.when(F.col(name) < previous_sample["value"], details)

    any_decreased = F.greatest(
        F.lit(False), *[F.col(name) < previous(name)["value"] for name in counters]
    )
    decreases = F.array_compact(F.array(*map(detect_decrease, counters)))
    return (
        samples.withColumn("series_hash", F.xxhash64(*series_key))
        .withColumns({f"previous_{name}": get_last_non_null(name) for name in counters})
        .filter(any_decreased)
        .select(*series_key, "snap_id", "time", F.inline(decreases))
    )


def cursor_churn(
    fleet: Fleet, min_events_per_cursor: int = 2, min_parses_per_cursor: int = 100
) -> DataFrame:
    """Find statements whose cursors are ``reloaded``, ``invalidated`` or ``overparsed``.

    A cursor's initial load is not counted as a reload. A statement is overparsed if it has at least
    ``min_parses_per_cursor`` parses per cursor and is parsed for at least half of its executions.
    """
    initial_load = previous("time").isNull().cast("long")
    metrics = {
        "executions": F.col("executions"),
        "parse_calls": F.col("parse_calls"),
        "reloads": F.col("loads") - initial_load,
        "invalidations": F.col("invalidations"),
    }
    cursors = F.col("cursors")
    parses = F.col("parse_calls")
    has_high_parse_ratio = 2 * to_wide_decimal(parses) >= to_wide_decimal("executions")
    flags = {
        "reloaded": F.col("reloads") >= min_events_per_cursor * cursors,
        "invalidated": F.col("invalidations") >= min_events_per_cursor * cursors,
        "overparsed": (parses >= min_parses_per_cursor * cursors)
        & has_high_parse_ratio,
    }
    return (
        cursor_deltas(fleet)
        .groupBy(*RUN_KEY, *CURSOR_SERIES_KEY)
        .agg(
            *[
                F.sum(F.greatest(value, F.lit(0))).alias(name)
                for name, value in metrics.items()
            ]
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.count("*").alias("cursors"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .withColumns({"parses_per_exec": ratio(parses, "executions"), **flags})
        .filter(F.greatest(*flags))
    )


def sample_inventory(fleet: Fleet) -> DataFrame:
    """Count cursor samples per instance and command, as a sanity check on source ingestion."""
    connected_instances = fleet.table("current_instance").withColumn(
        "connected", F.lit(True)
    )
    return (
        fleet.table("sql_counters")
        .groupBy(*INSTANCE_KEY, "command_type", "sql_id")
        .agg(F.count("*").alias("samples"), F.max("executions").alias("executions"))
        .join(fleet.table("command_names"), ["server", "command_type"], "left")
        .groupBy(
            *INSTANCE_KEY,
            F.coalesce("command_name", F.lit(UNKNOWN)).alias("command_name"),
        )
        .agg(
            F.sum("samples").alias("samples"),
            F.count_distinct("sql_id").alias("statements"),
            F.max("executions").alias("max_executions"),
        )
        .join(connected_instances, INSTANCE_KEY, "left")
        .fillna({"connected": False})
        .select(
            *INSTANCE_KEY,
            "command_name",
            "connected",
            "samples",
            "statements",
            "max_executions",
        )
    )
