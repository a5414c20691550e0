"""Approximate percentiles and distinct counts using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import MICROS_PER_MILLI, day_of
from snaptally.functions.numbers import ratio
from snaptally.operators.intervals import timed_snapshots, with_snapshot
from snaptally.operators.statements import has_timed_executions
from snaptally.sources.fleet import Fleet

PERCENTILES = (50, 95, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2^14 registers give a standard error of 0.8% in at most 8 KB.
DISTINCT_COUNT_PRECISION = 14


def _percentiles(value: Column) -> Column:
    quantiles = [percent / 100 for percent in PERCENTILES]
    return F.percentile_approx(value, quantiles, PERCENTILE_ACCURACY).alias(
        "percentiles"
    )


def _percentile_columns(unit: str) -> list[Column]:
    return [
        F.col("percentiles")[index].alias(f"p{percent}_{unit}")
        for index, percent in enumerate(PERCENTILES)
    ]


def latency_percentiles(deltas_df: DataFrame) -> DataFrame:
    """Estimate percentiles of each statement's per-interval mean latency across the fleet."""
    latency = ratio("elapsed_time", "executions") / MICROS_PER_MILLI
    return (
        deltas_df.filter(has_timed_executions())
        .groupBy("sql_id")
        .agg(F.count("*").alias("samples"), _percentiles(latency))
        .select("sql_id", "samples", *_percentile_columns("ms"))
    )


def load_percentiles(loads_df: DataFrame) -> DataFrame:
    """Estimate instance load percentiles per server, plus a fleet-wide row with a null server."""
    sessions = F.col("sessions")
    return (
        loads_df.rollup("server")
        .agg(
            F.count("*").alias("samples"),
            F.max(sessions).alias("peak_sessions"),
            _percentiles(sessions),
        )
        .select("server", "samples", "peak_sessions", *_percentile_columns("sessions"))
    )


def daily_statement_sketches(fleet: Fleet) -> DataFrame:
    """Build an HLL ``sketch`` of statements per server and UTC day. Duplicates do not affect it."""
    # Hash the IDs because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sql_id"), DISTINCT_COUNT_PRECISION)
    return (
        with_snapshot(fleet.raw("sql_counters"), timed_snapshots(fleet))
        .groupBy("server", day_of())
        .agg(sketch.alias("sketch"))
    )


def merge_purged_day_sketches(
    sketches_df: DataFrame, stored_df: DataFrame, purges_df: DataFrame
) -> DataFrame:
    """Merge in the stored sketches for days whose samples were partly or fully purged."""
    purged_days_df = stored_df.join(purges_df, "server").filter(
        F.col("day") <= F.col("cutoff").cast("date")
    )
    return (
        sketches_df.unionByName(purged_days_df.drop("cutoff"))
        .groupBy("server", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def distinct_statements(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct statement counts per server and day. A null server or day marks a total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_df.cube("server", "day").agg(estimate.alias("statements"))
