"""Execution plan changes, plan regressions and object usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import MICROS_PER_MILLI
from snaptally.functions.numbers import in_units, decimal_sum
from snaptally.model import (
    FULL_SCAN,
    INSTANCE_KEY,
    PLAN_KEY,
    SNAPSHOT_KEY,
    STATEMENT_KEY,
)
from snaptally.operators.components import connected_components
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.plan_listings import STATEMENT_PLAN_KEY
from snaptally.operators.ranking import latest_per_group
from snaptally.operators.statements import has_timed_executions, was_executed
from snaptally.operators.unions import union_by_name
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet

_INSTANCE_STATEMENT_KEY = ["sql_id", *INSTANCE_KEY]


def active_plans(fleet: Fleet) -> DataFrame:
    """Return each statement's most recently used plan at every snapshot that recorded one."""
    key_cols = ["sql_id", *SNAPSHOT_KEY]
    order_cols = ["last_active_time", "plan_hash_value"]
    usage_df = fleet.raw("plan_usage").select(*key_cols, *order_cols)
    return latest_per_group(usage_df, key_cols, order_cols).drop("last_active_time")


def plan_changes(fleet: Fleet) -> DataFrame:
    """Return the snapshots where a statement changed plans, flagging previously seen plans."""
    statement_window = Window.partitionBy(*_INSTANCE_STATEMENT_KEY).orderBy("snap_id")
    plan_window = Window.partitionBy(*_INSTANCE_STATEMENT_KEY, "plan_hash_value")
    return (
        active_plans(fleet)
        .select(
            *SNAPSHOT_KEY,
            "sql_id",
            F.lag("snap_id").over(statement_window).alias("previous_snap_id"),
            F.lag("plan_hash_value").over(statement_window).alias("old_plan"),
            F.col("plan_hash_value").alias("new_plan"),
            (F.min("snap_id").over(plan_window) < F.col("snap_id")).alias(
                "seen_before"
            ),
        )
        .filter(F.col("old_plan") != F.col("new_plan"))
    )


def plan_differences(changes_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return the step counts that changed, by operation and object, where both plans are stored."""
    change_key = ["server", "old_plan", "new_plan"]
    step_cols = ["operation", "object_name"]
    steps_df = (
        fleet.table("plan_steps").fillna("", step_cols).select(*PLAN_KEY, *step_cols)
    )
    changed_plans_df = (
        changes_df.select(change_key)
        .distinct()
        .withColumn("plan_hash_value", F.explode(F.array("old_plan", "new_plan")))
    )
    is_old = F.col("plan_hash_value") == F.col("old_plan")
    change_window = Window.partitionBy(*change_key)
    min_steps = F.least(
        F.sum("old_steps").over(change_window), F.sum("new_steps").over(change_window)
    )
    return (
        changed_plans_df.join(steps_df, PLAN_KEY)
        .groupBy(*change_key, *step_cols)
        .agg(
            F.count_if(is_old).alias("old_steps"),
            F.count_if(~is_old).alias("new_steps"),
        )
        .withColumn("both_stored", min_steps > 0)
        .filter(F.col("both_stored") & (F.col("old_steps") != F.col("new_steps")))
        .drop("both_stored")
    )


def with_active_plan(metrics_df: DataFrame, fleet: Fleet) -> DataFrame:
    """As-of join statement metrics to the latest plan recorded at or before their snapshot.

    A union followed by a window avoids a range join. Rows without a plan are dropped.
    """
    combined_df = union_by_name(
        [metrics_df.withColumn("is_work", F.lit(True)), active_plans(fleet)]
    )
    plans_first_window = Window.partitionBy(*_INSTANCE_STATEMENT_KEY).orderBy(
        "snap_id", "is_work"
    )
    latest_plan = F.last("plan_hash_value", ignorenulls=True).over(plans_first_window)
    filled_df = combined_df.withColumn("plan_hash_value", latest_plan)
    return filled_df.dropna(subset=["is_work", "plan_hash_value"]).drop("is_work")


def plan_regressions(deltas_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Compare each plan's mean latency to the fastest plan's, for statements with multiple plans."""
    sums = [
        F.sum("executions").alias("executions"),
        decimal_sum("elapsed_time").alias("elapsed_time"),
    ]
    metrics_df = (
        deltas_df.filter(has_timed_executions())
        .groupBy(*SNAPSHOT_KEY, "sql_id")
        .agg(*sums)
    )
    plan_totals_df = materialize(
        with_active_plan(metrics_df, fleet)
        .groupBy(*STATEMENT_PLAN_KEY)
        .agg(*sums)
        .withColumn(
            "ms_per_exec",
            in_units("elapsed_time", MICROS_PER_MILLI) / F.col("executions"),
        )
    )
    best_latency_df = (
        plan_totals_df.groupBy(*STATEMENT_KEY)
        .agg(F.count("*").alias("plans"), F.min("ms_per_exec").alias("best_ms"))
        .filter(F.col("plans") >= 2)
    )
    slowdown = F.col("ms_per_exec") / F.col("best_ms")
    return join_skewed_aggregate(plan_totals_df, best_latency_df, STATEMENT_KEY).select(
        *STATEMENT_PLAN_KEY, "executions", "ms_per_exec", slowdown.alias("slowdown")
    )


def full_scan_objects(deltas_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Return the objects fully scanned by used plans, with their statements' disk reads.

    There are no per-step counters, so all of a statement's reads count for each object it scans.
    """
    object_key = ["server", "object_name"]
    scans_df = (
        fleet.raw("plan_steps")
        .filter((F.col("operation") == FULL_SCAN) & F.col("object_name").isNotNull())
        .select(*PLAN_KEY, "object_name")
        .distinct()
    )
    usage_df = fleet.raw("plan_usage").select(STATEMENT_PLAN_KEY).distinct()
    reads_df = (
        deltas_df.filter(was_executed())
        .groupBy(*STATEMENT_KEY)
        .agg(F.sum("disk_reads").alias("reads"))
    )
    plans_by_object = join_skewed_aggregate(
        scans_df, usage_df.select(PLAN_KEY).distinct(), PLAN_KEY
    ).groupBy(*object_key)
    statement_scans_df = (
        usage_df.join(scans_df, PLAN_KEY).select(*object_key, "sql_id").distinct()
    )
    object_totals_df = (
        join_skewed_aggregate(statement_scans_df, reads_df, STATEMENT_KEY, "left")
        .groupBy(*object_key)
        .agg(
            F.count("*").alias("statements"),
            F.coalesce(F.sum("reads"), F.lit(0)).alias("disk_reads"),
        )
    )
    return plans_by_object.agg(F.count("*").alias("plans")).join(
        object_totals_df, object_key
    )


def object_groups(fleet: Fleet) -> DataFrame:
    """Group each server's tables and indexes into connected components linked by shared plans."""
    steps_df = fleet.raw("plan_steps").filter(F.col("object_name").isNotNull())
    return connected_components(
        steps_df, ["server"], member="object_name", link="plan_hash_value"
    )
