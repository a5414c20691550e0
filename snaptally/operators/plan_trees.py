"""Traversal and subtree aggregation of execution plan trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.model import FULL_SCAN, PLAN_KEY
from snaptally.operators.unions import union_by_name
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet


def with_lineage(steps_df: DataFrame) -> DataFrame:
    """Add ``lineage``, an array of the steps on the path from the root to each step, inclusive.

    A step whose parent is missing is a root. Steps in a cycle and their descendants are dropped.

    Uses pointer jumping: each step prepends the lineage of its next ancestor, ``above``, until it
    reaches a root. Path lengths double with each join, so depth n needs about log2(n) joins.
    """
    steps_df = steps_df.withColumn(
        "lineage", F.array(F.struct("step_id", "parent_id", "operation"))
    )
    current_df = materialize(
        steps_df.withColumns({"above": F.col("parent_id"), "cyclic": F.lit(False)})
    )
    is_finished = F.col("above").isNull()
    finished_dfs = [current_df.filter(is_finished)]
    while not (pending_df := current_df.filter(~is_finished)).isEmpty():
        current_df = materialize(
            _extend_lineage(pending_df, union_by_name([*finished_dfs, pending_df]))
        )
        finished_dfs.append(current_df.filter(is_finished))
    return union_by_name(finished_dfs).filter(~F.col("cyclic")).drop("above", "cyclic")


def _extend_lineage(pending_df: DataFrame, all_steps_df: DataFrame) -> DataFrame:
    state = F.struct("lineage", "above", "cyclic")
    ancestors_df = all_steps_df.select(
        *PLAN_KEY, F.col("step_id").alias("above"), state.alias("upper")
    )
    ancestor = F.col("upper")
    lineage = F.col("lineage")
    paths_overlap = F.arrays_overlap(ancestor["lineage"]["step_id"], lineage["step_id"])
    is_cyclic = F.coalesce(ancestor["cyclic"] | paths_overlap, F.lit(False))
    return (
        pending_df.join(ancestors_df, [*PLAN_KEY, "above"], "left")
        .withColumns(
            {
                "lineage": F.coalesce(F.concat(ancestor["lineage"], lineage), lineage),
                "above": F.when(~is_cyclic, ancestor["above"]),
                "cyclic": is_cyclic,
            }
        )
        .drop("upper")
    )


def plan_tree_rollup(fleet: Fleet) -> DataFrame:
    """Return each step's path from the root, subtree step and full scan counts, and own cost."""
    steps_df = fleet.table("plan_steps").select(
        *PLAN_KEY, "step_id", "parent_id", "operation", "cost"
    )
    ancestor = F.col("ancestor")
    step_details = F.struct(
        F.col("lineage")[0]["step_id"].alias("root_step_id"),
        F.array_join("lineage.operation", " > ", null_replacement="?").alias("path"),
        "cost",
    )
    return (
        with_lineage(steps_df)
        .withColumn("ancestor", F.explode("lineage.step_id"))
        .select(
            *PLAN_KEY,
            ancestor.alias("step_id"),
            "operation",
            F.when(F.col("step_id") == ancestor, step_details).alias("own"),
            F.when(F.col("parent_id") == ancestor, F.col("cost")).alias("child_cost"),
        )
        .groupBy(*PLAN_KEY, "step_id")
        .agg(
            F.max("own")["root_step_id"].alias("root_step_id"),
            F.max("own")["path"].alias("path"),
            F.count("*").alias("subtree_steps"),
            F.count_if(F.col("operation") == FULL_SCAN).alias("full_scans"),
            (F.max("own")["cost"] - F.coalesce(F.sum("child_cost"), F.lit(0))).alias(
                "own_cost"
            ),
        )
    )
