"""Reports on the execution plans chosen by the monitored databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptally.operators import plan_history, plan_listings, plan_trees
from snaptally.plans.inputs import ReportInputs, Source, open_fleet
from snaptally.sources.fleet import Servers


def plan_text(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Render every stored plan as an indented listing."""
    return plan_listings.plan_text(open_fleet(spark, source, servers))


def statement_plans(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Return each statement's plans with their listings and last active time."""
    return plan_listings.statement_plans(
        open_fleet(spark, source, servers).for_statement(sql_id)
    )


def plan_lines(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Return each statement's plans with one row per line, for tabular display and search."""
    return plan_listings.plan_lines(statement_plans(spark, source, servers, sql_id))


def native_plan_report(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Render each statement's plans in the database's native format: step table and outline."""
    fleet = open_fleet(spark, source, servers).for_statement(sql_id)
    return plan_listings.native_plan_report(fleet)


def plan_changes(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Detect when statements switched from one plan to another."""
    return plan_history.plan_changes(
        open_fleet(spark, source, servers).for_statement(sql_id)
    )


def plan_differences(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Return the steps added or removed by each plan change."""
    changes = plan_changes(spark, source, servers, sql_id)
    return plan_history.plan_differences(changes, open_fleet(spark, source, servers))


def plan_regressions(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compute each plan's slowdown relative to the statement's fastest plan."""
    inputs = ReportInputs(spark, source, servers)
    return plan_history.plan_regressions(inputs.cursor_deltas(), inputs.fleet)


def full_scan_objects(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return objects read by full scans, with the disk reads of the statements that scan them."""
    inputs = ReportInputs(spark, source, servers)
    return plan_history.full_scan_objects(inputs.cursor_deltas(), inputs.fleet)


def plan_tree_rollup(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return every plan step with its path from the root, its subtree totals and its own cost."""
    return plan_trees.plan_tree_rollup(open_fleet(spark, source, servers))


def object_groups(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Group tables and indexes that are connected by plans and must be tuned or moved together."""
    return plan_history.object_groups(open_fleet(spark, source, servers))
