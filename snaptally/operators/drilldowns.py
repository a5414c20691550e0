"""Drill-down and overview queries that combine several reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import MICROS_PER_MILLI
from snaptally.functions.numbers import in_units
from snaptally.model import PLAN_KEY, STATEMENT_KEY
from snaptally.operators.intervals import timed_snapshots
from snaptally.operators.inventory import server_status, uptime
from snaptally.operators.plan_listings import plan_text, used_plans
from snaptally.operators.ranking import top_n
from snaptally.operators.statement_reports import aggregate_workload
from snaptally.operators.texts import statement_text
from snaptally.period import Period
from snaptally.sources.fleet import Fleet


def _left_join_on_server(servers: DataFrame, *reports: DataFrame) -> DataFrame:
    """Left join each report to ``servers``. Reports must have at most one row per server."""
    for report in reports:
        servers = servers.join(report, "server", "left")
    return servers


def _plan_summaries(fleet: Fleet) -> DataFrame:
    """Return each statement's number of ``plans`` and its most recently used plan."""
    return (
        used_plans(fleet)
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.count("*").alias("plans"),
            F.max(F.struct("last_active_time", "plan_hash_value")).alias("last_used"),
        )
        .select(*STATEMENT_KEY, "plans", "last_used.*")
    )


def statement_detail(
    deltas: DataFrame, fleet: Fleet, sql_id: str, period: Period
) -> DataFrame:
    """Return a statement's period totals, SQL text and plan summary for every registered server."""
    fleet = fleet.for_statement(sql_id)
    deltas = deltas.filter((F.col("sql_id") == sql_id) & period.contains())
    detail = _left_join_on_server(
        fleet.table("servers"),
        aggregate_workload(deltas, ["server"]),
        statement_text(fleet),
        _plan_summaries(fleet),
    )
    return detail.select(
        "server",
        in_units("elapsed_time", MICROS_PER_MILLI).alias("elapsed_ms"),
        "executions",
        "exec_per_hour",
        "gets_per_exec",
        F.col("samples").alias("history_rows"),
        "sql_text",
        "plans",
        "last_active_time",
    ).fillna(0, ["history_rows", "plans"])


def top_statement_drilldown(top_statements: DataFrame, fleet: Fleet) -> DataFrame:
    """Enrich ranked statements with their full SQL text and most recently used plan."""
    base_cols = ["server", "rank", "sql_id", "elapsed_min", "executions"]
    return (
        top_statements.select(base_cols)
        .join(_plan_summaries(fleet), STATEMENT_KEY, "left")
        .join(statement_text(fleet), STATEMENT_KEY, "left")
        .join(plan_text(fleet), PLAN_KEY, "left")
        .select(*base_cols, "sql_text", "plans", "plan_hash_value", "plan")
        .fillna({"plans": 0})
    )


def fleet_overview(
    fleet: Fleet, peak_activity: DataFrame, top_statements: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per registered server with status, uptime, top wait class and top statement."""
    top_wait_class = top_n(
        peak_activity, ["server"], [F.desc("peak_sessions"), "wait_class"], 1
    )
    return _left_join_on_server(
        server_status(fleet).select("server", "version", "error_message"),
        uptime(fleet, as_of).filter("is_current").select("server", "uptime_days"),
        timed_snapshots(fleet)
        .groupBy("server")
        .agg(F.max("time").alias("last_snapshot_time")),
        top_wait_class.select(
            "server", F.col("wait_class").alias("top_wait_class"), "peak_sessions"
        ),
        top_statements.filter(F.col("rank") == 1).select(
            "server",
            F.col("sql_id").alias("top_sql_id"),
            F.col("elapsed_min").alias("top_elapsed_min"),
        ),
    )
