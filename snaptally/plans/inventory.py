"""Reports on fleet inventory, instance runs and monitoring health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snaptally.operators import (
    activity_reports,
    counter_health,
    drilldowns,
    intervals,
    inventory,
)
from snaptally.operators.statement_rankings import top_statements
from snaptally.period import Period
from snaptally.plans.defaults import LAST_30_DAYS, UPTIME_AS_OF
from snaptally.plans.inputs import ReportInputs, Source, open_fleet
from snaptally.sources.fleet import Servers


def server_status(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return each registered server's latest run, or the error that prevents reading it."""
    return inventory.server_status(open_fleet(spark, source, servers))


def server_datasets(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """List the raw tables supplied by each registered server."""
    return inventory.server_datasets(open_fleet(spark, source, servers))


def server_tags(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """List the version and platform tags available for filtering servers."""
    return inventory.server_tags(server_status(spark, source, servers))


def servers_by_tag(
    spark: SparkSession, source: Source, servers: Servers = None, tag: str | None = None
) -> DataFrame:
    """List the servers currently running each version and platform."""
    return inventory.servers_by_tag(server_status(spark, source, servers), tag)


def instance_history(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the run history of each server's connected instance."""
    return inventory.instance_history(open_fleet(spark, source, servers))


def all_instances(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the startups of all instances as a time series."""
    return inventory.all_instances(open_fleet(spark, source, servers))


def uptime(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    as_of: datetime = UPTIME_AS_OF,
) -> DataFrame:
    """Compute the number of days between startups for each connected instance."""
    return inventory.uptime(open_fleet(spark, source, servers), as_of)


def uptime_literal(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    as_of: datetime = UPTIME_AS_OF,
) -> DataFrame:
    """Compute uptime in whole days, with startup times truncated to local dates."""
    return inventory.uptime_literal(open_fleet(spark, source, servers), as_of)


def version_history(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the version, platform and host history of each instance."""
    return inventory.version_history(open_fleet(spark, source, servers))


def restart_downtime(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compute an upper bound on the downtime before each restart."""
    return inventory.restart_downtime(open_fleet(spark, source, servers))


def shared_host_groups(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Group servers connected by shared hosts to show which ones a host problem could affect."""
    return inventory.shared_host_groups(open_fleet(spark, source, servers))


def snapshot_intervals(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return each snapshot's UTC time and interval, flagging restarts and clock anomalies."""
    intervals_df = intervals.snapshot_intervals(open_fleet(spark, source, servers))
    return intervals_df.select(intervals.INTERVAL_COLUMNS)


def snapshot_gaps(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find monitoring gaps: snapshot intervals much longer than usual for the instance."""
    return intervals.snapshot_gaps(open_fleet(spark, source, servers))


def collection_lag(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Measure ingestion lag per server, showing slow collectors and how long to await late data."""
    return intervals.collection_lag(open_fleet(spark, source, servers))


def counter_resets(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find counter resets within a run. Work between the previous sample and a reset is lost."""
    return counter_health.counter_resets(open_fleet(spark, source, servers))


def fleet_overview(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    as_of: datetime = UPTIME_AS_OF,
) -> DataFrame:
    """Summarize each server's health, uptime, top wait class and top statement.

    The wait class is ranked over the whole period and the statement over its last day.
    """
    inputs = ReportInputs(spark, source, servers)
    last_day = Period.ending(period.end, days=1)
    wait_class_df = activity_reports.activity_by_wait_class(
        inputs.activity(period), period
    )
    top_statement_df = top_statements(inputs.statement_deltas(last_day), last_day, n=1)
    return drilldowns.fleet_overview(
        inputs.fleet,
        activity_reports.peak_activity(wait_class_df),
        top_statement_df,
        as_of,
    )
