"""Reports that break down database time by wait event and wait class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snaptally.model import CPU_LABEL
from snaptally.operators import activity, activity_reports, models
from snaptally.period import Period
from snaptally.plans import inventory
from snaptally.plans.defaults import LAST_30_DAYS
from snaptally.plans.inputs import ReportInputs, Source, open_fleet
from snaptally.sources.datasets import ACTIVITY_DATASET
from snaptally.sources.fleet import Servers


def event_activity(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compute active sessions per interval and event, and store them by day and server.

    With a period, only the days that overlap it are recomputed and overwritten.
    """
    activity_df = ReportInputs(spark, source, servers).derive(
        ACTIVITY_DATASET, store, period
    )
    return activity_df.select(activity.ACTIVITY_COLUMNS)


def event_activity_literal(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return active sessions per interval and event, without correcting for restarts and gaps."""
    return activity.event_activity_literal(open_fleet(spark, source, servers))


def event_activity_by_host(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return active sessions per event with database and host names, in local time."""
    inputs = ReportInputs(spark, source, servers)
    return activity.event_activity_by_host(inputs.activity(), inputs.fleet)


def activity_by_wait_class(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    class_prefixes: Sequence[str] | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Build the main report: active sessions per server, time and wait class."""
    activity_df = ReportInputs(spark, source, servers, tag).activity(period)
    return activity_reports.activity_by_wait_class(activity_df, period, class_prefixes)


def activity_by_wait_class_literal(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    class_prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Build the main report from uncorrected activity, where CPU double-counts non-idle waits."""
    activity_df = event_activity_literal(spark, source, servers)
    return activity_reports.activity_by_wait_class(activity_df, period, class_prefixes)


def peak_activity(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    tag: str | None = None,
) -> DataFrame:
    """Return the peak activity and its timestamp per server and wait class."""
    class_activity = activity_by_wait_class(spark, source, servers, period, tag=tag)
    return activity_reports.peak_activity(class_activity)


def business_hours_activity(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
) -> DataFrame:
    """Return mean and peak activity during and outside local business hours."""
    class_activity = activity_by_wait_class(spark, source, servers, period)
    return activity_reports.business_hours_activity(
        class_activity, open_fleet(spark, source, servers)
    )


def cpu_activity_by_tag(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    tag: str | None = None,
) -> DataFrame:
    """Return daily CPU activity for each server version and platform."""
    cpu_activity = activity_by_wait_class(spark, source, servers, period, [CPU_LABEL])
    tagged_servers = inventory.servers_by_tag(spark, source, servers, tag)
    return activity_reports.activity_by_tag(cpu_activity, tagged_servers)


def hourly_activity(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Resample activity to UTC hours, so servers with different snapshot intervals can be summed."""
    return activity_reports.hourly_activity(
        ReportInputs(spark, source, servers).activity()
    )


def activity_subtotals(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Sum the fleet's database time for every combination of version, platform and wait class."""
    inputs = ReportInputs(spark, source, servers)
    return activity_reports.activity_subtotals(inputs.activity(), inputs.fleet)


def activity_anomalies(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find snapshots where a wait class's activity is far above the instance's baseline."""
    return activity_reports.activity_anomalies(
        ReportInputs(spark, source, servers).activity()
    )


def workload_clusters(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Group instances into four clusters by their distribution of time across wait classes."""
    return models.workload_clusters(ReportInputs(spark, source, servers).activity())


def wait_deltas(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return wait count, total and mean wait time per event and interval, with no noise floor."""
    return activity.wait_deltas(open_fleet(spark, source, servers))


def top_wait_events(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the top five events by wait time per server and day."""
    return activity_reports.top_wait_events(wait_deltas(spark, source, servers))
