"""Reports on system statistics and on instance and host load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snaptally.operators import incidents, load, models, sketches
from snaptally.plans.defaults import LAST_DAY
from snaptally.plans.inputs import ReportInputs, Source, open_fleet
from snaptally.sources.fleet import Servers


def statistic_deltas(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compute the per-interval delta and rate of every system statistic."""
    deltas = load.statistic_deltas(open_fleet(spark, source, servers))
    return deltas.select(load.STATISTIC_DELTA_COLUMNS)


def load_episodes(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find contiguous periods in which an instance had more than four active sessions."""
    return load.load_episodes(ReportInputs(spark, source, servers).loads())


def cluster_balance(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Break down each clustered database's daily database time by instance."""
    return load.cluster_balance(
        load.statistic_deltas(open_fleet(spark, source, servers))
    )


def host_load(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Aggregate daily CPU and database time across all instances on each host."""
    fleet = open_fleet(spark, source, servers)
    return load.host_load(load.statistic_deltas(fleet), fleet)


def approx_load_percentiles(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Estimate typical and near-peak load per server and fleet-wide, for capacity planning."""
    return sketches.load_percentiles(ReportInputs(spark, source, servers).loads())


def load_forecast(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    cutoff: datetime = LAST_DAY.start,
) -> DataFrame:
    """Compare each instance's load after ``cutoff`` to a forecast from prior daily seasonality."""
    inputs = ReportInputs(spark, source, servers)
    return models.load_forecast(inputs.loads(), inputs.fleet, cutoff)


def incident_diagnosis(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return each load spike with its contributing waits, statements, plan changes and restarts."""
    return incidents.incident_diagnosis(open_fleet(spark, source, servers))
