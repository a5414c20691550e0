"""Reports on SQL statement workload and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.operators import (
    counter_health,
    drilldowns,
    load,
    models,
    sketches,
    statements,
    texts,
)
from snaptally.operators import statement_rankings as rankings
from snaptally.operators import statement_reports as reports
from snaptally.period import Period
from snaptally.plans.defaults import (
    DETAIL_SQL_ID,
    LAST_30_DAYS,
    LAST_DAY,
    LAST_SIX_MONTHS,
)
from snaptally.plans.inputs import ReportInputs, Source, open_fleet
from snaptally.sources.datasets import STATEMENT_DATASET
from snaptally.sources.fleet import Servers

ROLLUP_DATASET = "daily_statement_rollup"
SKETCH_DATASET = "daily_statement_sketches"


def _get_statement_deltas(
    inputs: ReportInputs, period: Period, sql_id: str | None
) -> DataFrame:
    deltas = inputs.of_statement(sql_id).cursor_deltas(period)
    return deltas if sql_id is None else deltas.filter(F.col("sql_id") == sql_id)


def statement_deltas(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compute per-interval deltas for every cursor and store them by day and server.

    If ``period`` is given, only the days it overlaps are recomputed and replaced.
    """
    return (
        ReportInputs(spark, source, servers)
        .derive(STATEMENT_DATASET, store, period)
        .drop("day")
    )


def statement_deltas_literal(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compute per-interval cursor deltas without correcting for restarts and reloads."""
    return statements.statement_deltas_literal(open_fleet(spark, source, servers))


def execution_rate(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    tag: str | None = None,
) -> DataFrame:
    """Compute executions per second by command type over the last two dates of the period."""
    deltas = ReportInputs(spark, source, servers, tag).statement_deltas(period.recent())
    return reports.execution_rate(deltas, period)


def peak_execution_rate(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_30_DAYS,
    tag: str | None = None,
) -> DataFrame:
    """Return the recent peak execution rate and its alert band per server and command."""
    return reports.peak_execution_rate(
        execution_rate(spark, source, servers, period, tag)
    )


def top_statements(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_DAY,
    tag: str | None = None,
) -> DataFrame:
    """Return each server's 100 most expensive statements, with rates and per-execution metrics."""
    deltas = ReportInputs(spark, source, servers, tag).statement_deltas(period)
    return rankings.top_statements(deltas, period)


def top_statements_literal(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_DAY,
) -> DataFrame:
    """Return the top 100 statements from uncorrected deltas, ranking null elapsed times first."""
    deltas = statement_deltas_literal(spark, source, servers)
    return rankings.top_statements(deltas, period, unknown_time_first=True)


def top_statement_drilldown(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_DAY,
) -> DataFrame:
    """Return each server's top 100 statements with their full text and latest plan."""
    top_df = top_statements(spark, source, servers, period)
    return drilldowns.top_statement_drilldown(
        top_df, open_fleet(spark, source, servers)
    )


def top_statements_by_resource(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_DAY,
) -> DataFrame:
    """Return each server's top 100 by CPU, memory reads, disk reads, executions and parses."""
    deltas = ReportInputs(spark, source, servers).cursor_deltas(period)
    return rankings.top_statements_by_resource(deltas, period)


def fleet_top_statements(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the top 100 statements by elapsed time across all servers."""
    return rankings.fleet_top_statements(
        ReportInputs(spark, source, servers).cursor_deltas()
    )


def peak_interval_statements(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Return the top five statements in each instance's daily peak interval."""
    inputs = ReportInputs(spark, source, servers)
    return rankings.peak_interval_statements(inputs.cursor_deltas(), inputs.loads())


def statement_server_outliers(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compare widely used statements across servers and flag high-latency outliers."""
    return rankings.statement_server_outliers(
        ReportInputs(spark, source, servers).cursor_deltas()
    )


def statement_header(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_SIX_MONTHS,
    sql_id: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Return the hashes and text prefix that identify each statement on each server."""
    deltas = _get_statement_deltas(
        ReportInputs(spark, source, servers, tag), period, sql_id
    )
    return reports.statement_header(deltas, period)


def statement_profile(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_SIX_MONTHS,
    sql_id: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Compute totals, rates and per-execution metrics for each statement on each server."""
    deltas = _get_statement_deltas(
        ReportInputs(spark, source, servers, tag), period, sql_id
    )
    return reports.statement_profile(deltas, period)


def statement_history(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_SIX_MONTHS,
    sql_id: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Return each statement's per-interval metrics, numbered from newest to oldest."""
    deltas = _get_statement_deltas(
        ReportInputs(spark, source, servers, tag), period, sql_id
    )
    return reports.statement_history(deltas, period)


def statement_detail(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_SIX_MONTHS,
    sql_id: str = DETAIL_SQL_ID,
) -> DataFrame:
    """Return one statement's totals, text and plans for every registered server."""
    inputs = ReportInputs(spark, source, servers).of_statement(sql_id)
    return drilldowns.statement_detail(
        inputs.cursor_deltas(period), inputs.fleet, sql_id, period
    )


def daily_statement_rollup(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period | None = None,
    store: str | None = None,
) -> DataFrame:
    """Store daily totals per statement. If ``period`` is given, replace only overlapping days."""
    inputs = ReportInputs(spark, source, servers)
    rollup = reports.daily_statement_rollup(inputs.wide_cursor_deltas(period))
    return inputs.save(ROLLUP_DATASET, rollup, store, period, grouped=True)


def module_workload(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Aggregate daily workload by server and client module."""
    return reports.module_workload(ReportInputs(spark, source, servers).cursor_deltas())


def period_comparison(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period = LAST_DAY,
) -> DataFrame:
    """Report statements that appeared, disappeared or grew relative to the preceding period."""
    span = Period(period.preceding().start, period.end)
    return reports.period_comparison(
        ReportInputs(spark, source, servers).cursor_deltas(span), period
    )


def captured_time_share(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Compute the share of each instance's daily database time spent in captured statements."""
    inputs = ReportInputs(spark, source, servers)
    db_time = load.daily_db_time(load.statistic_deltas(inputs.fleet))
    return reports.captured_time_share(inputs.cursor_deltas(), db_time)


def cursor_churn(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find statements with excessive cursor reloads, invalidations or parses."""
    return counter_health.cursor_churn(open_fleet(spark, source, servers))


def statement_cost_model(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Estimate each server's cost per memory read and disk read by fitting to elapsed times."""
    return models.statement_cost_model(
        ReportInputs(spark, source, servers).cursor_deltas()
    )


def approx_latency_percentiles(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Estimate each statement's typical and tail execution latency across the fleet."""
    return sketches.latency_percentiles(
        ReportInputs(spark, source, servers).cursor_deltas()
    )


def approx_distinct_statements(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    period: Period | None = None,
    store: str | None = None,
) -> DataFrame:
    """Store statement sketches per server and day, and estimate distinct counts from them.

    Statements added to a sketch before a purge are still counted after it.
    """
    inputs = ReportInputs(spark, source, servers)
    daily = sketches.daily_statement_sketches(inputs.fleet)
    purges = inputs.fleet.purges
    if purges is not None and source.dataset(SKETCH_DATASET).exists():
        daily = sketches.merge_purged_day_sketches(
            daily, source.read_dataset(SKETCH_DATASET), purges
        )
    return sketches.distinct_statements(
        inputs.save(SKETCH_DATASET, daily, store, period)
    )


def statement_text_pieces(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Return each statement's text fragments in display order, with their last-seen times."""
    return texts.statement_text_pieces(
        open_fleet(spark, source, servers).for_statement(sql_id)
    )


def statement_text(
    spark: SparkSession,
    source: Source,
    servers: Servers = None,
    sql_id: str | None = None,
) -> DataFrame:
    """Reassemble the full text of each statement and indicate whether it is complete."""
    return texts.statement_text(
        open_fleet(spark, source, servers).for_statement(sql_id)
    )


def unshared_statement_families(
    spark: SparkSession, source: Source, servers: Servers = None
) -> DataFrame:
    """Find statements that pollute the cache by using literals instead of bind variables."""
    return texts.unshared_statement_families(statement_text(spark, source, servers))
