"""Rankings of the most expensive statements by server, resource, peak interval and fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import MICROS_PER_MILLI, MICROS_PER_MINUTE, day_of
from snaptally.functions.numbers import (
    bucketize,
    in_units,
    integer_divide,
    ratio,
    to_wide_decimal,
    decimal_sum,
)
from snaptally.model import INSTANCE_KEY, SNAPSHOT_KEY, STATEMENT_KEY
from snaptally.operators.intervals import with_snapshot
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.ranking import top_n, top_n_with_share, with_row_number
from snaptally.operators.statement_reports import WORKLOAD_METRICS, aggregate_workload
from snaptally.operators.statements import has_timed_executions, was_executed
from snaptally.period import Period

TOP_STATEMENTS = 100

# Alert band boundaries, in executions per hour.
HOURLY_RATE_BANDS = (60, 3_600, 36_000, 360_000)

RESOURCES = ["cpu_time", "buffer_gets", "disk_reads", "executions", "parse_calls"]


def top_statements(
    deltas_df: DataFrame,
    period: Period,
    n: int = TOP_STATEMENTS,
    unknown_time_first: bool = False,
) -> DataFrame:
    """Return each server's top ``n`` statements by elapsed time in the period.

    ``display_order`` ranks the same rows by descending execution count for presentation.
    """
    statement_cols = ["sql_id", "old_hash_value", "command_name", "text_subset"]
    totals_df = aggregate_workload(
        deltas_df.filter(was_executed() & period.contains()),
        ["server", *statement_cols],
    )
    sort_desc = F.desc_nulls_first if unknown_time_first else F.desc_nulls_last
    display_window = Window.partitionBy("server").orderBy(F.desc("executions"), "rank")
    return top_n(
        totals_df, ["server"], [sort_desc("elapsed_time"), *statement_cols], n
    ).select(
        "server",
        "rank",
        "sql_id",
        "old_hash_value",
        "command_name",
        F.coalesce("text_subset", "command_name").alias("label"),
        in_units("elapsed_time", MICROS_PER_MINUTE).alias("elapsed_min"),
        *WORKLOAD_METRICS,
        bucketize("exec_per_hour", HOURLY_RATE_BANDS).alias("rate_band"),
        F.row_number().over(display_window).alias("display_order"),
    )


def top_statements_by_resource(
    deltas_df: DataFrame, period: Period, n: int = TOP_STATEMENTS
) -> DataFrame:
    """Return the top ``n`` statements per server and resource, with their share of total usage."""
    totals_df = (
        deltas_df.filter(was_executed() & period.contains())
        .groupBy(*STATEMENT_KEY)
        .agg(*[F.sum(name).alias(name) for name in RESOURCES])
        .unpivot(STATEMENT_KEY, RESOURCES, "resource", "total")
        .filter(F.col("total") > 0)
    )
    ranked_df = top_n_with_share(
        totals_df, ["server", "resource"], "sql_id", "total", n
    )
    return ranked_df.select("server", "resource", "rank", "sql_id", "total", "share")


def _top_by_elapsed_time(
    deltas_df: DataFrame, group_cols: list[str], n: int
) -> DataFrame:
    totals_df = (
        deltas_df.filter(has_timed_executions())
        .groupBy(*group_cols, "sql_id")
        .agg(
            F.sum("executions").alias("executions"),
            F.sum("elapsed_time").alias("elapsed_us"),
        )
    )
    return top_n(totals_df, group_cols, [F.desc("elapsed_us"), "sql_id"], n)


def daily_top_statements(deltas_df: DataFrame, n: int = TOP_STATEMENTS) -> DataFrame:
    """Return the top ``n`` statements by elapsed time per server and UTC day."""
    ranked_df = _top_by_elapsed_time(
        deltas_df.withColumn("day", day_of()), ["server", "day"], n
    )
    return ranked_df.select(
        "server", "day", "rank", "sql_id", "executions", "elapsed_us"
    )


def peak_interval_statements(
    deltas_df: DataFrame, loads_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` statements by elapsed time in each instance's daily peak interval."""
    daily_loads_df = loads_df.select(*SNAPSHOT_KEY, day_of(), "sessions")
    peaks_df = top_n(
        daily_loads_df, [*INSTANCE_KEY, "day"], [F.desc("sessions"), "snap_id"], 1
    ).drop("rank")
    return _top_by_elapsed_time(
        with_snapshot(deltas_df, peaks_df), peaks_df.columns, n
    ).select(
        *INSTANCE_KEY,
        "day",
        "rank",
        "snap_id",
        "sessions",
        "sql_id",
        "executions",
        "elapsed_us",
    )


def _totals_per_server(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.filter(has_timed_executions())
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sum("executions").alias("executions"),
            decimal_sum("elapsed_time").alias("elapsed_us"),
        )
    )


def fleet_top_statements(deltas_df: DataFrame, n: int = TOP_STATEMENTS) -> DataFrame:
    """Return the fleet's top ``n`` statements by elapsed time, each with its top server."""
    top_server = F.min(F.struct(-F.col("elapsed_us"), "server"))["server"]
    totals_df = (
        _totals_per_server(deltas_df)
        .groupBy("sql_id")
        .agg(
            F.count("*").alias("servers"),
            F.sum("executions").alias("executions"),
            F.sum("elapsed_us").alias("elapsed_us"),
            top_server.alias("top_server"),
        )
    )
    return top_n_with_share(totals_df, [], "sql_id", "elapsed_us", n).select(
        "rank",
        "sql_id",
        "servers",
        "executions",
        in_units("elapsed_us", MICROS_PER_MINUTE).alias("elapsed_min"),
        "share",
        "top_server",
    )


def statement_server_outliers(deltas_df: DataFrame, min_servers: int = 3) -> DataFrame:
    """Return statement latency per server, flagging values above twice the statement's median.

    Only statements that ran on at least ``min_servers`` servers are included. A statement can run
    on every server in the fleet, so its median is computed with a distributed sort.
    """
    timings_df = _totals_per_server(deltas_df).withColumn(
        "us", ratio("elapsed_us", "executions")
    )
    ranked_df = with_row_number(timings_df, ["sql_id"], ["us", "server"]).filter(
        F.col("group_size") >= min_servers
    )
    server_timing = F.struct("us", "elapsed_us", "executions")
    server_count = F.col("group_size")
    median_bounds_df = (
        ranked_df.filter(
            (2 * F.col("position")).between(server_count, server_count + 2)
        )
        .groupBy("sql_id")
        .agg(F.min(server_timing).alias("lower"), F.max(server_timing).alias("upper"))
    )
    lower, upper = F.col("lower"), F.col("upper")
    return join_skewed_aggregate(ranked_df, median_bounds_df, ["sql_id"]).select(
        "sql_id",
        "server",
        "executions",
        (F.col("us") / MICROS_PER_MILLI).alias("ms_per_exec"),
        ((lower["us"] + upper["us"]) / 2 / MICROS_PER_MILLI).alias("median_ms"),
        server_count.alias("servers"),
        _latency_exceeds_sum(server_timing, lower, upper).alias("outlier"),
    )


def _latency_exceeds_sum(server_timing: Column, lower: Column, upper: Column) -> Column:
    """Check whether one latency exceeds the sum of two others, using exact rational arithmetic.

    Integer quotients and remainders are compared separately, which keeps the cross products within
    38 digits for up to a trillion executions. On overflow, it falls back to comparing doubles.
    """
    timings = (server_timing, lower, upper)
    n, n1, n2 = [to_wide_decimal(timing["executions"]) for timing in timings]
    q, q1, q2 = [
        integer_divide(timing["elapsed_us"], timing["executions"]) for timing in timings
    ]
    r, r1, r2 = [timing["elapsed_us"] % timing["executions"] for timing in timings]
    quotient_diff = F.greatest(F.lit(-1), F.least(q - q1 - q2, F.lit(2)))
    mul = F.try_multiply
    exact_result = mul(quotient_diff * n + r, mul(n1, n2)) > mul(
        n, F.try_add(mul(r1, n2), mul(r2, n1))
    )
    return F.coalesce(exact_result, server_timing["us"] > lower["us"] + upper["us"])
