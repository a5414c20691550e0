"""Statement totals, rates and history, computed from statement deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    day_of,
    timestamp_ntz_literal,
)
from snaptally.functions.numbers import (
    bucketize,
    in_units,
    ratio,
    rounded_ratio,
    to_wide_decimal,
    decimal_sum,
)
from snaptally.model import (
    CURSOR_SAMPLE_KEY,
    INSTANCE_KEY,
    STATEMENT_KEY,
    STATEMENT_COUNTERS,
    UNKNOWN,
)
from snaptally.operators.lanes import get_salt_columns
from snaptally.operators.statements import was_executed
from snaptally.partitioning import (
    repartition_for_join,
    repartition_aggregate,
    estimate_task_count,
)
from snaptally.period import Period
from snaptally.scratch import materialize

# Alert band thresholds for executions per second and rows per execution.
EXECUTION_RATE_BANDS = (50, 200, 1_000)
ROWS_PER_EXECUTION_BANDS = (1, 50, 100)

WORKLOAD_METRICS = [
    "executions",
    "exec_per_hour",
    "rows_per_exec",
    "gets_per_exec",
    "disk_per_exec",
    "rows_per_fetch",
]


def aggregate_workload(deltas: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute total ``elapsed_time`` and the :data:`WORKLOAD_METRICS` for each group.

    Only intervals with executions are included, once per cursor, so ``exec_per_hour`` is the rate
    of a single active cursor. Groups with no executions have a ``samples`` count and null metrics.
    """

    def when_executed(name: str) -> Column:
        return F.when(was_executed(), F.col(name))

    sum_cols = [
        "elapsed_time",
        "elapsed_s",
        "rows_processed",
        "buffer_gets",
        "disk_reads",
        "fetches",
    ]
    return (
        deltas.groupBy(*group_cols)
        .agg(
            F.count("*").alias("samples"),
            F.sum(when_executed("executions")).alias("executions"),
            *[decimal_sum(when_executed(name)).alias(name) for name in sum_cols],
        )
        .withColumns(
            {
                "exec_per_hour": rounded_ratio(
                    to_wide_decimal("executions") * SECONDS_PER_HOUR, "elapsed_s"
                ),
                "rows_per_exec": rounded_ratio("rows_processed", "executions"),
                "gets_per_exec": rounded_ratio("buffer_gets", "executions"),
                "disk_per_exec": rounded_ratio("disk_reads", "executions"),
                "rows_per_fetch": rounded_ratio("rows_processed", "fetches"),
            }
        )
    )


def execution_rate(deltas: DataFrame, period: Period) -> DataFrame:
    """Compute executions per second by server, time and command, keeping rates above one.

    Only the last two calendar days of the period are included.
    """
    return (
        deltas.filter(was_executed() & period.recent().contains())
        .groupBy("server", "time", "command_name")
        .agg(
            F.sum("executions").alias("executions"),
            F.max("elapsed_s").alias("elapsed_s"),
        )
        .filter(F.col("executions") > F.col("elapsed_s"))
        .withColumn("exec_per_s", rounded_ratio("executions", "elapsed_s"))
        .drop("executions", "elapsed_s")
    )


def peak_execution_rate(rates: DataFrame) -> DataFrame:
    """Return the peak :func:`execution_rate` and its alert band per server and command."""
    return (
        rates.groupBy("server", "command_name")
        .agg(F.max("exec_per_s").alias("peak_exec_per_s"))
        .withColumn("band", bucketize("peak_exec_per_s", EXECUTION_RATE_BANDS))
    )


def statement_header(deltas: DataFrame, period: Period) -> DataFrame:
    """Identify each statement by its row with the lowest ``snap_id`` in the period."""
    return (
        deltas.filter(period.contains())
        .groupBy(*STATEMENT_KEY)
        .agg(F.min(F.struct("snap_id", "old_hash_value", "text_subset")).alias("first"))
        .select(
            *STATEMENT_KEY, "first.old_hash_value", "first.text_subset", "first.snap_id"
        )
    )


def statement_profile(deltas: DataFrame, period: Period) -> DataFrame:
    """Compute each statement's totals, rates and per-execution metrics over the period."""
    return aggregate_workload(
        deltas.filter(was_executed() & period.contains()), STATEMENT_KEY
    ).select(
        *STATEMENT_KEY,
        in_units("elapsed_time", MICROS_PER_MILLI).alias("elapsed_ms"),
        *WORKLOAD_METRICS,
        bucketize("rows_per_exec", ROWS_PER_EXECUTION_BANDS).alias("rows_band"),
    )


def statement_history(deltas: DataFrame, period: Period) -> DataFrame:
    """Return the period's deltas with ``recency``, a dense rank by descending time per statement.

    To avoid skew from statements that dominate the fleet's history, timestamps are ranked within
    each day and only the daily counts are combined in a single task. The deltas are materialized
    so they are computed once.
    """
    metric_cols = [
        "executions",
        "rows_processed",
        "buffer_gets",
        "disk_reads",
        "fetches",
    ]
    period_deltas = materialize(
        deltas.filter(period.contains()).select(
            *CURSOR_SAMPLE_KEY, "time", *metric_cols
        )
    )
    daily_times = period_deltas.groupBy(*STATEMENT_KEY, day_of()).agg(
        F.collect_set("time").alias("times")
    )
    day_desc_window = Window.partitionBy(*STATEMENT_KEY).orderBy(F.desc("day"))
    cumulative_counts = daily_times.withColumn(
        "times_from_day_on", F.sum(F.size("times")).over(day_desc_window)
    )
    ranked_times = cumulative_counts.select(
        *STATEMENT_KEY,
        "times_from_day_on",
        F.posexplode(F.sort_array("times")).alias("earlier_that_day", "time"),
    )
    recency = (F.col("times_from_day_on") - F.col("earlier_that_day")).cast("int")
    join_key = [*STATEMENT_KEY, "time"]
    return period_deltas.join(
        repartition_for_join(
            ranked_times, join_key, estimate_task_count(period_deltas)
        ),
        join_key,
    ).select(*CURSOR_SAMPLE_KEY, "time", recency.alias("recency"), *metric_cols)


def daily_statement_rollup(deltas: DataFrame) -> DataFrame:
    """Sum all counters by server, statement and the UTC day on which the interval ends.

    Daily cursor totals are pre-aggregated within each salt bucket. A single shuffle of those totals
    then covers the distinct cursor count, the final sums and the write.
    """
    group_key = ["server", "day", "sql_id"]
    sum_exprs = [F.sum(name).alias(name) for name in STATEMENT_COUNTERS]
    by_cursor_day = deltas.groupBy(
        *INSTANCE_KEY, *get_salt_columns(deltas), day_of(), "sql_id", "address"
    )
    cursor_totals = repartition_aggregate(
        by_cursor_day.agg(F.count("*").alias("samples"), *sum_exprs), group_key
    )
    return cursor_totals.groupBy(group_key).agg(
        F.sum("samples").alias("samples"),
        F.count_distinct("dbid", "instance_number", "address").alias("cursors"),
        *sum_exprs,
    )


def module_workload(deltas: DataFrame) -> DataFrame:
    """Aggregate statement workload by server, day and calling module."""
    return (
        deltas.filter(was_executed())
        .fillna({"module": UNKNOWN})
        .groupBy("server", day_of(), "module")
        .agg(
            F.count_distinct("sql_id").alias("statements"),
            *[
                F.sum(name).alias(name)
                for name in ("executions", "buffer_gets", "disk_reads")
            ],
            in_units(decimal_sum("cpu_time"), MICROS_PER_SECOND).alias("cpu_s"),
            in_units(decimal_sum("elapsed_time"), MICROS_PER_SECOND).alias("busy_s"),
        )
    )


def period_comparison(deltas: DataFrame, period: Period) -> DataFrame:
    """Compare each statement's workload in the period with the preceding period of equal length.

    An interval that ends exactly at the start of a period is excluded from that period.
    """
    time = F.col("time")
    in_either_period = (time > timestamp_ntz_literal(period.preceding().start)) & (
        time <= timestamp_ntz_literal(period.end)
    )
    is_current = time > timestamp_ntz_literal(period.start)

    def sum_if(counter: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(counter))), F.lit(0))

    presence = (
        F.when(F.every(is_current), "new")
        .when(F.every(~is_current), "gone")
        .otherwise("both")
    )
    elapsed_before = sum_if("elapsed_time", ~is_current)
    elapsed_after = sum_if("elapsed_time", is_current)
    return (
        deltas.filter(was_executed() & in_either_period)
        .groupBy(*STATEMENT_KEY)
        .agg(
            sum_if("executions", ~is_current).alias("executions_before"),
            sum_if("executions", is_current).alias("executions_after"),
            elapsed_before.alias("elapsed_us_before"),
            elapsed_after.alias("elapsed_us_after"),
            (elapsed_after - elapsed_before).alias("elapsed_us_change"),
            presence.alias("presence"),
        )
    )


def captured_time_share(deltas: DataFrame, daily_db_time: DataFrame) -> DataFrame:
    """Compute the share of each instance's daily database time spent in captured statements.

    The share can exceed 1, because a statement's delta may span missed snapshots.
    """
    statement_time = (
        deltas.filter(was_executed())
        .groupBy(*INSTANCE_KEY, day_of())
        .agg(
            in_units(decimal_sum("elapsed_time"), MICROS_PER_SECOND).alias(
                "statement_s"
            )
        )
    )
    return (
        daily_db_time.join(statement_time, [*INSTANCE_KEY, "day"], "left")
        .fillna({"statement_s": 0.0})
        .withColumn("share", ratio("statement_s", "db_time_s"))
    )
