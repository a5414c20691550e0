"""Deduplication of polled rows, so repeated and late-arriving rows are stored exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import day_of
from snaptally.model import INSTANCE_KEY
from snaptally.operators.lanes import (
    SALT_COLUMN,
    repartition_by_instance,
    repartition_and_join,
)
from snaptally.period import Period
from snaptally.scratch import materialize
from snaptally.sources.table import StoredTable


def exclude_stored_keys(
    incoming_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not already stored, using a null-safe anti join."""
    return incoming_df.join(
        stored_df,
        [incoming_df[name].eqNullSafe(stored_df[name]) for name in key],
        "left_anti",
    )


def filter_to_snapshot_range(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter stored rows to each instance's ``snap_id`` range in ``incoming_df``.

    Files of older snapshots are skipped, and other out-of-range rows are dropped before a shuffle.
    """
    bound_exprs = F.min("snap_id").alias("first_snap_id"), F.max("snap_id").alias(
        "last_snap_id"
    )
    ranges_df = materialize(incoming_df.groupBy(*INSTANCE_KEY).agg(*bound_exprs))
    (min_snap_id,) = ranges_df.agg(F.min("first_snap_id")).first()
    in_range = stored_df["snap_id"].between(
        ranges_df["first_snap_id"], ranges_df["last_snap_id"]
    )
    join_conditions = [
        in_range,
        *[stored_df[name] == ranges_df[name] for name in INSTANCE_KEY],
    ]
    return stored_df.filter(F.col("snap_id") >= F.lit(min_snap_id)).join(
        ranges_df, join_conditions, "left_semi"
    )


def with_arrival_day(df: DataFrame) -> DataFrame:
    """Add the ``day`` partition column, derived from ``collected_at``."""
    return df.withColumn("day", day_of("collected_at"))


def read_arrival_window(incoming_df: DataFrame, table: StoredTable) -> DataFrame:
    """Read the stored rows within the ``collected_at`` range of ``incoming_df``."""
    start, end = incoming_df.agg(F.min("collected_at"), F.max("collected_at")).first()
    if start is None:
        return table.read().limit(0)
    period = Period(start, end)
    return table.read().filter(period.touches("day") & period.contains("collected_at"))


def deduplicate_arrivals(
    incoming_df: DataFrame, table: StoredTable, key: Sequence[str]
) -> DataFrame:
    """Return distinct incoming rows not in ``table``, partitioned by instance and ready to append.

    Duplicates keep their original ``collected_at``, so only that time range of the table is
    scanned. This needs neither streaming state nor a watermark, which would drop late rows.
    """
    if table.exists():
        new_df = repartition_and_join(
            incoming_df,
            read_arrival_window(incoming_df, table).select(*key),
            key,
            "left_anti",
        )
    else:
        new_df = repartition_by_instance(incoming_df)
    return with_arrival_day(new_df.distinct().drop(SALT_COLUMN))
