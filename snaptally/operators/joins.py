"""Helpers for joining on skewed keys and pruning rows before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.model import INSTANCE_KEY

# Number of hash buckets. One value per bucket is small enough to broadcast at any fleet size.
INSTANCE_GROUPS = 2**18


def join_skewed_aggregate(
    df: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on the same key, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The join would otherwise reuse the aggregate's partitioning, so the aggregate is rebalanced first.
    """
    return df.join(aggregated.hint("rebalance"), list(key), how)


def with_snap_id_lower_bound(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``floor``, a lower bound on the instance's ``snap_id`` values in ``changes``.

    A null bound means the instance has no changes. The bounds are broadcast to avoid shuffling
    ``df``. Instances in the same hash bucket share the bucket's minimum.
    """
    bucket = F.pmod(F.xxhash64(*INSTANCE_KEY), F.lit(INSTANCE_GROUPS)).alias(
        "instance_group"
    )
    lower_bounds = F.broadcast(
        changes.groupBy(bucket).agg(F.min("snap_id").alias("floor"))
    )
    return (
        df.select("*", bucket)
        .join(lower_bounds, "instance_group", "left")
        .drop("instance_group")
    )
