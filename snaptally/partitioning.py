"""Scale the number of shuffle partitions with input size.

A session has a fixed number of shuffle partitions, which adaptive query execution (AQE) coalesces
by compressed size. Samples are many times larger in memory, so as the fleet grows every sort would
spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snaptally.functions import ColumnOrName

# Rows times columns. Sorting this many values takes about 100 MB per task.
VALUES_PER_TASK = 6_000_000

# Inputs up to this size are too small to justify a count job.
SMALL_INPUT_BYTES = 16 * 2**20

# Input bytes per initial shuffle partition of an aggregate.
INPUT_BYTES_PER_PART = 16 * 2**20

_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the stored size of all sources of ``rows`` before filtering. Databases count as 0."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_task_count(*dfs: DataFrame, width: int | None = None) -> int:
    """Estimate the tasks needed to fit all ``dfs`` in memory, with ``width`` columns per row.

    Large inputs are counted eagerly, so they should be plain scans or cached.
    """
    if sum(map(input_bytes, dfs)) <= SMALL_INPUT_BYTES:
        return 1
    return task_count_for_values(
        sum(df.count() * (width or len(df.columns)) for df in dfs)
    )


def task_count_for_values(value_count: int) -> int:
    """Return the number of tasks needed to fit ``value_count`` values in memory."""
    return math.ceil(value_count / VALUES_PER_TASK)


def partitioned(rows: DataFrame, key: Sequence[ColumnOrName], tasks: int) -> DataFrame:
    """Repartition by ``key`` into ``tasks`` partitions, or the session default if it suffices."""
    if _has_enough_partitions(rows.sparkSession, tasks):
        return rows.repartition(*key)
    return rows.repartition(tasks, *key)


def repartition_for_join(
    rows: DataFrame, key: Sequence[ColumnOrName], tasks: int
) -> DataFrame:
    """Repartition one side of a join on ``key`` so that it runs in at least ``tasks`` tasks.

    Spark shuffles the other side to match, but overrides partition counts below the session's.
    """
    if _has_enough_partitions(rows.sparkSession, tasks):
        return rows
    return rows.repartition(
        max(tasks, _get_shuffle_partitions(rows.sparkSession)), *key
    )


def repartition_aggregate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebalance an aggregate by ``key`` into partitions of bounded size, without a costly count.

    The partition count is overestimated from the input size, and AQE coalesces small partitions.
    """
    num_partitions = math.ceil(input_bytes(df) / INPUT_BYTES_PER_PART)
    return df.hint(
        "rebalance", max(num_partitions, _get_shuffle_partitions(df.sparkSession)), *key
    )


def _has_enough_partitions(spark: SparkSession, tasks: int) -> bool:
    """Check if a default shuffle covers ``tasks``. AQE coalesces to about one partition per core."""
    return tasks <= min(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
