"""Ranking within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName
from snaptally.functions.numbers import ratio, decimal_sum
from snaptally.scratch import materialize


def latest_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values in each group. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*group_cols, *order_cols)]
    latest_df = df.groupBy(*group_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return latest_df.select(*group_cols, "winner.*").select(df.columns)


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    ``order_cols`` must define a total order. Spark applies limits of up to 1,000 in each task
    before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    if not group_cols:
        df = df.orderBy(*order_cols).limit(n)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_with_share(
    totals_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    value_col: str,
    n: int,
) -> DataFrame:
    """Return each group's top ``n`` items by value, with their ``share`` of the group total.

    ``totals_df`` has one row per group and item. Ties are broken by ascending ``item_col``. The
    group total is included as an extra row that ranks first, so the input is computed only once.
    """
    dimension_cols = [name for name in totals_df.columns if name != value_col]
    rollup_df = totals_df.groupingSets(
        [dimension_cols, list(group_cols)], *dimension_cols
    ).agg(decimal_sum(value_col).alias(value_col), F.grouping(item_col).alias("is_sum"))
    ranked_df = top_n(
        rollup_df, group_cols, [F.desc("is_sum"), F.desc(value_col), item_col], n + 1
    )
    group_sum = F.first(value_col).over(Window.partitionBy(*group_cols).orderBy("rank"))
    return ranked_df.select(
        *dimension_cols,
        F.when(F.col("is_sum") == 0, F.col(value_col))
        .cast(totals_df.schema[value_col].dataType)
        .alias(value_col),
        (F.col("rank") - 1).alias("rank"),
        ratio(value_col, group_sum).alias("share"),
    ).filter(F.col("rank") > 0)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    Range partitioning spreads a skewed group over many partitions, and only the per-partition row
    counts go to a single task. The partitions are materialized because a retry would sample
    different range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            *group_cols,
            "slice",
            (preceding_count + 1 - F.col("first_serial")).alias("offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return partitioned_df.join(offsets_df, [*group_cols, "slice"]).select(
        *df.columns, (F.col("serial") + F.col("offset")).alias("position"), "group_size"
    )
