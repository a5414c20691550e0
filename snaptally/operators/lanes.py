"""Salted partitioning that lets all processing of a sample table share one shuffle.

Deduplication, snapshot lookup, delta computation and writing by server all need related rows to be
co-located, and those rows always belong to one instance. Samples are therefore repartitioned by
instance once, and later steps only sort within partitions. An instance has a fixed set of events
and statistics but an unbounded number of cursors, so cursor rows are salted by a hash of the cursor
key. The partition count scales with the input size, so that the sorts stay in memory.

An aggregation or window needs no further shuffle if its key includes the instance key and
:func:`get_salt_columns`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.model import CURSOR_KEY, INSTANCE_KEY
from snaptally.partitioning import partitioned, estimate_task_count

SALT_COLUMN = "lane"
SALT_BUCKETS_PER_INSTANCE = 8


def get_salt_columns(df: DataFrame) -> list[str]:
    """Return a list containing the salt column, or an empty list if ``df`` is not salted."""
    return [SALT_COLUMN] if SALT_COLUMN in df.columns else []


def repartition_by_instance(df: DataFrame) -> DataFrame:
    """Repartition by instance, salting cursor-level rows with :data:`SALT_COLUMN`."""
    return _repartition_by_salted_key(_with_salt(df), estimate_task_count(df))


def repartition_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Sequence[str],
    how: str = "inner",
    sizing_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Repartition like :func:`repartition_by_instance` and join ``lookup_df`` in the same shuffle.

    The join is null-safe. ``join_key`` must include the instance key and be unique in
    ``lookup_df``. ``how`` is ``inner``, ``left`` or ``left_anti``. Lookup rows without cursor
    columns are replicated to every salt bucket. If ``df`` is expensive to count, pass its source
    DataFrames as ``sizing_dfs`` to estimate the partition count from them instead.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in join_key]
    num_partitions = estimate_task_count(
        *(sizing_dfs or [df]), width=len(df.columns) + len(lookup_cols)
    )
    df, lookup_df = _with_salt(df), _with_salt(lookup_df).withColumn(
        "is_fact", F.lit(True)
    )
    if get_salt_columns(df) and not get_salt_columns(lookup_df):
        lookup_df = lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.lit(list(range(SALT_BUCKETS_PER_INSTANCE))))
        )
    combined_df = _repartition_by_salted_key(
        df.unionByName(lookup_df, allowMissingColumns=True), num_partitions
    )
    combined_df = combined_df.withColumn(
        "key_hash", F.xxhash64(*join_key, *get_salt_columns(df))
    )
    lookup_first_window = (
        Window.partitionBy("key_hash", *join_key, *get_salt_columns(df))
        .orderBy(F.desc("is_fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    source_cols = {"has_fact": "is_fact", **{name: name for name in lookup_cols}}
    joined_df = combined_df.withColumns(
        {
            name: F.first(source).over(lookup_first_window)
            for name, source in source_cols.items()
        }
    )
    is_matched = F.isnotnull("has_fact")
    join_filter = {"inner": is_matched, "left": F.lit(True), "left_anti": ~is_matched}[
        how
    ]
    return joined_df.filter(F.isnull("is_fact") & join_filter).select(
        *df.columns, *lookup_cols
    )


def _with_salt(df: DataFrame) -> DataFrame:
    cursor_cols = [name for name in CURSOR_KEY if name in df.columns]
    if not cursor_cols:
        return df
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*cursor_cols), F.lit(SALT_BUCKETS_PER_INSTANCE))
    )


def _repartition_by_salted_key(df: DataFrame, num_partitions: int) -> DataFrame:
    return partitioned(df, [*INSTANCE_KEY, *get_salt_columns(df)], num_partitions)
