"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, read it back and clean up its shuffle files.

    Spark would otherwise keep every step's shuffle files until garbage collection, so a job with
    several passes over a corpus would need disk space for all of them at once.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        return materialize(df)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and distinguishes texts with null or duplicate ids.

    The fields are nullable to match the schema after materialization. Otherwise, a join against a
    materialized key would add a cast and reshuffle rows already partitioned by this key.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def enrich_rows(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Add or replace columns of ``df`` by left-joining ``lookup_df`` on its ``key`` column.

    Lookup columns get a temporary prefix that is unused in ``df``, so the join is never ambiguous.
    The columns they replace are not shuffled.
    """
    prefix = "fact_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    prefixed_df = lookup_df.toDF(*[prefix + name for name in lookup_df.columns])
    new_columns = {
        name: F.col(prefix + name) for name in lookup_df.columns if name != "key"
    }
    joined_df = df.withColumn(f"{prefix}key", join_key).join(
        prefixed_df, f"{prefix}key", "left"
    )
    return joined_df.withColumns(new_columns).drop(*prefixed_df.columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
