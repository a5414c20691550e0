"""Data quality checks for incoming data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.model import RUN_KEY, SNAPSHOT_KEY
from snaptally.operators.intervals import repartition_with_snapshot
from snaptally.operators.unions import union_datasets
from snaptally.sources.fleet import Fleet
from snaptally.sources.store import FleetStore
from snaptally.sources.table import StoredTable

# For each sample table, the columns that must be non-null to compute a delta.
REQUIRED_VALUE_COLUMNS = {
    "snapshots": [],
    "wait_counters": ["time_waited_micro"],
    "stat_counters": ["value"],
    "sql_counters": ["executions", "elapsed_time"],
}


def with_validation_result(fleet: Fleet, name: str) -> DataFrame:
    """Deduplicate a sample table, adding ``repeats`` (duplicates removed) and a ``verdict``.

    The verdict is the first match among ``unregistered``, ``no_snapshot``, ``no_run``,
    ``unknown_event``, ``null_value`` and ``ok``.
    """

    def build_lookup(table: str, key: list[str], flag_col: str) -> DataFrame:
        return fleet.table(table).select(*key, F.lit(True).alias(flag_col))

    samples_df = fleet.raw(name)
    snapshots_df = (
        fleet.table("snapshots")
        .join(build_lookup("instances", RUN_KEY, "has_run"), RUN_KEY, "left")
        .select(*SNAPSHOT_KEY, F.lit(True).alias("has_snapshot"), "has_run")
    )
    joined_df = repartition_with_snapshot(samples_df, snapshots_df, "left")
    deduped_df = (
        joined_df.groupBy(joined_df.columns)
        .agg((F.count("*") - 1).alias("repeats"))
        .join(build_lookup("servers", ["server"], "registered"), "server", "left")
    )
    verdict = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.isnull("has_snapshot"), "no_snapshot")
        .when(F.isnull("has_run"), "no_run")
    )
    if "event_id" in samples_df.columns:
        event_key = ["server", "event_id"]
        deduped_df = deduped_df.join(
            build_lookup("event_names", event_key, "listed"), event_key, "left"
        )
        verdict = verdict.when(F.isnull("listed"), "unknown_event")
    for column in REQUIRED_VALUE_COLUMNS[name]:
        verdict = verdict.when(F.isnull(column), "null_value")
    return deduped_df.select(
        *samples_df.columns, "repeats", verdict.otherwise("ok").alias("verdict")
    )


def _validated_table(store: FleetStore, name: str) -> StoredTable:
    return store.table("checked", name, "outcome")


def validate(store: FleetStore, source: Fleet) -> DataFrame:
    """Split all samples into accepted and quarantined rows, and return counts per verdict.

    Each table is read once and written to the partitions ``outcome=accepted`` and
    ``outcome=quarantine``.
    """

    def validate_table(name: str) -> DataFrame:
        outcome = F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
        table = _validated_table(store, name)
        table.overwrite(
            with_validation_result(source, name).withColumn("outcome", outcome),
            grouped=True,
        )
        return table.read().select("server", "verdict", "repeats")

    validated_dfs = map_concurrently(
        store.spark, validate_table, REQUIRED_VALUE_COLUMNS
    )
    return (
        union_datasets(dict(zip(REQUIRED_VALUE_COLUMNS, validated_dfs)))
        .groupBy("server", "dataset", "verdict")
        .agg(F.count("*").alias("samples"), F.sum("repeats").alias("repeats"))
    )


def read_accepted(store: FleetStore, name: str) -> DataFrame:
    """Read a table's valid, deduplicated samples, as written by :func:`validate`."""
    accepted_df = (
        _validated_table(store, name).read().filter(F.col("outcome") == "accepted")
    )
    return accepted_df.drop("outcome", "verdict", "repeats")


def read_quarantined(store: FleetStore, name: str) -> DataFrame:
    """Read a table's rejected samples and their verdicts, as written by :func:`validate`."""
    return (
        _validated_table(store, name)
        .read()
        .filter(F.col("outcome") == "quarantine")
        .drop("outcome")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for every column, to reconcile an import."""

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(df[name])).alias("null_count"),
                F.count_distinct(df[name]).alias("distinct_count"),
            )
            for name in df.columns
        ]
        return df.agg(F.array(column_stats).alias("columns")).select(
            F.inline("columns")
        )

    profiles_df = union_datasets(
        {name: profile_table(df) for name, df in tables.items()}
    )
    return profiles_df.select(
        "dataset", "column_name", "row_count", "null_count", "distinct_count"
    )
