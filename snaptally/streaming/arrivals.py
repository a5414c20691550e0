"""Incremental jobs that ingest samples and track snapshot completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.model import SNAPSHOT_KEY
from snaptally.operators.unions import union_datasets
from snaptally.sources.landing import (
    read_arrival_window,
    filter_to_snapshot_range,
    deduplicate_arrivals,
)
from snaptally.sources.schemas import RAW_TABLES
from snaptally.sources.table import Batch
from snaptally.streaming.job import Arrivals, IncrementalJob

_COUNT_COLUMN_TABLES = {
    "wait_rows": "wait_counters",
    "stat_rows": "stat_counters",
    "sql_rows": "sql_counters",
}


class CountersJob(IncrementalJob):
    """Stores wait and statistic samples in one table, deduplicated across overlapping polls."""

    name = "counters"
    streamed = ("wait_counters", "stat_counters")
    columns = (
        *SNAPSHOT_KEY,
        "kind",
        "name",
        "event_id",
        "total_waits",
        "value",
        "collected_at",
    )

    def merge(self, arrivals: Arrivals, batch: Batch) -> None:
        waits_df = arrivals["wait_counters"].withColumnsRenamed(
            {"event": "name", "time_waited_micro": "value"}
        )
        combined_df = union_datasets(
            {"wait": waits_df, "statistic": arrivals["stat_counters"]}
        )
        samples_df = combined_df.withColumnRenamed("dataset", "kind").select(
            *self.columns
        )
        self.output.append(
            deduplicate_arrivals(
                samples_df, self.output, [*SNAPSHOT_KEY, "kind", "name"]
            ),
            batch,
        )


class CompletenessJob(IncrementalJob):
    """Maintains one row per snapshot recording which of its datasets have arrived, and when.

    A state table holds the keys seen so far, so that only new rows are added to the counts.
    """

    name = "snapshot_completeness"
    streamed = ("snapshots", "wait_counters", "stat_counters", "sql_counters")
    columns = (
        *SNAPSHOT_KEY,
        "has_snapshot",
        *_COUNT_COLUMN_TABLES,
        "complete",
        "first_collected",
        "last_collected",
    )
    partition_by = None

    def needed(self, arrivals: Arrivals) -> Arrivals:
        return {
            name: df.select(*RAW_TABLES[name].key, "collected_at")
            for name, df in arrivals.items()
        }

    def merge(self, arrivals: Arrivals, batch: Batch) -> None:
        keys_df = union_datasets(self.needed(arrivals))
        seen_table = self.state("seen")
        batch_label = f"{batch.feed}/{batch.number}"
        deduped_df = deduplicate_arrivals(
            keys_df, seen_table, keys_df.columns
        ).withColumn("batch", F.lit(batch_label))
        seen_table.append(deduped_df, batch, grouped=True)
        new_keys_df = read_arrival_window(keys_df, seen_table).filter(
            F.col("batch") == batch_label
        )

        source = F.col("dataset")
        partial_status_df = new_keys_df.select(
            *SNAPSHOT_KEY,
            (source == "snapshots").alias("has_snapshot"),
            *[
                (source == table).cast("long").alias(name)
                for name, table in _COUNT_COLUMN_TABLES.items()
            ],
            F.col("collected_at").alias("first_collected"),
            F.col("collected_at").alias("last_collected"),
        )
        status_df = self._combined(partial_status_df)
        if self.output.exists():
            existing_df = filter_to_snapshot_range(self.output.read(), keys_df).join(
                status_df, SNAPSHOT_KEY, "left_semi"
            )
            status_df = self._combined(status_df.unionByName(existing_df))
        self.output.upsert(status_df, SNAPSHOT_KEY, batch)

    def _combined(self, partial_status_df: DataFrame) -> DataFrame:
        status_df = partial_status_df.groupBy(*SNAPSHOT_KEY).agg(
            F.max("has_snapshot").alias("has_snapshot"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMN_TABLES],
            F.min("first_collected").alias("first_collected"),
            F.max("last_collected").alias("last_collected"),
        )
        return status_df.withColumn(
            "complete", F.col("has_snapshot") & (F.least(*_COUNT_COLUMN_TABLES) > 0)
        )
