"""Base class and helpers for applying streamed or manually delivered batches exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptally.operators.unions import union_datasets
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import RAW_TABLES
from snaptally.sources.store import FleetStore
from snaptally.sources.table import Batch, StoredTable
from snaptally.sources.views import update_view_definitions

# Incoming rows keyed by raw table name. Duplicates may occur within and across batches.
Arrivals = Mapping[str, DataFrame]

_DELIVERIES = "deliveries"


def read_streams(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str],
    files_per_batch: int | None = None,
) -> Arrivals:
    """Stream Parquet files from ``<input_dir>/<table>`` using each table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {
        name: spark.readStream.schema(RAW_TABLES[name].schema)
        .options(**options)
        .parquet(f"{input_dir}/{name}")
        for name in tables
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of one batch. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IncrementalJob(ABC):
    """Incrementally updates the dataset ``name``. ``fleet`` provides the non-streamed tables.

    A job commits its output last, and every table records the batches it has applied, so an
    interrupted batch can safely be retried.
    """

    name: str
    streamed: Sequence[str]
    columns: Sequence[str]
    partition_by: str | None = "day"

    def __init__(self, store: FleetStore, fleet: Fleet | None = None) -> None:
        self.store = store
        self.fleet = fleet or store.fleet()
        self.output = store.dataset(self.name, self.partition_by)

    @abstractmethod
    def merge(self, arrivals: Arrivals, batch: Batch) -> None:
        """Merge one batch into :attr:`output`."""

    def needed(self, arrivals: Arrivals) -> Arrivals:
        """Select only the input columns that :meth:`merge` uses."""
        return arrivals

    def state(self, name: str, partition_by: str | None = "day") -> StoredTable:
        """Return a table that persists the job's state between batches."""
        return self.store.table("state", f"{self.name}.{name}", partition_by)

    def result(self) -> DataFrame:
        """Read the stored result for all data processed so far."""
        return self.output.read().select(*self.columns)

    def deliver(self, number: int, arrivals: Arrivals) -> None:
        """Apply a delivery unless it was already applied. Numbers must be consecutive from 1."""
        if number < 1 or (
            number > 1 and not self.output.has(Batch(_DELIVERIES, number - 1))
        ):
            raise ValueError(f"delivery {number} is not the next one for {self.name}")
        self._apply(arrivals, Batch(_DELIVERIES, number))

    def start(
        self, streams: Arrivals, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint.

        With a ``trigger_interval``, such as "5 minutes", the query keeps polling for new rows.
        Otherwise it stops after processing all available data.
        """
        streams = self.needed(streams)
        columns_by_table = {name: stream.columns for name, stream in streams.items()}

        def apply_batch(rows: DataFrame, batch_id: int) -> None:
            arrivals = {
                name: rows.filter(F.col("dataset") == name).select(columns)
                for name, columns in columns_by_table.items()
            }
            # A new checkpoint resets batch IDs but also changes the query ID, so use both.
            query_id = self.store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # A filter cannot skip other streams' files, so cache a mixed batch to read it once.
            with cached(rows) if len(columns_by_table) > 1 else nullcontext():
                self._apply(arrivals, Batch(f"stream-{query_id}", batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            union_datasets(streams)
            .writeStream.foreachBatch(apply_batch)
            .option(
                "checkpointLocation", f"{self.store.location}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, streams: Arrivals) -> None:
        """Process all available data in the streams and block until done."""
        self.start(streams).awaitTermination()

    def _apply(self, arrivals: Arrivals, batch: Batch) -> None:
        if not self.output.has(batch):
            self.merge(arrivals, batch)
        update_view_definitions(self.store, [self.name])
