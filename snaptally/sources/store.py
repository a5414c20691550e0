"""The fleet store: the raw tables of all servers, and the datasets derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.functions.clock import day_of
from snaptally.operators.intervals import timed_snapshots, with_snapshot
from snaptally.operators.lanes import (
    SALT_COLUMN,
    repartition_by_instance,
    repartition_and_join,
    get_salt_columns,
)
from snaptally.period import Period
from snaptally.scratch import materialize, new_scratch_path
from snaptally.sources.datasets import DEFINITIONS, DerivedDataset
from snaptally.sources.fleet import Fleet, Servers, filter_servers
from snaptally.sources.folders import Folder
from snaptally.sources.landing import (
    filter_to_snapshot_range,
    exclude_stored_keys,
    with_arrival_day,
)
from snaptally.sources.schemas import POLLED_TABLES, RAW_TABLES
from snaptally.sources.table import StoredTable

# Top-level store directories that contain tables.
STORAGE_AREAS = ("raw", "datasets", "checked", "state", "logs")


class FleetStore:
    """Manages the tables under ``location``, by default a new shared checkpoint subdirectory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (location or new_scratch_path(spark, "store")).rstrip("/")

    def table(
        self, area: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return a table in one of the :data:`STORAGE_AREAS`."""
        return StoredTable(self.spark, f"{self.location}/{area}/{name}", partition_by)

    def tables(self) -> list[StoredTable]:
        """Return all tables that have been written."""
        candidates = [
            self.table(area, name)
            for area in STORAGE_AREAS
            for name in Folder(self.spark, f"{self.location}/{area}").names()
        ]
        return [table for table in candidates if table.exists()]

    def raw(self, name: str) -> StoredTable:
        """Return a raw table. Polled tables are partitioned by arrival day."""
        return self.table("raw", name, "day" if name in POLLED_TABLES else None)

    def dataset(self, name: str, partition_by: str | None = "day") -> StoredTable:
        """Return the table backing a derived dataset."""
        return self.table("datasets", name, partition_by)

    def raw_names(self) -> list[str]:
        """Return the names of the raw tables that have been loaded."""
        return [name for name in RAW_TABLES if self.raw(name).exists()]

    def derived(self, name: str) -> DerivedDataset:
        """Return a derived dataset that is kept in sync with the raw tables."""
        return DerivedDataset(self, name)

    def derived_datasets(self) -> list[DerivedDataset]:
        """Return all derived datasets, including those not yet materialized."""
        return [self.derived(name) for name in DEFINITIONS]

    def purges(self) -> StoredTable:
        """Return the table recording each server's purge ``cutoff`` for cursor samples."""
        return self.table("state", "purges")

    def fleet(self) -> Fleet:
        """Return the raw tables as a fleet. They are deduplicated, saving each report a shuffle."""
        purges_df = self.purges().read() if self.purges().exists() else None
        return Fleet(
            lambda name: self.raw(name).read().drop("day"),
            frozenset(RAW_TABLES),
            purges_df,
        )

    def load(self, source: Fleet, tables: Sequence[str]) -> None:
        """Append new samples to the polled tables and upsert the other tables by key.

        Nothing is deleted, so the store retains history that the sources have purged.
        """
        self.add(self.missing(source, tables))

    def missing(self, source: Fleet, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Return the source rows that are not yet stored, keyed by table name.

        Only stored samples in the incoming snapshot range are compared. Cursor samples older than
        the purge cutoff are excluded so they are not reingested.
        """

        def find_missing_rows(name: str) -> DataFrame:
            table = self.raw(name)
            if not table.exists():
                return _prepare_table_for_write(source, name)
            if name not in POLLED_TABLES:
                source_df = source.table(name)
                return materialize(
                    exclude_stored_keys(source_df, table.read(), source_df.columns)
                )
            source_df = source.raw(name)
            join_keys = [
                column for column in RAW_TABLES[name].key if column != "collected_at"
            ]
            stored_keys_df = filter_to_snapshot_range(table.read(), source_df).select(
                join_keys
            )
            candidates_df = (
                self._not_purged(source_df) if name == "sql_counters" else source_df
            )
            new_df = repartition_and_join(
                candidates_df, stored_keys_df, join_keys, "left_anti"
            )
            return materialize(_prepare_samples_for_write(source, name, new_df))

        return dict(
            zip(tables, map_concurrently(self.spark, find_missing_rows, tables))
        )

    def add(self, new_dfs: Mapping[str, DataFrame]) -> None:
        """Write the rows returned by :meth:`missing`."""

        def write_rows(name: str) -> None:
            table, df = self.raw(name), new_dfs[name]
            if name in POLLED_TABLES or not table.exists():
                table.append(df, grouped=name in POLLED_TABLES)
            elif not df.isEmpty():
                table.upsert(df, RAW_TABLES[name].key)

        self._expect(new_dfs)
        map_concurrently(self.spark, write_rows, new_dfs)

    def correct(self, source: Fleet, tables: Sequence[str]) -> None:
        """Overwrite the stored rows of the servers present in each source lookup table."""

        def diff_table(name: str) -> DataFrame:
            source_df = source.table(name)
            stored_df = self.raw(name).read().join(source_df, "server", "left_semi")
            return materialize(
                source_df.exceptAll(stored_df).union(stored_df.exceptAll(source_df))
            )

        def replace_changed_servers(name: str) -> None:
            servers = changes[name].select("server").distinct()
            if not servers.isEmpty():
                self.raw(name).replace(servers, source.among(servers).table(name))

        changes = dict(zip(tables, map_concurrently(self.spark, diff_table, tables)))
        self._expect(changes)
        map_concurrently(self.spark, replace_changed_servers, tables)

    def replace(self, servers: DataFrame, source: Fleet, tables: Sequence[str]) -> None:
        """Replace all stored data for ``servers`` with their data from ``source``.

        Each raw table in ``tables`` is updated atomically. The servers are deleted from all other
        tables, and derived datasets mark them for recomputation. Rows for other servers are
        neither read nor rewritten.
        """
        servers, source = servers.select("server"), source.among(servers)
        dfs_by_location = {
            self.raw(name).location: _prepare_table_for_write(source, name)
            for name in tables
        }
        excluded_locations = {
            *dfs_by_location,
            *[dataset.gaps.location for dataset in self.derived_datasets()],
        }
        other_tables = [
            table for table in self.tables() if table.location not in excluded_locations
        ]
        map_concurrently(
            self.spark, lambda dataset: dataset.forget(servers), self.derived_datasets()
        )
        map_concurrently(
            self.spark,
            lambda table: table.replace(servers, dfs_by_location[table.location]),
            map(self.raw, tables),
        )
        map_concurrently(self.spark, lambda table: table.delete(servers), other_tables)

    def drop(self, servers: DataFrame) -> None:
        """Delete servers from every table and compact the affected day partitions."""

        def delete_and_compact(table: StoredTable) -> None:
            table.delete(servers.select("server"))
            table.compact()

        map_concurrently(self.spark, delete_and_compact, self.tables())

    def save_dataset(
        self,
        name: str,
        df: DataFrame,
        servers: Servers = None,
        days: Period | None = None,
        grouped: bool = False,
    ) -> None:
        """Write a summary by UTC day and server. ``df`` needs a ``day`` or ``time`` column.

        If ``servers`` or ``days`` is given, only those servers and whole days are overwritten.
        Set ``grouped`` to skip the shuffle when ``df`` already has partitions of bounded size.
        """
        table = self.dataset(name)
        df = df if "day" in df.columns else df.withColumn("day", day_of())
        df = _filter_servers_and_days(df, servers, days)
        filters = {"server": servers, "day": days}
        filter_columns = [
            column for column, value in filters.items() if value is not None
        ]
        if filter_columns and table.exists():
            replace_keys_df = (
                _filter_servers_and_days(table.read(), servers, days)
                .select(filter_columns)
                .distinct()
            )
            table.replace(replace_keys_df, df, grouped=grouped)
        else:
            table.overwrite(df, grouped)

    def read_dataset(
        self, name: str, servers: Servers = None, days: Period | None = None
    ) -> DataFrame:
        """Read a stored dataset, pushing the server and day filters down to the scan."""
        return _filter_servers_and_days(self.dataset(name).read(), servers, days)

    def _not_purged(self, samples_df: DataFrame) -> DataFrame:
        fleet = self.fleet()
        if fleet.purges is None or not {"servers", "snapshots"}.issubset(
            self.raw_names()
        ):
            return samples_df
        snapshots_df = timed_snapshots(fleet).join(fleet.purges, "server")
        return with_snapshot(
            samples_df,
            snapshots_df.filter(F.col("time") < F.col("cutoff")),
            "left_anti",
        )

    def _expect(self, changes: Mapping[str, DataFrame]) -> None:
        """Notify derived datasets of pending changes. For the registry, only time zones matter."""
        if "servers" in changes and self.raw("servers").exists():
            time_zone_changes_df = exclude_stored_keys(
                changes["servers"], self.raw("servers").read(), ["server", "time_zone"]
            )
            changes = {**changes, "servers": time_zone_changes_df}
        map_concurrently(
            self.spark, lambda dataset: dataset.expect(changes), self.derived_datasets()
        )


def _prepare_table_for_write(source: Fleet, name: str) -> DataFrame:
    if name not in POLLED_TABLES:
        return source.table(name)
    return _prepare_samples_for_write(
        source, name, repartition_by_instance(source.raw(name))
    )


def _prepare_samples_for_write(
    source: Fleet, name: str, partitioned_df: DataFrame
) -> DataFrame:
    if name not in source.free_of_copies:
        partitioned_df = RAW_TABLES[name].without_copies(
            partitioned_df, get_salt_columns(partitioned_df)
        )
    return with_arrival_day(partitioned_df.drop(SALT_COLUMN))


def _filter_servers_and_days(
    df: DataFrame, servers: Servers, days: Period | None
) -> DataFrame:
    df = filter_servers(df, servers)
    return df if days is None else df.filter(days.touches())
