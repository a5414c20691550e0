"""Storage-independent access to the raw tables of all monitored servers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.sources.schemas import LOOKUP_TABLES, RAW_TABLES, check_schema

# Exact server names to filter on. None selects all servers.
Servers = Sequence[str] | None


def create_servers_df(spark: SparkSession, servers: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct server name."""
    names = F.lit(sorted(set(servers))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("server"))


def filter_servers(df: DataFrame, servers: Servers) -> DataFrame:
    """Filter to ``servers``, or keep all rows if None. The filter is pushed down to the scan."""
    return df if servers is None else df.filter(F.col("server").isin(list(servers)))


@dataclass(frozen=True)
class Fleet:
    """Provides lazy access to the raw tables by name.

    :meth:`table` returns deduplicated rows. :attr:`raw` may return duplicates from overlapping
    polls, but saves a shuffle for jobs that tolerate them. :attr:`purges` holds the UTC ``cutoff``
    of each ``server`` whose earlier cursor samples have been compacted to baselines.
    """

    raw: Callable[[str], DataFrame]
    free_of_copies: frozenset[str] = frozenset(LOOKUP_TABLES)
    purges: DataFrame | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        servers: Servers = None,
        check: bool = False,
    ) -> Fleet:
        """Read ``<folder>/<table>.parquet`` using the declared schemas.

        A missing column is read as null, or raises ``SchemaError`` if ``check`` is set.
        """

        def read(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            expected_schema = RAW_TABLES[name].schema
            if check:
                check_schema(spark.read.parquet(path).schema, expected_schema, name)
            return spark.read.schema(expected_schema).parquet(path)

        return cls(read).for_servers(servers)

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Fleet:
        """Create a fleet from DataFrames that already match the declared schemas."""
        return cls(tables.__getitem__)

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Return a deduplicated raw table. ``where`` is pushed down, whichever columns it uses."""
        df = self.raw(name) if where is None else self.raw(name).filter(where)
        return (
            df if name in self.free_of_copies else RAW_TABLES[name].without_copies(df)
        )

    def with_tables(self, **tables: DataFrame) -> Fleet:
        """Return a fleet with the given table overrides, which are not deduplicated."""
        return Fleet(
            lambda name: tables[name] if name in tables else self.raw(name),
            self.free_of_copies.union(tables),
            self.purges,
        )

    def with_copies(self, *names: str) -> Fleet:
        """Return a fleet that keeps duplicates in these tables, for jobs that deduplicate later."""
        return replace(self, free_of_copies=self.free_of_copies.union(names))

    def for_servers(self, servers: Servers) -> Fleet:
        """Filter the fleet to the named servers. The filter is pushed down to every scan."""
        if isinstance(servers, str):
            raise TypeError("servers must be a list of names, not one string")
        return self if servers is None else self._narrowed("server", servers)

    def among(self, servers: DataFrame) -> Fleet:
        """Filter the fleet by a semi join on ``server``, which scales to any number of servers."""
        keys_df = servers.select("server")
        return replace(
            self, raw=lambda name: self.raw(name).join(keys_df, "server", "left_semi")
        )

    def for_statement(self, sql_id: str | None) -> Fleet:
        """Filter tables that have a ``sql_id`` column to one statement, or keep all if None."""
        return self if sql_id is None else self._narrowed("sql_id", [sql_id])

    def _narrowed(self, column: str, values: Sequence[str]) -> Fleet:
        def read(name: str) -> DataFrame:
            df = self.raw(name)
            if column not in RAW_TABLES[name].schema.names:
                return df
            return df.filter(F.col(column).isin(list(values)))

        return replace(self, raw=read)
