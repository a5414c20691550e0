"""Register, re-register and retire servers in the fleet store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.operators.inventory import is_readable, server_registry
from snaptally.operators.unions import (
    row_counts,
    row_counts_for_servers,
    union_datasets,
)
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet, Servers, create_servers_df
from snaptally.sources.schemas import SERVER_TABLES
from snaptally.sources.store import FleetStore
from snaptally.sources.views import publish_views, refresh_views


def ingest(
    store: FleetStore, source: Fleet, tables: Sequence[str] = SERVER_TABLES
) -> DataFrame:
    """Load the registry and all readable servers, and return the source's load log entries.

    Servers whose last connection failed are skipped and their errors logged. The load is
    idempotent: rerunning it, even after an interruption, neither loses nor duplicates rows.
    """
    registry_df = server_registry(source)
    readable_fleet = source.among(registry_df.filter(is_readable()))
    store.load(
        readable_fleet.with_tables(servers=source.table("servers")),
        ["servers", *tables],
    )
    refresh_views(store)

    stored_fleet = store.fleet()
    log_entries_df = row_counts_for_servers(
        registry_df, {name: stored_fleet.table(name) for name in tables}
    ).select(
        "server", "dataset", F.col("row_count").alias("stored_rows"), "error_message"
    )
    log = store.table("logs", "load")
    log.upsert(log_entries_df, ["server", "dataset"])
    return log.read().join(registry_df, "server", "left_semi")


def register_server(
    store: FleetStore,
    source: Fleet,
    server: str,
    replace: bool = False,
    tables: Sequence[str] = SERVER_TABLES,
) -> DataFrame:
    """Load one server from the source's registry, refresh the views and summarize stored tables.

    With ``replace``, all existing data for the server is removed, even from tables where it has no
    new rows. Other servers are unaffected.
    """
    source = source.for_servers([server])
    source = source.among(source.table("servers"))
    tables_to_load = ["servers", *tables]
    if replace:
        store.replace(create_servers_df(store.spark, [server]), source, tables_to_load)
    else:
        store.load(source, tables_to_load)
    publish_views(store)
    return summarize_stored_tables(store, tables).withColumn(
        "added", F.col("server") == server
    )


def summarize_stored_tables(store: FleetStore, tables: Sequence[str]) -> DataFrame:
    """Return the row count and the earliest and latest ``collected_at`` per server and table."""

    def select_arrival_times(df: DataFrame) -> DataFrame:
        collected_at = (
            F.col("collected_at") if "collected_at" in df.columns else F.lit(None)
        )
        return df.select(
            "server", collected_at.cast("timestamp_ntz").alias("collected_at")
        )

    return (
        union_datasets(
            {name: select_arrival_times(store.raw(name).read()) for name in tables}
        )
        .groupBy("server", "dataset")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("collected_at").alias("first_collected"),
            F.max("collected_at").alias("last_collected"),
        )
    )


def retire_servers(store: FleetStore, servers: Servers = None) -> DataFrame:
    """Delete servers from the store, refresh the views and return row counts before and after.

    If ``servers`` is omitted, all unregistered or unreadable servers are retired. Retiring a server
    that has already been deleted is not an error.
    """
    table_names = store.raw_names()

    def count_stored_rows(count_column: str) -> DataFrame:
        counts_df = row_counts({name: store.raw(name).read() for name in table_names})
        return counts_df.withColumnRenamed("row_count", count_column)

    counts_before_df = materialize(count_stored_rows("rows_before"))
    if servers is None:
        readable_df = server_registry(store.fleet()).filter(is_readable())
        stored_servers_df = counts_before_df.select("server").distinct()
        retired_df = materialize(
            stored_servers_df.join(readable_df, "server", "left_anti")
        )
    else:
        retired_df = create_servers_df(store.spark, servers)
    store.drop(retired_df)
    publish_views(store)
    return (
        counts_before_df.join(
            count_stored_rows("rows_after"), ["server", "dataset"], "left"
        )
        .join(retired_df.withColumn("dropped", F.lit(True)), "server", "left")
        .fillna({"rows_after": 0, "dropped": False})
    )
