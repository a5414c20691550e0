"""Source registration and incremental polling into the fleet store.

A late-arriving row can belong to a snapshot of any age, so a high-water mark cannot identify new
data. Instead, each poll requests a checksum per snapshot from every source and fetches only the
snapshots whose checksum has changed since the previous poll.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.functions.clock import timestamp_ntz_literal
from snaptally.model import SNAPSHOT_KEY
from snaptally.operators.unions import row_counts, row_counts_for_servers, union_by_name
from snaptally.scratch import materialize
from snaptally.sources.connections import Connection, MappedSource
from snaptally.sources.fleet import Fleet, create_servers_df, filter_servers
from snaptally.sources.folders import Folder
from snaptally.sources.schemas import POLLED_TABLES, RAW_TABLES, SERVER_TABLES
from snaptally.sources.store import FleetStore
from snaptally.sources.table import StoredTable
from snaptally.sources.views import refresh_views


class _FetchResult(NamedTuple):
    """The result of fetching one source: rows by table and snapshot checksums, or an error."""

    rows: dict[str, DataFrame]
    checksums: list[DataFrame]
    error: str


def register_source(
    store: FleetStore, server: str, connection: Connection, time_zone: str | None = None
) -> None:
    """Upsert a server's connection settings."""
    columns = {
        "time_zone": F.lit(time_zone).cast("string"),
        "connection": F.lit(connection.to_json()),
    }
    register_sources(
        store, create_servers_df(store.spark, [server]).withColumns(columns)
    )


def register_sources(store: FleetStore, registrations_df: DataFrame) -> None:
    """Register servers in bulk from ``server``, ``time_zone`` and JSON ``connection`` columns."""
    _connections_table(store).upsert(
        registrations_df.select("server", "connection"), ["server"]
    )
    registry_df = registrations_df.select(
        "server", "time_zone", F.lit("").alias("error_message")
    )
    store.load(Fleet.from_frames(servers=registry_df), ["servers"])


def ingest_sources(store: FleetStore, tables: Sequence[str] = SERVER_TABLES) -> None:
    """Run a full load of all registered sources. Unlike :func:`poll`, raise on any failure."""
    source_tables = [
        {table: source.read(table) for table in tables}
        for source in _registered_sources(store)
    ]
    store.load(_build_polled_fleet(store, source_tables, _utc_now()), tables)
    refresh_views(store)


def poll(
    store: FleetStore, tables: Sequence[str] = SERVER_TABLES, inbox: str | None = None
) -> DataFrame:
    """Incrementally load new rows from the registered sources and return this poll's log.

    A source that fails on any table contributes no rows. Its servers are logged with the error,
    with credentials redacted, and catch up in a later poll. Nothing is deleted, and an interrupted
    poll is resumed by the next one. If ``inbox`` is set, new samples are also written there for
    downstream incremental jobs.
    """
    poll_number, started_at = _begin_poll(store)
    sources = _registered_sources(store)
    checksums_table = store.table("state", "checksums")
    stored_checksums_df = checksums_table.read() if checksums_table.exists() else None
    results = map_concurrently(
        store.spark,
        lambda source: _fetch_changes(source, tables, stored_checksums_df),
        sources,
    )

    registry_df = _build_registry_updates(store, sources, results)
    fleet = _build_polled_fleet(
        store, [result.rows for result in results], started_at
    ).with_tables(servers=registry_df)
    new_dfs = store.missing(fleet, ["servers", *tables])
    existing_tables = store.raw_names()
    if inbox:
        for table in set(tables).intersection(POLLED_TABLES):
            new_dfs[table].drop("day").write.mode("append").parquet(f"{inbox}/{table}")
    store.add(new_dfs)
    if changed_checksums := [df for result in results for df in result.checksums]:
        checksums_table.upsert(
            union_by_name(changed_checksums), ["dataset", *SNAPSHOT_KEY]
        )
    refresh_views(store)

    stored_dfs = {table: store.raw(table).read() for table in tables}
    stored_counts_df = row_counts_for_servers(registry_df, stored_dfs)
    # Every row of a new table was just added, so count the stored rows to avoid recomputation.
    added_counts_df = row_counts(
        {
            table: (new_dfs if table in existing_tables else stored_dfs)[table]
            for table in tables
        }
    )
    poll_log(store).append(
        stored_counts_df.join(added_counts_df, ["server", "dataset"], "left").select(
            "server",
            "dataset",
            F.lit(poll_number).alias("poll"),
            F.zeroifnull(added_counts_df["row_count"]).alias("new_rows"),
            stored_counts_df["row_count"].alias("stored_rows"),
            (F.col("error_message") != "").alias("failed"),
            "error_message",
        )
    )
    return poll_log(store).read().filter(F.col("poll") == poll_number)


def poll_log(store: FleetStore) -> StoredTable:
    """Return the log of added and stored row counts and errors per poll, server and raw table."""
    return store.table("logs", "polls")


def _connections_table(store: FleetStore) -> StoredTable:
    return store.table("state", "connections")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _begin_poll(store: FleetStore) -> tuple[int, datetime]:
    """Start or resume a poll and return its number and start time.

    A resumed poll reuses both, so any rows it reprocesses are exact duplicates.
    """
    log = poll_log(store)
    start_markers = Folder(store.spark, f"{store.location}/polls")
    poll_number = 1 + (log.exists() and log.read().agg(F.max("poll")).first()[0] or 0)
    if not start_markers.has(str(poll_number)):
        start_markers.publish_text(str(poll_number), _utc_now().isoformat())
    return poll_number, datetime.fromisoformat(
        start_markers.read_text(str(poll_number))
    )


def _registered_sources(store: FleetStore) -> list[MappedSource]:
    """Return one source per server, or a single source for servers with a shared connection."""
    registrations_df = _connections_table(store).read()
    is_dedicated = F.get_json_object("connection", "$.shared") == "false"
    connections_df = registrations_df.select(
        "connection", F.when(is_dedicated, F.col("server"))
    ).distinct()

    def build_source(connection_json: str, label: str | None) -> MappedSource:
        uses_source = (
            (F.col("connection") == connection_json)
            if label is None
            else (F.col("server") == label)
        )
        servers_df = registrations_df.filter(uses_source).select("server")
        return MappedSource(Connection.from_json(connection_json), servers_df, label)

    return [build_source(*row) for row in connections_df.collect()]


def _fetch_changes(
    source: MappedSource, tables: Sequence[str], stored_checksums_df: DataFrame | None
) -> _FetchResult:
    """Fetch a source's changed data and materialize it in the shared folder."""
    spark = source.servers.sparkSession
    polled_tables = [table for table in tables if table in POLLED_TABLES]

    def find_changed_snapshots(table: str) -> DataFrame:
        checksums_df = source.checksums(table).withColumn("dataset", F.lit(table))
        if stored_checksums_df is not None:
            previous_df = (
                stored_checksums_df
                if source.label is None
                else filter_servers(stored_checksums_df, [source.label])
            )
            checksums_df = checksums_df.join(
                previous_df, checksums_df.columns, "left_anti"
            )
        return materialize(checksums_df)

    try:
        changed_snapshots = dict(
            zip(
                polled_tables,
                map_concurrently(spark, find_changed_snapshots, polled_tables),
            )
        )
        # The first poll is a full load, so there is no need to filter by snapshot.
        snapshot_filters = {} if stored_checksums_df is None else changed_snapshots
        dfs = map_concurrently(
            spark,
            lambda table: materialize(source.read(table, snapshot_filters.get(table))),
            tables,
        )
        return _FetchResult(
            dict(zip(tables, dfs)), list(changed_snapshots.values()), error=""
        )
    except Py4JJavaError as error:
        message = error.java_exception.toString()
    except (PySparkException, OSError, ValueError) as error:
        message = f"{type(error).__name__}: {error}"
    return _FetchResult({}, [], source.connection.open().redact(message))


def _build_registry_updates(
    store: FleetStore, sources: list[MappedSource], results: list[_FetchResult]
) -> DataFrame:
    """Return the polled servers' registry rows with ``error_message`` set from this poll."""
    outcomes = [
        (source.servers, result.error) for source, result in zip(sources, results)
    ]
    errors_df = union_by_name(
        servers_df.withColumn("error_message", F.lit(error))
        for servers_df, error in outcomes or [(create_servers_df(store.spark, []), "")]
    )
    return materialize(
        store.raw("servers").read().drop("error_message").join(errors_df, "server")
    )


def _build_polled_fleet(
    store: FleetStore, source_tables: list[dict[str, DataFrame]], poll_time: datetime
) -> Fleet:
    """Union the sources' tables into one fleet, defaulting ``collected_at`` to ``poll_time``."""

    def read_table(table: str) -> DataFrame:
        dfs = [tables[table] for tables in source_tables if table in tables]
        df = union_by_name(
            dfs or [store.spark.createDataFrame([], RAW_TABLES[table].schema)]
        )
        if table not in POLLED_TABLES:
            return df
        return df.withColumn(
            "collected_at", F.coalesce("collected_at", timestamp_ntz_literal(poll_time))
        )

    return Fleet(read_table, free_of_copies=frozenset())
