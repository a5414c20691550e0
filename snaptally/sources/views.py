"""Publish a store's tables as catalog views, each covering all registered servers.

The views persist for the lifetime of the catalog, and any session sharing the catalog and storage
can query them. They read only materialized rows, and a filter on ``day`` prunes partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.model import RUN_KEY, SNAPSHOT_KEY
from snaptally.operators.activity import ACTIVITY_COLUMNS
from snaptally.operators.unions import union_datasets
from snaptally.sources.datasets import (
    ACTIVITY_DATASET,
    DEFINITIONS,
    control_total_column,
)
from snaptally.sources.folders import Folder
from snaptally.sources.store import FleetStore
from snaptally.sources.table import StoredTable

BY_HOST_VIEW = "event_activity_by_host"
SAMPLES_VIEW = "sql_counters"
FLEET_VIEWS = [*DEFINITIONS, BY_HOST_VIEW]


def publish_views(store: FleetStore, database: str | None = None) -> str:
    """Refresh every dataset that can be derived, and create or replace the views.

    Raw tables are published as ``raw_<table>`` and datasets under their own names. Returns the
    target database, which defaults to the one last published to, or else the current database.
    """
    database = (
        database
        or get_published_database(store)
        or store.spark.catalog.currentDatabase()
    )
    if database != get_published_database(store):
        metadata_folder = _publish_metadata_folder(store)
        metadata_folder.publish_text(f"{len(metadata_folder.names()):06d}", database)
    datasets = [
        dataset for dataset in store.derived_datasets() if dataset.can_be_derived()
    ]
    map_concurrently(store.spark, lambda dataset: dataset.refresh(), datasets)
    update_view_definitions(store)
    return database


def refresh_views(store: FleetStore) -> None:
    """Republish the views after a change, if they have been published before."""
    if get_published_database(store):
        publish_views(store)


def get_published_database(store: FleetStore) -> str | None:
    """Return the database that holds the store's views, if any."""
    entries = [
        name for name in _publish_metadata_folder(store).names() if name.isdigit()
    ]
    return _publish_metadata_folder(store).read_text(entries[-1]) if entries else None


def update_view_definitions(
    store: FleetStore, datasets: Collection[str] | None = None
) -> None:
    """Point the published views, or only those for ``datasets``, at the current table versions.

    Spark resolves a view when it is created, so a broken one fails here and not in a dashboard.
    """
    if not (database := get_published_database(store)):
        return
    spark = store.spark
    location = _quote_literal(f"{store.location}/database")
    if not spark.catalog.databaseExists(_quote_identifier(database)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
        )
    server_filter = (
        f"server IN (SELECT server FROM ({_live_rows(store.raw('servers'))}))"
    )

    def create_or_replace_view(view: tuple[str, str]) -> None:
        name, source_sql = view
        target = f"{_quote_identifier(database)}.{name}"
        query = f"SELECT * FROM ({source_sql}) WHERE {server_filter}"
        version = f"snaptally {hashlib.sha256(query.encode()).hexdigest()}"
        if (
            not spark.catalog.tableExists(target)
            or _get_view_version(spark, target) != version
        ):
            properties = f"TBLPROPERTIES ('version' = '{version}')"
            spark.sql(f"CREATE OR REPLACE VIEW {target} {properties} AS {query}")

    map_concurrently(
        spark, create_or_replace_view, _build_view_queries(store, datasets).items()
    )


def summarize_views(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts per view and server, with daily control totals for the two main datasets."""

    def select_summary_columns(name: str) -> DataFrame:
        df = spark.table(f"{_quote_identifier(database)}.{name}")
        amount = control_total_column(name)
        return (
            df.select("server")
            if amount is None
            else df.select("server", "day", amount)
        )

    views_df = union_datasets(
        {name: select_summary_columns(name) for name in (*FLEET_VIEWS, SAMPLES_VIEW)}
    )
    return views_df.groupBy(F.col("dataset").alias("view_name"), "server", "day").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("total")
    )


def _publish_metadata_folder(store: FleetStore) -> Folder:
    return Folder(store.spark, f"{store.location}/published")


def _get_view_version(spark: SparkSession, view: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('version')").collect()[0]["value"]


def _build_view_queries(
    store: FleetStore, datasets: Collection[str] | None
) -> dict[str, str]:
    selected = [
        ds for ds in store.derived_datasets() if datasets is None or ds.name in datasets
    ]
    queries = {ds.name: _live_rows(ds.table) for ds in selected if ds.table.exists()}
    if datasets is None:
        queries |= {
            f"raw_{name}": _live_rows(store.raw(name)) for name in store.raw_names()
        }
    if samples_sql := queries.get(f"raw_{SAMPLES_VIEW}"):
        queries[SAMPLES_VIEW] = samples_sql
    if activity_sql := queries.get(ACTIVITY_DATASET):
        queries[ACTIVITY_DATASET] = (
            f"SELECT {', '.join(ACTIVITY_COLUMNS)}, day FROM ({activity_sql})"
        )
        if store.raw("instances").exists():
            queries[
                BY_HOST_VIEW
            ] = f"""
                SELECT {", ".join(SNAPSHOT_KEY)}, snap_time AS time, db_name, host_name,
                       wait_class, event, status, sessions
                FROM ({activity_sql}) AS activity
                JOIN ({_live_rows(store.raw("instances"))}) AS runs USING ({", ".join(RUN_KEY)})"""
    return queries


def _live_rows(table: StoredTable) -> str:
    """Build the SQL equivalent of :meth:`StoredTable.read`."""
    manifest = table.manifest()
    fields = manifest.columns().fields
    if not manifest.folders:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        ]
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    partition_cols = ["write", *filter(None, [manifest.partition_by])]
    folder_expr = " || '/' || ".join(
        f"'{name}=' || kept.{name}" for name in partition_cols
    )
    conditions = [
        f"{folder_expr} IN ({', '.join(map(_quote_literal, manifest.folders))})"
    ]
    for key in sorted({tuple(key) for key in manifest.replaced_keys.values()}):
        delete_keys_sql = " UNION ALL ".join(
            f"SELECT *, {_quote_literal(write_dir)} AS folder FROM {_files(table, f'replaced/{write_dir}')}"
            for write_dir, cols in manifest.replaced_keys.items()
            if tuple(cols) == key
        )
        join_conditions = [f"kept.{name} = gone.{name}" for name in key]
        join_conditions.append("'write=' || kept.write < gone.folder")
        conditions.append(
            f"NOT EXISTS (SELECT 1 FROM ({delete_keys_sql}) AS gone WHERE {' AND '.join(join_conditions)})"
        )
    columns = ", ".join(field.name for field in fields)
    return f"SELECT {columns} FROM {_files(table, 'rows')} AS kept WHERE {' AND '.join(conditions)}"


def _files(table: StoredTable, folder: str) -> str:
    return f"parquet.{_quote_identifier(f'{table.location}/{folder}')}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
