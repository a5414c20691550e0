"""Builders for small synthetic raw tables. Tests specify only the values they depend on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from snaptally.period import Period
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import RAW_TABLES

DAY = datetime(2024, 1, 10)
WHOLE_DAY = Period(DAY, DAY + timedelta(days=1))


def at(hour: float) -> datetime:
    """Return the given hour of the test day. Hours outside 0 to 24 roll over into other days."""
    return DAY + timedelta(hours=hour)


DEFAULTS = {
    "server": "a",
    "dbid": 1,
    "instance_number": 1,
    "snap_id": 1,
    "startup_time": at(8),
    "collected_at": at(23),
    "event_id": 1,
    "event": "read",
    "wait_class": "User I/O",
    "name": "DB time",
    "sql_id": "q1",
    "old_hash_value": 1,
    "address": "x",
    "plan_hash_value": 7,
}

# By default, there is one server in UTC with one run and one wait event.
DEFAULT_TABLES = {
    "servers": [{}],
    "current_instance": [{}],
    "instances": [{}],
    "event_names": [{}],
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(RAW_TABLES[name].schema)
    return pa.Table.from_pylist([{**DEFAULTS, **row} for row in rows], schema)


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), RAW_TABLES[name].schema)


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    table = pa.table({name: list(values) for name, values in columns.items()})
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_fleet(spark: SparkSession, **tables: list[Mapping]) -> Fleet:
    tables = {**DEFAULT_TABLES, **tables}
    return Fleet(lambda name: make_raw_df(spark, name, tables.get(name, [])))


def write_fleet(folder: Path, **tables: list[Mapping]) -> str:
    tables = {**DEFAULT_TABLES, **tables}
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_snapshots(*hours: float, **common_values) -> list[dict]:
    """Build a snapshot row for each given hour, with ``snap_id`` starting at 1."""
    return make_series("snap_time", map(at, hours), **common_values)


def make_series(column: str, values: Iterable, **common_values) -> list[dict]:
    """Build one row per value, with ``snap_id`` starting at 1. An ellipsis skips that snapshot."""
    return [
        {"snap_id": snap_id, column: value, **common_values}
        for snap_id, value in enumerate(values, 1)
        if value is not ...
    ]


def make_tables_with_restart(last_hour: int = 15) -> dict[str, list[dict]]:
    """Build hourly snapshots from 10:00, with a restart between the third and the fourth."""
    snapshots = make_snapshots(*range(10, last_hour + 1))
    for snapshot in snapshots[3:]:
        snapshot["startup_time"] = at(12.5)
    return {"snapshots": snapshots, "instances": [{}, {"startup_time": at(12.5)}]}
