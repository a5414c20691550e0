"""Schema definitions for the raw tables.

Timestamps are in the monitored server's local time, except ``collected_at``, which is the UTC time
at which a row was first ingested. Counters are cumulative.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snaptally.model import (
    CURSOR_SAMPLE_KEY,
    PLAN_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
    STATEMENT_KEY,
    STATEMENT_COUNTERS,
)

TEXT = StringType()
INTEGER = LongType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class RawTable:
    """The schema and deduplication key of a raw table."""

    schema: StructType
    key: Sequence[str]

    def without_copies(
        self, df: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate rows. Partial aggregation collapses duplicates before the shuffle.

        String columns are added to the grouping key, because a string in the aggregation buffer
        would force a sort. Other columns are aggregated so unused ones can be pruned from the scan.
        Duplicates are identical, so any aggregate works; ``max`` has the smallest buffer. Input
        already partitioned by a subset of the key plus ``extra_keys`` is not shuffled again.
        """
        columns = self.schema.names
        group_keys = [
            name
            for name in columns
            if name in self.key or self.schema[name].dataType == TEXT
        ]
        agg_exprs = [
            F.max(name).alias(name) for name in columns if name not in group_keys
        ]
        if not agg_exprs:
            return df.select(*columns, *extra_keys).distinct().select(columns)
        return df.groupBy(*group_keys, *extra_keys).agg(*agg_exprs).select(columns)


def _table(key: Sequence[str] | None, **columns: DataType) -> RawTable:
    fields = [
        StructField(name, dtype) for name, dtype in {"server": TEXT, **columns}.items()
    ]
    return RawTable(StructType(fields), key or [field.name for field in fields])


_INSTANCE_FIELDS = {"dbid": INTEGER, "instance_number": INTEGER}
_SNAPSHOT_FIELDS = {**_INSTANCE_FIELDS, "snap_id": INTEGER}

RAW_TABLES = {
    "servers": _table(["server"], time_zone=TEXT, error_message=TEXT),
    "current_instance": _table(["server"], **_INSTANCE_FIELDS),
    "instances": _table(
        RUN_KEY,
        **_INSTANCE_FIELDS,
        startup_time=TIME,
        db_name=TEXT,
        host_name=TEXT,
        platform_name=TEXT,
        instance_name=TEXT,
        version=TEXT,
    ),
    "snapshots": _table(
        SNAPSHOT_KEY,
        **_SNAPSHOT_FIELDS,
        snap_time=TIME,
        startup_time=TIME,
        collected_at=TIME,
    ),
    "event_names": _table(["server", "event_id"], event_id=INTEGER, wait_class=TEXT),
    "wait_counters": _table(
        [*SNAPSHOT_KEY, "event"],
        **_SNAPSHOT_FIELDS,
        event_id=INTEGER,
        event=TEXT,
        total_waits=INTEGER,
        time_waited_micro=INTEGER,
        collected_at=TIME,
    ),
    "stat_counters": _table(
        [*SNAPSHOT_KEY, "name"],
        **_SNAPSHOT_FIELDS,
        name=TEXT,
        value=INTEGER,
        collected_at=TIME,
    ),
    "sql_counters": _table(
        CURSOR_SAMPLE_KEY,
        **_SNAPSHOT_FIELDS,
        sql_id=TEXT,
        old_hash_value=INTEGER,
        address=TEXT,
        text_subset=TEXT,
        module=TEXT,
        command_type=INTEGER,
        **dict.fromkeys(STATEMENT_COUNTERS, INTEGER),
        collected_at=TIME,
    ),
    "command_names": _table(
        ["server", "command_type"], command_type=INTEGER, command_name=TEXT
    ),
    "text_pieces": _table(
        [*STATEMENT_KEY, "piece"],
        sql_id=TEXT,
        piece=INTEGER,
        sql_text=TEXT,
        last_snap_id=INTEGER,
    ),
    "plan_usage": _table(
        None,
        **_SNAPSHOT_FIELDS,
        sql_id=TEXT,
        plan_hash_value=INTEGER,
        last_active_time=TIME,
        collected_at=TIME,
    ),
    "plan_steps": _table(
        [*PLAN_KEY, "step_id"],
        plan_hash_value=INTEGER,
        step_id=INTEGER,
        parent_id=INTEGER,
        depth=INTEGER,
        operation=TEXT,
        object_name=TEXT,
        cost=INTEGER,
    ),
}

# Tables supplied by each monitored server: all except the server registry.
SERVER_TABLES = [name for name in RAW_TABLES if name != "servers"]

# Sample tables, whose rows are immutable once polled.
POLLED_TABLES = [
    name for name, table in RAW_TABLES.items() if "collected_at" in table.schema.names
]

# Tables that are read in full rather than polled, and so never contain duplicates.
LOOKUP_TABLES = ["servers", "current_instance", "event_names", "command_names"]


def check_schema(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{source_name} does not match its declared schema: {'; '.join(mismatches)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select, rename and cast columns to fit ``schema``, matching names case-insensitively."""
    df = df.toDF(*[name.lower() for name in df.columns])
    missing_columns = [name for name in schema.names if name.lower() not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{source_name} lacks the declared columns {', '.join(missing_columns)}"
        )
    return df.select(
        [
            F.col(field.name.lower()).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
