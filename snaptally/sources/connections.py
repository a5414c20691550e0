"""Source connection settings and the mapping from source tables to the store's raw tables."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptally.model import SNAPSHOT_KEY
from snaptally.sources.exports import ExportFolder
from snaptally.sources.jdbc import Database, extract_passwords
from snaptally.sources.schemas import INTEGER, RAW_TABLES, conform_to_schema


@dataclass(frozen=True)
class Connection:
    """Serializable connection settings for a JDBC database or an export directory.

    The password is never stored; it is read at poll time from the environment variable named by
    ``password_variable``. ``queries`` provides the SQL for each raw table whose name or schema
    differs in the source. A ``shared`` source holds multiple servers and has a ``server`` column.
    """

    url: str
    user: str | None = None
    password_variable: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    queries: Mapping[str, str] = field(default_factory=dict)
    shared: bool = False

    def __post_init__(self) -> None:
        password_in_url = self._is_database() and extract_passwords(self.url)
        if password_in_url or any("password" in name.lower() for name in self.options):
            raise ValueError(
                "a connection is stored, so give its password by password_variable"
            )
        if unknown_tables := sorted(self.queries.keys() - RAW_TABLES.keys()):
            raise ValueError(
                f"there are no raw tables named {', '.join(unknown_tables)}"
            )

    def to_json(self) -> str:
        """Serialize the connection to JSON for storage."""
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Connection:
        """Deserialize a connection from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def open(self) -> Database | ExportFolder:
        """Return the source, reading its password from the current environment."""
        if not self._is_database():
            return ExportFolder(self.url)
        password = (
            os.environ.get(self.password_variable) if self.password_variable else None
        )
        return Database(self.url, self.user, password, self.options)

    def _is_database(self) -> bool:
        return self.url.startswith("jdbc:")


@dataclass(frozen=True)
class MappedSource:
    """Reads raw tables for a connection's ``servers`` and conforms them to the declared schemas.

    For a non-shared connection, ``label`` is the server name assigned to every row.
    """

    connection: Connection
    servers: DataFrame
    label: str | None = None

    def read(self, table: str, snapshots: DataFrame | None = None) -> DataFrame:
        """Read a raw table, optionally filtered to the given snapshots.

        A missing column raises ``SchemaError``, except ``collected_at``, which defaults to null.
        """
        spark = self.servers.sparkSession
        source = self.connection.open()
        query = self._query(table)
        schema = RAW_TABLES[table].schema
        if snapshots is None:
            return self._labelled(
                source.query(spark, query, _split_column(table)), schema, table
            )
        df = self._labelled(
            source.query_snapshots(spark, query, snapshots), schema, table
        )
        return df.join(snapshots, SNAPSHOT_KEY, "left_semi")

    def checksums(self, table: str) -> DataFrame:
        """Return a per-snapshot ``checksum`` of a table of samples, computed at the source."""
        spark = self.servers.sparkSession
        source = self.connection.open()
        query = self._query(table)
        source_df = source.query(spark, query)
        schema = self._labelled(source_df, RAW_TABLES[table].schema, table).schema
        group_cols = SNAPSHOT_KEY if self.connection.shared else SNAPSHOT_KEY[1:]
        value_schema = StructType(
            [f for f in schema if f.name not in (*SNAPSHOT_KEY, "collected_at")]
        )
        checksums_df = source.summarize(spark, query, group_cols, value_schema)
        output_schema = StructType([schema[name] for name in SNAPSHOT_KEY]).add(
            "checksum", INTEGER
        )
        return self._labelled(checksums_df, output_schema, table)

    def _query(self, table: str) -> str:
        return self.connection.queries.get(table, f"SELECT * FROM {table}")

    def _labelled(self, df: DataFrame, schema: StructType, table: str) -> DataFrame:
        if "collected_at" not in map(str.lower, df.columns):
            df = df.withColumn("collected_at", F.lit(None))
        if self.connection.shared:
            df = conform_to_schema(df, schema, f"the query for {table}")
            return df.join(self.servers, "server", "left_semi")
        labelled_df = df.withColumn("server", F.lit(self.label))
        return conform_to_schema(labelled_df, schema, f"the query for {table}")


def _split_column(table: str) -> str | None:
    """Return an integer key column for range-partitioned reads, or None if there is none.

    Non-key columns are unsafe because an update could move a row between partitions.
    """
    raw_table = RAW_TABLES[table]
    integer_keys = [
        name for name in raw_table.key if raw_table.schema[name].dataType == INTEGER
    ]
    return "snap_id" if "snap_id" in integer_keys else next(iter(integer_keys), None)
