"""JDBC reader for monitored databases. Only SELECT statements are issued."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from snaptally.sources.schemas import INTEGER, conform_to_schema

JDBC_FETCH_SIZE = 1_000

# Raw tables imported by default. These cover everything the activity reports need.
IMPORTED_TABLES = ("snapshots", "wait_counters", "stat_counters", "event_names")

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][\w$#]*(\.[A-Za-z_][\w$#]*)?", re.ASCII)


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a table or column name")
    return name


def extract_passwords(url: str) -> list[str]:
    """Return the passwords embedded in a JDBC URL."""
    matches = re.findall(r"(?i)(?:password|pwd)=([^;&]+)|[:/]([^:/@]+)@", url)
    return [secret for groups in matches for secret in groups if secret]


@dataclass(frozen=True)
class Database:
    """JDBC settings for one database, with at most ``connections`` concurrent reads per table.

    ``options`` are passed unchanged to Spark's JDBC reader. The URL may contain a password, so it
    is excluded from ``repr`` along with the credentials.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str = "snap_id"
    ) -> DataFrame:
        """Read a table using the source schema, with lowercase column names.

        If the table has an integer ``partition_column``, its ranges are read in parallel.
        """
        return self._scan(spark, _validate_identifier(table), partition_column)

    def read_tables(
        self, spark: SparkSession, allowed_tables: Sequence[str] = IMPORTED_TABLES
    ) -> dict[str, DataFrame]:
        """Read the allow-listed tables into a dict keyed by lowercase table name."""
        return {
            table.lower(): self.read_table(spark, table) for table in allowed_tables
        }

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        schema: StructType,
        partition_column: str | None = None,
        bounds_table: str | None = None,
    ) -> DataFrame:
        """Push a query down to the database and conform the result to ``schema``.

        Reading the bounds of ``partition_column`` from ``bounds_table`` avoids an extra evaluation
        of the query. Raises ``SchemaError`` if the result is missing a declared column.
        """
        df = self._scan(
            spark,
            f"({query}) q",
            partition_column,
            bounds_table and _validate_identifier(bounds_table),
        )
        return conform_to_schema(df, schema, "the remote query")

    def query(
        self, spark: SparkSession, query: str, partition_column: str | None = None
    ) -> DataFrame:
        """Return a query's result using the schema reported by the database.

        If the result has an integer ``partition_column``, its ranges are read in parallel.
        """
        return self._scan(spark, f"({query}) q", partition_column)

    def summarize(
        self,
        spark: SparkSession,
        query: str,
        group_by: Sequence[str],
        columns: StructType,
    ) -> DataFrame:
        """Return one row per group with a ``checksum`` over ``columns``.

        SQL has no portable hash function, so the database computes the row count, the sum of each
        integer column and the min and max of the others. Spark then hashes those aggregates.
        """
        agg_exprs = ["COUNT(*)"]
        for column in columns:
            sum_exprs = [f"SUM(CAST({column.name} AS DECIMAL(28, 0)))"]
            min_max_exprs = [f"MIN({column.name})", f"MAX({column.name})"]
            agg_exprs += sum_exprs if column.dataType == INTEGER else min_max_exprs
        keys = ", ".join(group_by)
        exprs_by_alias = {f"m{i}": expr for i, expr in enumerate(agg_exprs)}
        select_list = ", ".join(
            f"{expr} AS {alias}" for alias, expr in exprs_by_alias.items()
        )
        agg_df = self.query(
            spark, f"SELECT {keys}, {select_list} FROM ({query}) r GROUP BY {keys}"
        )
        return agg_df.select(*group_by, F.xxhash64(*exprs_by_alias).alias("checksum"))

    def query_snapshots(
        self, spark: SparkSession, query: str, snapshots_df: DataFrame
    ) -> DataFrame:
        """Fetch a superset of the given snapshots' rows using a few ID ranges per instance.

        Snapshots are bucketed by log2 of their age, so a late-arriving row does not trigger a
        refetch of every later snapshot.
        """
        instance_key = ["dbid", "instance_number"]
        age = F.max("snap_id").over(Window.partitionBy(*instance_key)) - F.col(
            "snap_id"
        )
        age_buckets = snapshots_df.withColumn("era", F.floor(F.log2(age + 1))).groupBy(
            *instance_key, "era"
        )
        ranges = (
            age_buckets.agg(F.min("snap_id"), F.max("snap_id")).drop("era").collect()
        )
        predicates = [
            f"dbid = {dbid} AND instance_number = {instance_number} AND snap_id BETWEEN {min_id} AND {max_id}"
            for dbid, instance_number, min_id, max_id in ranges
        ]
        subquery = (
            f"(SELECT * FROM ({query}) r WHERE {' OR '.join(predicates) or '1 = 0'}) q"
        )
        return self._scan(spark, subquery, "snap_id")

    def redact(self, message: str) -> str:
        """Mask the URL and credentials in a message so it is safe to log."""
        secrets = {self.url, self.user, self.password, self.options.get("password")}
        secrets.update(extract_passwords(self.url))
        for secret in sorted(filter(None, secrets), key=len, reverse=True):
            message = message.replace(secret, "***")
        return message

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        credentials = {"user": self.user, "password": self.password}
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=JDBC_FETCH_SIZE, preferTimestampNTZ=True)
            .options(
                **{
                    name: value
                    for name, value in credentials.items()
                    if value is not None
                }
            )
            .options(**self.options)
            .option("dbtable", relation)
        )

    def _scan(
        self,
        spark: SparkSession,
        relation: str,
        partition_column: str | None,
        bounds_table: str | None = None,
    ) -> DataFrame:
        """Read a relation, fetching timestamps as strings to avoid JDBC's JVM time zone shift."""
        reader = self._reader(spark, relation)
        source_df = reader.load()
        timestamp_columns = [
            name for name, dtype in source_df.dtypes if dtype == "timestamp_ntz"
        ]
        reader = reader.option(
            "customSchema", ", ".join(f"`{name}` string" for name in timestamp_columns)
        )
        column_names = [name.lower() for name in source_df.columns]
        partition_field = dict(zip(column_names, source_df.schema)).get(
            partition_column
        )
        if partition_field and isinstance(partition_field.dataType, NumericType):
            df = self._load_in_ranges(
                spark,
                reader,
                bounds_table or relation,
                _validate_identifier(partition_field.name),
            )
        else:
            df = reader.load()
        return df.withColumns(
            {name: F.to_timestamp_ntz(name) for name in timestamp_columns}
        ).toDF(*column_names)

    def _load_in_ranges(
        self, spark: SparkSession, reader: DataFrameReader, relation: str, column: str
    ) -> DataFrame:
        """Read in parallel, range-partitioned on ``column``.

        Each partition is a separate transaction, so all are capped at the current maximum value.
        """
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_column = dialect.quoteIdentifier(column)
        bounds_query = f"(SELECT MIN({quoted_column}) lowest, MAX({quoted_column}) highest FROM {relation}) bounds"
        lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
        if lower_bound is None:
            return reader.load()
        partitioned_reader = reader.options(
            partitionColumn=column,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self.connections,
        )
        return partitioned_reader.load().filter(
            (F.col(column) <= upper_bound) | F.isnull(column)
        )
