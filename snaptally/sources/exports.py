"""SQL access to a directory of Parquet exports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptally.functions.numbers import decimal_sum
from snaptally.sources.folders import Folder


@dataclass(frozen=True)
class ExportFolder:
    """A read-only source with one ``<table>.parquet`` per table, queried with Spark SQL."""

    location: str

    def query(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Run a query against the exported tables. ``split_by`` is ignored for file sources."""
        tokens = set(re.findall(r"\w+", query.lower()))
        ctes = [
            f"`{table}` AS (SELECT * FROM parquet.`{self.location}/{name}`)"
            for name in Folder(spark, self.location).names()
            if (table := name.removesuffix(".parquet")).lower() in tokens
        ]
        if not ctes:
            raise FileNotFoundError(
                f"{self.location} has no table for the query {query!r}"
            )
        return spark.sql(f"WITH {', '.join(ctes)} SELECT * FROM ({query})")

    def summarize(
        self,
        spark: SparkSession,
        query: str,
        group_cols: Sequence[str],
        value_schema: StructType,
    ) -> DataFrame:
        """Return one row per group with a ``checksum`` of the columns in ``value_schema``."""
        checksum = F.xxhash64(
            F.count("*"), decimal_sum(F.xxhash64(*value_schema.names))
        )
        return (
            self.query(spark, query)
            .groupBy(*group_cols)
            .agg(checksum.alias("checksum"))
        )

    def query_snapshots(
        self, spark: SparkSession, query: str, snapshots: DataFrame
    ) -> DataFrame:
        """Return a superset of the given snapshots' rows, skipping files of older snapshots."""
        (min_snap_id,) = snapshots.agg(F.min("snap_id")).first()
        return self.query(spark, query).filter(F.col("snap_id") >= F.lit(min_snap_id))

    def redact(self, message: str) -> str:
        """Return the message unchanged, since this source has no credentials to redact."""
        return message
