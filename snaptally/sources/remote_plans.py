"""Plan usage aggregation, pushed down to the source database so only the result is transferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from snaptally.sources.jdbc import Database
from snaptally.sources.schemas import INTEGER, TEXT

# Some databases ignore trailing spaces in comparisons; grouping by length keeps such keys distinct.
LAST_PLAN_USE_QUERY = """
    SELECT server, sql_id, plan_hash_value, MAX(last_active_time) AS last_active_date
    FROM plan_usage
    GROUP BY server, LENGTH(server), sql_id, LENGTH(sql_id), plan_hash_value
"""

LAST_PLAN_USE_SCHEMA = (
    StructType()
    .add("server", TEXT)
    .add("sql_id", TEXT)
    .add("plan_hash_value", INTEGER)
    .add("last_active_date", DateType())
)


def last_plan_use(spark: SparkSession, database: Database) -> DataFrame:
    """Return the local date on which each statement last used each plan."""
    return database.read_query(
        spark,
        LAST_PLAN_USE_QUERY,
        LAST_PLAN_USE_SCHEMA,
        "plan_hash_value",
        "plan_usage",
    )
