"""Export dashboard data for groups of servers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.operators import activity_reports, statement_rankings, statement_reports
from snaptally.operators.unions import union_datasets
from snaptally.period import Period
from snaptally.plans import inventory
from snaptally.plans.defaults import LAST_30_DAYS, LAST_DAY, LAST_SIX_MONTHS
from snaptally.plans.inputs import ReportInputs, Source
from snaptally.scratch import materialize, new_scratch_path

# The label column and the plotted value column of each dashboard report.
_LABEL_AND_VALUE_COLUMNS = {
    "activity_by_wait_class": ("wait_class", "sessions"),
    "execution_rate": ("command_name", "exec_per_s"),
    "top_statements": ("sql_id", "elapsed_min"),
    "statement_profile": ("sql_id", "elapsed_ms"),
}

# Delta columns required by the three statement reports.
_REPORT_COLUMNS = [
    *(
        "server",
        "time",
        "elapsed_s",
        "sql_id",
        "old_hash_value",
        "command_name",
        "text_subset",
    ),
    *(
        "executions",
        "elapsed_time",
        "rows_processed",
        "buffer_gets",
        "disk_reads",
        "fetches",
    ),
]


def export_dashboards_by_tag(
    spark: SparkSession,
    source: Source,
    tags: Sequence[str] | None = None,
    period: Period | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the four dashboard reports for the servers of each version or platform.

    Each report is written with all its columns to ``<folder>/<report>/of=tag-<URL-encoded tag>``.
    A server is processed once, however many tags it has. Without a period, each report uses its
    default. Returns the label and value of every row written.
    """
    tagged = inventory.servers_by_tag(spark, source)
    tagged = materialize(
        tagged if tags is None else tagged.filter(F.col("tag").isin(list(tags)))
    )
    inputs = ReportInputs(spark, source).among(tagged)
    folder = folder or new_scratch_path(spark, "export")
    month, day, half_year = (
        period or default for default in (LAST_30_DAYS, LAST_DAY, LAST_SIX_MONTHS)
    )
    # The longest period contains the others, so all statement reports can reuse its deltas.
    deltas = materialize(inputs.statement_deltas(half_year).select(_REPORT_COLUMNS))
    reports = [
        activity_reports.activity_by_wait_class(inputs.activity(month), month),
        statement_reports.execution_rate(deltas, month),
        statement_rankings.top_statements(deltas, day),
        statement_reports.statement_profile(deltas, half_year),
    ]
    exported_dfs = map_concurrently(
        spark, partial(_export, tagged, folder), zip(_LABEL_AND_VALUE_COLUMNS, reports)
    )
    return union_datasets(dict(zip(_LABEL_AND_VALUE_COLUMNS, exported_dfs))).select(
        "tag",
        "server",
        F.col("dataset").alias("report"),
        "time",
        "rank",
        "label",
        "value",
    )


def _export(tagged: DataFrame, folder: str, report: tuple[str, DataFrame]) -> DataFrame:
    name, df = report
    df = df.join(tagged, "server").withColumn(
        "of", F.concat(F.lit("tag-"), F.url_encode("tag"))
    )
    df.write.partitionBy("of").parquet(f"{folder}/{name}")
    label_col, value_col = _LABEL_AND_VALUE_COLUMNS[name]
    exported_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return exported_df.withColumns(
        {"label": F.col(label_col), "value": F.col(value_col).cast("double")}
    )
