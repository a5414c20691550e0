"""Incremental jobs that maintain statement deltas, their daily ranking and the plan catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import day_of
from snaptally.model import CURSOR_KEY, CURSOR_SAMPLE_KEY, RUN_KEY, SNAPSHOT_KEY
from snaptally.operators import statements
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.lanes import SALT_COLUMN, repartition_and_join
from snaptally.operators.plan_listings import STATEMENT_PLAN_KEY
from snaptally.operators.statement_rankings import daily_top_statements
from snaptally.sources.fleet import Fleet
from snaptally.sources.table import Batch
from snaptally.streaming.job import Arrivals, IncrementalJob
from snaptally.streaming.series import SeriesJob


class _CursorJob(SeriesJob):
    streamed = ("sql_counters",)
    sample_key = CURSOR_KEY
    series_key = statements.CURSOR_SERIES_KEY

    def samples(self, fleet: Fleet) -> DataFrame:
        return statements.cursor_samples(fleet)

    def snapshots(self, fleet: Fleet) -> DataFrame:
        return statements.intervals_of_known_runs(fleet)


class StatementDeltasJob(_CursorJob):
    """Maintain counter deltas per cursor and interval. State for inactive cursors never expires."""

    name = "statement_deltas"
    columns = statements.STATEMENT_DELTA_COLUMNS

    def snapshots(self, fleet: Fleet) -> DataFrame:
        return statements.with_command_lookup(super().snapshots(fleet), fleet)

    def placed(self, samples: DataFrame) -> DataFrame:
        return statements.resolve_command_names(samples)

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        self.output.replace(
            self.reopened_keys(samples), self._deltas(samples), batch, grouped=True
        )

    def _deltas(self, samples: DataFrame) -> DataFrame:
        deltas = statements.difference_cursors(samples).filter("reopened")
        return deltas.select(*statements.STATEMENT_DELTA_COLUMNS, day_of())


class TrackedStatementDeltasJob(StatementDeltasJob):
    """Maintain statement deltas from streamed samples and snapshots, with change tracking.

    ``changed_in`` is the last batch that inserted the row or changed any of its columns.
    """

    name = "tracked_statement_deltas"
    streamed = ("snapshots", "sql_counters")
    columns = (*statements.STATEMENT_DELTA_COLUMNS, "changed_in")

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        deltas = self._deltas(samples)
        changed_in = F.lit(batch.number)
        if self.output.exists():
            stored = self.output.read().filter(F.col("day") >= first_day)
            deltas = repartition_and_join(deltas, stored, deltas.columns, "left").drop(
                SALT_COLUMN
            )
            changed_in = F.coalesce("changed_in", changed_in)
        deltas = deltas.withColumn("changed_in", changed_in)
        self.output.replace(self.reopened_keys(samples), deltas, batch, grouped=True)


class TopStatementsJob(_CursorJob):
    """Rank the most expensive statements per server and day. Late samples can change past ranks."""

    name = "top_statements"
    columns = ("server", "day", "rank", "sql_id", "executions", "elapsed_us")
    _counters = ("executions", "elapsed_time")

    def samples(self, fleet: Fleet) -> DataFrame:
        return (
            super()
            .samples(fleet)
            .select(*SNAPSHOT_KEY, *self.series_key, *self._counters)
        )

    def snapshots(self, fleet: Fleet) -> DataFrame:
        return super().snapshots(fleet).select(*RUN_KEY, "snap_id", "time", "valid")

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        updated_deltas = statements.difference_cursors(samples, self._counters).filter(
            "reopened"
        )
        updated_deltas = updated_deltas.select(
            *CURSOR_SAMPLE_KEY, "time", *self._counters, day_of()
        )
        state_table = self.state("deltas")
        state_table.replace(
            self.reopened_keys(samples), updated_deltas, batch, grouped=True
        )

        affected_days = (
            samples.filter("reopened").select("server", day_of()).dropna().distinct()
        )
        recent = state_table.read().filter(F.col("day") >= first_day)
        # Deltas are aggregated map-side, so only daily totals are shuffled for the join.
        ranking = join_skewed_aggregate(
            daily_top_statements(recent), affected_days, ["server", "day"], "left_semi"
        )
        self.output.replace(affected_days, ranking, batch)


class PlanCatalogJob(IncrementalJob):
    """Track the first and last active time and batch for each statement and plan pair."""

    name = "plan_catalog"
    streamed = ("plan_usage",)
    columns = (
        *STATEMENT_PLAN_KEY,
        "first_active_time",
        "last_active_time",
        "first_delivery",
        "last_delivery",
    )
    partition_by = None

    def merge(self, arrivals: Arrivals, batch: Batch) -> None:
        batch_number = F.lit(batch.number)
        plan_usage = arrivals["plan_usage"].withColumns(
            {
                "first_active_time": F.col("last_active_time"),
                "first_delivery": batch_number,
                "last_delivery": batch_number,
            }
        )
        entries = self._combined(plan_usage)
        if self.output.exists():
            stored = self.output.read().join(entries, STATEMENT_PLAN_KEY, "left_semi")
            entries = self._combined(entries.unionByName(stored))
        self.output.upsert(entries, STATEMENT_PLAN_KEY, batch)

    @staticmethod
    def _combined(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*STATEMENT_PLAN_KEY).agg(
            F.min("first_active_time").alias("first_active_time"),
            F.max("last_active_time").alias("last_active_time"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
