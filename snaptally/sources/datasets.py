"""Datasets derived from a store's raw tables, with tracking of missing and stale data.

Each dataset has a list of *gaps*: per-server date ranges that were never computed, or whose raw
rows have since changed. A gap is recorded before the change that causes it is applied, and closed
only after its rows have been replaced. The store can therefore identify potentially stale data no
matter when a job stops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import day_of
from snaptally.functions.numbers import to_hundredths
from snaptally.model import INSTANCE_KEY, RUN_KEY
from snaptally.operators.activity import event_activity
from snaptally.operators.inventory import all_instances, instance_history
from snaptally.operators.plan_listings import statement_plans
from snaptally.operators.statements import statement_deltas
from snaptally.operators.texts import statement_text_pieces
from snaptally.operators.unions import union_by_name
from snaptally.period import Period
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet, Servers, create_servers_df, filter_servers
from snaptally.sources.schemas import POLLED_TABLES

if TYPE_CHECKING:
    from snaptally.sources.store import FleetStore

ACTIVITY_DATASET = "event_activity"
STATEMENT_DATASET = "statement_deltas"

ALL_TIME = Period(datetime(1900, 1, 1), datetime(9999, 1, 1))

Derivation = Callable[[Fleet, Period | None], DataFrame]


class DatasetDefinition(NamedTuple):
    """A dataset's transformation and raw input tables. The first input determines its servers.

    Rows of a ``by_day`` dataset are already grouped by instance and are written as is.
    """

    derive: Derivation
    needs: Sequence[str]
    by_day: bool = True


def _undated_definition(
    derive: Callable[[Fleet], DataFrame], *inputs: str
) -> DatasetDefinition:
    return DatasetDefinition(lambda fleet, _: derive(fleet), inputs, by_day=False)


DEFINITIONS = {
    ACTIVITY_DATASET: DatasetDefinition(
        event_activity,
        ("snapshots", "servers", "wait_counters", "event_names", "stat_counters"),
    ),
    STATEMENT_DATASET: DatasetDefinition(
        statement_deltas,
        ("snapshots", "servers", "sql_counters", "instances", "command_names"),
    ),
    "instance_history": _undated_definition(
        instance_history, "instances", "current_instance"
    ),
    "all_instances": _undated_definition(all_instances, "instances"),
    "statement_plans": _undated_definition(statement_plans, "plan_usage", "plan_steps"),
    "statement_text_pieces": _undated_definition(
        statement_text_pieces, "text_pieces", "snapshots"
    ),
}


def control_total_column(name: str) -> Column | None:
    """Return the exact ``amount`` summed to reconcile the two main datasets, or None for others."""
    amounts = {
        ACTIVITY_DATASET: to_hundredths("sessions"),
        STATEMENT_DATASET: F.col("executions"),
    }
    return amounts[name].alias("amount") if name in amounts else None


class DerivedDataset:
    """A stored dataset defined in :data:`DEFINITIONS`.

    Statement deltas before a server's purge cutoff are immutable and never recomputed or replaced.
    """

    def __init__(self, store: FleetStore, name: str) -> None:
        self.name = name
        self._store = store
        self._definition = DEFINITIONS[name]
        self.table = store.dataset(name, "day" if self._definition.by_day else None)
        self.gaps = store.table("state", f"{name}.gaps")

    def can_be_derived(self) -> bool:
        """Return whether all required raw tables exist in the store."""
        return all(self._store.raw(name).exists() for name in self._definition.needs)

    def read(self, servers: Servers = None, period: Period | None = None) -> DataFrame:
        """Read the stored rows, recomputing any gaps from the raw tables."""
        stored_df = self._store.read_dataset(self.name, servers, period)
        gaps = self._open_gaps(servers, period)
        if gaps is None:
            return stored_df
        if not self.can_be_derived():
            raise ValueError(
                f"{self.name} lacks days of server {gaps.first().server!r}, and the store has no "
                "raw tables to derive them from"
            )
        fleet = self._store.fleet().for_servers(servers).among(gaps)
        derived_df = self._within(self._rows(fleet, period), gaps)
        return self._within(stored_df, gaps, "left_anti").unionByName(derived_df)

    def derive(
        self,
        source: Fleet | None = None,
        servers: Servers = None,
        period: Period | None = None,
    ) -> None:
        """Compute and write the dataset, optionally limited to the given servers and period.

        Reads from ``source`` if given, otherwise from the store's own raw tables.
        """
        fleet = source or self._store.fleet()
        sources = (
            [fleet, self._store.fleet()]
            if source and self.can_be_derived()
            else [fleet]
        )
        df = self._rows(fleet.for_servers(servers), period)
        is_full_refresh = servers is None and period is None and len(sources) == 1
        if is_full_refresh and (self._purges() is None or not self.table.exists()):
            self.table.overwrite(df, grouped=self._definition.by_day)
            if self.gaps.exists():
                self.gaps.overwrite(self.gaps.read().limit(0))
            return

        server_dfs = [
            src.raw(self._definition.needs[0]).select("server") for src in sources
        ]
        if not self.table.exists():
            self.gaps.overwrite(
                _server_date_ranges(union_by_name(server_dfs).distinct(), ALL_TIME)
            )
        selected = (
            server_dfs[0]
            if servers is None
            else create_servers_df(self._store.spark, servers)
        )
        self._replace(_server_date_ranges(selected.distinct(), period or ALL_TIME), df)

    def refresh(self) -> None:
        """Build the dataset from the store's raw tables, or backfill only its gaps if it exists."""
        if not self.table.exists():
            self.derive()
        elif (gaps := self._open_gaps()) is not None:
            start = datetime.combine(gaps.agg(F.min("first_day")).first()[0], time.min)
            period = Period(start, ALL_TIME.end) if start > ALL_TIME.start else None
            self._replace(gaps, self._rows(self._store.fleet().among(gaps), period))

    def expect(self, changes: Mapping[str, DataFrame]) -> None:
        """Record gaps for pending raw inserts and updates. Call this before applying them.

        Datasets maintained by an incremental job use that job's feed instead.
        """
        input_changes = {
            name: changes[name] for name in self._definition.needs if name in changes
        }
        if input_changes and self.table.exists() and not self.table.has_feed():
            days = union_by_name(
                self._affected_days(name, input_changes) for name in input_changes
            )
            first_days = days.groupBy("server").agg(F.min("day").alias("first_day"))
            self.gaps.append(
                first_days.withColumn("last_day", F.lit(ALL_TIME.end.date()))
            )

    def forget(self, servers: DataFrame) -> None:
        """Invalidate all stored rows for the given servers."""
        if self.table.exists():
            self.gaps.append(_server_date_ranges(servers, ALL_TIME))

    def _rows(self, fleet: Fleet, period: Period | None) -> DataFrame:
        df = self._definition.derive(fleet, period)
        if not self._definition.by_day:
            return df
        df = df.withColumn("day", day_of())
        return df if period is None else df.filter(period.touches())

    def _purges(self) -> DataFrame | None:
        return (
            self._store.fleet().purges
            if "sql_counters" in self._definition.needs
            else None
        )

    def _open_gaps(
        self, servers: Servers = None, period: Period | None = None
    ) -> DataFrame | None:
        """Return one range per server spanning its gaps that overlap ``period``, or None."""
        if not self.gaps.exists():
            return None
        first, last = _to_date_range(period or ALL_TIME)
        gaps = filter_servers(self.gaps.read(), servers)
        gaps = gaps.filter((F.col("first_day") <= last) & (F.col("last_day") >= first))
        bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias(
            "last_day"
        )
        return None if gaps.isEmpty() else gaps.groupBy("server").agg(*bounds)

    def _within(
        self, df: DataFrame, scope: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Filter to each server's date range in ``scope``, excluding rows before a purge cutoff."""
        replaceable = F.lit(True)
        if self._definition.by_day:
            replaceable = F.col("day").between(F.col("first_day"), F.col("last_day"))
        if (purges := self._purges()) is not None:
            scope = materialize(scope.join(purges, "server", "left"))
            replaceable &= F.coalesce(F.col("time") >= F.col("cutoff"), F.lit(True))
        scope = scope.withColumnRenamed("server", "chosen").hint("rebalance")
        return df.join(scope, (F.col("server") == F.col("chosen")) & replaceable, how)

    def _replace(self, scope: DataFrame, df: DataFrame) -> None:
        # Materialize the scope so Spark knows its size and can join it without shuffling the data.
        scope = materialize(scope)
        grouped = self._definition.by_day
        df = self._within(df, scope)
        if self.table.exists():
            self.table.replace(self._stored_keys(scope), df, grouped=grouped)
        else:
            self.table.append(df, grouped=grouped)
        if self.gaps.exists():
            self.gaps.overwrite(_subtract_closed_days(self.gaps.read(), scope))

    def _stored_keys(self, scope: DataFrame) -> DataFrame:
        """Return keys for the stored rows in ``scope``, kept minimal as every read joins them."""
        first, last = _to_date_range(ALL_TIME)
        partial_ranges = scope.filter(
            (F.col("first_day") > first) | (F.col("last_day") < last)
        )
        if self._definition.by_day and (
            self._purges() is not None or not partial_ranges.isEmpty()
        ):
            return (
                self._within(self.table.read(), scope)
                .select("server", "time")
                .distinct()
            )
        return scope.select("server")

    def _affected_days(self, name: str, changes: Mapping[str, DataFrame]) -> DataFrame:
        """Return days per server, whose minimum is the earliest day a table's changes can affect.

        A sample affects its own and later snapshots, a run affects its own snapshots, and a lookup
        table affects all days. Local dates are shifted back one day to cover every time zone.
        """
        df = changes[name]
        table = self._store.raw("snapshots")
        is_dated = name in POLLED_TABLES or name == "instances"
        if not (self._definition.by_day and is_dated and table.exists()):
            return df.select("server", F.lit(ALL_TIME.start.date()).alias("day"))

        snapshots = union_by_name(
            [table.read(), changes.get("snapshots", table.read().limit(0))]
        )
        if name == "instances":
            affected = snapshots.join(df, RUN_KEY, "left_semi")
        else:
            min_ids = df.groupBy(*INSTANCE_KEY).agg(F.min("snap_id").alias("since"))
            affected = snapshots.join(min_ids, INSTANCE_KEY).filter(
                F.col("snap_id") >= F.col("since")
            )
        return affected.select(
            "server", F.date_sub(F.col("snap_time").cast("date"), 1).alias("day")
        )


def _to_date_range(period: Period) -> tuple[date, date]:
    return period.start.date(), period.end.date()


def _server_date_ranges(servers: DataFrame, period: Period) -> DataFrame:
    first, last = _to_date_range(period)
    return servers.select(
        "server", F.lit(first).alias("first_day"), F.lit(last).alias("last_day")
    )


def _subtract_closed_days(gaps: DataFrame, closed_ranges: DataFrame) -> DataFrame:
    """Subtract each server's closed date range from its gaps, keeping the days on either side."""

    def make_range(first_day: Column, last_day: Column) -> Column:
        return F.struct(first_day.alias("first_day"), last_day.alias("last_day"))

    first = F.col("first_day")
    last = F.col("last_day")
    closed_ranges = closed_ranges.select(
        "server", make_range(first, last).alias("closed")
    )
    gap_before = make_range(first, F.least(last, F.date_sub("closed.first_day", 1)))
    gap_after = make_range(F.greatest(first, F.date_add("closed.last_day", 1)), last)
    remaining_gaps = gaps.join(closed_ranges, "server", "left").select(
        "server", F.inline(F.array(gap_before, gap_after))
    )
    return remaining_gaps.filter(first <= last).distinct()
