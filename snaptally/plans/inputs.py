"""Load report inputs: the raw tables and the expensive activity and statement datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptally.operators.activity import event_activity
from snaptally.operators.inventory import server_status, servers_by_tag
from snaptally.operators.load import loads, statistic_deltas
from snaptally.operators.statements import (
    cursor_deltas,
    dealt_cursor_deltas,
    statement_deltas,
)
from snaptally.period import Period
from snaptally.scratch import materialize
from snaptally.sources.datasets import ACTIVITY_DATASET, STATEMENT_DATASET, Derivation
from snaptally.sources.fleet import Fleet, Servers
from snaptally.sources.store import FleetStore
from snaptally.sources.views import refresh_views

Source = str | FleetStore


def open_fleet(spark: SparkSession, source: Source, servers: Servers = None) -> Fleet:
    """Open the raw tables of a source, optionally filtered to the given servers."""
    fleet = (
        source.fleet()
        if isinstance(source, FleetStore)
        else Fleet.from_folder(spark, source)
    )
    return fleet.for_servers(servers)


class ReportInputs:
    """The inputs of one report, filtered by server names and tag.

    If the source is a store that already contains a dataset, the report scans only the days it
    needs and derives any missing data. Otherwise the dataset is derived from the full history of
    the raw tables, because the last sample before a period can be arbitrarily old.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        servers: Servers = None,
        tag: str | None = None,
    ) -> None:
        self._spark = spark
        self._source = source
        self._servers = servers
        self._choices: list[DataFrame] = []
        self.fleet = open_fleet(spark, source, servers)
        if tag is not None:
            self.among(materialize(servers_by_tag(server_status(self.fleet), tag)))

    def among(self, servers: DataFrame) -> ReportInputs:
        """Filter the inputs to the servers in a DataFrame of any size."""
        self._choices.append(servers)
        self.fleet = self.fleet.among(servers)
        return self

    def of_statement(self, sql_id: str | None) -> ReportInputs:
        """Filter the raw tables to one statement, or keep all if ``sql_id`` is None."""
        self.fleet = self.fleet.for_statement(sql_id)
        return self

    def activity(self, period: Period | None = None) -> DataFrame:
        """Return active sessions per interval and event, covering at least the period."""
        return self._dataset(ACTIVITY_DATASET, event_activity, period)

    def statement_deltas(self, period: Period | None = None) -> DataFrame:
        """Return cursor deltas with command names, covering at least the period."""
        return self._dataset(STATEMENT_DATASET, statement_deltas, period)

    def cursor_deltas(self, period: Period | None = None) -> DataFrame:
        """Return cursor deltas covering at least the period."""
        return self._dataset(STATEMENT_DATASET, cursor_deltas, period)

    def wide_cursor_deltas(self, period: Period | None = None) -> DataFrame:
        """Return :meth:`cursor_deltas` for reports on all counters, avoiding a second shuffle."""
        return self._dataset(STATEMENT_DATASET, dealt_cursor_deltas, period)

    def loads(self) -> DataFrame:
        """Return active sessions per instance and interval."""
        return loads(statistic_deltas(self.fleet))

    def derive(self, name: str, store: str | None, period: Period | None) -> DataFrame:
        """Derive and store a dataset for the selected servers and days, then read it back.

        Writes to the location in ``store`` if given, else to the source store, else to a new one.
        """
        target = self._target(store)
        source = (
            None if target is self._source else open_fleet(self._spark, self._source)
        )
        target.derived(name).derive(source, self._servers, period)
        refresh_views(target)
        return target.read_dataset(name, self._servers, period)

    def save(
        self,
        name: str,
        df: DataFrame,
        store: str | None,
        period: Period | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Write a daily aggregate to the same target as :meth:`derive`, then read it back."""
        target = self._target(store)
        target.save_dataset(name, df, self._servers, period, grouped)
        return target.read_dataset(name, self._servers, period)

    def _target(self, store: str | None) -> FleetStore:
        use_source_store = isinstance(self._source, FleetStore) and store in (
            None,
            self._source.location,
        )
        return self._source if use_source_store else FleetStore(self._spark, store)

    def _dataset(
        self, name: str, derive_fn: Derivation, period: Period | None
    ) -> DataFrame:
        if not (
            isinstance(self._source, FleetStore) and self._source.dataset(name).exists()
        ):
            return derive_fn(self.fleet, period)
        df = self._source.derived(name).read(self._servers, period)
        for selected_servers in self._choices:
            df = df.join(selected_servers, "server", "left_semi")
        return df
