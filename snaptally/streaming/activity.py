"""Incremental jobs for wait deltas, activity, statistics and load alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.functions.clock import day_of
from snaptally.model import INSTANCE_KEY, SNAPSHOT_KEY
from snaptally.operators import activity, load
from snaptally.operators.intervals import snapshot_intervals
from snaptally.operators.ranking import latest_per_group
from snaptally.sources.fleet import Fleet
from snaptally.sources.table import Batch
from snaptally.streaming.series import SeriesJob


class WaitDeltasJob(SeriesJob):
    """Computes the delta of each wait counter since its previous sample."""

    name = "wait_deltas"
    streamed = ("wait_counters",)
    columns = activity.WAIT_DELTA_COLUMNS
    sample_key = series_key = activity.WAIT_SERIES_KEY

    def samples(self, fleet: Fleet) -> DataFrame:
        return activity.wait_samples(fleet)

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        deltas_df = activity.compute_wait_deltas(samples).filter("reopened")
        output_df = deltas_df.select(*self.columns, day_of())
        self.output.replace(self.reopened_keys(samples), output_df, batch)


class ActivityJob(SeriesJob):
    """Computes average active sessions per interval and event.

    A late wait sample changes its snapshot's unaccounted database time, or pushes it below the
    noise threshold, so whole snapshots are replaced.
    """

    name = "event_activity"
    streamed = ("snapshots", "wait_counters", "stat_counters")
    columns = activity.ACTIVITY_COLUMNS
    sample_key = series_key = activity.TIME_SERIES_KEY
    spans_series = True

    def samples(self, fleet: Fleet) -> DataFrame:
        return activity.time_samples(fleet)

    def snapshots(self, fleet: Fleet) -> DataFrame:
        time_cols = ["startup_time", "snap_time", "time"]
        return snapshot_intervals(fleet).select(
            *SNAPSHOT_KEY, *time_cols, "elapsed_s", "valid"
        )

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        activity_df = activity.compute_session_activity(samples).filter("reopened")
        output_df = activity_df.select(*activity.STORED_ACTIVITY_COLUMNS, day_of())
        self.output.replace(
            self.reopened_keys(samples).select(SNAPSHOT_KEY).distinct(),
            output_df,
            batch,
        )


class StatisticFeedJob(SeriesJob):
    """Emits statistic deltas as an append-only feed, for sinks that cannot update rows.

    When a late sample changes the next delta, that delta is appended again with an incremented
    ``revision``. Its ``correction`` is the difference from the previous revision, so a sink that
    only sums corrections always has the right totals.
    """

    name = "statistic_feed"
    streamed = ("stat_counters",)
    columns = (*load.STATISTIC_DELTA_COLUMNS, "revision", "correction")
    sample_key = series_key = load.STATISTIC_SERIES_KEY

    def samples(self, fleet: Fleet) -> DataFrame:
        return load.statistic_samples(fleet)

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        key = [*SNAPSHOT_KEY, *self.sample_key]
        measures = F.struct("span_s", "delta")
        deltas_df = load.compute_statistic_deltas(samples).filter("reopened")
        emitted_df = deltas_df.limit(0).withColumn("revision", F.lit(0))
        if self.output.exists():
            emitted_df = self.output.read().filter(F.col("day") >= first_day)
            emitted_df = emitted_df.join(self.reopened_keys(samples), key, "left_semi")
        latest_df = latest_per_group(
            emitted_df.select(*key, "revision", measures.alias("sent")),
            key,
            ["revision"],
        )
        changed_df = deltas_df.join(latest_df, key, "left").filter(
            ~measures.eqNullSafe(F.col("sent"))
        )
        revisions_df = changed_df.withColumns(
            {
                "revision": F.zeroifnull("revision") + 1,
                "correction": F.zeroifnull("delta") - F.zeroifnull("sent.delta"),
            }
        )
        self.output.append(revisions_df.select(*self.columns, day_of()), batch)


class LoadAlertsJob(SeriesJob):
    """Records when each instance became overloaded and when it recovered.

    An instance's earlier alerts are replayed instead of its full load history, since they produce
    the same alerts and the same state.
    """

    name = "load_alerts"
    streamed = ("stat_counters",)
    columns = (*SNAPSHOT_KEY, "time", "state", "sessions")
    partition_by = None
    sample_key = series_key = load.STATISTIC_SERIES_KEY

    def samples(self, fleet: Fleet) -> DataFrame:
        return load.statistic_samples(fleet).filter(load.is_db_time())

    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        affected_keys_df = self.reopened_keys(samples)
        instances_df = affected_keys_df.select(INSTANCE_KEY).distinct()
        deltas_df = load.compute_statistic_deltas(samples).filter("reopened")
        loads_df = load.loads(deltas_df).select(*SNAPSHOT_KEY, "time", "sessions")
        if self.output.exists():
            alerts_df = self.output.read().join(instances_df, INSTANCE_KEY, "left_semi")
            loads_df = loads_df.unionByName(
                alerts_df.join(affected_keys_df, SNAPSHOT_KEY, "left_anti").drop(
                    "state"
                )
            )
        self.output.replace(instances_df, load.load_alerts(loads_df), batch)
