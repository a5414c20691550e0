"""Incremental delta computation that reprocesses only the tail of each series a batch affects.

Every stored sample references the next sample in its series and is partitioned by the day of that
next sample. The last sample of a series is partitioned by the day its run ended, or by a far-future
sentinel date while the run is active. The partitions from any day onward therefore contain all
samples since that day and the baselines they need, however old. A batch reads no further back than
its oldest row, does so only for servers with late-arriving rows, and computes deltas only over a
baseline and the samples after it.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.concurrency import map_concurrently
from snaptally.model import INSTANCE_KEY, RUN_KEY, SNAPSHOT_KEY
from snaptally.operators.counters import with_previous
from snaptally.operators.intervals import (
    repartition_with_snapshot,
    timed_snapshots,
    with_snapshot,
)
from snaptally.operators.joins import with_snap_id_lower_bound
from snaptally.operators.lanes import get_salt_columns
from snaptally.operators.unions import union_by_name
from snaptally.partitioning import repartition_for_join, estimate_task_count
from snaptally.scratch import materialize
from snaptally.sources.fleet import Fleet, filter_servers
from snaptally.sources.landing import deduplicate_arrivals
from snaptally.sources.table import Batch, StoredTable
from snaptally.streaming.job import Arrivals, IncrementalJob, cached

MIN_DATE = date(1900, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)

# Maximum number of servers with late data per batch whose older history is read separately by name.
MAX_LATE_SERVERS = 200


class SeriesJob(IncrementalJob):
    """Base class for jobs whose output is derived from the deltas of counter series.

    Snapshots are read from the fleet unless they are streamed with the samples. In both cases a
    sample is buffered until its snapshot is available. A late snapshot also causes the following
    interval to be recomputed.
    """

    # Columns that identify a sample within a snapshot, and a series within a run.
    sample_key: Sequence[str]
    series_key: Sequence[str]

    # Whether an output row can depend on other series in the same snapshot.
    spans_series = False

    @abstractmethod
    def samples(self, fleet: Fleet) -> DataFrame:
        """Return the samples to compute deltas from."""

    def snapshots(self, fleet: Fleet) -> DataFrame:
        """Return the snapshots to join to the samples, with at least a run key and UTC ``time``."""
        return timed_snapshots(fleet)

    def placed(self, samples: DataFrame) -> DataFrame:
        """Transform the samples after the snapshot join and before caching. No-op by default."""
        return samples

    @abstractmethod
    def revise(self, samples: DataFrame, first_day: date, batch: Batch) -> None:
        """Replace the output for the ``reopened`` samples, using the other samples as baselines.

        The samples are already joined to their snapshots, and no reopened sample is earlier than
        ``first_day``. They are partitioned by instance, so deltas need no further shuffle.
        """

    def reopened_keys(self, samples: DataFrame) -> DataFrame:
        """Return the keys of the samples whose output :meth:`revise` must replace."""
        return samples.filter("reopened").select(*SNAPSHOT_KEY, *self.sample_key)

    def merge(self, arrivals: Arrivals, batch: Batch) -> None:
        """Combine new samples with adjacent stored ones, upsert the state and update the output."""
        known_snapshots = self._known_snapshots(arrivals, batch)
        fleet = self.fleet.with_tables(**{**arrivals, "snapshots": known_snapshots})
        incoming = self.samples(fleet)
        history = self.state("samples")
        pending = _PendingSampleBuffer(
            self.state("waiting", None), batch, incoming, self.snapshots(fleet)
        )
        new_samples = incoming
        new_snapshots = [arrivals["snapshots"]] if "snapshots" in arrivals else []
        if not pending.released.isEmpty():
            new_samples = incoming.unionByName(pending.released)
            new_snapshots.append(pending.released.select(SNAPSHOT_KEY))

        changes = union_by_name([*arrivals.values(), *new_snapshots])
        first_changes = _first_changed_snap_ids(changes, INSTANCE_KEY)
        known_snapshots = known_snapshots.join(first_changes, INSTANCE_KEY, "left_semi")
        snapshots = _with_run_end(
            self.snapshots(fleet.with_tables(snapshots=known_snapshots))
        )
        with cached(snapshots), ExitStack() as caches:
            first_day, stored, inputs = MIN_DATE, None, [new_samples]
            if history.exists():
                first_day, recent = _affected_history(
                    history.read(), snapshots, first_changes
                )
                inputs.append(caches.enter_context(cached(recent)))
                stored = self._stored_ends(
                    recent,
                    _affected_samples(
                        new_samples, recent, new_snapshots, known_snapshots
                    ),
                )
                stored = stored.unionByName(
                    _open_samples_of_ended_runs(recent, snapshots)
                )
                snapshots = _snapshots_with_samples(inputs, snapshots)

            series_tails = repartition_with_snapshot(
                _union_new_and_stored(new_samples, stored), snapshots, "left", inputs
            )
            with cached(self._refiled(self.placed(series_tails))) as samples:
                matched = samples.dropna(subset="time")
                updates = matched.filter("moved").select(
                    *new_samples.columns, "next_snap_id", "day"
                )
                upsert_key = [*SNAPSHOT_KEY, *self.sample_key]
                writes = [
                    lambda: history.upsert(updates, upsert_key, batch, grouped=True),
                    lambda: pending.admit(samples.filter(F.col("time").isNull())),
                ]
                map_concurrently(self.store.spark, lambda write: write(), writes)
                self.revise(
                    matched.drop("next_snap_id", "day", "moved"), first_day, batch
                )

    def _known_snapshots(self, arrivals: Arrivals, batch: Batch) -> DataFrame:
        if "snapshots" not in arrivals:
            return self.fleet.table("snapshots")
        state_table = self.state("snapshots")
        state_table.append(
            deduplicate_arrivals(arrivals["snapshots"], state_table, SNAPSHOT_KEY),
            batch,
            grouped=True,
        )
        return state_table.read()

    def _stored_ends(self, recent: DataFrame, affected: DataFrame) -> DataFrame:
        """Return the stored samples from the first affected one onward, plus their baseline."""
        join_key = (
            INSTANCE_KEY if self.spans_series else [*INSTANCE_KEY, *self.sample_key]
        )
        since = F.col("since")
        next_snap_id = F.col("next_snap_id")
        changes = repartition_for_join(
            _first_changed_snap_ids(affected, join_key),
            join_key,
            estimate_task_count(recent),
        )
        return (
            with_snap_id_lower_bound(recent, affected)
            .filter(F.coalesce(next_snap_id, "floor") >= F.col("floor"))
            .drop("floor")
            .join(changes, join_key)
            .filter(next_snap_id.isNull() | (next_snap_id >= since))
            .withColumn("reopened", F.col("snap_id") >= since)
            .drop("since")
        )

    def _refiled(self, samples: DataFrame) -> DataFrame:
        """Set ``next_snap_id`` and the partition day, and flag new or changed samples as ``moved``.

        Deduplication keeps the last row in sort order, preferring stored rows, then reopened ones.
        """
        series_columns = [*self.series_key, *RUN_KEY, *get_salt_columns(samples)]
        samples = samples.withColumn("series_hash", F.xxhash64(*series_columns))
        window = Window.partitionBy("series_hash", *series_columns).orderBy(
            "snap_id", "day", "reopened"
        )
        next_day = F.lead("time").over(window).cast("date")
        next_snap_id = F.lead("snap_id").over(window)
        day = F.coalesce(next_day, "run_end", F.lit(OPEN_END_DATE))
        is_unchanged = next_snap_id.eqNullSafe(F.col("next_snap_id")) & day.eqNullSafe(
            F.col("day")
        )
        state_columns = {
            "moved": ~is_unchanged,
            "next_snap_id": next_snap_id,
            "day": day,
        }
        is_duplicate = F.col("next_snap_id").eqNullSafe(F.col("snap_id"))
        return (
            samples.withColumns(state_columns)
            .filter(~is_duplicate)
            .drop("run_end", "series_hash")
        )


class _PendingSampleBuffer:
    """Buffer for samples whose snapshot or run is not yet known. They are retried in every batch.

    Samples ``released`` by a batch are retained until the next one, in case the batch is replayed.
    """

    def __init__(
        self,
        table: StoredTable,
        batch: Batch,
        template: DataFrame,
        snapshots: DataFrame,
    ) -> None:
        self._table = table
        self._label = f"{batch.feed}/{batch.number}"
        self._held = template.limit(0).withColumn("released_in", F.lit(self._label))
        if table.exists():
            buffered = table.read().filter(
                F.coalesce("released_in", F.lit(self._label)) == self._label
            )
            known_snapshots = snapshots.select(
                *SNAPSHOT_KEY, F.lit(self._label).alias("released_in")
            )
            self._held = materialize(
                with_snapshot(buffered.drop("released_in"), known_snapshots, "left")
            )
        self.released = self._held.dropna(subset="released_in").select(template.columns)

    def admit(self, samples: DataFrame) -> None:
        """Buffer the samples that this batch could not match to a snapshot."""
        pending = union_by_name([self._held, samples.select(self.released.columns)])
        self._table.overwrite(pending.distinct())


def _with_run_end(snapshots: DataFrame) -> DataFrame:
    """Add ``run_end``: the earliest snapshot day from the first switch to another run onward.

    New snapshots can only make it earlier, even if clocks are set back or a run resumes, so a scan
    starting at a run's end always finds the samples that were partitioned by it.
    """
    descending_window = Window.partitionBy(*INSTANCE_KEY).orderBy(F.desc("snap_id"))
    later_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    is_run_boundary = F.lag("startup_time").over(descending_window) != F.col(
        "startup_time"
    )
    run_ends = snapshots.withColumn(
        "run_end", F.when(is_run_boundary, F.min("time").over(later_window))
    )
    return run_ends.withColumn(
        "run_end", F.min("run_end").over(Window.partitionBy(*RUN_KEY)).cast("date")
    )


def _open_samples_of_ended_runs(recent: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the last samples of newly ended runs, needed only to update their partition day."""
    open_samples = recent.filter(F.col("day") == OPEN_END_DATE)
    ended = with_snapshot(open_samples, snapshots.dropna(subset="run_end"), "left_semi")
    return ended.withColumn("reopened", F.lit(False))


def _snapshots_with_samples(
    sample_dfs: Sequence[DataFrame], snapshots: DataFrame
) -> DataFrame:
    """Drop snapshots without samples to avoid replicating them to every salt bucket."""
    snapshot_keys = union_by_name(
        df.select(SNAPSHOT_KEY) for df in sample_dfs
    ).distinct()
    return snapshots.join(snapshot_keys, SNAPSHOT_KEY, "left_semi")


def _first_changed_snap_ids(changes: DataFrame, group_key: Sequence[str]) -> DataFrame:
    return changes.groupBy(*group_key).agg(F.min("snap_id").alias("since"))


def _affected_samples(
    new_samples: DataFrame,
    recent: DataFrame,
    new_snapshots: list[DataFrame],
    known_snapshots: DataFrame,
) -> DataFrame:
    """Return the new samples, plus the stored samples in the snapshot after each new snapshot."""
    if not new_snapshots:
        return new_samples
    new_keys = union_by_name(new_snapshots).select(SNAPSHOT_KEY)
    predecessor_keys = new_keys.withColumnRenamed("snap_id", "previous_snap_id")
    snapshot_pairs = with_previous(
        known_snapshots.select(SNAPSHOT_KEY), INSTANCE_KEY, ["snap_id"]
    )
    successor_keys = snapshot_pairs.join(
        predecessor_keys, predecessor_keys.columns, "left_semi"
    ).select(SNAPSHOT_KEY)
    return union_by_name(
        [new_samples, recent.join(successor_keys, SNAPSHOT_KEY, "left_semi")]
    )


def _union_new_and_stored(
    new_samples: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Flag new samples as ``reopened``, with no partition day, and union them with stored ones."""
    initial_columns = {
        "reopened": F.lit(True),
        "next_snap_id": F.lit(None).cast("long"),
        "day": F.lit(None).cast("date"),
    }
    samples = new_samples.withColumns(initial_columns)
    return samples if stored is None else samples.union(stored.select(samples.columns))


def _affected_history(
    history: DataFrame, snapshots: DataFrame, first_changes: DataFrame
) -> tuple[date, DataFrame]:
    """Return the first affected day, and each server's stored samples from its own first day on.

    The first affected day is the earliest day of any snapshot at or after an instance's first
    change. Clocks can be set back, so it may differ from the day of the first changed snapshot.
    """
    affected = snapshots.join(first_changes, INSTANCE_KEY).filter(
        F.col("snap_id") >= F.col("since")
    )
    min_day = F.min(F.least(F.col("time").cast("date"), "run_end")).alias("day")
    earliest_servers = (
        affected.groupBy("server")
        .agg(min_day)
        .orderBy("day")
        .take(MAX_LATE_SERVERS + 1)
    )
    if not earliest_servers:
        return OPEN_END_DATE, history.limit(0)
    day = F.col("day")
    first_day = earliest_servers[0].day
    cutoff_day = earliest_servers[-1].day
    late_history = filter_servers(
        history, [row.server for row in earliest_servers if row.day < cutoff_day]
    )
    return first_day, history.filter(day >= cutoff_day).union(
        late_history.filter((day >= first_day) & (day < cutoff_day))
    )
