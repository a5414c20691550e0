"""Delta calculations for cumulative counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.clock import seconds_between
from snaptally.operators.lanes import get_salt_columns


def previous(column: str) -> Column:
    """Return the lagged value of a column, as added by :func:`with_previous`."""
    return F.col(f"previous_{column}")


def with_previous(
    samples: DataFrame, series_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding sample by ``snap_id``, regardless of its age.

    Assumes at most one sample per series and snapshot, all from one instance. All columns share one
    shuffle and one sort. Sorting by a hash of the key first avoids most comparisons of long keys.
    """
    series_window = Window.partitionBy(
        "series_hash", *series_key, *get_salt_columns(samples)
    ).orderBy("snap_id")
    return (
        samples.withColumn("series_hash", F.xxhash64(*series_key))
        .withColumns(
            {f"previous_{name}": F.lag(name).over(series_window) for name in columns}
        )
        .drop("series_hash")
    )


def deltas_from_previous(
    lagged_samples: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Replace cumulative counters with deltas, and add the elapsed seconds as ``span_s``.

    The input must include the previous ``time`` and counter values. A decrease is treated as a
    reset, so the delta is the current value. The delta is null if either value is null.
    """

    def compute_delta(name: str) -> Column:
        current = F.col(name)
        return F.when(current < previous(name), current).otherwise(
            current - previous(name)
        )

    span = seconds_between(previous("time"), "time")
    deltas = lagged_samples.withColumns(
        {"span_s": span, **{name: compute_delta(name) for name in counters}}
    )
    return deltas.drop(*[previous(name) for name in ("time", *counters)])


def counter_deltas(
    samples: DataFrame, series_key: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Compute deltas between consecutive samples. Each series' first sample is only a baseline."""
    lagged_samples = with_previous(samples, series_key, ["time", *counters])
    return deltas_from_previous(
        lagged_samples.filter(previous("time").isNotNull()), counters
    )


def wide_counter_deltas(
    samples: DataFrame,
    series_key: Sequence[str],
    counters: Sequence[str],
    reset_signals: Sequence[str] = (),
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute deltas for counters that start at zero together, such as those of one cursor.

    A missing or null previous value is treated as zero, so the first sample yields its full totals.
    If any of ``reset_signals`` decreased, all counters are treated as reset and keep their current
    values. For each of ``lag_cols``, the output includes ``previous_<column>``.
    """
    was_reset = F.lit(False)
    for name in reset_signals:
        was_reset |= F.col(name) < previous(name)
    zero = F.lit(0)

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.when(was_reset, zero).otherwise(
            F.coalesce(previous(name), zero)
        )

    return (
        with_previous(samples, series_key, [*counters, *lag_cols])
        .withColumns({name: compute_delta(name) for name in counters})
        .select(*samples.columns, *map(previous, lag_cols))
    )
