"""Reassemble statement text from the numbered pieces that databases store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptally.functions.text import normalize_sql_text
from snaptally.model import STATEMENT_KEY
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.sources.fleet import Fleet


def _with_last_snap_time(pieces: DataFrame, fleet: Fleet) -> DataFrame:
    """Keep the pieces whose last snapshot still exists, and add its local time.

    Pieces have no instance identifier, so the latest snapshot with a matching ID is used.
    """
    snapshot_times = (
        fleet.raw("snapshots")
        .groupBy("server", F.col("snap_id").alias("last_snap_id"))
        .agg(F.max("snap_time").alias("last_snap_time"))
    )
    return join_skewed_aggregate(pieces, snapshot_times, ["server", "last_snap_id"])


def statement_text_pieces(fleet: Fleet) -> DataFrame:
    """Return each text piece with its last-seen time and its ``position`` in display order."""
    display_window = Window.partitionBy(*STATEMENT_KEY).orderBy(
        "last_snap_time", "piece"
    )
    return _with_last_snap_time(fleet.table("text_pieces"), fleet).select(
        *STATEMENT_KEY,
        "piece",
        "sql_text",
        "last_snap_time",
        F.row_number().over(display_window).alias("position"),
    )


def statement_text(fleet: Fleet) -> DataFrame:
    """Reassemble each statement's text and flag it as ``complete`` if there are no gaps."""
    piece_numbers = F.col("pieces.piece")
    piece_texts = F.col("pieces.sql_text")
    piece_count = F.size(piece_numbers)
    is_complete = (
        (F.array_min(piece_numbers) == 0)
        & (F.array_max(piece_numbers) == piece_count - 1)
        & (F.size(F.array_compact(piece_texts)) == piece_count)
    )
    return (
        _with_last_snap_time(fleet.raw("text_pieces"), fleet)
        .groupBy(*STATEMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("piece", "sql_text"))).alias("pieces"))
        .select(
            *STATEMENT_KEY,
            F.array_join(piece_texts, "").alias("sql_text"),
            piece_count.cast("long").alias("pieces"),
            is_complete.alias("complete"),
        )
    )


def unshared_statement_families(texts: DataFrame) -> DataFrame:
    """Find groups of statements on a server whose complete texts differ only in literals."""
    return (
        texts.filter("complete")
        .groupBy("server", normalize_sql_text("sql_text").alias("pattern"))
        .agg(F.count("*").alias("statements"), F.min("sql_id").alias("example_sql_id"))
        .filter(F.col("statements") >= 2)
    )
