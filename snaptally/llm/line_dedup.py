"""Removing passages of several lines that a corpus repeats, with built-in functions only.

Texts are cut into chunks where a rolling hash of their lines has a local minimum. Such a cut
depends on a few lines around it and not on its position, so a long passage falls into the same
chunks wherever it stands. Its edges, and all of a short passage, are bound up with their
surroundings. They are found by windows of a few lines, one of which starts at every line.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import (
    enrich_rows,
    document_key,
    bind_once,
    materialize_and_clean_shuffles,
)
from snaptally.operators.joins import join_skewed_aggregate

# Empty lines stay with the line before them.
LINE_BREAK = r"\n(?=[^\r\n])"


def remove_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove each passage of ``min_lines`` lines or more that came before, by ``doc_id`` and place.

    Every row comes back with its ``text`` shortened and with ``removed_chunks`` and
    ``removed_chars``, which replace columns of those names; other columns pass through. A run of
    lines removed outside the repeated chunks counts as one more chunk. A copy of an earlier text
    of ``min_lines`` lines or more becomes empty. Null and empty texts and those with fewer lines
    stay as they are. A null id comes first. Rows equal in id and text are one document and get the
    same result. An empty table gives an empty table.

    Hashes only nominate passages. The bytes of the nominated ones decide, so a collision removes
    nothing, and a passage is reduced to one row per task before either is shuffled. The texts are
    shuffled once, which serves both the comparisons and the rewriting.
    """
    keyed = documents.select(document_key().alias("key"), "text")
    suspects = _find_duplicate_candidates(keyed, min_lines, window)
    texts = keyed.groupBy("key").agg(F.max("text").alias("text"))

    chunks = _confirm_duplicates(texts, suspects.filter(F.col("is_chunk")), min_lines)
    # A window within a repeated chunk goes with it, and cannot be a first occurrence.
    undecided = suspects.filter(~F.col("is_chunk")).join(
        chunks, ["key", "chunk_start"], "left_anti"
    )
    repeats = _group_removals_by_document(
        chunks.unionByName(_confirm_duplicates(texts, undecided, min_lines))
    )

    def rewrite(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "numbers")
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    text = F.col("text")
    untouched = F.col("numbers").isNull()
    kept = F.when(untouched, text).otherwise(
        bind_once(F.split(text, LINE_BREAK), rewrite)
    )
    lost = F.when(untouched, 0).otherwise(F.length(text) - F.length("kept"))
    rewritten = texts.join(repeats, "key", "left").withColumn("kept", kept)
    shortened = rewritten.select(
        "key",
        F.col("kept").alias("text"),
        F.coalesce("pieces", F.lit(0)).alias("removed_chunks"),
        lost.cast("long").alias("removed_chars"),
    )
    return enrich_rows(documents, document_key(), shortened)


def line_chunks(text: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Cut a text into chunks that give it back when joined by line feeds, in linear time.

    Each has at least ``min_lines`` lines, and about twice as many on average. The rolling hash
    spans ``window`` lines. A text with too few lines, or a null text, has no chunks.
    """
    return _map_chunks(text, min_lines, window, _join_lines)


def _map_chunks(
    text: Column,
    min_lines: int,
    window: int,
    each: Callable[[Column, Column, Column], Column],
) -> Column:
    """``each(lines, start, size)`` for every chunk, where ``lines`` are all those of the text."""

    def cut(lines: Column) -> Column:
        def between(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(lines))
            return F.zip_with(starts, ends, lambda a, b: each(lines, a, b - a))

        starts = bind_once(
            _rolling_hashes(lines, window),
            lambda marks: _chunk_starts(marks, min_lines),
        )
        return F.when(F.size(lines) >= min_lines, bind_once(starts, between)).otherwise(
            F.array()
        )

    return bind_once(F.split(text, LINE_BREAK), cut)


def _join_lines(lines: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, size), "\n")


def _extract_passage(lines: Column, start: Column, size: Column) -> Column:
    """Some lines without the breaks at their end, which depend on what follows them."""
    return F.rtrim(_join_lines(lines, start, size), F.lit("\r\n"))


def _rolling_hashes(lines: Column, window: int) -> Column:
    """For each line, the cyclic polynomial hash of the line hashes in the window that it ends."""

    def roll(hashes: Column) -> Column:
        def term(line: Column, age: int) -> Column:
            value = F.coalesce(F.get(hashes, line - age), F.lit(0))
            return F.shiftleft(value, age).bitwiseOR(
                F.shiftrightunsigned(value, 64 - age)
            )

        def mark(_: Column, line: Column) -> Column:
            terms = [term(line, age) for age in range(window)]
            return reduce(lambda left, right: left.bitwiseXOR(right), terms)

        return F.transform(hashes, mark)

    return bind_once(F.transform(lines, lambda line: F.xxhash64(line)), roll)


def _chunk_starts(marks: Column, min_lines: int) -> Column:
    """The first line, each line whose mark is a local minimum, and even steps on a plateau."""

    def starts_chunk(line: Column) -> Column:
        around = F.slice(marks, line - min_lines + 2, 2 * min_lines - 1)
        lowest = F.array_position(around, F.array_min(around)) == min_lines
        level = (
            F.size(
                F.array_distinct(F.slice(marks, line - min_lines + 1, 2 * min_lines))
            )
            == 1
        )
        inner = lowest | (line % min_lines == 0) & level
        return F.when(line < min_lines, line == 0).otherwise(inner)

    return F.filter(F.sequence(F.lit(0), F.size(marks) - min_lines), starts_chunk)


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _find_duplicate_candidates(
    texts: DataFrame, min_lines: int, window: int
) -> DataFrame:
    """The place of every chunk, and every window of ``min_lines`` lines, whose hash is repeated.

    ``chunk_start`` tells which chunk holds it, and is null for a window that spans a cut.
    """

    def describe(lines: Column, chunk_start: Column, chunk_size: Column) -> Column:
        end = chunk_start + chunk_size

        def place(start: Column, size: Column, is_chunk: bool) -> Column:
            return F.struct(
                start.alias("start"),
                size.alias("size"),
                F.lit(is_chunk).alias("is_chunk"),
                F.when(start + size <= end, chunk_start).alias("chunk_start"),
                _chunk_hash(_extract_passage(lines, start, size)).alias("hash"),
            )

        starts = F.sequence(chunk_start, F.least(end - 1, F.size(lines) - min_lines))
        windows = F.transform(
            starts, lambda start: place(start, F.lit(min_lines), is_chunk=False)
        )
        return F.concat(F.array(place(chunk_start, chunk_size, is_chunk=True)), windows)

    places = F.flatten(_map_chunks(F.col("text"), min_lines, window, describe))
    hashed = materialize_and_clean_shuffles(
        texts.select("key", F.inline(places)).distinct()
    )
    repeated = hashed.groupBy("hash", "is_chunk").count().filter(F.col("count") > 1)
    return materialize_and_clean_shuffles(
        join_skewed_aggregate(hashed, repeated, ["hash", "is_chunk"], "left_semi").drop(
            "hash"
        )
    )


def _confirm_duplicates(
    texts: DataFrame, suspects: DataFrame, min_lines: int
) -> DataFrame:
    """The suspects with the bytes of an earlier one, except those that overlap the first."""

    def read(lines: Column, place: Column) -> Column:
        start, size = place["start"], place["size"]

        def with_starts(passage: Column) -> Column:
            nearby = F.sequence(start, start + min_lines - 1)
            same = F.filter(
                nearby,
                lambda n: (n == start) | (_extract_passage(lines, n, size) == passage),
            )
            return F.struct(passage.alias("passage"), same.alias("starts"))

        return bind_once(_extract_passage(lines, start, size), with_starts)

    def read_all(lines: Column) -> Column:
        return F.transform("places", lambda place: read(lines, place))

    places = suspects.groupBy("key").agg(
        F.collect_list(F.struct("start", "size")).alias("places")
    )
    firsts = (
        texts.join(places, "key")
        .select("key", F.inline(bind_once(F.split("text", LINE_BREAK), read_all)))
        .groupBy("passage")
        .agg(F.min(F.struct("key", "starts")).alias("first"))
        .select("first.key", F.explode("first.starts").alias("start"))
    )
    return suspects.join(firsts, ["key", "start"], "left_anti")


def _group_removals_by_document(repeats: DataFrame) -> DataFrame:
    """The ``numbers`` of the lines that each text loses, and in how many ``pieces`` they go."""
    numbers = F.sequence("start", F.col("start") + F.col("size") - 1)
    gathered = repeats.groupBy("key").agg(
        F.flatten(F.collect_list(numbers)).alias("numbers"),
        F.collect_list(F.when(F.col("is_chunk"), numbers)).alias("chunks"),
    )

    def count_runs(lines: Column) -> Column:
        return F.size(
            F.array_except(lines, F.transform(lines, lambda number: number + 1))
        )

    pieces = F.size("chunks") + bind_once(
        F.array_except("numbers", F.flatten("chunks")), count_runs
    )
    return gathered.select("key", "numbers", pieces.alias("pieces"))
