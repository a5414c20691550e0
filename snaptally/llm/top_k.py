"""Exact top-k search by inner product, using histograms to select each query's k-th score.

Query blocks are paired with candidate blocks in tiles of bounded size, so neither side is broadcast
and both may be of any size. Scores are cheaper to recompute than to store. Each pass therefore
scores all pairs and shuffles only counts, which narrow the range containing each k-th score.
A final pass emits the candidates that meet that threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName
from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.operators.ranking import top_n

MAX_SCORE = 2**62 - 1
EXCLUDED_SCORE = -MAX_SCORE - 1
MAX_EXACT_DOUBLE_INT = 2**53
QUERY_BATCH_SIZE = 128


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    bins: int = 256,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, breaking ties by the smaller id.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. With ``exclude_self``, candidates
    with the same id as the query are skipped.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are treated as
    zero-padded. Duplicate rows count as separate queries or candidates. An empty input gives an
    empty result, and a score beyond 2**62 raises an error.
    """
    candidates = materialize_and_clean_shuffles(_filter_valid_vectors(candidates))
    queries = materialize_and_clean_shuffles(_filter_valid_vectors(queries))
    candidate_count, max_norm = candidates.agg(F.count("*"), F.max("norm")).first()
    map_tiles = partial(_map_tiles, candidates, candidate_count, block_size)

    # The Cauchy-Schwarz inequality bounds every score; the extra margin allows for rounding error.
    bound = F.least(F.ceil(F.col("norm") * (max_norm or 0.0) * 1.001), F.lit(MAX_SCORE))
    ranges = queries.withColumns(
        {"low": -bound, "high": bound, "wanted": F.lit(k).cast("long")}
    )
    resolved_ranges = []
    while unresolved_count := ranges.count():
        histograms = map_tiles(
            ranges,
            unresolved_count,
            lambda left, right: _compute_score_histograms(
                left, right, exclude_self, bins
            ),
            "row long, bin_low long, bin_high long, count long",
        )
        narrowed = materialize_and_clean_shuffles(
            _narrow_score_ranges(ranges, histograms)
        )
        resolved_ranges.append(narrowed.filter("located").drop("located"))
        ranges = narrowed.filter(~F.col("located")).drop("located")

    top_candidates = map_tiles(
        reduce(DataFrame.unionByName, resolved_ranges, ranges),
        queries.count(),
        lambda left, right: _select_top_candidates(left, right, exclude_self),
        "row long, query_id long, vec_id long, score long",
    )
    ranked = top_n(top_candidates, ["row"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(is_valid).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.sqrt(squared_norm).alias("norm"),
    )


def _map_tiles(
    candidates: DataFrame,
    candidate_count: int,
    block_size: int,
    queries: DataFrame,
    query_count: int,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to every pair of a query block and a candidate block."""
    counts = {"query_block": query_count, "candidate_block": candidate_count}
    num_blocks = {
        side: max(1, -(-count // block_size)) for side, count in counts.items()
    }

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.withColumn(side, F.pmod(F.hash("row"), F.lit(num_blocks[side])))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_side] - 1))),
            )
            .groupBy(*num_blocks)
        )

    left = group_by_tile(queries, "query_block", "candidate_block")
    right = group_by_tile(candidates, "candidate_block", "query_block")
    return left.cogroup(right).applyInArrow(work, schema)


def _narrow_score_ranges(ranges: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each range to the k-th score's bin, or to the lowest bin if there are too few scores.

    A range is marked ``located`` once that bin is a single value or all its scores are in the top k.
    """
    descending_window = Window.partitionBy("row").orderBy(F.desc("bin_low"))
    bins = (
        histograms.groupBy("row", "bin_low", "bin_high")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(descending_window) - F.col("count"))
        .withColumn("lowest", F.lead("bin_low").over(descending_window).isNull())
    )
    remaining_k = F.col("wanted") - F.col("above")
    is_resolved = (F.col("bin_low") == F.col("bin_high")) | (
        F.col("count") <= remaining_k
    )
    return (
        ranges.join(bins, "row")
        .filter((remaining_k > 0) & ((remaining_k <= F.col("count")) | F.col("lowest")))
        .withColumns({"low": F.col("bin_low"), "high": F.col("bin_high")})
        .withColumns({"wanted": remaining_k, "located": is_resolved})
        .select(*ranges.columns, "located")
    )


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, exclude_self: bool, bins: int
) -> pa.Table:
    """Compute a histogram of a tile's scores within each query's range."""
    results = []
    for batch, scores in _iter_score_batches(queries, candidates, exclude_self):
        row_ids, low, high, remaining_k = _columns_to_numpy(
            batch, "row", "low", "high", "wanted"
        )
        bin_width = (high - low) // bins + 1
        in_range = (scores >= low[:, None]) & (scores <= high[:, None])
        query_idx = np.repeat(np.arange(len(batch)), in_range.sum(axis=1))
        flat_idx = (
            query_idx * bins
            + (scores[in_range] - low[query_idx]) // bin_width[query_idx]
        )
        counts = np.bincount(flat_idx, minlength=len(batch) * bins).reshape(-1, bins)

        # Prune bins that cannot hold the k-th score, as this tile alone has enough higher scores.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (count_above < remaining_k[:, None])
        )
        bin_low = low[query_idx] + bin_idx * bin_width[query_idx]
        bin_high = np.minimum(bin_low + bin_width[query_idx] - 1, high[query_idx])
        results.append(
            [row_ids[query_idx], bin_low, bin_high, counts[query_idx, bin_idx]]
        )
    return _table(results, "row", "bin_low", "bin_high", "count")


def _select_top_candidates(
    queries: pa.Table, candidates: pa.Table, exclude_self: bool
) -> pa.Table:
    """Select a tile's candidates scoring above each query's range, plus up to ``wanted`` in it."""
    candidates = candidates.sort_by("vec_id")
    (candidate_ids,) = _columns_to_numpy(candidates, "vec_id")
    results = []
    for batch, scores in _iter_score_batches(queries, candidates, exclude_self):
        row_ids, query_ids, low, high, remaining_k = _columns_to_numpy(
            batch, "row", "vec_id", "low", "high", "wanted"
        )
        above_range = scores > high[:, None]
        in_range = (scores >= low[:, None]) & ~above_range
        query_idx, candidate_idx = np.nonzero(
            above_range | in_range & (in_range.cumsum(axis=1) <= remaining_k[:, None])
        )
        results.append(
            [
                row_ids[query_idx],
                query_ids[query_idx],
                candidate_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )
    return _table(results, "row", "query_id", "vec_id", "score")


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, exclude_self: bool
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each batch of a tile's queries with its exact score matrix."""
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    shared_dims = min(left.shape[1], right.shape[1])
    left = left[:, :shared_dims]
    right = right[:, :shared_dims].T
    right_float = right.astype(float)
    score_bound = np.abs(left.astype(float)).sum(axis=1).max(initial=0) * np.abs(
        right_float
    ).max(initial=0)
    (candidate_ids,) = _columns_to_numpy(candidates, "vec_id")
    for start in range(0, len(left), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        vectors = left[start:][:QUERY_BATCH_SIZE]
        is_excluded = exclude_self & (
            batch["vec_id"].to_numpy()[:, None] == candidate_ids
        )
        scores = vectors.astype(float) @ right_float
        if score_bound >= MAX_EXACT_DOUBLE_INT:
            if np.abs(scores[~is_excluded]).max(initial=0) >= MAX_SCORE:
                raise OverflowError("an inner product is beyond 2**62")
            scores = vectors @ right
        yield batch, np.where(is_excluded, EXCLUDED_SCORE, scores.astype(np.int64))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _table(parts: list[list[np.ndarray]], *names: str) -> pa.Table:
    return pa.table(
        list(np.hstack([np.zeros((len(names), 0), np.int64), *parts])), names
    )
