"""A distributed metric-space join that splits regions around pivots until each fits in a task.

Follows Jacox and Samet, "Metric space similarity joins" (TODS 2008). A region must emit every
similar pair (edge) that includes one of its primary members (hosts); guests are replicas from
outside its boundary. Between steps a region holds only ids, and the shingle sets are joined in
where distances are computed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.llm.jaccard_space import (
    NUM_PIVOTS,
    label_components,
    compute_pivot_similarities,
    find_similar_pairs,
    assign_voronoi_cells,
)
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.ranking import top_n

# Approximate number of shingles a task processes at once. Each set adds a fixed overhead,
# which also bounds the number of sets.
REGION_CAPACITY = 1 << 19
SET_OVERHEAD = 512

_ASSIGNMENT_SCHEMA = """region long, doc_id long, n_shingles long, parent_size long, pivot_id long,
    similarity double, linked boolean, inside boolean, guest boolean"""


def voronoi_join(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    spanning: bool,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return each region's edges (``left_id``, ``right_id``, ``similarity``), not deduplicated.

    ``members`` has ``region``, ``doc_id``, ``n_shingles`` and ``guest``; ``shingle_sets`` has
    ``doc_id`` and ``shingles``. A region over ``capacity`` is split as long as splitting halves it.
    If it is narrower than the replication window, no pivot can do so, and it is tiled instead.

    With ``spanning``, the result only preserves the connected components of the full edge set, and
    has about one row per document.
    """
    members = members.withColumns(
        {"linked": F.lit(False), "parent_size": F.lit(None).cast("long")}
    )
    is_shrinking = F.coalesce(2 * F.col("size") <= F.col("parent_size"), F.lit(True))
    should_split = (F.col("load") > capacity) & is_shrinking
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    pivot_edges, leaves = [], []
    while True:
        members = materialize_and_clean_shuffles(
            _with_region_loads(members, spanning, capacity)
        )
        leaves.append(members.filter(~should_split))
        if members.filter(should_split).isEmpty():
            break
        assignments = materialize_and_clean_shuffles(
            _split_regions(
                members.filter(should_split), shingle_sets, threshold, capacity
            )
        )
        pivot_edges.append(
            assignments.filter("linked").select("pivot_id", "doc_id", "similarity")
        )
        members = assignments.filter("inside").withColumn(
            "region", F.xxhash64("region", "pivot_id")
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_guest = tile["guest"].to_numpy()
        left, right, similarity = find_similar_pairs(
            _extract_shingle_sets(tile), is_guest, threshold
        )
        if spanning:
            id_order = np.argsort(ids)
            rank = np.argsort(id_order)
            root_idx = id_order[
                label_components(len(ids), rank[left], rank[right])[rank]
            ]
            right = np.flatnonzero(ids[root_idx] != ids)
            left = root_idx[right]
            similarity = pa.nulls(len(right), pa.float64())
        return pa.table(
            {"left_id": ids[left], "right_id": ids[right], "similarity": similarity}
        )

    tiles = _tiles(reduce(DataFrame.unionByName, leaves), capacity).join(
        shingle_sets, "doc_id"
    )
    tile_edges = tiles.groupBy("region", "host_block", "other_block").applyInArrow(
        join_tile, "left_id long, right_id long, similarity double"
    )
    return reduce(DataFrame.union, pivot_edges, tile_edges)


def _with_region_loads(members: DataFrame, spanning: bool, capacity: int) -> DataFrame:
    """Add each region's ``size``, ``load`` and ``host_load``; drop regions that cannot emit edges.

    Members linked to their cell's pivot are already connected. If only connectivity matters and it
    saves work, they become the guests. A dense cluster of near-duplicates thus takes linear time.
    """
    load = F.least(F.col("n_shingles") + SET_OVERHEAD, F.lit(capacity))
    region_stats = members.groupBy("region").agg(
        F.count("*").alias("size"),
        F.sum(load).alias("load"),
        F.sum(F.when(F.col("guest"), 0).otherwise(load)).alias("host_load"),
        F.sum(F.when(F.col("linked"), 0).otherwise(load)).alias("loose_load"),
    )
    should_reassign = F.lit(spanning) & (F.col("loose_load") < F.col("host_load"))
    return (
        join_skewed_aggregate(members, region_stats, ["region"])
        .select(
            *("region", "doc_id", "n_shingles", "parent_size", "size", "load"),
            F.when(should_reassign, F.col("linked"))
            .otherwise(F.col("guest"))
            .alias("guest"),
            F.when(should_reassign, F.col("loose_load"))
            .otherwise(F.col("host_load"))
            .alias("host_load"),
        )
        .filter((F.col("size") > 1) & (F.col("host_load") > 0))
    )


def _split_regions(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Sample pivots from each region's hosts, and compare all members with them block by block.

    Returns a row for each pivot and member that are ``linked``, or where the member is ``inside``
    the pivot's cell.
    """
    num_blocks = F.ceil(F.col("load") / capacity)
    pivots = top_n(
        members.filter(~F.col("guest")),
        ["region"],
        [_sampling_hash(), "doc_id"],
        NUM_PIVOTS,
    )
    block_members = members.withColumn(
        "block", F.pmod(_sampling_hash(), num_blocks)
    ).unionByName(
        pivots.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1))),
        allowMissingColumns=True,
    )

    def assign_cells(block: pa.Table) -> pa.Table:
        pivots = block.filter(pc.is_valid(block["rank"])).sort_by("rank")
        similarity, is_linked = compute_pivot_similarities(
            _extract_shingle_sets(pivots), _extract_shingle_sets(block), threshold
        )
        in_cell, is_host = assign_voronoi_cells(
            similarity, block["guest"].to_numpy(), threshold
        )
        is_self = pivots["doc_id"].to_numpy()[:, None] == block["doc_id"].to_numpy()
        in_cell &= ~is_self.any(axis=0)
        is_linked &= ~is_self & pc.is_null(block["rank"]).to_numpy()
        pairs = pivot_idx, member_idx = np.nonzero(in_cell | is_linked)
        return pa.table(
            {
                **{
                    name: block[name].take(member_idx)
                    for name in ("region", "doc_id", "n_shingles")
                },
                "parent_size": block["size"].take(member_idx),
                "pivot_id": pivots["doc_id"].take(pivot_idx),
                "similarity": similarity[pairs],
                "linked": is_linked[pairs],
                "inside": in_cell[pairs],
                "guest": ~is_host[pairs],
            }
        )

    return (
        block_members.join(shingle_sets, "doc_id")
        .groupBy("region", "block")
        .applyInArrow(assign_cells, _ASSIGNMENT_SCHEMA)
    )


def _tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members to tiles.

    A region within ``capacity`` is a single tile. In a larger one, each host block is paired with
    itself and every later block.
    """
    fits_capacity = F.col("load") <= capacity
    is_guest = F.col("guest")
    num_host_blocks = F.ceil(F.col("host_load") / capacity)
    guest_load = F.when(fits_capacity, 0).otherwise(F.col("load") - F.col("host_load"))
    num_guest_blocks = F.ceil(guest_load / capacity)
    block = (
        F.when(fits_capacity, 0)
        .when(is_guest, num_host_blocks + F.pmod(_sampling_hash(), num_guest_blocks))
        .otherwise(F.pmod(_sampling_hash(), num_host_blocks))
    )
    partner_blocks = F.sequence(
        F.lit(0), num_host_blocks + F.when(is_guest, 0).otherwise(num_guest_blocks) - 1
    )
    return members.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    ).select(
        "region",
        F.least("block", "partner").alias("host_block"),
        F.greatest("block", "partner").alias("other_block"),
        "doc_id",
        (is_guest | (F.col("partner") < F.col("block"))).alias("guest"),
    )


def _sampling_hash() -> Column:
    return F.xxhash64("region", "doc_id")


def _extract_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy() for shingles in table["shingles"]]
