"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents. Rounding each
document independently would miss the target by a random amount. Instead, fractional copies are
transferred between pairs, as in Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method" (Biometrika 1998). Each step preserves both documents'
expected values and the total word count, and leaves at most one of the two fractional.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import document_key, materialize_and_clean_shuffles
from snaptally.operators.ranking import with_row_number

WORD = r"[^\x20\x09-\x0D]+"

# Fractional allocations use fixed-point integers so that rounding errors cannot accumulate.
UNITS_PER_WORD = 1 << 20
RANDOM_DRAW_RANGE = 1 << 53


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    cycle_index = (F.col("position") - 1) % len(cycle)
    weight = F.array(*[F.lit(float(weight)) for weight in cycle])[
        cycle_index.cast("int")
    ]
    ordered = with_row_number(sources, [], ["unnamed", "source"])
    return ordered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_ratio`` times the total word count is split across sources by ``weights``
    (``source``, ``weight``). Each ``target`` is capped at ``max_repeats`` times the source's word
    count, and the excess is redistributed to the other sources. The words ``taken`` from a source
    differ from its target by at most half a document. The plan is deterministic for the same rows
    and seed, regardless of partitioning.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``taken``, ``source`` and ``copies``. Null is a valid source, and sources without a weight get
    no copies. Null and empty texts have size 0 and no copies. Ids may be null. Rows with the same
    id, text and source are rounded as one document of their combined size. Other columns are
    ignored, and empty input produces empty output.
    """
    units = _allocate_copies(documents, weights, total_ratio, max_repeats, seed, fan_in)
    return units.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Replicate each row of ``documents`` by its ``plan_mix`` copy count, keeping all columns."""
    units = _allocate_copies(documents, weights, total_ratio, max_repeats, seed, fan_in)
    packed = documents.select(
        _sampling_unit_key().alias("key"), F.struct("*").alias("row")
    )
    return packed.join(units, "key").select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def _sampling_unit_key() -> Column:
    return F.struct(document_key().alias("document"), F.col("source").alias("source"))


def _allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    document_sizes = documents.select(
        _sampling_unit_key().alias("key"), word_count.alias("size")
    )
    units = materialize_and_clean_shuffles(
        document_sizes.groupBy("key", "size").agg(F.count("*").alias("rows"))
    )
    targets = _compute_source_targets(units, weights, total_ratio, max_repeats)

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    capacity = F.col("size") * F.col("rows") * UNITS_PER_WORD
    allocations = units.join(
        targets, F.col("key.source").eqNullSafe(F.col("source"))
    ).withColumns(
        {
            "whole": F.floor(rate),
            "room": capacity,
            "held": F.round(rate % 1 * capacity).cast("long"),
        }
    )
    max_source_units = targets.agg(F.max("units")).first()[0] or 0
    rounded = _tree_pivotal_sample(allocations, max_source_units, fan_in, seed)

    # One document per source may remain fractional. Round it to the nearest whole copy.
    copies = F.col("whole") + (2 * F.col("held") > F.col("room")).cast("int")
    return rounded.withColumn("copies", copies.cast("int"))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, total_ratio: float, max_repeats: int
) -> DataFrame:
    """Compute word targets by water-filling, so uncapped sources absorb the remaining budget."""
    sizes = units.groupBy(F.col("key.source").alias("source")).agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    source_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize_and_clean_shuffles(
        sizes.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
        ).select(*sizes.columns, weight.alias("weight"))
    )
    cap = F.col("source_size") * max_repeats
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = (total_ratio * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _tree_pivotal_sample(
    allocations: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling as a tree reduction over random nodes of about ``fan_in`` documents.

    Each node passes at most one fractional document to the next level. The number of nodes scales
    with the size of the source.
    """
    is_fractional = (F.col("held") > 0) & (F.col("held") < F.col("room"))
    finalized, subtree_size = [], 1
    while subtree_size < max_source_units:
        subtree_size *= max(fan_in, 2)
        key_hash = F.xxhash64(F.lit(seed), F.lit(len(finalized)), "key")
        nodes = allocations.filter(is_fractional).withColumns(
            {
                "node": F.pmod(key_hash, F.ceil(F.col("units") / subtree_size)),
                "draw": F.pmod(F.xxhash64(key_hash), F.lit(RANDOM_DRAW_RANGE)),
            }
        )
        finalized.append(allocations.filter(~is_fractional))
        sampled = nodes.groupBy("source", "node").applyInArrow(
            _pivotal_sample, nodes.schema
        )
        allocations = materialize_and_clean_shuffles(sampled.drop("node", "draw"))
    return reduce(DataFrame.unionByName, finalized, allocations)


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Run sequential pivotal sampling over a node's documents, largest first."""
    node = node.sort_by([("room", "descending"), ("key", "ascending")])
    allocated, capacity, draws = (
        node[name].to_pylist() for name in ("held", "room", "draw")
    )
    pivot = 0
    for other in range(1, len(allocated)):
        gain = min(capacity[pivot] - allocated[pivot], allocated[other])
        loss = min(allocated[pivot], capacity[other] - allocated[other])
        transfer = (
            gain if draws[other] * (gain + loss) < loss * RANDOM_DRAW_RANGE else -loss
        )
        allocated[pivot] += transfer
        allocated[other] -= transfer
        if allocated[pivot] in (0, capacity[pivot]):
            pivot = other
    column_index = node.schema.get_field_index("held")
    return node.set_column(
        column_index, node.field(column_index), pa.array(allocated, pa.int64())
    )
