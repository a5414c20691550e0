"""Connected components using randomized graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration is expected to remove a constant fraction of the nodes, so paths of any
length need a logarithmic number of iterations over a shrinking dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.operators.joins import join_skewed_aggregate
from snaptally.scratch import materialize


def connected_components(
    df: DataFrame, partition_cols: Sequence[str], member: str, link: str
) -> DataFrame:
    """Group members that share a ``link`` value, directly or transitively. Null links never match.

    Components are computed separately for each value of ``partition_cols``. Returns one row per
    partition and member, with the component's minimum member as ``group_name`` and its member
    count as ``group_size``.
    """
    node_links = materialize(
        df.select(*partition_cols, F.col(member).alias("node"), link).distinct()
    )

    # Connect each link's members to a single hub node to avoid generating all pairwise edges.
    hubs = node_links.groupBy(*partition_cols, link).agg(
        F.min("node").alias("neighbour")
    )
    edges = _distinct_edges(
        join_skewed_aggregate(node_links, hubs, [*partition_cols, link]), partition_cols
    )

    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leader_mappings.append(
            _choose_leaders(edges, partition_cols, seed=len(leader_mappings))
        )
        edges = _contract_edges(edges, leader_mappings[-1], partition_cols)

    leader_mappings.insert(
        0,
        node_links.select(
            *partition_cols, "node", F.col("node").alias("leader")
        ).distinct(),
    )
    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _replace_with_leaders(
            leader_mappings.pop(), "leader", labels, partition_cols
        )
    labels = materialize(labels)

    components = labels.groupBy(*partition_cols, "leader").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_skewed_aggregate(
        labels, components, [*partition_cols, "leader"]
    ).select(*partition_cols, F.col("node").alias(member), "group_name", "group_size")


def _distinct_edges(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    endpoints = ("node", "neighbour")
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            *partition_cols,
            F.least(*endpoints).alias("node"),
            F.greatest(*endpoints).alias("neighbour"),
        )
        .distinct()
    )


def _choose_leaders(
    edges: DataFrame, partition_cols: Sequence[str], seed: int
) -> DataFrame:
    """Choose each node's ``leader`` from itself and its neighbours by lowest seeded hash."""

    def hash_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("name"),
        )

    candidates = edges.select(
        *partition_cols,
        F.least(hash_priority("node"), hash_priority("neighbour")).alias("offer"),
        F.explode(F.array("node", "neighbour")).alias("node"),
    )
    return materialize(
        candidates.groupBy(*partition_cols, "node").agg(
            F.min("offer")["name"].alias("leader")
        )
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    relabelled = _replace_with_leaders(
        _replace_with_leaders(edges, "node", leaders, partition_cols),
        "neighbour",
        leaders,
        partition_cols,
    )
    return _distinct_edges(relabelled, partition_cols)


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(
        *partition_cols, F.col("node").alias(column), F.col("leader").alias("target")
    )
    joined = df.join(lookup, [*partition_cols, column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
