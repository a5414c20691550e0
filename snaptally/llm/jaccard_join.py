"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the set of
``width``-word shingles in its full text; a shorter document has one shingle of all its words.
Shingles are compared by 64-bit hash. Documents with identical sets form an equivalence class, and
only its minimum id enters the join, so exact duplicates add nothing to the cost of the join.

Null texts and texts without words have an empty set and match nothing. Rows with a null id cannot
be identified and are excluded. Rows sharing an id are deduplicated to the maximum text. The
threshold is inclusive. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
produces empty results.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.llm.shingles import assign_candidate_regions, shingle_sets
from snaptally.llm.voronoi import REGION_CAPACITY, voronoi_join
from snaptally.operators.components import connected_components
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.ranking import top_n


class JaccardJoinResult(NamedTuple):
    """Class membership (``doc_id``, ``n_shingles``, ``class_id``) and pairs of similar classes."""

    membership: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    capacity: int = REGION_CAPACITY,
) -> JaccardJoinResult:
    """Find distinct pairs of similar classes: ``left_id`` < ``right_id`` and ``similarity``."""
    membership, links = _run_jaccard_join(
        documents, width, threshold, capacity, spanning=False
    )
    id_cols = "left_id", "right_id"
    ordered = links.withColumns(
        {"left_id": F.least(*id_cols), "right_id": F.greatest(*id_cols)}
    )
    return JaccardJoinResult(membership, ordered.distinct())


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and
    ``class_id``. The full set of pairs within a group is quadratic and is never materialized.
    """
    membership, links = _run_jaccard_join(
        documents, width, threshold, capacity, spanning=True
    )
    endpoints = F.explode(F.array("left_id", "right_id")).alias("class_id")
    star_edges = materialize_and_clean_shuffles(
        links.select(F.col("left_id").alias("centre"), endpoints).distinct()
    )
    components = (
        star_edges.join(
            connected_components(star_edges, [], "centre", "class_id"), "centre"
        )
        .groupBy("class_id")
        .agg(F.min("group_name").alias("component_id"))
    )
    # The pivot at the centre of a star graph may not have the minimum id, so relabel components.
    components = materialize_and_clean_shuffles(components)
    min_ids = components.groupBy("component_id").agg(
        F.min("class_id").alias("least_id")
    )
    labeled = join_skewed_aggregate(components, min_ids, ["component_id"])
    return membership.join(labeled, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "class_id").alias("component_id"),
        "class_id",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the minimum id of each group, plus all rows with a null id."""
    groups = near_duplicate_groups(documents, width, threshold)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    packed = documents.select("doc_id", F.struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    deduplicated = top_n(
        packed.join(duplicate_ids, "doc_id", "left_anti"),
        ["doc_id"],
        [F.desc("row.text")],
        1,
    )
    return deduplicated.select("row.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def _run_jaccard_join(
    documents: DataFrame, width: int, threshold: float, capacity: int, spanning: bool
) -> JaccardJoinResult:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold must lie in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = shingle_sets(documents, width, exact_threshold)
    digests = sets.select("doc_id", "digest").dropna()
    classes = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    duplicates = materialize_and_clean_shuffles(
        join_skewed_aggregate(digests, classes, ["digest"])
        .filter(F.col("doc_id") != F.col("class_id"))
        .drop("digest")
    )
    membership = sets.join(duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    distinct_sets = materialize_and_clean_shuffles(
        sets.dropna(subset="digest").join(duplicates, "doc_id", "left_anti")
    )
    regions = materialize_and_clean_shuffles(
        assign_candidate_regions(distinct_sets, exact_threshold)
    )
    return JaccardJoinResult(
        membership,
        voronoi_join(regions, distinct_sets, exact_threshold, spanning, capacity),
    )
