"""In-memory Jaccard similarity search over sets that fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

NUM_PIVOTS = 8
MAX_MATRIX_CELLS = 4_000_000
ROUNDING_TOLERANCE = 1e-9

Sets = Sequence[np.ndarray]


def compute_pivot_similarities(
    pivots: Sets, members: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return pivot-by-member similarities and an exact mask of those that meet the threshold."""
    overlap = _intersection_sizes(pivots, members)
    union = np.add.outer([len(s) for s in pivots], [len(s) for s in members]) - overlap
    return (
        overlap / union,
        overlap * threshold.denominator >= union * threshold.numerator,
    )


def assign_voronoi_cells(
    similarity: np.ndarray, is_replica: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return pivot-by-member masks for cell membership and primary (non-replica) assignment.

    A primary member stays primary in the cell of its nearest pivot. By the triangle inequality,
    that pivot is at most twice the join radius farther from any match than the match's own nearest
    pivot, so members are replicated to the cells within that margin. For a pair of primary
    members, only one needs to be replicated.
    """
    cell = np.arange(len(similarity))[:, None]
    nearest_cell = similarity.argmax(axis=0)
    margin = 2 * float(1 - threshold) + ROUNDING_TOLERANCE
    in_cell = (similarity >= similarity.max(axis=0) - margin) & (
        is_replica | (cell <= nearest_cell)
    )
    return in_cell, ~is_replica & (cell == nearest_cell)


def find_similar_pairs(
    sets: Sets, is_replica: np.ndarray, threshold: Fraction
) -> list[np.ndarray]:
    """Find all similar pairs in a region that include at least one primary member.

    Returns two index arrays and the similarities. Comparing members with the pivots finds every
    pair involving a pivot, so only non-pivots are partitioned into cells. If a cell holds more
    than half of its region, all of its primary members become pivots.
    """
    pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    regions = [(np.arange(len(sets)), is_replica, NUM_PIVOTS)]
    while regions:
        members, is_replica, pivot_count = regions.pop()
        pivots = members[~is_replica][:pivot_count]
        if len(members) < 2 or not len(pivots):
            continue
        similarity, is_match = compute_pivot_similarities(
            [sets[p] for p in pivots], [sets[m] for m in members], threshold
        )
        non_pivot = ~np.isin(members, pivots)
        pivot, member = np.nonzero(is_match & (non_pivot | (pivots[:, None] < members)))
        pairs.append((pivots[pivot], members[member], similarity[pivot, member]))

        for in_cell, is_primary in zip(
            *assign_voronoi_cells(similarity, is_replica, threshold)
        ):
            in_cell &= non_pivot
            should_split = 2 * in_cell.sum() <= len(members)
            regions.append(
                (
                    members[in_cell],
                    ~is_primary[in_cell],
                    NUM_PIVOTS if should_split else len(members),
                )
            )
    return [np.concatenate(column) for column in zip(*pairs)]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute intersection sizes as incidence matrix products over blocks of shared elements."""
    postings = _Postings(left), _Postings(right)
    shared = np.intersect1d(*[side.distinct() for side in postings], assume_unique=True)
    block_size = max(1, MAX_MATRIX_CELLS // (len(left) + len(right)))
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), block_size):
        left_matrix, right_matrix = (
            side.incidence(shared[start : start + block_size]) for side in postings
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap


class _Postings:
    """Inverted index of (element, set index) pairs, sorted by element."""

    def __init__(self, sets: Sets) -> None:
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self._count = len(sets)
        self._elements = elements[order]
        self._owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]

    def distinct(self) -> np.ndarray:
        return self._elements[
            np.append(True, self._elements[1:] != self._elements[:-1])
        ]

    def incidence(self, query_elements: np.ndarray) -> np.ndarray:
        start = np.searchsorted(self._elements, query_elements[0])
        stop = np.searchsorted(self._elements, query_elements[-1], "right")
        columns = np.searchsorted(query_elements, self._elements[start:stop])
        is_match = query_elements[columns] == self._elements[start:stop]
        matrix = np.zeros((self._count, len(query_elements)), np.float32)
        matrix[self._owners[start:stop][is_match], columns[is_match]] = 1
        return matrix
