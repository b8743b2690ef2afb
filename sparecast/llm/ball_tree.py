"""Ball tree for maximum inner product search over sparse integer vectors (Ram and Gray, 2012)."""

from __future__ import annotations

import math
from heapq import heappop, heappush, heappushpop
from itertools import count
from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, segment_sums


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout: ``ids`` and ``sizes`` per row, ``terms`` and ``values`` per entry."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, row_mask: np.ndarray) -> SparseRows:
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.ids[row_mask],
            self.sizes[row_mask],
            self.terms[entry_mask],
            self.values[entry_mask],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return segment_sums(entry_values, sizes_to_offsets(self.sizes))


class BallTreeNode:
    """A node bounding its rows by a centroid and radius. Internal nodes have two children; leaves store the rows.

    A node stores only the ``terms`` present in its rows. The centroid is rounded to integers before the radius is
    computed, so both are exact. The terms of ``rows`` are indices into the sorted ``vocabulary``.
    """

    def __init__(self, rows: SparseRows, vocabulary: np.ndarray, leaf_rows: int):
        term_sums = np.bincount(rows.terms, rows.values, len(vocabulary)).astype(
            np.int64
        )
        is_present = np.bincount(rows.terms, minlength=len(vocabulary)) > 0
        rows = rows._replace(terms=(np.cumsum(is_present) - 1)[rows.terms])
        self.terms = vocabulary[is_present]
        self.centroid = term_sums[is_present] // len(rows.ids)
        self.first_id = int(rows.ids.min())
        partial_distances = rows.row_sums(
            rows.values * (rows.values - 2 * self.centroid[rows.terms])
        )
        self.squared_radius = int(
            partial_distances.max() + self.centroid @ self.centroid
        )
        self.children: list[BallTreeNode] = []
        if len(rows.ids) > leaf_rows:
            left_mask = _bisect_rows(rows, partial_distances.argmax())
            self.children = [
                BallTreeNode(rows.where(mask), self.terms, leaf_rows)
                for mask in (left_mask, ~left_mask)
            ]
        else:
            self.ids, self.matrix = rows.ids, np.zeros(
                (len(self.terms), len(rows.ids)), np.int32
            )
            self.matrix[rows.terms, sizes_to_segment_ids(rows.sizes)] = rows.values

    def overlap(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the query terms present in this node. Other terms do not affect scores."""
        indices = self.terms.searchsorted(terms)
        is_present = self.terms.take(indices, mode="clip") == terms
        return indices[is_present], weights[is_present]

    def bound(self, indices: np.ndarray, weights: np.ndarray) -> int:
        """Return an upper bound on any row's score: the centroid's score plus the query norm times the radius.

        The square root is taken of an exact integer. Rounding it down is safe because scores are integers.
        """
        squared_norm = sum(weight * weight for weight in weights.tolist())
        return int(weights @ self.centroid[indices]) + math.isqrt(
            squared_norm * self.squared_radius
        )


class TopKMatches:
    """Tracks a query's top ``k`` rows with a positive score across all trees searched."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights = terms, weights
        # Min-heap of (score, -id), so the first entry is the worst of the current top k.
        self._best: list[tuple[int, float]] = [(0, math.inf)] * k

    def found(self) -> list[tuple[int, int]]:
        """Return (id, score) pairs by descending score, breaking ties by smallest id."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._best, reverse=True)
            if score > 0
        ]

    def search(self, tree: BallTreeNode) -> int:
        """Run a best-first search until no node can improve the top k, and return the number of rows scored."""
        frontier, tiebreaker, n_scored = [], count(), 0

        def enqueue(node: BallTreeNode) -> None:
            overlap = node.overlap(self.terms, self.weights)
            heappush(
                frontier,
                (
                    -node.bound(*overlap),
                    node.first_id,
                    next(tiebreaker),
                    node,
                    *overlap,
                ),
            )

        enqueue(tree)
        while frontier and (-frontier[0][0], -frontier[0][1]) > self._best[0]:
            *_, node, indices, weights = heappop(frontier)
            for child in node.children:
                enqueue(child)
            if not node.children:
                scores = weights @ node.matrix[indices]
                n_scored += len(scores)
                for row in (scores >= self._best[0][0]).nonzero()[0].tolist():
                    heappushpop(self._best, (int(scores[row]), -int(node.ids[row])))
        return n_scored


def _bisect_rows(rows: SparseRows, pivot_index: int) -> np.ndarray:
    """Return a mask of half the rows, split along the direction of the pivot row and then of that half's mean."""
    n_rows = len(rows.ids)
    mask = np.arange(n_rows) == pivot_index
    for _ in range(2):
        entry_weights = np.repeat(mask / mask.sum() - 1 / n_rows, rows.sizes)
        direction = np.bincount(rows.terms, rows.values * entry_weights).astype(
            np.int64
        )
        order = np.lexsort(
            (rows.ids, -rows.row_sums(rows.values * direction[rows.terms]))
        )
        mask = np.argsort(order) < n_rows // 2
    return mask
