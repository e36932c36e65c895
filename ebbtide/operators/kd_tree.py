"""A k-d tree (Bentley, 1975) with vectorized traversal for batches of vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

ROOT = 0

# Scale search radii by this factor to allow for accumulated floating-point error in cell distances.
_TOLERANCE_FACTOR = 1 + 1e-9


class Split(NamedTuple):
    """An internal node. Vectors with a value <= ``cut`` on ``axis`` go to ``child``, the rest to ``child + 1``."""

    axis: int
    cut: float
    child: int


class KdTree:
    """A k-d tree with integer node IDs. Nodes without a split are leaves, whose cells partition the space."""

    def __init__(self) -> None:
        self.splits: dict[int, Split] = {}

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_size: float) -> KdTree:
        """Build a tree in which each leaf holds at most ``leaf_size`` vectors, or only identical ones.

        Each node splits at the mean of the axis with the largest spread. The median is avoided because it
        would fall in the densest part of skewed data.
        """
        tree, stack = cls(), [(ROOT, vectors)]
        while stack:
            node, node_vectors = stack.pop()
            if (
                len(node_vectors) <= leaf_size
                or (node_vectors == node_vectors[0]).all()
            ):
                continue
            deltas = node_vectors - node_vectors[0]
            axis = int(np.abs(deltas - deltas.mean(axis=0)).sum(axis=0).argmax())
            values = node_vectors[:, axis]
            threshold = float(
                values.mean().clip(values.min(), np.nextafter(values.max(), -np.inf))
            )
            child = 2 * len(tree.splits) + 1
            tree.splits[node] = Split(axis, threshold, child)
            stack += [
                (child, node_vectors[values <= threshold]),
                (child + 1, node_vectors[values > threshold]),
            ]
        return tree

    def graft(self, leaf: int, splits: Iterable[tuple[int, int, float, int]]) -> None:
        """Replace a leaf with a subtree given as ``(node, axis, cut, child)`` tuples."""
        offset = 2 * len(self.splits)
        for node, axis, threshold, child in splits:
            self.splits[leaf if node == ROOT else node + offset] = Split(
                axis, threshold, child + offset
            )

    def homes(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign vectors to leaves, yielding each non-empty leaf with its row indices in ascending order."""
        stack = [(ROOT, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.splits:
                axis, threshold, child = self.splits[node]
                is_right = vectors[rows, axis] > threshold
                stack += [(child, rows[~is_right]), (child + 1, rows[is_right])]
            elif len(rows):
                yield node, rows

    def surroundings(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the row indices of vectors outside it whose search radius overlaps its cell.

        The caller may shrink ``radii`` in place during iteration. Squared distances to cells are updated
        incrementally, one axis per level (Arya and Mount, 1993).
        """
        stack = [
            (
                ROOT,
                {},
                np.arange(len(vectors)),
                np.zeros(len(vectors)),
                np.zeros(len(vectors), bool),
            )
        ]
        while stack:
            node, cell, rows, sq_dists, is_outside = stack.pop()
            in_radius = sq_dists <= np.square(radii[rows] * _TOLERANCE_FACTOR)
            rows = rows[in_radius]
            sq_dists = sq_dists[in_radius]
            is_outside = is_outside[in_radius]
            if len(rows) and node in self.splits:
                axis, threshold, child = self.splits[node]
                values, (low, high) = vectors[rows, axis], cell.get(
                    axis, (-np.inf, np.inf)
                )
                axis_sq_dists = np.square(values - values.clip(low, high))
                for side, bounds in enumerate([(low, threshold), (threshold, high)]):
                    increment = np.square(values - values.clip(*bounds)) - axis_sq_dists
                    is_outside_child = is_outside | ((values > threshold) != side)
                    stack.append(
                        (
                            child + side,
                            cell | {axis: bounds},
                            rows,
                            sq_dists + increment,
                            is_outside_child,
                        )
                    )
            elif is_outside.any():
                yield node, rows[is_outside]
