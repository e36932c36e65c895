"""Set similarity self-join using a packed R-tree over count vectors (based on Zhang et al., 2017).

Each set is represented by its element counts in a fixed number of hash buckets. The sum of the element-wise
minima of two vectors is an upper bound on the sets' intersection size. The same bound holds for the upper
corners of two bounding boxes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_NODE_PAIR_BATCH_SIZE = 512
_CELL, _LABEL, _SIZE = range(3)


class _Level(NamedTuple):
    """Bounding boxes for one tree level: maximum counts, plus lower and upper bounds on cell, label and size."""

    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CountTree:
    """An R-tree spanning independent cells. Only points in the same cell with different labels are paired."""

    def __init__(self, counts: np.ndarray, cells: np.ndarray, labels: np.ndarray):
        sort_keys = np.stack((cells, labels, counts.sum(axis=1)))
        self._order = np.lexsort(sort_keys[::-1])
        sort_keys = sort_keys[:, self._order]
        level = _Level(
            counts.astype(np.min_scalar_type(counts.max()))[self._order],
            sort_keys,
            sort_keys,
        )
        self._levels = [level]
        while len(level.counts) > 1:
            child_offsets = np.arange(0, len(level.counts), _FANOUT)
            level = _Level(
                np.maximum.reduceat(level.counts, child_offsets),
                np.minimum.reduceat(level.low, child_offsets, axis=1),
                np.maximum.reduceat(level.high, child_offsets, axis=1),
            )
            self._levels.append(level)

    def pairs(self, threshold: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of unique row index pairs whose Jaccard similarity may reach the threshold."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            depth, left, right = stack.pop()
            left, right = _prune_node_pairs(self._levels[depth], left, right, threshold)
            if depth == 0:
                yield self._order[left], self._order[right]
                continue
            for start in range(0, len(left), _NODE_PAIR_BATCH_SIZE):
                batch = slice(start, start + _NODE_PAIR_BATCH_SIZE)
                stack.append(
                    (
                        depth - 1,
                        *_expand_child_pairs(
                            left[batch],
                            right[batch],
                            len(self._levels[depth - 1].counts),
                        ),
                    )
                )


def _expand_child_pairs(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    left = left[:, None] * _FANOUT + left_child
    right = right[:, None] * _FANOUT + right_child
    is_valid = (left <= right) & (right < num_nodes)
    return left[is_valid], right[is_valid]


def _prune_node_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the node pairs that may contain similar points, applying the cheapest filters first."""
    (counts, low, high), (numerator, denominator) = level, threshold.as_integer_ratio()
    is_candidate = (
        (high[_CELL, left] >= low[_CELL, right])
        & (
            (low[_LABEL, left] != high[_LABEL, right])
            | (high[_LABEL, left] != low[_LABEL, right])
        )
        & (denominator * high[_SIZE, left] >= numerator * low[_SIZE, right])
        & (denominator * high[_SIZE, right] >= numerator * low[_SIZE, left])
    )
    left = left[is_candidate]
    right = right[is_candidate]
    max_overlap = np.minimum(counts[left], counts[right]).sum(axis=1, dtype=np.int64)
    meets_threshold = (denominator + numerator) * max_overlap >= numerator * (
        low[_SIZE, left] + low[_SIZE, right]
    )
    return left[meets_threshold], right[meets_threshold]
