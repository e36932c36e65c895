"""Adaptive dimension sampling over one shard of inverted lists (ADSampling; Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of a squared distance. The
scan accumulates the distance between unit vectors one block of dimensions at a time. After each block, it prunes
candidates whose estimated distance exceeds the bound implied by the query's ``k``-th best inner product by a
factor of ``1 + caution / sqrt(d)``. The remaining candidates are scored using the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAGE_ROWS = 256

# Below this fraction of active pairs, gathering them individually is cheaper than a dense matrix multiplication.
_SPARSE_FRACTION = 1 / 16
# Upper bound on the rounding error of a float32 cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """A batch of IDs, original vectors, norms, and rotated unit vectors indexed as ``[block, row, column]``."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(
            self.ids[rows], self.originals[rows], self.norms[rows], self.blocks[:, rows]
        )


class DimensionScan:
    """Track the top ``k`` candidates per query in descending score order, breaking ties by the smaller ID.

    ``min_scores`` holds a lower bound on each query's ``k``-th best score, from candidates scanned elsewhere.
    """

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, k: int, caution: float
    ):
        self.queries = queries
        self.k = k
        self.caution = caution
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self._bars = min_scores

    def visit(self, query_idx: np.ndarray, page: Vectors) -> None:
        """Scan one page of an inverted list and update the top ``k`` results of the selected queries."""
        queries = self.queries[query_idx]
        rows, candidates = self.survivors(
            queries, np.maximum(self._bars[query_idx], self.scores[query_idx, -1]), page
        )
        scores = np.zeros(len(rows))
        for left, right in zip(queries.originals.T, page.originals.T):
            scores += left[rows] * right[candidates]
        self._keep_best(query_idx[rows], page.ids[candidates], scores)

    def survivors(
        self, queries: Vectors, min_scores: np.ndarray, page: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of unpruned query-candidate pairs that may rank in the query's top ``k`` for this page."""
        scale = np.outer(queries.norms, page.norms)
        max_distances = np.clip(
            2 - 2 * min_scores[:, None] / scale + 2 * _ROUNDING_TOLERANCE, -1, 1e6
        ).astype(np.float32)
        active = queries.ids[:, None] != page.ids
        distances = np.zeros(active.shape, np.float32)
        num_blocks, _, block_width = page.blocks.shape
        for blocks_read, (left, right) in enumerate(
            zip(queries.blocks, page.blocks), 1
        ):
            if np.count_nonzero(active) > _SPARSE_FRACTION * active.size:
                distances += (
                    np.square(left).sum(axis=1)[:, None]
                    + np.square(right).sum(axis=1)
                    - 2 * left @ right.T
                )
            else:
                rows, candidates = np.nonzero(active)
                distances[rows, candidates] += np.square(
                    left[rows] - right[candidates]
                ).sum(axis=1)
            bound_ratio = min(
                1.0,
                blocks_read
                / num_blocks
                * (1 + self.caution / (blocks_read * block_width) ** 0.5) ** 2,
            )
            active &= distances <= max_distances * bound_ratio

        rows_over_k = np.flatnonzero(np.count_nonzero(active, axis=1) > self.k)
        if len(rows_over_k):
            cosines = np.where(
                active[rows_over_k], 1 - distances[rows_over_k] / 2, -np.inf
            )
            kth_lower_bound = np.partition(
                (cosines - _ROUNDING_TOLERANCE) * scale[rows_over_k], -self.k, axis=1
            )[:, [-self.k]]
            active[rows_over_k] &= (cosines + _ROUNDING_TOLERANCE) * scale[
                rows_over_k
            ] >= kth_lower_bound
        return np.nonzero(active)

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self.scores[rows, -1]
        kth_ids = self.ids[rows, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        updated_rows = np.unique(rows[is_better])
        rows = np.concatenate((rows[is_better], np.repeat(updated_rows, self.k)))
        ids = np.concatenate((ids[is_better], self.ids[updated_rows].ravel()))
        scores = np.concatenate((scores[is_better], self.scores[updated_rows].ravel()))
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]
