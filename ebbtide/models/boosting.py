"""Gradient boosting with the logistic loss (Friedman, 2001), over cached blocks of binned rows.

One Spark job per tree level aggregates the residuals by node, feature and bin, and splits are chosen from those
histograms. Binning, loss and split criterion match MLlib's ``GBTClassifier``. Each pass is cheaper here because a
value takes one byte, large nodes use histogram subtraction (parent minus sibling), and root counts are reused.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ebbtide.config import TreeSettings
from ebbtide.models.binning import (
    BLOCK_ROWS,
    Block,
    compute_bin_edges,
    build_binned_blocks,
)
from ebbtide.session import settle_worker, ship_package

# Smaller nodes are aggregated directly: it is cheap, and subtraction would inherit the parent's rounding errors.
HISTOGRAM_SUBTRACTION_MIN_ROWS = 20_000

_TREES_PER_CACHE = 10
# Periodically recompute margins from the binned blocks to keep the lineage short without a checkpoint.
_TREES_PER_LINEAGE = 100
# Per-pass limits on what the driver collects: partial histograms, and node pairs across all of them.
_PARTIAL_SUMS = 64
_PAIRS_AT_ONCE = 512

# The non-empty cells of a set of histograms: flat indices, counts, and sums with sums of squares.
# The last two are packed as the real and imaginary parts of a complex number so they accumulate in one pass.
SparseHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Node:
    """A tree node. ``sums`` holds the count, sum and sum of squares of its residuals.

    At a split node, rows whose feature bin is at most ``last_bin`` (value at most ``threshold``) go to the left
    child at index ``child``; the rest go to the right child at ``child + 1``.
    """

    sums: list[float]
    depth: int = 0
    child: int | None = None
    feature: int = -1
    last_bin: int = -1
    threshold: float = math.nan
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.sums[1] / self.sums[0]

    @property
    def variance(self) -> float:
        return _variance(*self.sums)


@dataclass
class Tree:
    weight: float
    nodes: list[Node]


class _Router:
    """Compact form of a tree that tasks use to route rows to leaves and look up weighted predictions."""

    def __init__(self, tree: Tree):
        self.steps = np.array([node.mean * tree.weight for node in tree.nodes])
        self.splits = [
            (n, node.feature, node.last_bin, node.child)
            for n, node in enumerate(tree.nodes)
            if node.child
        ]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(self.steps)))
        for node_id, feature, last_bin, child in self.splits:
            offsets = (bins[feature] > last_bin).view(np.uint8) + node_ids.dtype.type(
                child - node_id
            )
            offsets *= (node_ids == node_id).view(np.uint8)
            node_ids += offsets
        return node_ids


def fit_boosted_trees(
    df: DataFrame, features: int, settings: TreeSettings
) -> list[Tree]:
    """Fit trees on the ``vector`` and ``label`` columns: the first to the labels, the rest to pseudo-residuals."""
    if (
        settings.trees < 1
        or settings.max_depth < 0
        or settings.min_leaf_rows < 1
        or settings.max_bins < 2
    ):
        raise ValueError(f"cannot grow trees with {settings}")
    if not 0 < settings.learning_rate <= 1:
        raise ValueError(
            f"the learning rate must be above 0 and at most 1, got {settings.learning_rate}"
        )
    ship_package(df.sparkSession)
    edges = compute_bin_edges(
        df, df.count(), features, settings.max_bins, settings.seed
    )
    blocks = binned = build_binned_blocks(df, edges).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    trees = []
    routers = []
    num_cached = 0
    root_counts = None
    prev_blocks = binned
    try:
        for i in range(settings.trees):
            if i - num_cached == _TREES_PER_CACHE:
                source, unapplied = (
                    (blocks, routers[num_cached:])
                    if i % _TREES_PER_LINEAGE
                    else (binned, routers[:])
                )
                prev_blocks, num_cached = blocks, i
                blocks = source.map(partial(_update_margins, unapplied)).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
            tree, root_counts = _grow_tree(
                blocks, routers[num_cached:], root_counts, edges, settings
            )
            trees.append(tree)
            routers.append(_Router(tree))
            if prev_blocks is not binned:
                prev_blocks.unpersist()
                prev_blocks = binned
    finally:
        for rdd in (blocks, prev_blocks, binned):
            rdd.unpersist()
    return trees


def _grow_tree(
    blocks: RDD[Block],
    recent: Sequence[_Router],
    root_counts: np.ndarray | None,
    edges: Sequence[np.ndarray],
    settings: TreeSettings,
) -> tuple[Tree, np.ndarray]:
    """Return the next tree and the root's row counts by feature and bin, which only the first tree computes.

    ``recent`` holds the previous trees not yet applied to the blocks' margins.
    """
    first = root_counts is None
    tree = Tree(1.0 if first else settings.learning_rate, [])
    edge_counts = np.array([len(e) for e in edges])
    num_tasks = blocks.getNumPartitions()

    def compute_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
        shape = (len(edge_counts), len(nodes), int(edge_counts.max()) + 1)
        sums = blocks.mapPartitions(
            partial(_build_histograms, recent, first, _Router(tree), nodes, shape)
        )
        if num_tasks > _PARTIAL_SUMS:
            parts = [
                sums.treeReduce(
                    lambda *pair: _merge(pair, shape),
                    math.ceil(math.log(num_tasks, _PARTIAL_SUMS)),
                )
            ]
        else:
            parts = sums.collect()
        return dict(zip(nodes, np.moveaxis(_to_dense_histogram(parts, shape), 2, 0)))

    def is_terminal(node: Node) -> bool:
        too_small = node.sums[0] < 2 * settings.min_leaf_rows
        return (
            too_small
            or node.depth == settings.max_depth
            or abs(node.variance) < np.finfo(float).eps
        )

    def split_node(node_id: int, histogram: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Split if the gain is positive; return the left child id and parent histogram if a child is splittable."""
        node = tree.nodes[node_id]
        if is_terminal(node):
            return []
        gain, feature, last_bin, child_sums = _find_best_split(
            histogram, node.variance, settings.min_leaf_rows
        )
        if gain <= 0:
            return []
        node.gain, node.feature, node.last_bin, node.child = (
            gain,
            feature,
            last_bin,
            len(tree.nodes),
        )
        node.threshold = float(edges[feature][last_bin])
        tree.nodes += [Node(sums, node.depth + 1) for sums in child_sums]
        return (
            [] if all(map(is_terminal, tree.nodes[-2:])) else [(node.child, histogram)]
        )

    root_histogram = compute_histograms([0])[0]
    if not first:
        root_histogram[0] = root_counts
    cumulative = root_histogram[:, (edge_counts > 0).argmax()].cumsum(axis=1)
    tree.nodes.append(
        Node((cumulative[:, 0] + (cumulative[:, -1] - cumulative[:, 0])).tolist())
    )
    pending = split_node(0, root_histogram)
    batch_size = _PAIRS_AT_ONCE // min(max(num_tasks, 16), _PARTIAL_SUMS)
    while pending:
        pending, parents = pending[:-batch_size], pending[-batch_size:]
        pairs = [
            sorted((child, child + 1), key=lambda n: tree.nodes[n].sums[0])
            for child, _ in parents
        ]
        to_aggregate = [smaller for smaller, _ in pairs]
        to_aggregate += [
            larger
            for _, larger in pairs
            if tree.nodes[larger].sums[0] < HISTOGRAM_SUBTRACTION_MIN_ROWS
        ]
        hists = compute_histograms(to_aggregate)
        for (smaller, larger), (_, parent) in zip(pairs, parents):
            pending += split_node(smaller, hists[smaller])
            pending += split_node(
                larger,
                (
                    hists[larger]
                    if larger in hists
                    else _subtract_histogram(parent, hists[smaller])
                ),
            )
    return tree, root_histogram[0]


def _find_best_split(
    histogram: np.ndarray, variance: float, min_leaf_rows: int
) -> tuple[float, int, int, list]:
    """Return the largest variance reduction, the first feature and bin that achieve it, and both children's sums."""
    cumulative = histogram.cumsum(axis=2)
    is_valid = (histogram[0] > 0) & (
        np.minimum(cumulative[0], cumulative[0, 0, -1] - cumulative[0]) >= min_leaf_rows
    )
    candidates = np.flatnonzero(is_valid)
    if not len(candidates):
        return 0.0, -1, -1, []
    left = cumulative.reshape(3, -1).take(candidates, axis=1)
    right = (
        cumulative[:, :, -1].repeat(np.count_nonzero(is_valid, axis=1), axis=1) - left
    )
    num_rows = cumulative[0, 0, -1]
    gains = (
        variance
        - left[0] / num_rows * _variance(*left)
        - right[0] / num_rows * _variance(*right)
    )
    best = gains.argmax()
    feature, last_bin = divmod(int(candidates[best]), is_valid.shape[1])
    return (
        float(gains[best]),
        feature,
        last_bin,
        [left[:, best].tolist(), right[:, best].tolist()],
    )


def _variance(count, total, sum_squares):
    return (sum_squares - total * total / count) / count


def _subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    return (parent - child) * (parent[0] > child[0])


def _update_margins(trees: Sequence[_Router], block: Block) -> Block:
    margins = block.margins
    for tree in trees:
        margins = margins + tree.steps.take(tree.leaves(block.bins))
    return block._replace(margins=margins)


def _compute_residuals(block: Block) -> np.ndarray:
    # Use complex exp: NumPy's real exp has CPU-dependent rounding, and the last bit breaks ties between splits.
    odds = np.exp(2 * block.signs * block.margins + 0j).real
    return 4 * block.signs / (1 + odds)


def _build_histograms(
    recent: Sequence[_Router],
    first: bool,
    growing: _Router,
    nodes: list[int],
    shape: tuple,
    blocks: Iterator[Block],
) -> list[SparseHistogram]:
    """Build one partition's histograms for the given leaves. Root counts are left at 0 after the first tree."""
    settle_worker()
    width = shape[1] * shape[2]
    counts = np.zeros((shape[0], width), np.int64)
    sums = np.zeros((shape[0], width), complex)
    batches = (
        _iter_leaf_rows(nodes, growing, shape[2], blocks)
        if growing.splits
        else ((block, None) for block in blocks)
    )
    for block, offsets in batches:
        residuals = (
            block.signs.astype(float)
            if first
            else _compute_residuals(_update_margins(recent, block))
        )
        moments = residuals + 1j * np.square(residuals)
        for feature_counts, feature_sums, bins in zip(counts, sums, block.bins):
            cells = (bins if offsets is None else bins + offsets).astype(np.intp)
            if first or growing.splits:
                feature_counts += np.bincount(cells, minlength=width)
            np.add.at(feature_sums, cells, moments)
    return [_to_sparse_histogram(counts, sums)]


def _iter_leaf_rows(
    nodes: list[int], tree: _Router, num_bins: int, blocks: Iterator[Block]
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield the rows in the given leaves, rebatched into full blocks, with each row's histogram offset."""
    width = len(nodes) * num_bins
    node_offsets = np.full(len(tree.steps), width, np.min_scalar_type(width))
    node_offsets[nodes] = np.arange(0, width, num_bins)

    def concat_parts(parts: list[tuple]) -> tuple[Block, np.ndarray]:
        *fields, offsets = map(np.hstack, zip(*parts))
        return Block(*fields), offsets

    parts, num_rows = [], 0
    for block in blocks:
        offsets = node_offsets.take(tree.leaves(block.bins))
        rows = np.flatnonzero(offsets < width)
        margins = np.broadcast_to(block.margins, offsets.shape)[rows]
        parts.append(
            (
                block.bins.take(rows, axis=1, mode="clip"),
                block.signs[rows],
                margins,
                offsets[rows],
            )
        )
        num_rows += len(rows)
        if num_rows >= BLOCK_ROWS:
            yield concat_parts(parts)
            parts, num_rows = [], 0
    if num_rows:
        yield concat_parts(parts)


def _to_sparse_histogram(counts: np.ndarray, sums: np.ndarray) -> SparseHistogram:
    indices = np.flatnonzero((counts > 0) | (sums != 0))
    downcast_counts = counts.take(indices).astype(np.min_scalar_type(int(counts.max())))
    return indices.astype(np.uint32), downcast_counts, sums.take(indices)


def _sum_histograms(
    parts: Iterable[SparseHistogram], shape: tuple
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(math.prod(shape))
    sums = np.zeros(math.prod(shape), complex)
    for indices, partial_counts, partial_sums in parts:
        indices = indices.astype(np.intp)
        np.add.at(counts, indices, partial_counts.astype(float))
        # NumPy's fast path needs the canonical dtype instance, which an unpickled array does not have.
        np.add.at(sums, indices, partial_sums.view(complex))
    return counts, sums


def _to_dense_histogram(parts: Iterable[SparseHistogram], shape: tuple) -> np.ndarray:
    """Merge sparse histograms into dense counts, sums and sums of squares, each indexed by feature, node and bin."""
    counts, sums = _sum_histograms(parts, shape)
    return np.array([counts, sums.real, sums.imag]).reshape(3, *shape)


def _merge(parts: Iterable[SparseHistogram], shape: tuple) -> SparseHistogram:
    return _to_sparse_histogram(*_sum_histograms(parts, shape))
