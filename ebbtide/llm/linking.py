"""Connected components over integer ids, using task-local graph contraction (after Łącki et al., 2018).

Each iteration partitions the edges by the endpoint with the higher hash. A task finds local components in one
bounded batch of edges at a time and labels each with its lowest-hash node. The distinct labels assigned to a node
form the edges of the next iteration. The graph shrinks by at least a constant factor, and usually by far more.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, greatest, sort_array

from ebbtide.llm.arrays import Batches, columns, coalesce_batches
from ebbtide.llm.frames import map_batches, materialize

_EDGE_BATCH_SIZE = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return one row per ``node`` with its representative node as ``component``."""
    levels = []
    for salt in count():
        hashed_edges = edges.selectExpr(
            "a", "b", f"xxhash64({salt}, a) AS draw_a", f"xxhash64({salt}, b) AS draw_b"
        )
        # Rebalance to spread a high-degree node's edges across tasks, and sort so retried tasks get the same batches.
        rebalanced = hashed_edges.withColumn("home", greatest("draw_a", "draw_b")).hint(
            "rebalance", "home"
        )
        local_labels = map_batches(
            rebalanced.sortWithinPartitions("home", "a", "b"),
            _label_local_components,
            "node long, name long",
        )
        levels.append(
            materialize(
                local_labels.groupBy("node").agg(
                    sort_array(collect_set("name")).alias("names")
                )
            )
        )
        edges = levels[-1].selectExpr(
            "names[0] AS a", "explode(slice(names, 2, size(names))) AS b"
        )
        if not edges.count():
            break
        edges = edges.distinct()

    labels = levels.pop().selectExpr("node", "names[0] AS component")
    for level in reversed(levels):
        joined = level.selectExpr("node", "names[0] AS name").join(
            labels.toDF("name", "root"), "name", "left"
        )
        labels = joined.selectExpr("node", "coalesce(root, name) AS component")
    return labels


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the current roots and a (2, n) array of new edges."""
    edges = roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _label_local_components(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, _EDGE_BATCH_SIZE):
        nodes, hashes = (
            np.concatenate(columns(batch, *cols))
            for cols in (("a", "b"), ("draw_a", "draw_b"))
        )
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = merge_components(
            np.arange(len(first_indices)), endpoints.reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes[first_indices], "name": nodes[first_indices[roots]]}
        )
