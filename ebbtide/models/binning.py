"""Discretize feature values into bin indices, stored in blocks that a task can scan efficiently."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

# Small enough for a block to fit in the CPU cache and for the worker to reuse its memory for the next block.
BLOCK_ROWS = 16_384
_MIN_SAMPLE_ROWS = 10_000


class Block(NamedTuple):
    """A block of consecutive rows: bin indices per feature, labels as -1 or 1, and the current ensemble's margins."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | float = 0.0


def compute_bin_edges(
    df: DataFrame, size: int, features: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature in ``vector``, matching those MLlib would choose."""
    num_bins = min(max_bins, size)
    sample_fraction = min(1.0, max(num_bins * num_bins, _MIN_SAMPLE_ROWS) / size)

    def compute_feature_edges(sample: pa.Table) -> pa.Table:
        edges = _equal_frequency_edges(
            sample["value"].to_numpy(), sample_fraction * size, num_bins
        )
        return pa.table(
            {
                "slot": sample["slot"][:1],
                "edges": pa.array([edges], pa.list_(pa.float64())),
            }
        )

    # A non-outer explode adds a filter on the vector, from which the optimizer infers a constraint per feature subset.
    values_df = (
        _sample(df, sample_fraction, seed)
        .selectExpr("posexplode_outer(vector) AS (slot, value)")
        .filter("value != 0")
    )
    edges_by_feature = dict(
        values_df.groupBy("slot")
        .applyInArrow(compute_feature_edges, "slot int, edges array<double>")
        .collect()
    )
    return [
        np.array(edges_by_feature.get(feature_index, []), float)
        for feature_index in range(features)
    ]


def build_binned_blocks(df: DataFrame, edges: Sequence[np.ndarray]) -> RDD[Block]:
    """Pack each row's ``label`` and binned ``vector`` into blocks, preserving partitioning and row order."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def to_bins(batch: pa.RecordBatch) -> np.ndarray:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        vectors = (
            batch["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        if (
            np.isnan(vectors).any()
            or not np.isin(labels, (0, 1)).all()
            or np.isinf(vectors).any()
        ):
            raise ValueError("trees need finite features and labels of 0 or 1")
        return np.array([labels, *map(np.searchsorted, edges, vectors.T)], bin_dtype)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            chunks.append(to_bins(batch))
            if sum(chunk.shape[1] for chunk in chunks) >= BLOCK_ROWS:
                yield pa.record_batch({"cells": [np.hstack(chunks).tobytes()]})
                chunks = []
        if chunks:
            yield pa.record_batch({"cells": [np.hstack(chunks).tobytes()]})

    def unpack(packed: Row) -> Block:
        matrix = np.frombuffer(packed.cells, bin_dtype).reshape(1 + len(edges), -1)
        return Block(matrix[1:], 2 * matrix[0].astype(np.int8) - 1)

    return df.mapInArrow(pack, "cells binary").rdd.map(unpack)


def _sample(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees for this seed. The Python samplers would select different rows."""
    if share == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _equal_frequency_edges(
    nonzero_values: np.ndarray, size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split ``size`` values into roughly equal-frequency bins. Omitted values count as zeros."""
    values, counts = np.unique(nonzero_values, return_counts=True)
    if size - len(nonzero_values) > 100 * np.finfo(float).eps * len(nonzero_values):
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, size - len(nonzero_values))
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    target_count = size / num_bins
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            edge_indices.append(index)
            target_count += size / num_bins
    return midpoints[edge_indices]
