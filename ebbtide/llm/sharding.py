"""Stable sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record is assigned to the shard with the highest score ``-weight / ln(u)``, where ``u`` is a hash of the
record's key and the shard, so shards fill in proportion to their weights. Scores are independent across shards:
adding, removing or reweighting a shard only moves records into or out of that shard.

All rows are preserved. Rows with equal keys, including null keys, share a shard. Existing columns with the same
names as the output columns are overwritten, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from ebbtide.operators.ordering import with_global_row_number

Weights = Mapping[int, float]


def equal_shards(num_shards: int) -> Weights:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: str, weights: Weights) -> Column:
    """Return the highest-scoring shard. Keys are hashed as strings, so type widening does not change assignments."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    shards = lit(list(weights))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform_hash = (
            shiftrightunsigned(xxhash64(col(key).cast("string"), shard), 12) + 0.5
        ) / 2**52
        return struct((-weight / ln(uniform_hash)).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            shards, lit([float(weight) for weight in weights.values()]), score_shard
        )
    )["shard"]


def assign_shards(df: DataFrame, weights: Weights, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index within its shard, ordered by key hash.

    Avoids sorting an entire shard in a single task.
    """
    sharded = df.select(
        struct("*").alias("row"),
        shard_for_key(key, weights).alias("shard"),
        xxhash64(col(key).cast("string")).alias("draw"),
    )
    numbered = with_global_row_number(sharded, "shard", "draw", col("row")[key])
    # Small enough to broadcast: one row per shard.
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("position").alias("first"))
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first"))
    )
    return (
        numbered.join(shard_offsets, "shard").select(row.alias("row")).select("row.*")
    )


def find_shard_moves(
    df: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard changes under the new weights, with ``from_shard`` and ``to_shard``."""
    sharded = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return sharded.filter("from_shard != to_shard")


def write_shards(
    df: DataFrame, path: str, weights: Weights, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new path. Large shards are written by multiple tasks."""
    df.withColumn("shard", shard_for_key(key, weights)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
