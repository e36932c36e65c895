"""Join helpers for skewed keys.

Most jobs avoid skew by aggregating to one row per player and day before joining. These helpers are for
joins that need unaggregated rows. Adaptive execution cannot split their skewed partitions, because it only
handles joins where both sides come directly from a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from ebbtide.functions.numbers import content_hash
from ebbtide.session import checkpoint

# Keys with more rows than this are considered hot and are salted into shards of about this size.
HOT_KEY_ROWS = 100_000
# Any key beyond this limit accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_PARTITIONS_PER_MERGE = 512

MAX_BROADCAST_ROWS = 200_000
# Adaptive execution sizes tasks by compressed bytes, which can put many millions of narrow rows in one task.
TASK_ROWS = 500_000

HotKeys = Mapping[Any, int]


class KeyProfile(NamedTuple):
    """A column's hot keys with their estimated row counts, its min and max, and the table's row count."""

    hot: HotKeys
    least: Any = None
    greatest: Any = None
    rows: int = 0


def profile_keys(df: DataFrame, *columns: str) -> dict[str, KeyProfile]:
    """Profile the given columns in a single pass using top-k sketches."""
    partial_aggs = ["count(*) AS _rows"]
    final_aggs = []
    for name in columns:
        partial_aggs += [
            f"approx_top_k_accumulate({name}, {4 * MAX_HOT_KEYS}) AS {name}"
        ]
        partial_aggs += [
            f"{agg_func}({name}) AS {agg_func}_{name}" for agg_func in ("min", "max")
        ]
        top_k_expr = (
            f"approx_top_k_estimate(approx_top_k_combine({name}), {MAX_HOT_KEYS})"
        )
        final_aggs += [
            f"struct({top_k_expr}, min(min_{name}), max(max_{name}), sum(_rows)) AS {name}"
        ]
    # Merge the per-partition sketches in two stages, as a large table has too many for one task.
    profiles = (
        df.selectExpr(
            *columns, f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE} AS _lane"
        )
        .groupBy("_lane")
        .agg(*map(expr, partial_aggs))
        .groupBy(lit(True).alias("_has_rows"))
        .agg(*map(expr, final_aggs))
        .first()
    )
    if profiles is None:
        return {name: KeyProfile({}) for name in columns}
    return {
        name: KeyProfile(
            {
                value: count
                for value, count in counts
                if value is not None and count > HOT_KEY_ROWS
            },
            *rest,
        )
        for name, (counts, *rest) in zip(columns, profiles[1:])
    }


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, HotKeys]:
    return {name: profile.hot for name, profile in profile_keys(df, *columns).items()}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting hot keys to distribute their rows across tasks.

    Only lookup rows for hot keys are replicated; with no hot keys this is a regular join. Pass ``hot`` if
    the hot keys are already known, as detecting them costs one pass over ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    if hot is None:
        hot = find_hot_keys(df, key)[key]
    if not hot:
        return df.join(lookup_df, key, how)
    key_row_count = element_at(
        lit(list(hot.values())), array_position(lit(list(hot)), col(key)).cast("int")
    )
    num_shards = when(
        col(key).isin(list(hot)), ceil(key_row_count / HOT_KEY_ROWS)
    ).otherwise(1)
    # Salt by row ID to spread out duplicate rows. Sort first so the salt is deterministic across task retries.
    sorted_df = df.sortWithinPartitions(expr(content_hash(df.columns)))
    salted_df = sorted_df.withColumn(
        "_shard", pmod(F.hash(monotonically_increasing_id()), num_shards)
    )
    replicated_df = lookup_df.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_df.join(replicated_df, [key, "_shard"], how).drop("_shard")


def repartition_by_size(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition ``size`` rows by ``keys``, targeting :data:`TASK_ROWS` per task. Small inputs are left unchanged."""
    return (
        df.repartition(math.ceil(size / TASK_ROWS), *keys) if size > TASK_ROWS else df
    )


def count_and_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows and apply :func:`repartition_by_size` ahead of grouping by nearly unique keys.

    Map-side aggregation would save little and would hold a whole decompressed file split in one hash table.
    """
    return df if df.isStreaming else repartition_by_size(df, df.count(), *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows using bounded partition sizes. Intended for tables with few duplicates."""
    return count_and_repartition(df, *[f"`{name}`" for name in df.columns]).distinct()


def unique_key_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys, size: int = 0
) -> DataFrame:
    """Inner join about ``size`` rows to a lookup table with unique keys, using bounded partition sizes.

    Rows with hot keys are read separately and broadcast-joined to their few lookup rows, avoiding a sort and shuffle.
    """
    if not hot:
        return repartition_by_size(df, size, key).join(
            repartition_by_size(lookup_df, size, key), key
        )
    is_hot = col(key).isin(list(hot))
    non_hot_df = unique_key_join(
        df.filter(~is_hot), lookup_df.filter(~is_hot), key, {}, size
    )
    return non_hot_df.unionByName(
        df.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), key)
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a narrow lookup table, broadcasting it if its row count is small and salting otherwise."""
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key)
    return salted_join(df, lookup_df, key)
