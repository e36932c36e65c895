"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from ebbtide.functions.numbers import content_hash, double_array
from ebbtide.schemas import KEY, LABEL, feature_columns
from ebbtide.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = 2**33 - 1


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number (``position``) in the given order, and the row count (``total``).

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding
    partitions. Ties are numbered in arbitrary order and may span multiple partitions.
    """
    sort_keys = [*order_by, "_origin"]
    partitioned = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_INDEX_MASK} AS _index",
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data volume.
    partition_sizes = sorted(partitioned.groupBy("_range").count().collect())
    offsets = [0] * (partition_sizes[-1][0] + 1 if partition_sizes else 1)
    total = 0
    for partition_id, size in partition_sizes:
        offsets[partition_id] = total
        total += size
    offset_expr = "array({})[_range]".format(
        ", ".join(f"{offset}L" for offset in offsets)
    )
    return partitioned.selectExpr(
        "* EXCEPT (_range, _index)",
        f"{offset_expr} + _index + 1 AS position",
        f"{total}L AS total",
    )


def pack_doubles(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Pack the doubles in ``columns`` into one array. Return the DataFrame and SQL expressions to restore ``columns``.

    Packing lets each step of a sort copy one field instead of dozens.
    """
    doubles = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name in columns and name not in (KEY, LABEL)
    ]
    exprs = [
        (
            f"_doubles[{doubles.index(name)}] AS `{name}`"
            if name in doubles
            else f"`{name}`"
        )
        for name in columns
    ]
    return df.withColumn("_doubles", expr(double_array(doubles))).drop(*doubles), exprs


def shuffle_players(dataset: DataFrame, seed: int) -> DataFrame:
    """Add ``position`` in a pseudo-random order determined only by the seed and the row contents.

    Rows are sorted by a hash of the player ID. Features and label only break ties within a player.
    """
    hashed = dataset.selectExpr(
        "*",
        f"xxhash64({seed}L, {KEY}) AS _draw",
        f"{content_hash(feature_columns(dataset))} AS _content",
    )
    label_cols = [LABEL] if LABEL in dataset.columns else []
    packed, unpack_exprs = pack_doubles(hashed, dataset.columns)
    return with_global_row_number(
        packed, "_draw", KEY, "_content", *label_cols
    ).selectExpr(*unpack_exprs, "position")
