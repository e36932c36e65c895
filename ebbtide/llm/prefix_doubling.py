"""Distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

At length ``h``, the rank of a position is the lowest position whose suffix starts with the same ``h`` bytes.
Each iteration pairs a rank with the one ``h`` positions ahead; Spark sorts the pairs, and equal pairs share a rank
for length ``2h``. Positions with a unique rank are discarded, since no longer repeat can start there.

Within a repeat, consecutive positions have consecutive ranks, so ranks are run-length encoded: a row
``(position, size, rank)`` means ``position + i`` has rank ``rank + i`` for every ``i`` below ``size``. The cost of an
iteration scales with the number of repeats, not their length. Ranks are computed from exact bytes, never from hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

from ebbtide.llm.arrays import (
    Batches,
    columns,
    merge_adjacent_ranges,
    owners,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from ebbtide.llm.frames import map_batches, materialize
from ebbtide.llm.minimizers import tile_windows
from ebbtide.llm.texts import Texts, iter_text_chunks

# A position packs the passage id into the high bits and the byte offset into this many low bits.
OFFSET_BITS = 13

# Runs of rank pairs are split at multiples of this block size, so at most 256 * 257 / 2 distinct runs can overlap.
_RANK_BLOCK = 256
_LEAST_HOT_TILES = 1_000
_MOST_TILES_AT_ONCE = 100_000
_MOST_HOT_KEYS = 1_000_000
_RUNS_SCHEMA = "position long, size int, rank long"


def find_repeated_positions(
    passages: DataFrame, width: int, initial_length: int
) -> DataFrame:
    """Return ``(position, size, rank)`` runs of all positions whose next ``width`` bytes also occur elsewhere.

    ``passages`` is a materialized table of ``bytes``, shorter than ``2 ** OFFSET_BITS``, and the ``position`` of their
    first byte. Doubling starts from prefixes of ``initial_length`` bytes.
    """
    length = min(initial_length, width)
    ranked = _compute_initial_ranks(passages, length)
    while length < width:
        offset = min(length, width - length)
        sorted_runs = (
            ranked.withColumn("passage", shiftright("position", OFFSET_BITS))
            .repartition("passage")
            .sortWithinPartitions("position")
        )
        pairs = materialize(
            map_batches(
                sorted_runs, _pair_ranks, f"{_RUNS_SCHEMA}, gap long", offset=offset
            )
        )
        if pairs.isEmpty():
            return pairs.drop("gap")
        ranked = _rerank(pairs)
        length += offset
    return ranked


def _compute_initial_ranks(passages: DataFrame, length: int) -> DataFrame:
    """Rank suffixes by their first ``length`` bytes. Partitioning by tile key co-locates equal prefixes.

    To handle skew, hot-key prefixes are shuffled individually, through a partial aggregate and a splittable join.
    """
    schema = "key long, position long, bytes binary"
    hot_keys = _find_hot_tile_keys(passages, length)
    tiles = map_batches(
        passages, _extract_tiles, schema, length=length, hot_keys=hot_keys, hot=False
    )
    ranked = map_batches(
        tiles.repartition("key").sortWithinPartitions("key"),
        _rank_tiles,
        _RUNS_SCHEMA,
        length=length,
    )
    if not len(hot_keys):
        return ranked
    prefixes = (
        map_batches(
            passages, _extract_tiles, schema, length=length, hot_keys=hot_keys, hot=True
        )
        .selectExpr("*", f"explode(sequence(0, length(bytes) - {length})) AS skip")
        .selectExpr(
            "position + skip AS position",
            f"substring(bytes, skip + 1, {length}) AS prefix",
        )
    )
    ranks = prefixes.groupBy("prefix").agg(
        F.min("position").alias("rank"), count("*").alias("copies")
    )
    hot_ranked = prefixes.join(materialize(ranks.filter("copies > 1")), "prefix")
    return ranked.union(hot_ranked.selectExpr("position", "1 AS size", "rank"))


def _find_hot_tile_keys(passages: DataFrame, length: int) -> np.ndarray:
    """Return keys whose tile count exceeds the average shuffle partition size or the per-task limit.

    A hot key must account for more than a millionth of all tiles, which bounds the number of keys collected.
    """
    counts = map_batches(
        passages.select("bytes"), _count_tiles, "key long, tiles long", length=length
    )
    counts = materialize(counts.groupBy("key").agg(F.sum("tiles").alias("tiles")))
    total = counts.agg(F.sum("tiles")).first()[0] or 0
    avg_partition_size = total // int(
        passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = max(
        _LEAST_HOT_TILES,
        min(avg_partition_size, _MOST_TILES_AT_ONCE),
        total // _MOST_HOT_KEYS,
    )
    return np.array(
        [
            row.key
            for row in counts.filter(
                f"key IS NOT NULL AND tiles > {threshold}"
            ).collect()
        ],
        np.int64,
    )


def _count_tiles(batches: Batches, length: int) -> Batches:
    """Count tiles per key. Keys that are rare within a chunk are aggregated under a null key."""
    for _, texts in iter_text_chunks(batches, "bytes"):
        keys, counts = np.unique(tile_windows(texts, length).keys, return_counts=True)
        is_frequent = counts > 2
        yield pa.record_batch({"key": keys[is_frequent], "tiles": counts[is_frequent]})
        yield pa.record_batch({"key": [None], "tiles": [counts[~is_frequent].sum()]})


def _extract_tiles(
    batches: Batches, length: int, hot_keys: np.ndarray, hot: bool
) -> Batches:
    for batch, texts in iter_text_chunks(batches, "bytes"):
        tiles = tile_windows(texts, length)
        mask = np.isin(tiles.keys, hot_keys) == hot
        starts, window_counts, keys = (values[mask] for values in tiles)
        shifts = batch["position"].to_numpy() - texts.offsets[:-1]
        tile_bytes = texts.excerpts(starts, window_counts + length - 1).to_arrow()
        yield pa.record_batch(
            {
                "key": keys,
                "position": starts + shifts[texts.row_of(starts)],
                "bytes": tile_bytes,
            }
        )


def _rank_tiles(batches: Batches, length: int) -> Batches:
    for batch in rebatch_by_key(batches, "key"):
        tiles = Texts.of(batch["bytes"])
        window_counts = tiles.lengths - length + 1
        positions = concat_ranges(batch["position"].to_numpy(), window_counts)
        prefixes = sliding_window_view(tiles.data, length)[
            concat_ranges(tiles.offsets[:-1], window_counts)
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(length), len(prefixes), [None, pa.py_buffer(prefixes)]
        )
        class_ids = encoded.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(class_ids)[class_ids] > 1
        positions, ranks = (
            positions[is_repeated],
            _min_per_class(class_ids, positions)[is_repeated],
        )
        first_idx, sizes = merge_adjacent_ranges(
            positions, np.ones_like(positions), ranks - positions
        )
        yield pa.record_batch(
            {"position": positions[first_idx], "size": sizes, "rank": ranks[first_idx]}
        )


def _pair_ranks(batches: Batches, offset: int) -> Batches:
    """Yield runs of ``(rank, rank + gap)`` pairs for positions ``offset`` apart, where neither rank is unique."""
    for batch in rebatch_by_key(batches, "passage"):
        positions, sizes, ranks = columns(batch, "position", "size", "rank")
        first_idx, sizes = merge_adjacent_ranges(positions, sizes, ranks - positions)
        starts, stops, shifts = (
            positions[first_idx],
            positions[first_idx] + sizes,
            (ranks - positions)[first_idx],
        )

        bounds = np.unique(
            np.concatenate((starts, stops, starts - offset, stops - offset))
        )
        left_idx, right_idx = (
            np.searchsorted(starts, bounds[:-1] + delta, "right") - 1
            for delta in (0, offset)
        )
        is_paired = (
            (left_idx >= 0)
            & (bounds[:-1] < stops[left_idx])
            & (bounds[:-1] + offset < stops[right_idx])
        )
        shift = shifts[left_idx[is_paired]]
        gaps = (offset + shifts[right_idx] - shifts[left_idx])[is_paired]
        low = bounds[:-1][is_paired] + shift
        high = bounds[1:][is_paired] + shift

        block_counts = (high - 1) // _RANK_BLOCK - low // _RANK_BLOCK + 1
        run_idx = owners(block_counts)
        block_start = concat_ranges(low // _RANK_BLOCK, block_counts) * _RANK_BLOCK
        low = np.maximum(low[run_idx], block_start)
        high = np.minimum(high[run_idx], block_start + _RANK_BLOCK)
        yield pa.record_batch(
            {
                "position": low - shift[run_idx],
                "size": high - low,
                "rank": low,
                "gap": gaps[run_idx],
            }
        )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the rank pairs and assign new ranks. Identical runs are deduplicated before the sort."""
    sorted_pairs = (
        pairs.groupBy("gap", "rank", "size")
        .agg(F.min("position").alias("lowest"), count("*").alias("copies"))
        .withColumn("lane", expr(f"xxhash64(gap, rank DIV {_RANK_BLOCK})"))
        .repartition("lane")
        .sortWithinPartitions("lane", "gap", "rank")
    )
    schema = "gap long, rank long, size int, skip int, new_size int, new_rank long"
    return pairs.join(
        map_batches(sorted_pairs, _rank_pairs, schema), ["gap", "rank", "size"]
    ).selectExpr("position + skip AS position", "new_size AS size", "new_rank AS rank")


def _rank_pairs(batches: Batches) -> Batches:
    """Assign new ranks to repeated pairs. Two runs share pairs where their gaps match and their ranks overlap."""
    for batch in rebatch_by_key(batches, "lane"):
        gaps, ranks, sizes, min_positions, counts = columns(
            batch, "gap", "rank", "size", "lowest", "copies"
        )
        starts = (
            owners(find_runs(gaps, ranks // _RANK_BLOCK)[1]) * _RANK_BLOCK
            + ranks % _RANK_BLOCK
        )
        bounds = np.unique(np.concatenate((starts, starts + sizes)))
        first_segment = np.searchsorted(bounds, starts)
        segment_counts = np.searchsorted(bounds, starts + sizes) - first_segment
        run_idx = owners(segment_counts)
        segment_idx = concat_ranges(first_segment, segment_counts)

        is_repeated = np.bincount(segment_idx, counts[run_idx])[segment_idx] > 1
        shifts = _min_per_class(segment_idx, (min_positions - ranks)[run_idx])[
            is_repeated
        ]
        run_idx = run_idx[is_repeated]
        segment_idx = segment_idx[is_repeated]
        first_idx, new_sizes = merge_adjacent_ranges(
            bounds[segment_idx], np.diff(bounds)[segment_idx], run_idx, shifts
        )
        run_idx, run_offsets = (
            run_idx[first_idx],
            (bounds[segment_idx] - starts[run_idx])[first_idx],
        )
        join_keys = {
            "gap": gaps[run_idx],
            "rank": ranks[run_idx],
            "size": sizes[run_idx],
        }
        updates = {
            "skip": run_offsets,
            "new_size": new_sizes,
            "new_rank": ranks[run_idx] + run_offsets + shifts[first_idx],
        }
        yield pa.record_batch(join_keys | updates)


def _min_per_class(class_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value in each element's equivalence class."""
    min_values = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, class_ids, values)
    return min_values[class_ids]
