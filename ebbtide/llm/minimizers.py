"""Group a text's fixed-width byte windows into content-defined tiles (winnowing; Schleimer et al., 2003).

Each window selects a minimizer (its anchor) using only its own bytes, and consecutive windows with the same anchor
form a tile. Two identical windows therefore fall in different tiles with the same key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ebbtide.llm.arrays import GOLDEN_GAMMA
from ebbtide.llm.texts import LOW_BYTE_MASKS, Texts

# Number of windows per batch, sized to keep the arrays in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Tiles(NamedTuple):
    """Parallel arrays holding each tile's starting buffer offset, window count and anchor hash."""

    firsts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def tile_windows(texts: Texts, width: int) -> Tiles:
    """Assign every ``width``-byte window that lies within a single text to exactly one tile."""
    anchor_bytes = max(1, 2 * width // 5)
    num_windows = max(0, len(texts.data) - width + 1)
    has_window = texts.lengths >= width
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[texts.offsets[:-1][has_window]] = is_boundary[
        texts.offsets[1:][has_window] - width + 1
    ] = True

    tile_batches = [np.empty((2, 0), np.int64)]
    prev_anchor = -1
    for start in range(0, num_windows, _STRIDE):
        anchors = _find_minimizers(
            texts,
            start,
            min(_STRIDE, num_windows - start),
            width - anchor_bytes + 1,
            anchor_bytes,
        )
        offsets = np.flatnonzero(
            (np.diff(anchors, prepend=prev_anchor) != 0)
            | is_boundary[start : start + len(anchors)]
        )
        tile_batches.append(np.stack((start + offsets, anchors[offsets])))
        prev_anchor = anchors[-1]

    tile_starts, anchors = np.concatenate(tile_batches, axis=1)
    in_bounds = tile_starts + width <= texts.offsets[texts.row_of(tile_starts) + 1]
    keys = texts.hashes(anchors[in_bounds], np.full(in_bounds.sum(), anchor_bytes))
    return Tiles(
        tile_starts[in_bounds],
        np.diff(tile_starts, append=num_windows)[in_bounds],
        keys.view(np.int64),
    )


def _find_minimizers(
    texts: Texts, start: int, num_windows: int, num_candidates: int, anchor_bytes: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position among the first ``num_candidates`` positions of each window."""
    octets = (
        texts.octets[start : start + num_windows + num_candidates - 1]
        & LOW_BYTE_MASKS[min(8, anchor_bytes)]
    )
    rolling_min = (octets * GOLDEN_GAMMA) & ~_POSITION_MASK | np.arange(
        len(octets), dtype=np.uint64
    )
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    return start + (rolling_min & _POSITION_MASK).view(np.int64)
