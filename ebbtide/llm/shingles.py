"""Word shingle sets and their digests, count vectors and signatures, computed per task for the similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from ebbtide.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_runs,
)
from ebbtide.llm.texts import WHITESPACE, Texts

_MAX_WEIGHT = 15


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> ShingleSets:
        words = texts.words(~WHITESPACE)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        starts = lengths_to_offsets(words.counts + shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        rolling_hashes = padded
        for offset in range(1, shingle_words):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + padded[offset:]

        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
        rows = owners(counts)
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        distinct_idx, _ = find_runs(rows, hashes)
        return cls(
            hashes[distinct_idx], np.bincount(rows[distinct_idx], minlength=len(texts))
        )

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])

    def digests(self) -> list[bytes]:
        return [blake2b(hashes, digest_size=16).digest() for hashes in self.each()]

    def count_vectors(self, n_groups: int) -> np.ndarray:
        """Count the shingles of each set that hash into each group."""
        group = (self.hashes >> np.uint64(32)).view(np.int64) % n_groups
        return np.bincount(
            owners(self.sizes) * n_groups + group, minlength=len(self.sizes) * n_groups
        ).reshape(-1, n_groups)

    def signatures(
        self, threshold: Fraction, is_rare: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row indices and their signatures, such that any two similar sets share a signature.

        Similar sets differ in at most ``d = size * (1 - threshold) / threshold`` shingles. When hashed into more
        than ``d`` groups, they match exactly on at least one group (Arasu et al., 2006), and for a fixed group
        order, on one of the first ``d + 1``. Groups with many rare shingles come first, so boilerplate rarely
        produces candidate pairs. The number of groups is a power of two determined by the smaller set.
        """
        numerator, denominator = threshold.as_integer_ratio()

        def get_prefix_lengths(sizes: np.ndarray) -> np.ndarray:
            return sizes * (denominator - numerator) // numerator + 1

        def get_group_bits(sizes: np.ndarray) -> np.ndarray:
            return np.frexp(get_prefix_lengths(sizes) * 5 // 4)[1].astype(np.int64)

        max_bits = get_group_bits(self.sizes)
        min_bits = get_group_bits(-(-self.sizes * numerator // denominator))
        results = []
        for step in range(int((max_bits - min_bits).max()) + 1):
            rows = np.flatnonzero((max_bits - step >= min_bits) & (self.sizes > 0))
            n_groups = 1 << (max_bits[rows] - step)
            n_signatures = np.minimum(get_prefix_lengths(self.sizes[rows]), n_groups)
            results.append(
                (
                    np.repeat(rows, n_signatures),
                    self._first_groups(rows, n_groups, n_signatures, is_rare),
                )
            )
        rows, signatures = map(np.concatenate, zip(*results))
        order = np.argsort(rows, kind="stable")
        return rows[order], signatures[order].view(np.int64)

    def _first_groups(
        self,
        rows: np.ndarray,
        n_groups: np.ndarray,
        n_signatures: np.ndarray,
        is_rare: np.ndarray,
    ):
        sizes = self.sizes[rows]
        group_offsets = lengths_to_offsets(n_groups)[:-1]
        shingle_idx = concat_ranges(lengths_to_offsets(self.sizes)[rows], sizes)
        hashes = self.hashes[shingle_idx]
        group_idx = np.repeat(group_offsets, sizes) + (
            hashes.view(np.int64) & np.repeat(n_groups - 1, sizes)
        )
        group_hashes = mix64(concat_ranges(n_groups, n_groups))
        np.add.at(group_hashes, group_idx, hashes)
        weights = np.minimum(
            np.bincount(group_idx[is_rare[shingle_idx]], minlength=len(group_hashes)),
            _MAX_WEIGHT,
        )
        order = np.argsort(
            owners(n_groups) * (_MAX_WEIGHT + 1) - weights, kind="stable"
        )
        return group_hashes[order[concat_ranges(group_offsets, n_signatures)]]
