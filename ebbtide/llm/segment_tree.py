"""A segment tree of character and token counts over consecutive spans of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and the second half of the nodes are the leaves.

    Leaves may be empty, either to pad the tree to a power of two or because their text was deleted.
    """

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> SegmentTree:
        width = 1 << max(0, len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * width), "<i4")
        sums[:, width : width + len(chars)] = chars, tokens
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(*sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(*np.frombuffer(data, "<i4").reshape(2, -1).copy())

    def to_bytes(self) -> bytes:
        return self.chars.tobytes() + self.tokens.tobytes()

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    @property
    def total_tokens(self) -> int:
        return int(self.tokens[1])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and character range of the leaf containing ``position``."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + (left_chars := self.chars.item(node)):
                node, start = node + 1, start + left_chars
        return node - self.leaves, start, start + self.chars.item(node)

    def replace(
        self, start: int, stop: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``start:stop`` and update their ancestors, or rebuild the tree if the new ones don't fit."""
        low = self.leaves + start
        high = self.leaves + stop
        padding = stop - start - len(chars)
        if padding < 0:
            spliced = [
                np.r_[old[self.leaves : low], new, old[high:]]
                for old, new in self._beside(chars, tokens)
            ]
            rebuilt = self.over(*(sums[spliced[0] > 0] for sums in spliced))
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for sums, new in self._beside(chars, tokens):
            sums[low:high] = new + [0] * padding
            for level in range(1, low.bit_length()):
                for node in range(low >> level, ((high - 1) >> level) + 1):
                    sums[node] = sums.item(2 * node) + sums.item(2 * node + 1)

    def _beside(
        self, chars: list[int], tokens: list[int]
    ) -> tuple[tuple[np.ndarray, list[int]], ...]:
        return (self.chars, chars), (self.tokens, tokens)
