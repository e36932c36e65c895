"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text position, template position)`` pairs of matching words, increasing in both positions.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is kept. The gaps
    between anchors are aligned the same way, since words that repeat in the full sequence are often unique within
    a gap. Matching words adjacent to an aligned pair are also aligned.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (i, j), (k, m) = gaps.pop()
        while 0 <= i < k - 1 and j < m - 1 and text[i + 1] == template[j + 1]:
            i, j = i + 1, j + 1
            pairs.append((i, j))
        while i + 1 < k < len(text) and j + 1 < m and text[k - 1] == template[m - 1]:
            k, m = k - 1, m - 1
            pairs.append((k, m))
        template_index = _find_unique_words(template, j + 1, m)
        text_index = _find_unique_words(text, i + 1, k) if template_index else {}
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        if anchors:
            pairs += anchors
            gaps += pairwise([(i, j), *anchors, (k, m)])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_unique_words(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``words[start:stop]`` to its position, in order of appearance."""
    positions: dict[Hashable, int] = {}
    for pos in range(start, stop):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
