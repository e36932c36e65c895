"""Detect license texts and notices anywhere in a document using patience alignment against templates.

Words are case-insensitive runs of ASCII letters and digits, so line breaks, quotation marks and comment markers
are ignored. A match's coverage is the fraction of template words that are aligned. The scan requires no
shuffle, and only runs the alignment where enough of a template's words are present for a match to be possible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, get, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ebbtide.llm.arrays import owners
from ebbtide.llm.license_texts import TEMPLATES, Template
from ebbtide.llm.patience import Pair, align
from ebbtide.llm.texts import DIGITS, LETTERS, Texts, iter_chunk_slices
from ebbtide.session import ship_package

MIN_COVERAGE = 0.8

_WORD_BYTES = LETTERS | DIGITS
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, stop: long>>"
)


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add or replace ``matches`` (with byte ranges) and the ``license`` and ``coverage`` of the best match.

    Matches do not overlap and are ranked best first: by aligned minus missing words, then by span length, position
    and license name. Each row is scanned independently, including duplicates. Null or empty text has no matches.
    Rows without a match get a null license and a coverage of 0.
    """
    ship_package(docs.sparkSession)
    scanner = LicenseScanner(templates, min_coverage)
    return_type = DataType.fromDDL(_MATCHES_SCHEMA)

    @arrow_udf(return_type)
    def find_licenses(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for rows in iter_chunk_slices(texts)
            for matches in scanner.scan(Texts.of(texts[rows]))
        ]
        return pa.array(results, to_arrow_type(return_type))

    best_match = get("matches", 0)
    return docs.withColumn("matches", find_licenses("text")).withColumns(
        {
            "license": best_match["license"],
            "coverage": coalesce(best_match["coverage"], lit(0.0)),
        }
    )


class _Pattern(NamedTuple):
    """A template encoded as vocabulary ids, with the minimum number of words a match must align."""

    license: str
    words: list[int]
    key_words: list[int]
    distinct: np.ndarray
    counts: np.ndarray
    needed: int

    def may_match(self, word_counts: np.ndarray) -> np.ndarray:
        """Check whether each row of vocabulary counts has enough of the template's words and all its keywords."""
        has_enough_words = (
            np.minimum(word_counts[..., self.distinct], self.counts).sum(axis=-1)
            >= self.needed
        )
        return has_enough_words & word_counts[..., self.key_words].all(axis=-1)


class LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        hashed_templates = [
            (name, _hash_words(text), _hash_words(keywords))
            for name, text, keywords in templates
        ]
        if not hashed_templates or not 0 < min_coverage <= 1:
            raise ValueError(
                "there must be a template, and the coverage must be above 0 and at most 1"
            )
        self._vocabulary = np.unique(
            np.concatenate([words for _, words, _ in hashed_templates])
        )
        self._patterns = []
        for name, words, keywords in hashed_templates:
            if not len(words) or not np.isin(keywords, words).all():
                raise ValueError(
                    f"a template of {name} has no words, or lacks one of its key words"
                )
            words, keywords = (
                np.searchsorted(self._vocabulary, hashes).tolist()
                for hashes in (words, keywords)
            )
            min_aligned = math.ceil(round(min_coverage * len(words), 9))
            self._patterns.append(
                _Pattern(
                    name,
                    words,
                    keywords,
                    *np.unique(words, return_counts=True),
                    min_aligned,
                )
            )

    def scan(self, texts: Texts) -> list[list[Match]]:
        words = texts.words(_WORD_BYTES)
        oov_id = len(self._vocabulary)
        word_ids = (
            pc.index_in(words.hashes, pa.array(self._vocabulary))
            .fill_null(oov_id)
            .to_numpy()
        )
        counts = np.bincount(
            owners(words.counts) * (oov_id + 1) + word_ids,
            minlength=len(texts) * (oov_id + 1),
        )
        candidates = np.stack(
            [
                pattern.may_match(counts.reshape(len(texts), -1))
                for pattern in self._patterns
            ],
            axis=1,
        )

        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidates.any(axis=1)):
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts, stops = (
                bounds[row_slice] - texts.offsets[row]
                for bounds in (words.starts, words.stops)
            )
            scored_matches = []
            is_unmatched = np.ones(stops[-1], bool)
            for pattern in compress(self._patterns, candidates[row]):
                for pairs in self._alignments(word_ids[row_slice], pattern):
                    first = pairs[0][0]
                    last = pairs[-1][0]
                    num_missing = len(pattern.words) - len(pairs)
                    match = Match(
                        pattern.license,
                        len(pairs) / len(pattern.words),
                        starts[first],
                        stops[last],
                    )
                    scored_matches.append(
                        (num_missing - len(pairs), last - first, first, match)
                    )
            for *_, match in sorted(scored_matches):
                if is_unmatched[match.start : match.stop].all():
                    is_unmatched[match.start : match.stop] = False
                    matches[row].append(match)
        return matches

    def _alignments(
        self, word_ids: np.ndarray, pattern: _Pattern
    ) -> Iterator[list[Pair]]:
        """Yield alignments within sliding windows 1.5 times the template length, limiting a match to one passage.

        A window starts at every template word followed by enough others, so matching is position-independent.
        Windowing also separates the copies of a repeated notice, where no word would otherwise be unique.
        """
        window_size = 3 * len(pattern.words) // 2
        positions = np.flatnonzero(np.isin(word_ids, pattern.distinct))
        min_ends = positions[pattern.needed - 1 :]
        window_starts = positions[: len(min_ends)][
            min_ends - positions[: len(min_ends)] < window_size
        ]
        for start in window_starts.tolist():
            window = word_ids[start : start + window_size]
            if pattern.may_match(np.bincount(window, minlength=len(self._vocabulary))):
                pairs = align(window.tolist(), pattern.words)
                if len(pairs) >= pattern.needed and {
                    pattern.words[j] for _, j in pairs
                }.issuperset(pattern.key_words):
                    yield [(start + i, j) for i, j in pairs]


def _hash_words(text: str) -> np.ndarray:
    return Texts.of(pa.array([text])).words(_WORD_BYTES).hashes
