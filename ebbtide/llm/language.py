"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily, left to right, into the longest phrases that occur in a language's training text. A suffix
automaton of the training text finds them in one step per byte. The phrase count times the log of the training text's
length estimates the encoding cost in bits, and the language with the lowest cost is predicted.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space. Every byte is parsed, in
segments of ``SEGMENT_BYTES`` that each start a new phrase, so that parsing can be vectorized across segments.

A text in an unknown language still gets a prediction, but its phrases are shorter than is typical for the predicted
language. Each language therefore has a mean phrase length threshold, calibrated on held-out labelled texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from ebbtide.llm.arrays import lengths_to_offsets, owners
from ebbtide.llm.texts import LETTERS, NON_ASCII, Texts, iter_chunk_slices
from ebbtide.session import ship_package, create_small_dataframe

UNDETERMINED = "und"
SEGMENT_BYTES = 256
MAX_LANGUAGES = 256

_FOLDS = 4
_FEWEST_HELD_OUT = 10
_ENOUGH_HELD_OUT = 100
_PADDING, _SPACE = 0, ord(" ")
_NORMALIZATION_TABLE = np.where(LETTERS | NON_ASCII, np.arange(256), _SPACE).astype(
    np.uint8
)
_PREDICTION_SCHEMA = "lang_pred string, score double, phrase_length double"


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a text (Blumer et al., 1985), stored as an edge list."""

    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = suffix_links[last] = edges[state][symbol]
            if lengths[next_state] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and edges[state].get(symbol) == next_state:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        sources = owners(np.array([len(outgoing) for outgoing in edges])).astype(
            np.int32
        )
        symbols = np.array(
            [symbol for outgoing in edges for symbol in outgoing], np.uint8
        )
        return cls(
            len(text),
            sources,
            symbols,
            np.array(
                [target for outgoing in edges for target in outgoing.values()], np.int32
            ),
        )

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes. An unknown byte counts as its own phrase."""
        byte_to_column, table = self._table()
        width = table.shape[1]
        state = np.full(segments.shape[1], width * width, np.int32)
        phrase_counts = np.zeros(len(state), np.int32)
        for symbols in byte_to_column.take(segments):
            state = table.take(state + symbols)
            phrase_counts += state < width * width
        # The first phrase of a segment starts from the root, not from a mismatch.
        return phrase_counts + (byte_to_column[segments[0]] > 1)

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column map and a dense transition table holding the flat index of each next state's row.

        Columns 0 and 1 are for padding and unknown bytes. A mismatch on column ``c`` leads to row ``c``, a copy
        of the state reached from the root on that byte. The automaton's own states follow those rows.
        """
        alphabet = np.sort(self.symbols[self.sources == 0])
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + self.targets.max() + 1, 1),
        )
        table[width + self.sources, byte_to_column[self.symbols]] = (
            width + self.targets
        ) * width
        table[2:width] = table[table[width, 2:] // width]
        table[:, 0] = width * width
        return byte_to_column, table


@dataclass(frozen=True)
class LanguageModel:
    """An automaton and a mean phrase length threshold (in bytes) per language. Predictions depend only on the text."""

    automata: Mapping[str, SuffixAutomaton]
    bars: Mapping[str, float]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_texts: int = 400, excerpt_chars: int = 250
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``. Rows with no label or no letters are ignored; duplicates count once.

        Each language's texts are hashed into ``sample_texts`` strata, and one text per stratum contributes
        ``excerpt_chars`` characters from a random offset. This bounds the size of the sample and the broadcast model.
        """
        valid_df = labelled_df.filter(
            col("lang").isNotNull() & _has_letter("text")
        ).select(col("lang").cast("string"), xxhash64("text").alias("draw"), "text")
        min_hashes_df = valid_df.groupBy("lang", pmod("draw", lit(sample_texts))).agg(
            F.min("draw").alias("draw")
        )
        sample_keys = (
            min_hashes_df.select("lang", "draw")
            .limit(MAX_LANGUAGES * sample_texts + 1)
            .collect()
        )
        if len({row.lang for row in sample_keys}) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        start_expr = (
            f"int(pmod(draw, greatest(1, length(text) - {excerpt_chars} + 1))) + 1"
        )
        sample_keys_df = create_small_dataframe(
            valid_df.sparkSession, sample_keys, "lang string, draw long"
        )
        sample_df = valid_df.join(broadcast(sample_keys_df), ["lang", "draw"])
        excerpts_df = sample_df.selectExpr(
            "lang",
            "draw",
            f"make_valid_utf8(substring(text, {start_expr}, {excerpt_chars}))",
        )
        by_language = defaultdict(list)
        for language, _, excerpt in sorted(excerpts_df.distinct().collect()):
            by_language[language].append(excerpt)
        automata = {
            language: _build_automaton(excerpts)
            for language, excerpts in by_language.items()
        }
        return cls(
            automata,
            {
                language: _fit_phrase_threshold(excerpts)
                for language, excerpts in by_language.items()
            },
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``phrase_length`` on every row, including duplicates.

        ``score`` is the predicted language's softmax weight, from 0 to 1, where each extra phrase divides a language's
        weight by e. Ties go to the name that sorts first. ``phrase_length`` is the predicted language's mean phrase
        length in bytes; a value near 1 means that no language fits. If the text is null or has no letters, or the
        model is empty, the prediction is ``und`` and both values are 0.
        """
        prediction = self._prediction(docs.sparkSession)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "phrase_length")}
        )

    def keep_recognised(
        self, docs: DataFrame, min_phrase_length: float = 2.0
    ) -> DataFrame:
        """Filter to rows whose text meets the phrase length thresholds of the trained languages.

        Each segment is checked against its best-matching language, so a text may mix trained languages.
        ``min_phrase_length`` is a floor on every threshold, and the only limit for languages with under ten samples.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("boolean")
        def is_recognised(texts: pa.Array) -> pa.Array:
            chunks = iter_chunk_slices(texts, 4 << 20)
            return pa.concat_arrays(
                [
                    broadcast_model.value.recognises(texts[chunk], min_phrase_length)
                    for chunk in chunks
                ]
            )

        return docs.filter(is_recognised(make_valid_utf8("text")))

    def recognises(self, column: pa.Array, min_phrase_length: float) -> pa.BooleanArray:
        """Return a mask of the texts in a chunk that meet the phrase length thresholds.

        The end of a text truncates its last phrase, so one phrase is exempt from the per-language thresholds.
        """
        mask = (
            pc.match_substring_regex(column, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        mask = mask & bool(self.automata)
        if mask.any():
            texts = normalize_texts(column.filter(mask))
            segments, offsets = _split_into_segments(texts)
            phrase_counts = np.stack(
                [
                    automaton.count_phrases(segments)
                    for automaton in self.automata.values()
                ]
            )
            thresholds = np.maximum(
                [[self.bars[language]] for language in self.automata], min_phrase_length
            )
            is_last = np.isin(
                np.arange(1, phrase_counts.shape[1] + 1),
                [*offsets, phrase_counts.shape[1]],
            )
            required_bytes = np.add.reduceat(
                ((phrase_counts - is_last) * thresholds).min(axis=0), offsets
            )
            min_bytes = (
                np.add.reduceat(phrase_counts.min(axis=0), offsets) * min_phrase_length
            )
            mask[np.flatnonzero(mask)] = texts.lengths >= np.maximum(
                required_bytes, min_bytes
            )
        return pa.array(mask)

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a chunk."""
        languages = sorted(self.automata)
        mask = pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        predictions = np.full(len(column), len(languages))
        scores = np.zeros(len(column))
        phrase_lengths = np.zeros(len(column))
        if mask.any():
            texts = normalize_texts(column.filter(mask))
            segments, offsets = _split_into_segments(texts)
            automata = [self.automata[language] for language in languages]
            phrase_counts = np.stack(
                [
                    np.add.reduceat(automaton.count_phrases(segments), offsets)
                    for automaton in automata
                ]
            )
            phrase_bits = np.array(
                [[math.log2(1 + automaton.text_bytes)] for automaton in automata]
            )
            costs = phrase_counts * phrase_bits / phrase_bits.max()
            predictions[mask] = costs.argmin(axis=0)
            scores[mask] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
            phrase_lengths[mask] = (
                texts.lengths / phrase_counts[predictions[mask], np.arange(len(texts))]
            )
        fields = [
            pa.array([*languages, UNDETERMINED]).take(predictions),
            scores,
            phrase_lengths,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "phrase_length"]
        )

    def _prediction(self, spark: SparkSession) -> Column:
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def cross_parse(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.predict(texts[chunk])
                    for chunk in iter_chunk_slices(texts, 4 << 20)
                ]
            )

        return cross_parse(make_valid_utf8("text"))


def normalize_texts(column: pa.Array) -> Texts:
    """Normalize texts for parsing: lowercase them and put single spaces around and between words."""
    space = pa.scalar(" ", column.type)
    texts = Texts.of(pc.binary_join_element_wise(space, space, pc.utf8_lower(column)))
    data = _NORMALIZATION_TABLE[texts.data]
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[texts.offsets[:-1]] = False
    return Texts(
        data[~is_extra_space],
        texts.offsets - np.searchsorted(np.flatnonzero(is_extra_space), texts.offsets),
    )


def _build_automaton(excerpts: Sequence[str]) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        normalize_texts(pa.array([" ".join(excerpts)])).data.tobytes()
    )


def _fit_phrase_threshold(excerpts: Sequence[str]) -> float:
    """Return the midpoint between 1 (no match) and the 25th percentile of held-out mean phrase lengths.

    Folds are held out in turn until enough excerpts have been measured. A low quantile is robust to near-duplicates,
    whose phrases are very long, and to a few incorrect labels.
    """
    if len(excerpts) < _FEWEST_HELD_OUT:
        return 1.0
    phrase_lengths: list[float] = []
    for fold in range(_FOLDS):
        automaton = _build_automaton(
            [excerpt for i, excerpt in enumerate(excerpts) if i % _FOLDS != fold]
        )
        held_out = normalize_texts(pa.array(excerpts[fold::_FOLDS]))
        segments, offsets = _split_into_segments(held_out)
        phrase_lengths.extend(
            held_out.lengths
            / np.add.reduceat(automaton.count_phrases(segments), offsets)
        )
        if len(phrase_lengths) >= _ENOUGH_HELD_OUT:
            break
    return (1 + float(np.quantile(phrase_lengths, 0.25, method="lower"))) / 2


def _split_into_segments(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded segment per column, and the index of each text's first column."""
    offsets = lengths_to_offsets(-(-texts.lengths // SEGMENT_BYTES))
    segment_lengths = np.full(offsets[-1], SEGMENT_BYTES)
    segment_lengths[offsets[1:] - 1] = (texts.lengths - 1) % SEGMENT_BYTES + 1
    segments = np.full((len(segment_lengths), SEGMENT_BYTES), _PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < segment_lengths[:, None]] = texts.data
    return np.ascontiguousarray(segments.T), offsets[:-1]


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")
