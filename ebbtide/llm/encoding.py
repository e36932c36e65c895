"""Byte-level BPE tokenization with a cache, so that each distinct segment is encoded only once.

A byte-level BPE tokenizer never merges across the start of a whitespace run, or between a letter and a following
comma or period. Texts are split at these boundaries into *segments* of whole pre-tokens, whose token ids are
independent of the surrounding text.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ebbtide.llm.arrays import lengths_to_offsets, concat_ranges
from ebbtide.llm.texts import LETTERS, WHITESPACE, Texts, byte_class

VOCABULARY_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 3 << 20

# Matches the positions in a string where a segment may start.
SEGMENT_START = re.compile(r"(?<=\S)(?=[ \t\n\v\f\r])|(?<=[a-z])(?=[,.])")

_MEMORY_BYTES = 6 << 20
_IDLE_TIMEOUT_SECONDS = 15
_PUNCTUATION_BYTES = byte_class(b",.")
# In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with one of these.
_UNICODE_SPACE_LEAD_BYTES = byte_class(b"\xe1\xe2\xe3")

# Latin and Cyrillic letters, and the byte-level pre-tokenizer regex for text limited to those letters and ASCII.
_ALPHABET = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ"
_PRE_TOKEN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_ALPHABET}]+| ?[0-9]+| ?[^\s{_ALPHABET}0-9]+|\s+(?!\S)|\s+"
)
_OTHER_CHARACTER = rf"[^\t-\r -~{_ALPHABET}]"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and these to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_SYMBOLS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def get_default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@dataclass(frozen=True)
class Segments:
    """Byte positions and token counts of segments. The segments of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    _id_starts: np.ndarray
    _id_pool: np.ndarray

    def ids(self, row: int) -> np.ndarray:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self._id_pool[
            concat_ranges(self._id_starts[row_slice], self.tokens[row_slice])
        ]


class Encoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        spans_segments = any(
            token.lstrip or token.rstrip or SEGMENT_START.search(token.content)
            for token in added_tokens
        )
        if self._tokenizer.normalizer or spans_segments or not splits_at_spaces:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._unusual = re.compile(
            "|".join(
                [
                    _OTHER_CHARACTER,
                    *(re.escape(token.content) for token in added_tokens),
                ]
            )
        )
        self._known = pa.array([], pa.binary())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)
        self._uses = np.empty(0, np.int64)

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def encode(self, texts: Texts) -> Segments:
        if self._known.nbytes > _MEMORY_BYTES:
            self._forget_rare_segments()
        starts = _find_segment_starts(texts)
        dict_encoded = (
            Texts(texts.data, np.append(starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        cache_indices = self._places(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        self._uses += np.bincount(cache_indices, minlength=len(self._uses))
        id_starts = self._offsets[cache_indices]
        offsets = np.searchsorted(starts, texts.offsets)
        return Segments(
            starts,
            self._offsets[cache_indices + 1] - id_starts,
            offsets,
            id_starts,
            self._ids,
        )

    def _places(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_segments.take(misses))
        return cache_indices

    def _learn(self, segments: pa.Array) -> None:
        ids, end_offsets = array("I"), array("q")
        for segment in segments.cast(pa.string()).to_numpy(zero_copy_only=False):
            ids.extend(self._segment_ids(segment))
            end_offsets.append(len(self._ids) + len(ids))
        self._known, self._uses = pa.concat_arrays([self._known, segments]), np.pad(
            self._uses, (0, len(segments))
        )
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, end_offsets
        )

    def _segment_ids(self, segment: str) -> list[int]:
        """Encode a segment. Ordinary pre-tokens go directly to the BPE model, which is 5x faster than the full tokenizer."""
        if self._unusual.search(segment):
            return self._tokenizer.encode(segment, add_special_tokens=False).ids
        return [
            token.id
            for pre_token in _PRE_TOKEN.findall(segment)
            for token in self._merge(
                pre_token.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            )
        ]

    def _forget_rare_segments(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = by_frequency[
            Texts.of(self._known).lengths[by_frequency].cumsum() <= _MEMORY_BYTES // 2
        ]
        counts = np.diff(self._offsets)[retained]
        self._ids, self._offsets = self._ids[
            concat_ranges(self._offsets[retained], counts)
        ], lengths_to_offsets(counts)
        self._known, self._uses = self._known.take(retained), self._uses[retained]


class _SharedEncoder:
    """A per-process encoder that is reused across the tasks of a stage and released after an idle timeout."""

    def __init__(self) -> None:
        self._load = lru_cache(maxsize=1)(Encoder)
        self._expiry = Timer(_IDLE_TIMEOUT_SECONDS, self._load.cache_clear)

    def __call__(self, path: str) -> Encoder:
        """Return the encoder for a tokenizer file, which must exist at the same path on every executor."""
        self._expiry.cancel()
        self._expiry = Timer(_IDLE_TIMEOUT_SECONDS, self._load.cache_clear)
        self._expiry.daemon = True
        self._expiry.start()
        return self._load(path)


get_encoder = _SharedEncoder()


def _find_segment_starts(texts: Texts) -> np.ndarray:
    is_space = WHITESPACE[texts.data]
    boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    two_back, three_back = (
        texts.data.take(boundaries - lookback, mode="clip") for lookback in (2, 3)
    )
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[
        boundaries[(two_back != 0xC2) & ~_UNICODE_SPACE_LEAD_BYTES[three_back]]
    ] = is_start[texts.offsets] = True
    is_start[1:-1] |= LETTERS[texts.data[:-1]] & _PUNCTUATION_BYTES[texts.data[1:]]
    return np.flatnonzero(is_start[:-1])
