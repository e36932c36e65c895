"""Texts stored in a contiguous byte buffer for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

# Tasks process text in chunks of this size to bound memory use. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int]) -> np.ndarray:
    """Build a lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = byte_class(b" \t\n\v\f\r")
NON_ASCII = byte_class(range(128, 256))
LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyz")
DIGITS = byte_class(b"0123456789")


@dataclass(frozen=True)
class Words:
    """Byte ranges and 64-bit hashes of words. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        binary = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, viewed as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range."""
        hashes = mix64(
            self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, counts)
        block_sizes = np.minimum(np.repeat(lengths[long_idx], counts) - offsets, 8)
        blocks = (
            self.octets[np.repeat(starts[long_idx], counts) + offsets]
            & LOW_BYTE_MASKS[block_sizes]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )
        return hashes

    def words(self, word_bytes: np.ndarray) -> Words:
        """Lowercase ASCII letters and split each text into maximal runs of ``word_bytes``."""
        # Use bytes methods, since a NumPy lookup would first widen every byte to an 8-byte index.
        data = self.data.tobytes().lower()
        lowercased = Texts(np.frombuffer(data, np.uint8), self.offsets)
        is_word_byte = np.frombuffer(data.translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(
            starts,
            stops,
            lowercased.hashes(starts, stops - starts),
            np.searchsorted(starts, self.offsets),
        )


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a partition into chunks of bounded size, yielding each chunk's rows and texts."""
    # Workers are reused across tasks, so release memory that Arrow retained from earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column], max_bytes):
            yield batch[row_slice], Texts.of(batch[column][row_slice])
