"""Memory-mapped model weights that need not fit in RAM. Each task copies only the rows it updates."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import BinaryIO
from weakref import WeakValueDictionary

import numpy as np
from pyspark import SparkContext

_WEIGHTS_PER_CHUNK = 1 << 22
# Small enough for the rows to stay in the CPU cache between the read and the write.
_UPDATE_BATCH_SIZE = 1 << 9

_mapped_vector_cache: WeakValueDictionary[str, np.ndarray] = WeakValueDictionary()


def mmap_zeros(size: int) -> np.ndarray:
    """Return a zero vector backed by a temporary file that is freed when the vector is garbage collected."""
    with tempfile.TemporaryFile() as file:
        return _mmap_vector(file, size)


def add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Faster equivalent of ``table[rows] += values``. ``rows`` must be unique."""
    _put_rows(table, rows, table.take(rows, axis=0) + values)


class SharedWeights:
    """A weight vector broadcast in bounded chunks, which an executor's workers reassemble in one memory-mapped file."""

    def __init__(self, sc: SparkContext, weights: np.ndarray):
        self._name = f"ebbtide-weights-{uuid.uuid4().hex}"
        chunks = (
            (offset, weights[offset : offset + _WEIGHTS_PER_CHUNK])
            for offset in range(0, len(weights), _WEIGHTS_PER_CHUNK)
        )
        self._pieces = [
            sc.broadcast(_WeightChunk(self._name, len(weights), offset, values))
            for offset, values in chunks
            if not offset or values.any()
        ]

    @property
    def value(self) -> np.ndarray:
        try:
            return [chunk.value for chunk in self._pieces][0]
        finally:
            # The mapping stays valid after the unlink, and a worker that is killed later won't leak the file.
            Path(tempfile.gettempdir(), self._name).unlink(missing_ok=True)

    def destroy(self) -> None:
        for chunk in self._pieces:
            chunk.destroy()


class RowCache:
    """Working copies of the table rows accessed so far, with their Adagrad accumulators.

    The first ``num_pinned`` rows are always cached, and only they support slicing.
    """

    def __init__(self, table: np.ndarray, num_pinned: int = 0):
        self._values, self._squares = np.empty((2, 0, table.shape[1]), table.dtype)
        self._table = table
        self._slots = np.full(len(table), -1, np.int32)
        self.held = 0
        self._slots_of(np.arange(num_pinned))

    def take(self, rows: np.ndarray, axis: int = 0) -> np.ndarray:
        slots = self._slots_of(rows)
        return self._values.take(slots, axis)

    def descend(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad update to ``rows``, which must be unique."""
        slots = self._slots_of(rows)
        for start in range(0, len(slots), _UPDATE_BATCH_SIZE):
            batch_slots = slots[start : start + _UPDATE_BATCH_SIZE]
            batch_grad = gradient[start : start + _UPDATE_BATCH_SIZE]
            accumulator = self._squares.take(batch_slots, axis=0)
            values = self._values.take(batch_slots, axis=0)
            accumulator += batch_grad * batch_grad
            _put_rows(self._squares, batch_slots, accumulator)
            values -= np.divide(
                learning_rate * batch_grad,
                np.sqrt(accumulator, out=accumulator),
                out=accumulator,
            )
            _put_rows(self._values, batch_slots, values)

    def changes(self, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached row indices in ``[first, stop)``, relative to ``first``, and their weight deltas."""
        rows = np.flatnonzero(self._slots[first:stop] >= 0)
        return rows, self.take(first + rows) - self._table.take(first + rows, axis=0)

    def __getitem__(self, pinned_rows: slice) -> np.ndarray:
        return self._values[pinned_rows]

    def __len__(self) -> int:
        return len(self._table)

    def _slots_of(self, rows: np.ndarray) -> np.ndarray:
        slots = self._slots.take(rows)
        missing = np.sort(rows[slots < 0])
        if not len(missing):
            return slots
        new_rows = missing[np.diff(missing, prepend=-1) > 0]
        new_slots = slice(self.held, self.held + len(new_rows))
        if new_slots.stop > len(self._values):
            self._values = self._with_room(self._values, 4 * new_slots.stop)
            self._squares = self._with_room(self._squares, 4 * new_slots.stop)
        self._values[new_slots], self._squares[new_slots] = (
            self._table.take(new_rows, axis=0),
            1,
        )
        self._slots[new_rows], self.held = (
            np.arange(new_slots.start, new_slots.stop),
            new_slots.stop,
        )
        return self._slots.take(rows)

    def _with_room(self, buffer: np.ndarray, capacity: int) -> np.ndarray:
        """Return a larger copy of the buffer. Spare capacity uses no physical memory until it is written."""
        resized = np.empty((min(capacity, len(self)), buffer.shape[1]), buffer.dtype)
        resized[: self.held] = buffer[: self.held]
        return resized


@dataclass(frozen=True)
class _WeightChunk:
    """A chunk that unpickles to the memory-mapped vector it is written into, so workers cache only the mapping."""

    name: str
    size: int
    first: int
    values: np.ndarray

    def __reduce__(self):
        return _load_chunk, (self.name, self.size, self.first, self.values)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Faster equivalent of ``table[rows] = values`` that copies each row as a single element."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _load_chunk(name: str, size: int, first: int, values: np.ndarray) -> np.ndarray:
    """Write a chunk into the shared memory-mapped vector and return the vector.

    No lock is needed because workers sharing the file write the same values to the same offsets.
    """
    vector = _mapped_vector_cache.get(name)
    if vector is None:
        with open(
            os.open(Path(tempfile.gettempdir(), name), os.O_RDWR | os.O_CREAT, 0o600),
            "r+b",
        ) as file:
            vector = _mapped_vector_cache[name] = _mmap_vector(file, size)
    vector[first : first + len(values)] = values
    return vector


def _mmap_vector(file: BinaryIO, size: int) -> np.ndarray:
    file.truncate(size * np.dtype(np.float32).itemsize)
    return np.ndarray(size, np.float32, mmap.mmap(file.fileno(), 0))
