"""Pack documents into training sequences without splitting those that fit (after Ding et al., 2024).

A sequence holds at most two pieces longer than a third of its capacity, so placing those is a matching problem: the
largest unmatched piece is paired with the largest one that still fits. The smaller pieces are then placed using
best-fit decreasing. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, make_valid_utf8, sort_array, struct

from ebbtide.llm.arrays import Batches
from ebbtide.llm.encoding import CHUNK_BYTES, get_default_tokenizer_path, get_encoder
from ebbtide.llm.frames import map_batches, deduplicate_by_id, materialize
from ebbtide.llm.texts import iter_text_chunks
from ebbtide.session import ship_package

CAPACITY = 2048
END_ID = 0
POOL_PIECES = 20_000

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, zero-based ``piece``, ``start`` offset, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so null or empty text yields only that id. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. Rows are
    deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", make_valid_utf8("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    tokenizer = tokenizer or get_default_tokenizer_path()
    return map_batches(
        texts,
        _tokenize_and_split,
        schema,
        capacity=capacity,
        end_id=end_id,
        tokenizer=tokenizer,
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces keyed by ``doc_id`` and ``piece``. Empty input returns no rows.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, and each pool is packed independently. Every pool
    has the same length distribution, so this wastes about one sequence per pool. Ties are broken by id.
    """
    ship_package(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = place(pool["length"].to_pylist(), capacity)
        assignment_cols = {
            "sequence_id": np.array(sequences) * num_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": pool["doc_id"], "piece": pool["piece"], **assignment_cols}
        )

    assignments = (
        pieces.selectExpr(
            "bigint(doc_id)",
            "int(piece)",
            "length",
            f"pmod(xxhash64(doc_id, piece), {num_pools}) AS pool",
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the sequence index and offset of each piece. ``lengths`` must be sorted in descending order."""
    if lengths and lengths[0] > capacity:
        raise ValueError(f"a piece of {lengths[0]} tokens does not fit into {capacity}")
    sequences = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sequence_lengths = []

    def assign_piece(piece: int, sequence: int | None) -> int:
        if sequence is None:
            sequence = len(sequence_lengths)
            sequence_lengths.append(0)
        sequences[piece], offsets[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[piece]
        return sequence

    num_large = sum(3 * length > capacity for length in lengths)
    unmatched = _BestFitIndex()
    free_space = _BestFitIndex()
    for piece in reversed(range(num_large)):
        unmatched.add(lengths[piece], piece)
    while (piece := unmatched.take_at_most(capacity)) is not None:
        sequence = assign_piece(piece, None)
        if (
            paired_piece := unmatched.take_at_most(capacity - lengths[piece])
        ) is not None:
            assign_piece(paired_piece, sequence)
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    for piece in range(num_large, len(lengths)):
        sequence = assign_piece(piece, free_space.take_at_least(lengths[piece]))
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    return sequences, offsets


class _BestFitIndex:
    """An index of items by integer size that supports popping the closest fit."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._items[size]:
            insort(self._sizes, size)
        self._items[size].append(item)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._items[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()


def _tokenize_and_split(
    batches: Batches, capacity: int, end_id: int, tokenizer: str
) -> Batches:
    for batch, texts in iter_text_chunks(batches, max_bytes=CHUNK_BYTES):
        segments = get_encoder(tokenizer).encode(texts)
        pieces = []
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            ids = np.append(segments.ids(row), end_id).astype("<u4")
            for piece, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(0, stop - capacity)
                pieces.append(
                    (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
                )
        yield pa.record_batch(dict(zip(_PIECE_COLUMNS, zip(*pieces))))
