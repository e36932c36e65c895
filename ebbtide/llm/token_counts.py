"""Exact token counts, updated incrementally after edits without re-encoding entire documents.

Each document has a segment tree whose leaves are runs of whole pre-tokens. An edit re-encodes the leaves it
overlaps and those containing the adjacent character on either side, since these determine pre-token boundaries.
Ancestor sums are then updated. Trees are serialized as binary, so results can be persisted and edited later.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, make_valid_utf8

from ebbtide.llm.arrays import Batches, lengths_to_offsets, concat_ranges
from ebbtide.llm.encoding import (
    CHUNK_BYTES,
    SEGMENT_START,
    Encoder,
    get_default_tokenizer_path,
    get_encoder,
)
from ebbtide.llm.frames import map_batches
from ebbtide.llm.segment_tree import SegmentTree
from ebbtide.llm.texts import Texts, iter_text_chunks

LEAF_SEGMENTS = 16

_ROW_SCHEMA = "doc_id long, text string, tree binary, n_tokens long, tokens_before long, n_edits long, reencoded_chars long"
_NO_EDITS = "CAST(NULL AS array<struct<start: long, stop: long, replacement: string>>)"


def count_tokens(
    docs: DataFrame, edits: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per row and, if ``edits`` names an array column, apply its edits in order. Requires no shuffle.

    An edit replaces characters ``start:stop`` of the current text with ``replacement``, clamping the range to the
    text. A null ``stop`` inserts, a null ``replacement`` deletes, and an edit with a null ``start`` is skipped.
    Null text is treated as empty, and other columns are ignored.

    Returns one row per input row, including duplicates: ``doc_id``, the edited ``text``, its segment ``tree``,
    ``n_tokens``, ``tokens_before``, ``n_edits`` and ``reencoded_chars``.
    """
    input_df = docs.select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        expr(edits or _NO_EDITS).alias("edits"),
    )
    return map_batches(
        input_df,
        _count_partition_tokens,
        _ROW_SCHEMA,
        tokenizer=tokenizer or get_default_tokenizer_path(),
    )


def apply_edits(
    counted_docs: DataFrame, edits: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Apply a table of edits to the output of :func:`count_tokens`, reusing its segment trees.

    ``edits`` has ``doc_id``, ``edit_no``, ``start``, ``stop`` and ``replacement``. Each document's edits are
    streamed in ``edit_no`` order, with ties broken by the other columns. Identical edits are deduplicated, and edits
    for unknown documents are ignored. If rows share a ``doc_id``, the edits apply to the one whose text sorts last.
    """
    changes = edits.selectExpr(
        "doc_id",
        "edit_no",
        "start",
        "stop",
        "make_valid_utf8(replacement) AS replacement",
    )
    documents = counted_docs.selectExpr("doc_id", "text", "tree", "true AS is_document")
    sorted_df = (
        documents.unionByName(
            changes.filter("doc_id IS NOT NULL").distinct(), allowMissingColumns=True
        )
        .repartition("doc_id")
        .sortWithinPartitions(
            "doc_id",
            desc("is_document"),
            "text",
            "edit_no",
            "start",
            "stop",
            "replacement",
        )
    )
    return map_batches(
        sorted_df,
        _apply_partition_edits,
        _ROW_SCHEMA,
        tokenizer=tokenizer or get_default_tokenizer_path(),
    )


class CountedText:
    """A text whose token count is kept up to date as it is edited."""

    def __init__(
        self, doc_id: int | None, text: str, tree: SegmentTree, encoder: Encoder
    ):
        self.doc_id = doc_id
        self.text = text
        self.tree = tree
        self._encoder = encoder
        self.tokens_before = tree.total_tokens
        self.n_edits = 0
        self.reencoded_chars = 0

    def edit(
        self, start: int | None, stop: int | None, replacement: str | None
    ) -> None:
        if start is None:
            return
        length = len(self.text)
        replacement = replacement or ""
        start = min(max(start, 0), length)
        stop = min(max(stop or 0, start), length)
        first_leaf, region_start, _ = self.tree.locate(max(start - 1, 0))
        last_leaf, _, region_stop = self.tree.locate(max(min(stop, length - 1), 0))

        region = (
            self.text[region_start:start] + replacement + self.text[stop:region_stop]
        )
        leaves = _split(region, last_leaf + 1 - first_leaf)
        self.tree.replace(
            first_leaf,
            last_leaf + 1,
            list(map(len, leaves)),
            list(map(self._encoder.count, leaves)),
        )
        self.text = self.text[:region_start] + region + self.text[region_stop:]
        self.n_edits += 1
        self.reencoded_chars += len(region)

    def row(self) -> dict:
        return {
            "doc_id": self.doc_id,
            "text": self.text,
            "tree": self.tree.to_bytes(),
            "n_tokens": self.tree.total_tokens,
            "tokens_before": self.tokens_before,
            "n_edits": self.n_edits,
            "reencoded_chars": self.reencoded_chars,
        }


def build_trees(texts: Texts, encoder: Encoder) -> Iterator[SegmentTree]:
    segments = encoder.encode(texts)
    leaf_counts = -(-np.diff(segments.offsets) // LEAF_SEGMENTS)
    leaf_starts = np.repeat(
        segments.offsets[:-1], leaf_counts
    ) + LEAF_SEGMENTS * concat_ranges(0, leaf_counts)
    is_char_start = texts.data & 0xC0 != 0x80
    char_counts = np.add.reduceat(
        is_char_start, segments.starts[leaf_starts], dtype=np.int32
    )
    token_counts = np.add.reduceat(segments.tokens, leaf_starts)
    for start, stop in pairwise(lengths_to_offsets(leaf_counts).tolist()):
        yield SegmentTree.over(char_counts[start:stop], token_counts[start:stop])


def _split(region: str, n_leaves: int) -> list[str]:
    """Distribute a region's segments across its leaves, adding leaves if they would exceed ``4 * LEAF_SEGMENTS``."""
    starts = [0, *(match.start() for match in SEGMENT_START.finditer(region))]
    segments_per_leaf = -(-len(starts) // n_leaves)
    bounds = [
        *starts[
            :: (
                LEAF_SEGMENTS
                if segments_per_leaf > 4 * LEAF_SEGMENTS
                else segments_per_leaf
            )
        ],
        len(region),
    ]
    return [region[start:stop] for start, stop in pairwise(bounds)]


def _count_partition_tokens(batches: Batches, tokenizer: str) -> Batches:
    for batch, texts in iter_text_chunks(batches, max_bytes=CHUNK_BYTES):
        encoder, results = get_encoder(tokenizer), []
        for row, tree in zip(batch.to_pylist(), build_trees(texts, encoder)):
            document = CountedText(row["doc_id"], row["text"] or "", tree, encoder)
            for edit in filter(None, row["edits"] or ()):
                document.edit(edit["start"], edit["stop"], edit["replacement"])
            results.append(document.row())
        yield pa.RecordBatch.from_pylist(results)


def _apply_partition_edits(batches: Batches, tokenizer: str) -> Batches:
    documents: list[CountedText] = []
    for batch, _ in iter_text_chunks(batches, max_bytes=CHUNK_BYTES):
        encoder = get_encoder(tokenizer)
        for row in batch.to_pylist():
            if row["is_document"]:
                tree = SegmentTree.from_bytes(row["tree"])
                documents.append(CountedText(row["doc_id"], row["text"], tree, encoder))
            elif documents and documents[-1].doc_id == row["doc_id"]:
                documents[-1].edit(row["start"], row["stop"], row["replacement"])
        finished, documents = documents[:-1], documents[-1:]
        yield pa.RecordBatch.from_pylist([document.row() for document in finished])
    yield pa.RecordBatch.from_pylist([document.row() for document in documents])
