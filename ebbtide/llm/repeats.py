"""Exact substring deduplication (Lee et al., 2022), with suffixes ranked by prefix doubling.

A byte is repeated if it belongs to a substring of ``width`` bytes that also occurs elsewhere, in the same document
or another. Substrings may overlap but never cross document boundaries. All occurrences are removed.

Most text has no repeats, so a lossless prefilter first discards windows whose anchor occurs only once.
The remaining text is split into passages, and ``prefix_doubling`` checks each of their positions.

Null text is treated as empty, and text shorter than ``width`` is unchanged. Rows are deduplicated by ``doc_id``
so that a row delivered twice is not treated as a repeat of itself. Rows with a null ``doc_id`` are dropped.
Other columns do not affect matching, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from ebbtide.llm.arrays import Batches, merge_adjacent_ranges
from ebbtide.llm.frames import (
    map_batches,
    merge_spans,
    deduplicate_by_id,
    split_by_ids,
    materialize,
    stores_only_result,
    text_bytes,
)
from ebbtide.llm.minimizers import tile_windows
from ebbtide.llm.prefix_doubling import OFFSET_BITS, find_repeated_positions
from ebbtide.llm.texts import iter_text_chunks

WIDTH = 200
INITIAL_PREFIX_LENGTH = 32

_PASSAGE_BYTES = 2**OFFSET_BITS - 1
# A passage ID packs the partition ID into its high bits and the index within the partition into this many low bits.
_POSITION_BITS = 28


def find_repeated_spans(
    docs: DataFrame, width: int = WIDTH, first_length: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated byte ranges (``spans``) and other bytes (``kept``)."""
    annotated, clean_docs = _with_spans(
        docs.select("doc_id", "text"), width, first_length
    )
    data = text_bytes("doc.text")
    deduped = annotated.select(
        "doc_id",
        length(data).cast("long"),
        "spans",
        _remove_spans(data, whole_characters=False),
    )
    unchanged = clean_docs.select("doc_id", length(text_bytes()), array(), text_bytes())
    return deduped.union(unchanged).toDF("doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, width: int = WIDTH, first_length: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Remove repeated bytes from ``text``. A multi-byte character that loses any byte is removed entirely."""
    annotated, clean_docs = _with_spans(docs, width, first_length)
    deduped_text = _remove_spans(text_bytes("doc.text"), whole_characters=True).cast(
        "string"
    )
    updated_doc = col("doc").withField(
        "text", when(col("doc.text").isNotNull(), deduped_text)
    )
    return annotated.select(updated_doc.alias("doc")).select("doc.*").union(clean_docs)


def _with_spans(
    docs: DataFrame, width: int, first_length: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into repeat candidates (``doc_id``, the full row as ``doc``, ``spans``) and all other rows."""
    if not 2 <= width <= _PASSAGE_BYTES // 2 or first_length < 1:
        raise ValueError(
            f"the width must be 2 to {_PASSAGE_BYTES // 2} bytes, and the first length positive"
        )
    docs = deduplicate_by_id(docs)
    spans = _find_spans(docs.select("doc_id", "text"), width, first_length)
    candidate_docs, clean_docs = split_by_ids(docs, spans)
    annotated = candidate_docs.select("doc_id", struct("*").alias("doc")).join(
        spans, "doc_id", "left"
    )
    return annotated.withColumn("spans", coalesce("spans", array())), clean_docs


@stores_only_result
def _find_spans(docs: DataFrame, width: int, first_length: int) -> DataFrame:
    occurrences = _find_candidate_passages(docs, width)
    passages = materialize(_assign_passage_positions(occurrences))

    offset = f"int(position % {2**OFFSET_BITS})"
    passage_spans = find_repeated_positions(
        passages.select("position", "bytes"), width, first_length
    ).selectExpr(
        f"position - {offset} AS position",
        f"{offset} AS low",
        f"{offset} + size + {width - 1} AS high",
    )
    # Duplicate passages are repeated in full. One copy of each was still ranked so other passages can match it.
    spans_in_unique = passage_spans.join(
        passages.filter("copies = 1"), "position"
    ).select("digest", "low", "high")
    spans_in_duplicates = passages.filter("copies > 1").selectExpr(
        "digest", "0 AS low", "length(bytes) AS high"
    )
    spans = occurrences.join(spans_in_unique.union(spans_in_duplicates), "digest")
    return merge_spans(
        spans.selectExpr("doc_id", "start + low AS start", "start + high AS stop")
    )


@stores_only_result
def _find_candidate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Return passages ``(doc_id, start, bytes, digest)`` covering every window whose anchor occurs more than once."""
    schema = "key long, doc_id long, start int, windows int, met boolean"
    tiles = materialize(map_batches(docs, _flag_duplicate_tiles, schema, width=width))
    candidate_spans = (
        tiles.filter("key IS NOT NULL")
        .withColumn(
            "met", col("met") | (count("*").over(Window.partitionBy("key")) > 1)
        )
        .union(tiles.filter("key IS NULL"))
        .filter("met")
        .selectExpr("doc_id", "start", f"start + windows + {width - 1} AS stop")
    )
    return (
        docs.join(merge_spans(candidate_spans), "doc_id")
        .select("doc_id", text_bytes().alias("bytes"), inline("spans"))
        .withColumn(
            "start",
            expr(
                f"explode(sequence(start, stop - {width}, {_PASSAGE_BYTES - width + 1}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(bytes, start + 1, least(stop - start, {_PASSAGE_BYTES})) AS bytes",
        )
        .withColumn("digest", unhex(sha2("bytes", 256)))
    )


def _flag_duplicate_tiles(batches: Batches, width: int) -> Batches:
    """Yield all tiles, setting ``met`` where the key is duplicated within the chunk.

    To avoid skew, only the first tile per key keeps its key for matching against other chunks. Which tile is
    first depends on row order, so the result must be materialized before it is shuffled.
    """
    for batch, texts in iter_text_chunks(batches):
        tile_starts, window_counts, keys = tile_windows(texts, width)
        _, first_idx, key_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        first_idx, key_counts = np.sort(first_idx), key_counts[first_idx.argsort()]
        duplicate_idx = np.delete(np.arange(len(keys)), first_idx)
        run_idx, run_sizes = merge_adjacent_ranges(
            tile_starts[duplicate_idx], window_counts[duplicate_idx]
        )
        for key, starts, counts, is_duplicate in (
            (
                keys[first_idx],
                tile_starts[first_idx],
                window_counts[first_idx],
                key_counts > 1,
            ),
            (
                pa.nulls(len(run_idx)),
                tile_starts[duplicate_idx[run_idx]],
                run_sizes,
                np.ones(len(run_idx), bool),
            ),
        ):
            row_idx = texts.row_of(starts)
            location = {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts - texts.offsets[row_idx],
            }
            yield pa.record_batch(
                {"key": key, **location, "windows": counts, "met": is_duplicate}
            )


def _assign_passage_positions(occurrences: DataFrame) -> DataFrame:
    """Deduplicate passages, adding the occurrence count (``copies``) and the ``position`` of the first byte."""
    overflow_error = "raise_error('too many passages in a partition; raise spark.sql.shuffle.partitions')"
    passage_id = f"shiftleft(shiftright(id, 33), {_POSITION_BITS}) + IF(place < {2**_POSITION_BITS}, place, {overflow_error})"
    return (
        occurrences.groupBy("digest", "bytes")
        .agg(count("*").alias("copies"))
        .withColumn("id", monotonically_increasing_id())
        .withColumn("place", col("id") % 2**33)
        .selectExpr(
            "digest",
            "bytes",
            "copies",
            f"({passage_id}) * {2**OFFSET_BITS} AS position",
        )
    )


def _remove_spans(bytes_col: Column, whole_characters: bool) -> Column:
    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts, spans.to_pylist()),
            pa.binary(),
            size=len(texts),
        )

    def remove_from_text(text: pa.Scalar, spans: list[dict]) -> bytes:
        data = text.as_py()
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["stop"])),
            len(data),
        ]
        parts = [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        if whole_characters and spans:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    return remove_spans_udf(bytes_col, "spans")
