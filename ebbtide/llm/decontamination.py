"""Detect and remove benchmark contamination in training documents using only Spark SQL.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item is
split into sliding windows (n-grams) of ``window_words`` words. A shorter item yields one window, and an item
with no words yields none. Document windows are matched to benchmark windows by hash, then compared word for
word to rule out hash collisions.

Null text is treated as empty. Rows that share a ``doc_id`` count as one document, and rows with a null ``doc_id``
are dropped. Duplicate items count once. Items with a null ``item_id`` still match but are omitted from
``item_ids``. Other columns do not affect matching, and an empty benchmark produces no matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from ebbtide.llm.frames import (
    probe_bloom_filter,
    total_span_length,
    merge_spans,
    deduplicate_by_id,
    split_by_ids,
    materialize,
    exclude_ids,
)
from ebbtide.operators.joins import salted_join

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched word ``spans``, ``n_hit`` and ``item_ids`` for each document.

    Benchmark windows are broadcast if their estimated size is at most ``max_broadcast_bytes``. Otherwise, only a
    Bloom filter is broadcast and candidates are verified with a shuffle join. Both strategies give the same result.
    """
    return _scan(
        deduplicate_by_id(docs.select("doc_id", "text")),
        benchmark,
        window_words,
        max_broadcast_bytes,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        materialize(
            _scan(docs, benchmark, window_words).filter("n_hit > 0").select("doc_id")
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from each document's ``text``."""
    docs = deduplicate_by_id(docs)
    matches = materialize(
        _scan(docs, benchmark, window_words)
        .filter("n_hit > 0")
        .select("doc_id", "n_words", "spans")
    )
    gaps = "zip_with(array_prepend(spans.stop, 0), array_append(spans.start, int(n_words)), (a, b) -> struct(a, b))"
    cleaned_text = concat(
        regexp_extract("doc.text", f"^[{_SEPARATORS}]*", 0),
        expr(
            f"array_join(flatten(transform({gaps}, gap -> slice(pieces, gap.a + 1, gap.b - gap.a))), '')"
        ),
    )
    tokens = regexp_extract_all(
        "doc.text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    candidate_docs, clean_docs = split_by_ids(docs, matches)
    return clean_docs.union(
        candidate_docs.select("doc_id", struct("*").alias("doc"))
        .join(matches, "doc_id", "left")
        .withColumn("pieces", explode(array(when(col("spans").isNotNull(), tokens))))
        .select(
            col("doc")
            .withField("text", coalesce(cleaned_text, "doc.text"))
            .alias("doc")
        )
        .select("doc.*")
    )


def _words(text_col: str) -> Column:
    lowercased = translate(
        coalesce(col(text_col), lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window, with its ``item_words``, hash and the ``item_ids`` that contain it."""
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter("size(words) > 0")
        .withColumn(
            "first",
            expr(
                f"explode(sequence(1, greatest(1, size(words) - {window_words} + 1)))"
            ),
        )
        .groupBy(F.slice("words", "first", window_words).alias("item_words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("item_hash", xxhash64("item_words"))
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    row_bytes = "96 + 16 * (size(item_words) + size(item_ids)) + octet_length(concat_ws('', item_words))"
    widths, size_bytes = benchmark_windows.selectExpr(
        "collect_set(size(item_words))", f"coalesce(sum({row_bytes}), 0)"
    ).first()

    # Width 0 adds one sentinel row per document, so documents with no matches still report their word count.
    windows = (
        docs.select("doc_id", _words("text").alias("words"))
        .withColumn("width", explode(lit([0, *sorted(widths)])))
        .filter("size(words) >= width")
        .withColumn(
            "start", expr("explode(sequence(0, IF(width = 0, 0, size(words) - width)))")
        )
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "start",
            "width",
            "slice(words, start + 1, width) AS window",
        )
    )
    match_fn = (
        _match_with_broadcast_join
        if size_bytes <= max_broadcast_bytes
        else _match_with_shuffle_join
    )
    matches = match_fn(windows, benchmark_windows).selectExpr(
        "doc_id", "n_words", "start", "start + width AS stop", "item_ids"
    )
    aggregations = [
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    ]
    return (
        merge_spans(matches, *aggregations)
        .withColumn("spans", expr("filter(spans, span -> span.stop > span.start)"))
        .select(
            "doc_id", "n_words", "spans", total_span_length().alias("n_hit"), "item_ids"
        )
    )


def _match_with_broadcast_join(windows: DataFrame, known: DataFrame) -> DataFrame:
    """Return windows that match the benchmark, with their ``item_ids``, plus the zero-width sentinel rows."""
    # An equality predicate would add the word array to the join key and copy it for every window.
    words_match = expr(
        "size(window) = size(item_words) AND window >= item_words AND window <= item_words"
    )
    joined = windows.join(
        broadcast(known), (xxhash64("window") == col("item_hash")) & words_match, "left"
    )
    return joined.filter("width = 0 OR item_hash IS NOT NULL")


def _match_with_shuffle_join(windows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the same rows as :func:`_match_with_broadcast_join` using a shuffle join.

    A Bloom filter limits the shuffle to likely matches, and salting handles skew from frequently quoted passages.
    """
    probed = probe_bloom_filter(
        windows.withColumn("item_hash", xxhash64("window")), known, col("item_hash")
    )
    candidates = materialize(
        probed.filter("may_be_listed OR row.width = 0").select("row.*")
    )
    matches = salted_join(
        candidates.filter("width > 0"), known.hint("merge"), "item_hash"
    ).filter("window = item_words")
    return matches.unionByName(candidates.filter("width = 0"), allowMissingColumns=True)
