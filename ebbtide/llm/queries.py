"""Queries that run each operator with its production settings on the full tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``, ``text``) and
``embeddings`` (``vec_id``, ``embedding``). Large outputs, such as texts and token IDs, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from ebbtide.llm import decontamination, licenses, packing, repeats, sharding
from ebbtide.llm.frames import total_span_length, text_bytes
from ebbtide.llm.jaccard import near_copy_groups
from ebbtide.llm.language import LanguageModel
from ebbtide.llm.masked_lm import MaskedModel
from ebbtide.llm.vector_search import VectorIndex
from ebbtide.sources.warehouse import read_table

SHARDS = 16
NEIGHBOURS = 20
QUERY_EVERY = 20

# DuckDB equivalent of benchmark_overlap.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, words[place:place + 9] AS gram
    FROM (SELECT *, unnest(range(1, greatest(1, len(words) - 9) + 1)) AS place FROM split WHERE is_item)
    WHERE len(words) > 0
), doc_windows AS (
    SELECT id, place, words[place:place + width - 1] AS gram
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM (SELECT *, unnest((SELECT list(DISTINCT len(gram)) FROM item_windows)) AS width FROM split)
          WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT *, unnest(range(place, place + len(gram))) AS word FROM doc_windows JOIN item_windows USING (gram))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its byte range, and the names of all licenses found."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license",
        "coverage",
        "get(matches, 0).start AS match_start",
        "get(matches, 0).stop AS match_stop",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS all_licenses",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "phrase_length",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the remaining bytes."""
    return repeats.find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 equally weighted shards, and its shard after scaling to 17."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(doc_metadata, sharding.equal_shards(SHARDS))
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.equal_shards(SHARDS + 1)),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        MaskedModel.fit(docs)
        .score(docs)
        .select("doc_id", "n_tokens", "log_likelihood", "perplexity")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the location of each piece."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.9 on three-word shingles."""
    return near_copy_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
