"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ebbtide.llm import decontamination, jaccard, packing, repeats
from ebbtide.llm.frames import materialize
from ebbtide.llm.language import LanguageModel
from ebbtide.sources.warehouse import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents in unrecognised languages.

    Documents whose text is null or has no letters are dropped. A missing label does not exclude a document,
    unless all documents are unlabelled.
    """
    return LanguageModel.fit(docs).keep_recognised(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ``doc_id`` in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Identical rows are
    deduplicated, and rows with a null ID are dropped.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, drop null or blank documents, and recompute ``n_chars``."""
    cleaned_docs = repeats.remove_repeats(docs).filter(col("text").rlike(r"\S"))
    return cleaned_docs.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in the sequence."""
    return packing.pack(packing.split_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
