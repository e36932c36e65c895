"""DataFrame utilities shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    min_by,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.llm.arrays import Batches
from ebbtide.session import resolve_run_folder, ship_package
from ebbtide.sources.files import remove_temp_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_WORD_BITS = 21

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


def materialize(rows: DataFrame, **write_options) -> DataFrame:
    """Write a DataFrame to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so a long pipeline only needs disk space for one step.
    """
    spark = rows.sparkSession
    path = resolve_run_folder(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    _scratch_paths.get([]).append(path)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**write_options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        paths: list[str] = []
        token = _scratch_paths.set(paths)
        try:
            df = step(*args, **kwargs)
        finally:
            _scratch_paths.reset(token)
        result_df = materialize(df)
        for path in paths:
            remove_temp_folder(df.sparkSession, path)
        return result_df

    return wrapper


def streamed(rows: DataFrame, rows_per_file: int) -> Iterator[Row]:
    """Materialize large rows in parallel, stream them to the driver a few files at a time, then delete the table."""
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        materialized_df = materialize(rows, maxRecordsPerFile=rows_per_file)
    finally:
        _scratch_paths.reset(token)
    yield from materialized_df.toLocalIterator()
    remove_temp_folder(rows.sparkSession, *paths)


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, **settings
) -> DataFrame:
    """Run ``step(batches, **settings)`` on each partition and cast the output batches to ``schema``."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    func = partial(step, **settings)
    return rows.mapInArrow(
        lambda batches: (
            batch.cast(arrow_schema) for batch in func(batches) if len(batch)
        ),
        spark_schema,
    )


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row that sorts first as JSON.

    Only ids are shuffled to detect duplicates. Full rows are shuffled only if their id may be duplicated.
    """
    non_null_df = rows.where(col(key).isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy(key).agg(count("*").alias("copies")).where("copies > 1")
    )
    if not duplicate_ids_df.count():
        return non_null_df
    candidates_df, unique_df = split_by_ids(
        non_null_df, materialize(duplicate_ids_df), key
    )
    first_row = min_by(struct("*"), to_json(struct("*")))
    return unique_df.union(
        candidates_df.groupBy(key).agg(first_row.alias("row")).select("row.*")
    )


def probe_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, hash_col: Column
) -> DataFrame:
    """Return each row as a ``row`` struct with ``may_be_listed``, false only if no lookup row has its 64-bit hash.

    The Bloom filter is broadcast to avoid shuffling the rows. It sets three bits of one word per hash and has at most
    ``2 ** 21`` words regardless of the lookup table's size. The false positive rate is about 1% at ten million hashes.
    """
    word = shiftrightunsigned(hash_col, 64 - _BLOOM_WORD_BITS).alias("word")
    bit_positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_df = broadcast(lookup_df.groupBy(word).agg(bit_or(mask).alias("bits")))
    probe_df = rows.select(struct("*").alias("row"), word, mask.alias("mask"))
    return probe_df.join(bloom_df, "word", "left").selectExpr(
        "row", "(bits & mask) <=> mask AS may_be_listed"
    )


def split_by_ids(
    rows: DataFrame, lookup_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose id may be in a materialized lookup table and those whose id definitely is not.

    Only the former need to be shuffled to join that table. Ids are compared as strings, so their types may differ.
    """
    flagged_df = probe_bloom_filter(rows, lookup_df, xxhash64(col(key).cast("string")))
    return flagged_df.where("may_be_listed").select("row.*"), flagged_df.where(
        "NOT may_be_listed"
    ).select("row.*")


def exclude_ids(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in a materialized lookup table."""
    candidates_df, unmatched_df = split_by_ids(docs, lookup_df)
    return unmatched_df.union(
        candidates_df.join(lookup_df, "doc_id", "left_anti").to(candidates_df.schema)
    )


def text_bytes(text_col: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def merge_spans(spans_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``start:stop`` ranges into a sorted ``spans`` array per ``doc_id``.

    ``extra_aggs`` are additional aggregations over each document's rows.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    running_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    windowed_df = spans_df.withColumns(
        {"_reach": running_max_stop, "_next": lead("start").over(window)}
    )
    has_gap_after = coalesce(col("_next") > col("_reach"), lit(True))
    starts = array_prepend(
        sort_array(collect_list(when(has_gap_after, col("_next")))), F.min("start")
    )
    stops = sort_array(collect_list(when(has_gap_after, col("_reach"))))
    merged = zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return windowed_df.groupBy("doc_id").agg(merged.alias("spans"), *extra_aggs)


def total_span_length(spans_col: str = "spans") -> Column:
    """Return the total length of an array of disjoint spans."""
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )
