"""Read and write the CSV dialect shared by the jobs: UTF-8, semicolon-delimited, with a header and ``\\N`` for null.

A table is written as the folder ``<folder>/<name>.csv``, with one part file per task. These readers assume
trusted input and fail on malformed records; files from other teams go through ``sources.deliveries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ebbtide.config import MODES, validate_choice
from ebbtide.functions.text import NULL_TOKENS, SEPARATOR, null_if_token
from ebbtide.schemas import KEY, LABEL, Schema, to_ddl
from ebbtide.session import scratch_table
from ebbtide.sources import files

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKENS[0],
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap part file size: values may contain line breaks, so each file is unsplittable and read by a single task.
_RECORDS_PER_FILE = 2_000_000


def csv_path(folder: str, name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name")
    return f"{folder}/{name}.csv"


def write_csv(df: DataFrame, folder: str, name: str, *, header: bool = True) -> str:
    """Write the DataFrame to ``<folder>/<name>.csv``, overwriting any previous export, and return the path."""
    path = files.require_replaceable(df.sparkSession, csv_path(folder, name))
    writer = df.write.options(
        **_CSV_OPTIONS, header=header, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.mode("overwrite").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV export. Every part file's header must match the schema's column names and order."""
    raw_df = _reader(spark).schema(to_ddl(dict.fromkeys(schema, "string"))).csv(path)
    return raw_df.selectExpr(
        *[_cast_expr(name, dtype) for name, dtype in schema.items()]
    )


def raw_dataset_name(mode: str) -> str:
    return f"dataset_raw_{validate_choice(mode, MODES, 'mode')}"


def cleaned_dataset_name(mode: str) -> str:
    return f"dataset_{validate_choice(mode, MODES, 'mode')}"


def read_dataset_csv(
    spark: SparkSession, path: str, *, cleaned: bool = False
) -> DataFrame:
    """Read a wide dataset with arbitrary features, cast to double. Gender stays a string unless ``cleaned``.

    Multiline mode prevents splitting large files across tasks, so it is used only if a line has unbalanced quotes.
    """
    unbalanced_quotes_df = spark.read.text(path).filter(
        """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
    )
    raw_df = _reader(spark, multi_line=not unbalanced_quotes_df.isEmpty()).csv(path)
    overrides = {KEY: KEY, LABEL: f"int(double({null_if_token(LABEL)})) AS {LABEL}"}
    if not cleaned:
        overrides["gender"] = _cast_expr("gender", "string")
    return raw_df.selectExpr(
        *[overrides.get(name) or _cast_expr(name, "double") for name in raw_df.columns]
    )


def read_raw_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw dataset from a Parquet or ``.csv`` path. CSV is materialised to avoid reparsing on later passes."""
    if path.rstrip("/").endswith(".csv"):
        return scratch_table(read_dataset_csv(spark, path))
    return spark.read.parquet(path)


def write_predictions(predictions_df: DataFrame, folder: str) -> str:
    """Write headerless ``user_id;prediction`` lines for downstream consumers."""
    return write_csv(
        predictions_df.select(KEY, "prediction"), folder, "predictions", header=False
    )


def _reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Build a fail-fast CSV reader. With ``multi_line`` disabled, any line ending is accepted."""
    options = {
        name: value
        for name, value in _CSV_OPTIONS.items()
        if multi_line or name != "lineSep"
    }
    return spark.read.options(
        **options,
        header=True,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _cast_expr(name: str, dtype: str) -> str:
    return f"CAST({null_if_token(f'`{name}`')} AS {dtype}) AS `{name}`"
