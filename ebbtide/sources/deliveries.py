"""Read delivered CSV files into a DataFrame of numbered text lines.

A delivery is a folder with one entry per source: a single ``<source>.csv``, multiple files such as
``<source>-2.csv``, or a folder of part files. Spark's CSV reader binds columns by position and does not report
the location of malformed records, so the files are read as text and parsed by ``operators.parsing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ebbtide.operators.joins import lookup_join
from ebbtide.session import resolve_run_folder
from ebbtide.sources import files
from ebbtide.sources.tables import store_table

# By default, Spark's text source also treats a carriage return inside a field as a line separator.
LINE_END = "\n"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one delivery as rows of ``file_id``, ``line_no``, ``folder``, ``source_name`` and ``line``."""
    text_df = spark.read.text(folder, lineSep=LINE_END, recursiveFileLookup=True)
    return number_lines(
        with_lineage(text_df), files.depth(spark, folder), resolve_run_folder(spark)
    )


def with_lineage(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each row of a batch or streaming text source."""
    line_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        f"{line_expr} AS line",
    )


def number_lines(lines_df: DataFrame, folder_depth: int, work_dir: str) -> DataFrame:
    """Number each file's lines from 1, even when a large file is split across tasks.

    The line number is the position within the block plus the line count of the file's preceding blocks.
    ``folder_depth`` is the index of the delivery folder's path segment; the next segment names the source.
    """
    # Materialize the IDs, because a second scan might split the files into different blocks.
    scanned_df = store_table(
        lines_df.withColumn("seen", monotonically_increasing_id()), work_dir, "scanned"
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    blocks_df = (
        scanned_df.groupBy("path", "block")
        .agg(F.max("seen").alias("last_seen"), count("*").alias("lines"))
        .withColumn("shift", cumulative_lines - col("last_seen"))
        .selectExpr(
            "xxhash64(path) AS file_id",
            "xxhash64(path, block) AS block_id",
            "shift",
            f"{_path_segment_expr(folder_depth)} AS folder",
            f"regexp_extract({_path_segment_expr(folder_depth + 1)}, '^[^.-]*', 0) AS source_name",
        )
    )
    joined_df = lookup_join(
        scanned_df.selectExpr("xxhash64(path, block) AS block_id", "seen", "line"),
        blocks_df,
        "block_id",
    )
    return joined_df.selectExpr(
        "file_id", "seen + shift AS line_no", "folder", "source_name", "line"
    )


def _path_segment_expr(depth: int) -> str:
    """Return SQL that extracts one segment of ``path``, or just the value for a partition like ``folder=train``."""
    return f"substring_index(split(regexp_replace(path, '^[^/]*:(//[^/]*)?', ''), '/')[{depth}], '=', -1)"
