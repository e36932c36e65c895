"""Ingest delivered CSV files: parse typed rows, quarantine invalid lines and report sample coverage.

The jobs read the ``export_lines`` table, or the files of one delivery if ``csv_dir`` is given.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbtide.config import MODES
from ebbtide.operators import parsing
from ebbtide.schemas import STAGING
from ebbtide.session import resolve_run_folder, scratch_table
from ebbtide.sources import files
from ebbtide.sources.deliveries import read_lines
from ebbtide.sources.tables import store_table
from ebbtide.sources.warehouse import read_table

log = logging.getLogger(__name__)


def read_delivered_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read numbered lines from the files in ``csv_dir`` if given, otherwise from the ``export_lines`` table."""
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "export_lines")
    )


def quarantine_rejected_lines(
    parsed_df: DataFrame, folder: str, name: str
) -> DataFrame:
    """Write rejected lines to the table ``name`` and per-source counts to ``<name>_counts.json``."""
    counts = sorted(parsing.line_counts(parsed_df).collect())
    for source_counts in counts:
        log.info("%s/%s: %d lines accepted, %d rejected", *source_counts)
    files.write_json(
        parsed_df.sparkSession,
        f"{folder}/{name}_counts.json",
        [row.asDict() for row in counts],
    )
    return store_table(parsing.rejected_lines(parsed_df), folder, name)


def parse_and_materialize(
    lines_df: DataFrame, schemas: parsing.SourceSchemas = STAGING
) -> DataFrame:
    """Parse the lines and materialize them partitioned by source to enable partition pruning."""
    return scratch_table(parsing.parse_known_sources(lines_df, schemas), "source_name")


def split_by_source(
    parsed_df: DataFrame, schemas: parsing.SourceSchemas = STAGING
) -> dict[str, DataFrame]:
    """Return the accepted rows for each source. Missing sources map to empty DataFrames."""
    return {
        source: parsing.source_rows(parsed_df, source, schemas) for source in schemas
    }


def check_sources(
    lines_df: DataFrame, folders: Sequence[str], out_dir: str | None = None
) -> DataFrame:
    """Report present, missing and unknown sources per delivery, and quarantine lines from unknown sources."""
    unknown_df = lines_df.filter(
        col("folder").isin(*folders) & ~col("source_name").isin(*STAGING)
    )
    rejected_df = parsing.rejected_lines(
        unknown_df.withColumn("reason", lit("unknown_source"))
    )
    store_table(
        rejected_df,
        resolve_run_folder(lines_df.sparkSession, out_dir),
        "unknown_sources",
    )
    return parsing.summarize_delivered_sources(lines_df, folders)


def require_all_sources(lines_df: DataFrame, allow_missing: Sequence[str] = ()) -> None:
    """Raise if a required source is missing. Its features would be null, which cleaning would mask."""
    report_df = parsing.summarize_delivered_sources(
        lines_df.withColumn("folder", lit("delivery")), ["delivery"]
    )
    missing = {
        row.source_name for row in report_df.filter("status = 'missing'").collect()
    } - set(allow_missing)
    if missing:
        raise FileNotFoundError(
            f"the delivery lacks the sources {', '.join(sorted(missing))}"
        )


def check_delivery(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check a CSV directory for all nine sources, and report and quarantine unknown ones."""
    delivery_name = csv_dir.rstrip("/").rpartition("/")[2]
    return check_sources(
        read_lines(spark, csv_dir).withColumn("folder", lit(delivery_name)),
        [delivery_name],
        out_dir,
    )


def read_export_files(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Read the valid lines of all delivered files as typed rows, regardless of column order and null token."""
    return parsing.accepted_rows(
        parsing.parse_lines(read_delivered_lines(spark, data_dir, csv_dir))
    )


def validate_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Quarantine delivered lines that the feature job cannot use, each with its rejection reason."""
    parsed_df = parsing.parse_lines(read_delivered_lines(spark, data_dir, csv_dir))
    results_df = scratch_table(
        parsed_df.select(*parsing.LINEAGE_COLUMNS, "reason", "line")
    )
    return quarantine_rejected_lines(
        results_df, resolve_run_folder(spark, out_dir), "quarantine"
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sampled and unsampled players in each delivered daily source."""
    return parsing.source_coverage(read_export_files(spark, data_dir), MODES)
