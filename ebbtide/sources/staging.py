"""The nine typed staging tables populated by the extract job."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import validate_choice
from ebbtide.schemas import DAY, KEY, STAGING, conform_to_schema, to_ddl
from ebbtide.session import create_small_dataframe
from ebbtide.sources import files

log = logging.getLogger(__name__)


class TableAudit(NamedTuple):
    """Row count and exact distinct player count of a stored table."""

    cnt: int
    users: int


class StagingArea:
    """Staging tables stored as Parquet folders under one root."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        return (
            f"{self.folder}/{validate_choice(table, tuple(STAGING), 'staging table')}"
        )

    def create(self, table: str) -> None:
        """Create an empty table with its schema if it does not exist. An existing table is left unchanged."""
        if not files.exists(self.spark, self.path(table)):
            self._write(table, self._no_rows(table), "ignore")

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        return self.spark.read.schema(to_ddl(STAGING[table])).parquet(path)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, so repeated loads are idempotent."""
        self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` as new files, without reading or rewriting existing ones."""
        self._write(table, df, "append")

    def truncate(self, table: str) -> None:
        """Remove all rows from the table and keep its schema."""
        self.replace(table, self._no_rows(table))

    def audit(self, table: str) -> TableAudit:
        """Log and return the table's row count and distinct player count."""
        audit = TableAudit(
            *self.read(table).selectExpr("count(*)", f"count(DISTINCT {KEY})").first()
        )
        log.info("%s holds %d rows of %d players", table, audit.cnt, audit.users)
        return audit

    def _no_rows(self, table: str) -> DataFrame:
        return create_small_dataframe(self.spark, [], to_ddl(STAGING[table]))

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        path = files.require_replaceable(self.spark, self.path(table))
        typed_df = conform_to_schema(df, STAGING[table])
        if DAY in STAGING[table]:
            # Sort by date so that date range queries can skip row groups.
            typed_df = typed_df.sortWithinPartitions(DAY)
        typed_df.write.mode(mode).parquet(path)
