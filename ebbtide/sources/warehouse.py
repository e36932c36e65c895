"""Read input tables by name from a folder of Parquet tables or a catalog database."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"


class Warehouse:
    """Access to the tables at one location by name: ``warehouse["accounts"]`` returns a DataFrame.

    The location is either a folder containing ``<table>.parquet``, or ``catalog:<database>`` for tables
    in the session's catalog, such as a Hive metastore.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def query(
        self, sql: str, tables: Iterable[str], parameters: Mapping[str, Any]
    ) -> DataFrame:
        """Run SQL against the named tables. ``:name`` parameters are bound by Spark, never interpolated.

        ``IN (:name)`` accepts a list, which is expanded to one parameter per value to allow predicate pushdown.
        """
        for table in tables:
            self[table].createOrReplaceTempView(table)
        bind_params = dict(parameters)
        for name, values in parameters.items():
            if isinstance(values, list | tuple):
                item_params = {f"{name}_{i}": value for i, value in enumerate(values)}
                markers = ", ".join(f":{marker}" for marker in item_params) or "NULL"
                sql = re.sub(
                    rf"(?i:\bIN)\s*\(\s*:{re.escape(name)}\s*\)", f"IN ({markers})", sql
                )
                bind_params |= item_params | {name: list(values)}
        return self.spark.sql(sql, args=bind_params)

    def _open(self, table: str) -> DataFrame:
        if self.location.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
            )
        return self.spark.read.parquet(f"{self.location}/{table}.parquet")


# A warehouse or any mapping of table names to DataFrames, such as filtered views.
Tables = Warehouse | Mapping[str, DataFrame]


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return Warehouse(spark, location)[table]
