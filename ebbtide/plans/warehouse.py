"""Jobs that query, export and audit the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    BILLING_PROJECTS,
    DATA_PERIOD,
    LOGGED_DAYS,
    TRAINING_WINDOW,
    Period,
)
from ebbtide.operators import audits
from ebbtide.schemas import EVENT_TIME, LOGS, WAREHOUSE
from ebbtide.session import resolve_run_folder
from ebbtide.sources.csv_files import read_csv, write_csv
from ebbtide.sources.warehouse import Warehouse, read_table

PAYMENTS_BY_MONTH_SQL = """
    SELECT project_id, trunc(log_dt, 'month') AS month, count(*) AS payments,
           count(DISTINCT global_user_id) AS payers, coalesce(sum(pay_amt), 0D) AS pay_amt
    FROM payment_log
    WHERE project_id IN (:projects) AND log_dt < :end
    GROUP BY ALL
"""
PAYMENTS_BY_MONTH_PARAMETERS = {
    "projects": list(BILLING_PROJECTS),
    "end": TRAINING_WINDOW.end,
}


def warehouse_query(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = PAYMENTS_BY_MONTH_SQL,
    tables: Sequence[str] = ("payment_log",),
    parameters: Mapping[str, Any] = PAYMENTS_BY_MONTH_PARAMETERS,
) -> DataFrame:
    """Run a SQL query with named parameters on the given tables. Defaults to payments by project and month."""
    return Warehouse(spark, data_dir).query(text, tables, parameters)


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "report_log",
) -> DataFrame:
    """Export a full table as ``<table>.csv`` and return the data read back from the export."""
    df = read_table(spark, data_dir, table)
    return read_csv(
        spark, write_csv(df, resolve_run_folder(spark, out_dir), table), dict(df.dtypes)
    )


def audit_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, players, missing and unknown player IDs, and duplicates in each of the nine warehouse tables."""
    warehouse = Warehouse(spark, data_dir)
    return audits.audit_tables(
        {table: warehouse[table] for table in WAREHOUSE}, warehouse["accounts"]
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, period: Period = DATA_PERIOD
) -> DataFrame:
    """Profile each log's arrival delay to show how long to wait before daily metrics are final."""
    warehouse = Warehouse(spark, data_dir)
    return audits.arrival_delays({table: warehouse[table] for table in LOGS}, period)


def daily_volume_check(
    spark: SparkSession, data_dir: str, *, period: Period = LOGGED_DAYS
) -> DataFrame:
    """Detect drops in daily row counts. A missing day of snapshots silently excludes its players from the sample."""
    warehouse = Warehouse(spark, data_dir)
    return audits.daily_volumes(
        {table: warehouse[table] for table in EVENT_TIME}, period
    )


def approx_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct players by load month for the six logs, in one scan of two columns."""
    warehouse = Warehouse(spark, data_dir)
    return audits.sketch_logs({table: warehouse[table] for table in LOGS})


def approx_ping_quantiles(
    spark: SparkSession, data_dir: str, *, period: Period = DATA_PERIOD
) -> DataFrame:
    """Estimate ping quantiles per server and month to show the typical and tail latency that daily means hide."""
    return audits.ping_quantiles(read_table(spark, data_dir, "ping_log"), period)
