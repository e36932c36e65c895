"""Jobs that build variants of the labelled sample and report on its inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    DATA_PERIOD,
    LABELLED_MONTHS,
    TRAINING_WINDOW,
    Period,
    SampleRules,
)
from ebbtide.operators import accounts, cohorts, profiles
from ebbtide.plans.extract import extract_sample
from ebbtide.schemas import KEY, STAGING, to_ddl
from ebbtide.session import resolve_run_folder
from ebbtide.sources import files
from ebbtide.sources.tables import store_table
from ebbtide.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)


def build_sample_with_non_payers(
    spark: SparkSession, data_dir: str, *, rules: SampleRules = SampleRules()
) -> DataFrame:
    """Build the labelled sample, including players who had not paid by their anchor date."""
    return extract_sample(Warehouse(spark, data_dir), rules, keep_non_payers=True)


def sample_funnel(
    spark: SparkSession, data_dir: str, *, rules: SampleRules = SampleRules()
) -> DataFrame:
    """Count the accounts filtered out by each sample rule, per cohort."""
    warehouse = Warehouse(spark, data_dir)
    tables = (
        warehouse["accounts"],
        warehouse["level_snapshots"],
        warehouse["payment_log"],
    )
    return cohorts.sample_funnel(*tables, rules)


def stale_label_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SampleRules = SampleRules(),
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Count players whose cohort or anchor date would change if accounts were reconciled with the login log."""
    warehouse = Warehouse(spark, data_dir)
    return accounts.count_label_changes(
        warehouse["accounts"], warehouse["login_log"], period, rules
    )


def backfill_monthly_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    churn_windows: Sequence[Period] = LABELLED_MONTHS,
    rules: SampleRules = SampleRules(),
    redo: bool = False,
) -> DataFrame:
    """Backfill the ``samples`` table with one partition per churn window.

    Completed partitions are skipped, so an interrupted backfill can resume. With ``redo``, the given windows are
    rebuilt. Other partitions are never modified.
    """
    warehouse = Warehouse(spark, data_dir)
    table_path = f"{resolve_run_folder(spark, out_dir)}/samples"
    for window in churn_windows:
        partition = f"window_start={window.start}"
        if redo or not files.is_complete(spark, f"{table_path}/{partition}"):
            log.info("building the sample of %s to %s", window.start, window.last_day)
            store_table(
                extract_sample(warehouse, replace(rules, window=window)),
                table_path,
                partition,
            )
    schema = {"window_start": "date", **STAGING["sample"]}
    return spark.read.schema(to_ddl(schema)).parquet(table_path).select(*schema)


def daily_max_level(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_WINDOW
) -> DataFrame:
    """Return the maximum character level per player and day."""
    levels_df = cohorts.daily_max_level(
        read_table(spark, data_dir, "level_snapshots"), period
    )
    return levels_df.selectExpr("snap_dt", f"string({KEY}) AS {KEY}", "level")


def latest_record_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest personal record with the birth date parsed, keeping all ties."""
    return profiles.get_latest_records(
        profiles.parse_records(read_table(spark, data_dir, "personal_records"))
    )


def profile_at_anchor(
    spark: SparkSession, data_dir: str, *, rules: SampleRules = SampleRules()
) -> DataFrame:
    """Return each sampled player's personal data as of their anchor date, ignoring later updates."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.profile_at_anchor(
        extract_sample(warehouse, rules), warehouse["personal_records"]
    )
