"""Extract warehouse data into the nine staging tables and export them as CSV.

The job writes ``staging/<table>``, ``exports/<table>.csv`` and per-table load metadata in ``loads``, all
under ``out_dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trunc

from ebbtide.config import (
    DATA_PERIOD,
    ExtractSettings,
    Period,
    SampleRules,
    validate_choice,
)
from ebbtide.functions.dates import within
from ebbtide.operators import abusers, activity
from ebbtide.operators.cohorts import build_labelled_sample
from ebbtide.operators.profiles import build_player_profiles
from ebbtide.schemas import DAILY_TABLES, DAY, KEY, LABEL, STAGING
from ebbtide.session import run_concurrently, resolve_run_folder, create_small_dataframe
from ebbtide.sources import files
from ebbtide.sources.csv_files import csv_path, read_csv, write_csv
from ebbtide.sources.staging import TableAudit, StagingArea
from ebbtide.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

LOAD_ORDER = tuple(STAGING)


def extract_sample(
    warehouse: Warehouse, rules: SampleRules, *, keep_non_payers: bool = False
) -> DataFrame:
    """Build the labelled sample from the warehouse without writing it."""
    tables = (
        warehouse["accounts"],
        warehouse["level_snapshots"],
        warehouse["payment_log"],
    )
    return build_labelled_sample(*tables, rules, keep_non_payers=keep_non_payers)


def extract_daily_table(
    warehouse: Tables, table: str, period: Period, rules: SampleRules
) -> DataFrame:
    """Build one of the seven daily tables for all players from the warehouse without writing it."""
    builders: dict[str, Callable[[], DataFrame]] = {
        "payments": lambda: activity.daily_payments(
            warehouse["payment_log"], period, rules.billing_projects
        ),
        "reports": lambda: activity.daily_reports(warehouse["report_log"], period),
        "abusers": lambda: abusers.daily_abuser_sessions(
            warehouse["match_log"], warehouse["report_log"], period
        ),
        "logins": lambda: activity.daily_logins(warehouse["login_log"], period),
        "pings": lambda: activity.daily_pings(warehouse["ping_log"], period),
        "sessions": lambda: activity.daily_match_stats(warehouse["match_log"], period),
        "shop": lambda: activity.daily_shop_spend(warehouse["shop_log"], period),
    }
    return builders[table]()


class StagingExtractor:
    """Loads staging tables from a warehouse into an output directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: ExtractSettings = ExtractSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, data_dir)
        folder = resolve_run_folder(spark, out_dir)
        self.staging = StagingArea(spark, f"{folder}/staging")
        self.export_dir = f"{folder}/exports"
        self._loads_dir = f"{folder}/loads"
        self._audits: dict[str, TableAudit] = {}

    def rows(self, table: str) -> DataFrame:
        """Build the rows to load into a table. Profiles are derived from the staged sample."""
        rules = self.settings.rules
        if table == "sample":
            return extract_sample(self.warehouse, rules)
        if table == "profiles":
            tables = (
                self.staging.read("sample"),
                self.warehouse["accounts"],
                self.warehouse["personal_records"],
            )
            return build_player_profiles(
                *tables, self.settings.as_of, project=rules.project
            )
        return extract_daily_table(self.warehouse, table, self.settings.period, rules)

    def load(self, table: str) -> DataFrame:
        """Create the table if it does not exist, overwrite its rows and read it back."""
        self.staging.create(table)
        self.staging.replace(table, self.rows(table))
        return self.staging.read(table)

    def run(self, tables: Sequence[str] = LOAD_ORDER, *, export: bool = True) -> None:
        """Load, audit and export the tables in order, writing load metadata as each one completes."""
        for table in tables:
            validate_choice(table, LOAD_ORDER, "staging table")
        run_id = 1 + max(
            (record["run"] for record in self._records().values()), default=0
        )
        for table in tables:
            log.info("run %d loads %s", run_id, table)
            self.load(table)
            steps = [self.staging.audit, self._export if export else lambda _: None]
            audit, exported_rows = run_concurrently(
                self.spark, lambda step, table=table: step(table), steps
            )
            self._audits[table] = audit
            if export and exported_rows != audit.cnt:
                raise RuntimeError(
                    f"the export of {table} has {exported_rows} rows instead of {audit.cnt}"
                )
            record = {"run": run_id, **audit._asdict(), "exported_rows": exported_rows}
            files.write_json(self.spark, f"{self._loads_dir}/{table}.json", record)

    def run_from(self, first_table: str, *, export: bool = True) -> None:
        """Resume from a table. Earlier tables and exports are unchanged; a partial load is overwritten."""
        start_index = LOAD_ORDER.index(
            validate_choice(first_table, LOAD_ORDER, "staging table")
        )
        self.run(LOAD_ORDER[start_index:], export=export)

    def audit(self, table: str) -> TableAudit:
        """Return the table's cached audit from this run, or compute a new one."""
        return self._audits.get(table) or self.staging.audit(table)

    def report(self) -> DataFrame:
        """Return one summary row per loaded table. Tables from earlier runs are re-audited."""
        rows = []
        for table, record in self._records().items():
            audit = self.audit(table)
            rows.append(
                (
                    LOAD_ORDER.index(table) + 1,
                    table,
                    *audit,
                    record["exported_rows"],
                    record["run"],
                )
            )
        schema = "step int, table_name string, cnt bigint, users bigint, exported_rows bigint, loaded_in_run int"
        return create_small_dataframe(self.spark, rows, schema)

    def exported(self, table: str) -> DataFrame:
        """Read the table back from its CSV export."""
        return read_csv(self.spark, csv_path(self.export_dir, table), STAGING[table])

    def _export(self, table: str) -> int:
        write_csv(self.staging.read(table), self.export_dir, table)
        return self.exported(table).count()

    def _records(self) -> dict[str, dict]:
        paths = {table: f"{self._loads_dir}/{table}.json" for table in LOAD_ORDER}
        existing_paths = {
            table: path
            for table, path in paths.items()
            if files.exists(self.spark, path)
        }
        return {
            table: files.read_json(self.spark, path)
            for table, path in existing_paths.items()
        }


def load_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: ExtractSettings = ExtractSettings(),
    start_with: str = LOAD_ORDER[0],
    export: bool = True,
) -> DataFrame:
    """Load and audit the staging tables and export them as CSV, starting from ``start_with``."""
    extractor = StagingExtractor(spark, data_dir, out_dir, settings)
    extractor.run_from(start_with, export=export)
    return extractor.report().drop("loaded_in_run")


def build_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SampleRules = SampleRules(),
) -> DataFrame:
    """Stage the churned and retained payers with their anchor day, level and spend up to that day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(rules=rules)
    ).load("sample")


def build_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SampleRules = SampleRules(),
    as_of: date = DATA_PERIOD.end,
) -> DataFrame:
    """Stage the sample and its player profiles: age on ``as_of``, gender, lifecycle intervals and flags."""
    extractor = StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(rules=rules, as_of=as_of)
    )
    extractor.load("sample")
    return extractor.load("profiles")


def daily_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage payment totals and transaction counts per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("payments")


def daily_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage the number of reports filed per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("reports")


def daily_abuser_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage the number of matches shared with a reported player, per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("abusers")


def daily_logins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage client session and technical disconnect counts per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("logins")


def daily_pings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage the mean ping to the nearest server per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("pings")


def daily_match_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage the kill ratio, win rate, leave rate and time in matches per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("sessions")


def daily_shop_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Stage the silver and gold spent per player and day."""
    return StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    ).load("shop")


def append_days(
    spark: SparkSession, data_dir: str, out_dir: str, *, table: str, period: Period
) -> DataFrame:
    """Append a date range to a daily staging table without rewriting existing rows.

    Raises ``ValueError`` if the table already has rows in that range, so a rerun cannot create duplicates.
    """
    extractor = StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(period=period)
    )
    staging = extractor.staging
    staging.create(validate_choice(table, DAILY_TABLES, "daily table"))
    if not staging.read(table).filter(within(DAY, period)).isEmpty():
        raise ValueError(
            f"{table} already has rows between {period.start} and {period.last_day}"
        )
    staging.append(table, extractor.rows(table))
    staging.audit(table)
    return staging.read(table)


def append_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_start: date = DATA_PERIOD.start,
    new_days: Period = Period.month(2019, 12),
) -> DataFrame:
    """Backfill the shop table, append the new days and summarize the result by month."""
    folder = resolve_run_folder(spark, out_dir)
    daily_shop_spend(
        spark, data_dir, folder, period=Period(history_start, new_days.start)
    )
    shop_df = append_days(spark, data_dir, folder, table="shop", period=new_days)
    return shop_df.groupBy(trunc(DAY, "month").alias("month")).agg(
        count("*").alias("cnt"),
        count_distinct(KEY).alias("users"),
        F.sum("silver_spent").alias("silver_spent"),
        F.sum("gold_spent").alias("gold_spent"),
    )


def truncate_and_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SampleRules = SampleRules(),
    new_levels: tuple[int, int] = (10, 60),
) -> DataFrame:
    """Load the sample, truncate it and reload it for a new level range, reporting statistics after each phase."""
    extractor = StagingExtractor(spark, data_dir, out_dir, ExtractSettings(rules=rules))
    staging = extractor.staging

    def collect_stats(phase: str) -> tuple:
        sample_df = spark.read.parquet(staging.path("sample"))
        counts = sample_df.selectExpr(
            "count(*)", f"count(DISTINCT {KEY})", f"count_if({LABEL} = 1)"
        ).first()
        return phase, *counts, ",".join(sample_df.columns)

    extractor.load("sample")
    phase_stats = [collect_stats("loaded")]
    staging.truncate("sample")
    phase_stats.append(collect_stats("truncated"))
    reload_rules = replace(rules, min_level=new_levels[0], max_level=new_levels[1])
    staging.append("sample", extract_sample(extractor.warehouse, reload_rules))
    phase_stats.append(collect_stats("reloaded"))
    schema = (
        "phase string, cnt bigint, users bigint, churners bigint, column_names string"
    )
    return create_small_dataframe(spark, phase_stats, schema)
