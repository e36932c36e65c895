"""Scheduled runs of the extract job, with periods derived from the run date.

The periods end ``idle_days`` before the run date. Any player last seen within them has reached the inactivity
threshold by then, so every churn label is final.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    DATA_PERIOD,
    IDLE_DAYS,
    ExtractSettings,
    Period,
    SampleRules,
    current_day,
)
from ebbtide.plans.extract import LOAD_ORDER, StagingExtractor
from ebbtide.schemas import ANCHOR, DAY
from ebbtide.session import run_concurrently, resolve_run_folder, create_small_dataframe

log = logging.getLogger(__name__)

RUN_DAYS = (date(2019, 11, 1), date(2019, 12, 1))

_REPORT_SCHEMA = "run_dt date, table_name string, period_end date, cnt bigint, users bigint, first_dt date, last_dt date"


def extract_for_today(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date | None = None,
    start: date = DATA_PERIOD.start,
    idle_days: int = IDLE_DAYS,
    window: Period | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Load, audit and export the nine staging tables up to ``idle_days`` before today, and report on each.

    ``today`` defaults to the current UTC date. An explicit churn ``window`` or activity ``period`` overrides
    the derived one.
    """
    today = today or current_day()
    window, period = (
        override or Period(start, today - timedelta(days=idle_days))
        for override in (window, period)
    )
    log.info(
        "the run of %s has the churn window %s and the activity of %s",
        today,
        window,
        period,
    )
    rules = SampleRules(window=window, idle_days=idle_days)
    extractor = StagingExtractor(
        spark, data_dir, out_dir, ExtractSettings(rules, period, as_of=today)
    )
    extractor.run()

    def build_report_row(table: str) -> tuple:
        staged_df = extractor.staging.read(table)
        date_expr = next(
            (name for name in (DAY, ANCHOR) if name in staged_df.columns), "date(NULL)"
        )
        stats = (
            *extractor.audit(table),
            *staged_df.selectExpr(f"min({date_expr})", f"max({date_expr})").first(),
        )
        table_period = period if date_expr == DAY else window
        if not stats[0]:
            log.warning("%s is empty for %s", table, table_period)
        return today, table, table_period.end, *stats

    return create_small_dataframe(
        spark, run_concurrently(spark, build_report_row, LOAD_ORDER), _REPORT_SCHEMA
    )


def scheduled_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_days: Sequence[date] = RUN_DAYS,
) -> DataFrame:
    """Run the extract for each date in order against the same output folder, as in a scheduler catch-up."""
    folder = resolve_run_folder(spark, out_dir)
    return reduce(
        DataFrame.union,
        [extract_for_today(spark, data_dir, folder, today=day) for day in run_days],
    )
