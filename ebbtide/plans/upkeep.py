"""Jobs that update stored tables incrementally instead of rebuilding them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from ebbtide.config import DATA_PERIOD, Period
from ebbtide.functions.dates import date_literal
from ebbtide.operators.accounts import merge_logins
from ebbtide.operators.activity import (
    MATCH_TOTALS,
    aggregate_by_player_day,
    filter_player_events,
    with_match_rates,
)
from ebbtide.schemas import DAY, KEY, STAGING, conform_to_schema, to_ddl
from ebbtide.session import checkpoint, resolve_run_folder
from ebbtide.sources.tables import PartitionedTable, VersionedTable
from ebbtide.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {**STAGING["sessions"], "last_load_dt": "date"}
_ARRIVAL_SCHEMA = {"load_dt": "date", **dict.fromkeys(MATCH_TOTALS, "bigint")}

# Batch ID = ordinal of the batch's last load date * this value + number of earlier batches ending on that date.
_BATCHES_PER_DAY = 1_000_000


class MatchStatsTable:
    """Daily match statistics, partitioned by event date and merged from the match log in load date order.

    The totals used to compute the rates are stored per load date, so late-arriving rows can correct a day without
    rescanning the log. The latest load date may have been incomplete, so every merge reprocesses it and replaces
    its totals. Duplicate rows share a load date and are deduplicated within it.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period = DATA_PERIOD):
        schema = {
            **_REPORT_SCHEMA,
            "arrivals": f"array<struct<{to_ddl(_ARRIVAL_SCHEMA)}>>",
        }
        self.table = PartitionedTable(spark, f"{folder}/match_stats", schema, DAY)
        self.period = period

    def merged_until(self) -> date | None:
        """Return the high-water mark (the last merged load date), or None if nothing has been merged."""
        batch_id = self.table.last_batch()
        return (
            None if batch_id is None else date.fromordinal(batch_id // _BATCHES_PER_DAY)
        )

    def merge(self, match_log: DataFrame, until: date) -> None:
        """Upsert totals for rows loaded on or before ``until``, skipping those already merged."""
        batch_df = self._unsettled(match_log).filter(
            f"load_dt <= {date_literal(until)}"
        )
        agg_exprs = [expr(f"{sql} AS {name}") for name, sql in MATCH_TOTALS.items()]
        updates_df = (
            filter_player_events(batch_df, self.period)
            .distinct()
            .groupBy(DAY, KEY, "load_dt")
            .agg(*agg_exprs)
        )
        updates_df = checkpoint(
            conform_to_schema(
                updates_df, {DAY: "date", KEY: "string", **_ARRIVAL_SCHEMA}
            )
        )
        if high_water_mark := self.merged_until():
            partitions = self.table.partitions_of(
                updates_df.filter(f"load_dt = {date_literal(high_water_mark)}")
            )
            updates_df = checkpoint(
                updates_df.join(
                    _explode_arrivals(self.table.read(partitions)),
                    updates_df.columns,
                    "left_anti",
                )
            )
        if not updates_df.isEmpty():
            batch_id = max(
                until.toordinal() * _BATCHES_PER_DAY, (self.table.last_batch() or 0) + 1
            )
            self.table.merge(
                batch_id,
                updates_df,
                lambda existing_df: _merge_arrivals(existing_df, updates_df),
            )

    def catch_up(self, match_log: DataFrame) -> None:
        """Merge all pending rows, batched by the calendar month of their load date."""
        months_df = (
            self._unsettled(match_log)
            .groupBy(trunc("load_dt", "month"))
            .agg(F.max("load_dt"))
        )
        for _, until in sorted(months_df.collect()):
            log.info("merging the matches that arrived up to %s", until)
            self.merge(match_log, until)

    def read(self) -> DataFrame:
        return self.table.read().select(*_REPORT_SCHEMA)

    def _unsettled(self, match_log: DataFrame) -> DataFrame:
        high_water_mark = self.merged_until()
        return (
            match_log
            if high_water_mark is None
            else match_log.filter(f"load_dt >= {date_literal(high_water_mark)}")
        )


def _explode_arrivals(df: DataFrame) -> DataFrame:
    return df.selectExpr(DAY, KEY, "inline(arrivals)")


def _merge_arrivals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    arrivals_df = (
        _explode_arrivals(existing_df)
        .join(updates_df, [DAY, KEY, "load_dt"], "left_anti")
        .unionByName(updates_df)
    )
    sum_exprs = {name: f"sum({name})" for name in MATCH_TOTALS}
    arrivals_expr = f"collect_list(struct({', '.join(_ARRIVAL_SCHEMA)}))"
    return with_match_rates(
        aggregate_by_player_day(
            arrivals_df,
            **sum_exprs,
            last_load_dt="max(load_dt)",
            arrivals=arrivals_expr,
        )
    )


def upsert_daily_match_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Merge new match log batches into the stored daily statistics, correcting days with late-arriving rows."""
    stats_table = MatchStatsTable(spark, resolve_run_folder(spark, out_dir), period)
    stats_table.catch_up(read_table(spark, data_dir, "match_log"))
    return stats_table.read()


def merge_account_logins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = DATA_PERIOD,
) -> DataFrame:
    """Update first and last login in a stored copy of the accounts, since churn labels depend on them.

    The copy is created on the first run. Each merge writes a new version, so an interrupted merge leaves it intact.
    """
    warehouse = Warehouse(spark, data_dir)
    accounts_table = VersionedTable(
        spark, f"{resolve_run_folder(spark, out_dir)}/accounts"
    )
    if accounts_table.current_path() is None:
        accounts_table.write(warehouse["accounts"].distinct())
    accounts_table.write(
        merge_logins(accounts_table.read(), warehouse["login_log"], period)
    )
    return accounts_table.read()
