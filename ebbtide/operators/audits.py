"""Data quality checks for warehouse tables: exact pre-load audits and cheaper sketch-based estimates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    trunc,
    try_divide,
)

from ebbtide.config import Period
from ebbtide.functions.dates import days_between, within
from ebbtide.functions.sketches import distinct_estimate, distinct_sketch
from ebbtide.operators.cohorts import select_project_accounts
from ebbtide.operators.quantiles import SKETCH_ACCURACY
from ebbtide.operators.reshaping import pad_groups
from ebbtide.schemas import DAY, EVENT_TIME, KEY, PLAYER_COLUMN

# A daily row count below this fraction of the baseline indicates probable data loss.
LOW_VOLUME_RATIO = 0.5


def audit_tables(tables: Mapping[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Count each table's rows, distinct players, null player keys, rows with no matching account, and duplicates.

    Each table is aggregated to one row per player before a single join with the accounts.
    """

    def count_by_player(table_name: str) -> DataFrame:
        df = tables[table_name]
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(col(PLAYER_COLUMN[table_name]).alias(KEY))
            .agg(F.sum("count").alias("all_rows"), count("*").alias("distinct_rows"))
            .withColumn("table_name", lit(table_name))
        )

    player_counts = reduce(DataFrame.unionByName, map(count_by_player, tables))
    joined_df = player_counts.join(
        select_project_accounts(accounts, "true AS has_account"), KEY, "left"
    )
    return (
        pad_groups(joined_df, "table_name string", tables)
        .fillna(0, ["all_rows", "distinct_rows"])
        .groupBy("table_name")
        .agg(
            expr("sum(all_rows) AS cnt"),
            expr(f"count({KEY}) AS users"),
            expr(f"sum(IF({KEY} IS NULL, all_rows, 0)) AS null_user_rows"),
            expr(
                f"sum(IF({KEY} IS NOT NULL AND has_account IS NULL, all_rows, 0)) AS unknown_user_rows"
            ),
            expr("sum(all_rows - distinct_rows) AS surplus_rows"),
        )
    )


def sketch_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row counts and approximate distinct player counts per log and load month.

    The 'ALL' row merges the monthly sketches.
    """

    def aggregate_by_month(table_name: str) -> DataFrame:
        return (
            logs[table_name]
            .groupBy(trunc("load_dt", "month").alias("month"))
            .agg(
                count("*").alias("cnt"),
                expr(f"{distinct_sketch(PLAYER_COLUMN[table_name])} AS players"),
            )
            .withColumn("table_name", lit(table_name))
        )

    monthly_stats = reduce(DataFrame.unionByName, map(aggregate_by_month, logs))
    return (
        pad_groups(monthly_stats, "table_name string", logs)
        .selectExpr(
            "*",
            "explode(array_compact(array(left(string(month), 7), 'ALL'))) AS load_month",
        )
        .groupBy("table_name", "load_month")
        .agg(
            expr("coalesce(sum(cnt), 0) AS cnt"),
            expr(f"{distinct_estimate('players')} AS approx_users"),
        )
    )


def ping_quantiles(ping_log: DataFrame, period: Period) -> DataFrame:
    """Return successful probe counts, timeout counts and approximate p50/p95/p99 ping per server and month."""
    probes = ping_log.filter(
        f"server_id IS NOT NULL AND ping_ms IS NOT NULL AND {within(DAY, period)}"
    )
    valid_ping = expr("IF(ping_ms >= 0, ping_ms, NULL)")
    return (
        probes.groupBy("server_id", trunc(DAY, "month").alias("month"))
        .agg(
            expr("count_if(ping_ms >= 0) AS probes"),
            expr("count_if(ping_ms < 0) AS timeouts"),
            percentile_approx(valid_ping, [0.5, 0.95, 0.99], SKETCH_ACCURACY).alias(
                "pings"
            ),
        )
        .selectExpr(
            "* EXCEPT (pings)",
            "pings[0] AS ping_p50",
            "pings[1] AS ping_p95",
            "pings[2] AS ping_p99",
        )
    )


def arrival_delays(logs: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Count the period's events by log and ingestion delay in days, with the cumulative fraction loaded."""

    def count_by_delay(table_name: str) -> DataFrame:
        delay_expr = days_between(EVENT_TIME[table_name], "load_dt")
        events = logs[table_name].filter(within(EVENT_TIME[table_name], period))
        return events.groupBy(
            lit(table_name).alias("table_name"), expr(f"{delay_expr} AS delay_days")
        ).count()

    table_window = Window.partitionBy("table_name")
    arrived_share = F.sum("cnt").over(table_window.orderBy("delay_days")) / F.sum(
        "cnt"
    ).over(table_window)
    histogram = reduce(
        DataFrame.unionByName, map(count_by_delay, logs)
    ).withColumnRenamed("count", "cnt")
    return histogram.withColumn("arrived_share", arrived_share)


def daily_volumes(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Count rows per table and day, flagging low volume against the mean of the 7 days before and after."""

    def count_by_day(table_name: str) -> DataFrame:
        events = tables[table_name].filter(within(EVENT_TIME[table_name], period))
        event_dates = events.selectExpr(
            f"date({EVENT_TIME[table_name]}) AS day", "true AS is_event"
        )
        return (
            pad_groups(event_dates, "day date", period.dates())
            .groupBy(lit(table_name).alias("table_name"), "day")
            .agg(count("is_event").alias("cnt"))
        )

    rolling_window = Window.partitionBy("table_name").orderBy("day").rowsBetween(-7, 7)
    baseline = try_divide(
        F.sum("cnt").over(rolling_window) - col("cnt"),
        count("*").over(rolling_window) - 1,
    )
    volumes = reduce(DataFrame.unionByName, map(count_by_day, tables)).withColumn(
        "usual_cnt", baseline
    )
    return volumes.selectExpr("*", f"cnt < {LOW_VOLUME_RATIO}D * usual_cnt AS is_short")
