"""Event logs aggregated to one row per player and day.

Events are deduplicated on their own key before grouping by player. This avoids skew: a high-volume player's
rows are spread over all tasks and reach the final shuffle as partial aggregates. The partition count is
derived from the log's row count, so task size stays bounded as the log grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ebbtide.config import BILLING_PROJECTS, Period
from ebbtide.functions.dates import date_literal, within
from ebbtide.operators.joins import distinct_rows, count_and_repartition
from ebbtide.schemas import DAY, KEY, STAGING, conform_to_schema

# Additive aggregates from which the daily match statistics are derived.
MATCH_TOTALS = {
    "matches": "count(*)",
    "kills": "sum(coalesce(kills, 0))",
    "deaths": "sum(coalesce(deaths, 0))",
    "wins": "count_if(is_win)",
    "matches_left": "count_if(is_left)",
    "seconds": "sum(coalesce(duration_s, 0))",
}


def filter_player_events(
    event_log: DataFrame, period: Period, time_col: str = DAY
) -> DataFrame:
    """Return the period's events that have a non-null player id."""
    return event_log.filter(f"{KEY} IS NOT NULL AND {within(time_col, period)}")


def aggregate_by_player_day(events_df: DataFrame, **aggregates: str) -> DataFrame:
    """Group by day and player, with one column for each named SQL aggregate."""
    return events_df.groupBy(DAY, KEY).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )


def filter_game_payments(
    payment_log: DataFrame, project_ids: Sequence[int]
) -> DataFrame:
    """Return the game's payments. The log has no payment id, so identical rows count as separate payments."""
    payments_df = payment_log.filter(col("project_id").isin(list(project_ids))).filter(
        "global_user_id IS NOT NULL"
    )
    return payments_df.selectExpr(
        f"global_user_id AS {KEY}", DAY, "coalesce(pay_amt, 0D) AS pay_amt"
    )


def daily_payments(
    payment_log: DataFrame,
    period: Period,
    project_ids: Sequence[int] = BILLING_PROJECTS,
) -> DataFrame:
    """Return the amount paid, net of refunds, and the transaction count per player and day."""
    payments_df = filter_game_payments(payment_log, project_ids).filter(
        within(DAY, period)
    )
    totals_df = aggregate_by_player_day(
        payments_df, pay_amt="sum(pay_amt)", trans_amt="count(*)"
    )
    return conform_to_schema(totals_df, STAGING["payments"])


def lifetime_spend(
    payment_log: DataFrame,
    cutoff_date: date,
    project_ids: Sequence[int] = BILLING_PROJECTS,
) -> DataFrame:
    """Return each payer's total spend, transaction count, and first and last payment date before the cutoff."""
    payments_df = filter_game_payments(payment_log, project_ids).filter(
        f"{DAY} < {date_literal(cutoff_date)}"
    )
    return payments_df.groupBy(KEY).agg(
        F.sum("pay_amt").alias("donate_total"),
        count("*").alias("trans_amt"),
        F.min(DAY).alias("first_pay_dt"),
        F.max(DAY).alias("last_pay_dt"),
    )


def daily_reports(report_log: DataFrame, period: Period) -> DataFrame:
    """Count the complaints each player filed per day."""
    complaints_df = distinct_rows(
        filter_player_events(report_log, period).select("report_id", KEY, DAY)
    )
    return conform_to_schema(
        aggregate_by_player_day(complaints_df, reports_amt="count(*)"),
        STAGING["reports"],
    )


def client_sessions(login_log: DataFrame, period: Period) -> DataFrame:
    """Return one row per client session, dated by its login."""
    logins_df = filter_player_events(login_log, period, "login_ts")
    return distinct_rows(
        logins_df.selectExpr(
            "session_id", KEY, "is_disconnect", f"date(login_ts) AS {DAY}"
        )
    )


def aggregate_daily_sessions(sessions_df: DataFrame) -> DataFrame:
    """Aggregate :func:`client_sessions` into session and technical disconnect counts per player and day."""
    counts_df = aggregate_by_player_day(
        sessions_df, disconnect_amt="count_if(is_disconnect)", session_amt="count(*)"
    )
    return conform_to_schema(counts_df, STAGING["logins"])


def daily_logins(login_log: DataFrame, period: Period) -> DataFrame:
    """Count client sessions and technical disconnects per player and day."""
    return aggregate_daily_sessions(client_sessions(login_log, period))


def login_days(login_log: DataFrame, period: Period) -> DataFrame:
    """Return the player and day of every login, without deduplicating."""
    return filter_player_events(login_log, period, "login_ts").selectExpr(
        KEY, f"date(login_ts) AS {DAY}"
    )


def min_ping_per_session(ping_log: DataFrame, period: Period) -> DataFrame:
    """Return the minimum ping per session and day. The aggregation is idempotent."""
    pings_df = filter_player_events(ping_log, period).filter(
        "session_id IS NOT NULL AND ping_ms IS NOT NULL"
    )
    session_keys = DAY, KEY, "session_id"
    return (
        count_and_repartition(pings_df, *session_keys)
        .groupBy(*session_keys)
        .agg(F.min("ping_ms").alias("ping_ms"))
    )


def daily_pings(ping_log: DataFrame, period: Period) -> DataFrame:
    """Return the mean ping to the nearest server per player and day, weighting sessions equally."""
    means_df = aggregate_by_player_day(
        min_ping_per_session(ping_log, period), avg_min_ping="avg(ping_ms)"
    )
    return conform_to_schema(means_df, STAGING["pings"])


def daily_match_totals(match_log: DataFrame, period: Period) -> DataFrame:
    """Compute :data:`MATCH_TOTALS` per player and day after dropping duplicate rows."""
    return aggregate_by_player_day(
        distinct_rows(filter_player_events(match_log, period)), **MATCH_TOTALS
    )


def with_match_rates(totals_df: DataFrame) -> DataFrame:
    """Add the four match metrics to the totals. ``kd`` is null on a day without deaths."""
    return totals_df.selectExpr(
        "*",
        "try_divide(kills, deaths) AS kd",
        "wins / matches AS win_rate",
        "matches_left / matches AS leavings_rate",
        "double(seconds) AS session_player",
    )


def daily_match_stats(match_log: DataFrame, period: Period) -> DataFrame:
    """Return the kill/death ratio, win rate, leave rate and seconds in matches per player and day."""
    return conform_to_schema(
        with_match_rates(daily_match_totals(match_log, period)), STAGING["sessions"]
    )


def daily_shop_spend(shop_log: DataFrame, period: Period) -> DataFrame:
    """Return silver and gold spent per player and day, net of refunds. Other currencies are ignored."""
    purchases_df = distinct_rows(
        filter_player_events(shop_log, period)
        .selectExpr(
            "purchase_id",
            KEY,
            DAY,
            "lower(trim(currency)) AS currency",
            "nvl(amount, 0) AS amount",
        )
        .filter("currency IN ('silver', 'gold')")
    )
    spend_df = aggregate_by_player_day(
        purchases_df,
        silver_spent="sum(IF(currency = 'silver', amount, 0))",
        gold_spent="sum(IF(currency = 'gold', amount, 0))",
    )
    return conform_to_schema(spend_df, STAGING["shop"])
