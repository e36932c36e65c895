"""Reports on player retention, churn and reactivation.

Each report first aggregates its input to a histogram whose size depends on the date range, not on the number
of players. Running totals and rows for missing dates are computed from that histogram.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_add, desc, expr, product

from ebbtide.config import Period, SampleRules
from ebbtide.functions.dates import (
    date_literal,
    lookback_day_number,
    days_between,
    within,
)
from ebbtide.functions.sketches import distinct_estimate, distinct_sketch
from ebbtide.operators.activity import client_sessions, daily_match_totals, login_days
from ebbtide.operators.cohorts import churn_label_expr, select_project_accounts
from ebbtide.operators.lookback import lookback_period
from ebbtide.schemas import ANCHOR, DAY, KEY, LABEL

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def churn_rate_by_segment(accounts: DataFrame, rules: SampleRules) -> DataFrame:
    """Compute the churn rate by country, first login year and payer status; subtotals are marked 'ALL'."""
    dimensions = {
        "country": "coalesce(nullif(lower(trim(reg_country_name)), ''), 'unknown')",
        "first_year": "coalesce(string(year(login_first_ts)), 'unknown')",
        "payer": f"IF(donate_first_ts < {date_literal(rules.window.start)}, 'yes', 'no')",
    }
    columns = [
        f"{sql} AS {name}"
        for name, sql in {**dimensions, LABEL: churn_label_expr(rules)}.items()
    ]
    segments = (
        select_project_accounts(accounts, *columns, project=rules.project)
        .filter(f"{LABEL} IS NOT NULL")
        .groupBy(*dimensions)
        .agg(count("*").alias("players"), F.sum(LABEL).alias("churned"))
    )
    return (
        segments.cube(*dimensions)
        .agg(F.sum("players").alias("players"), F.sum("churned").alias("churned"))
        .fillna("ALL")
        .selectExpr("*", "churned / players AS churn_rate")
    )


def activity_before_anchor(
    sample: DataFrame, match_log: DataFrame, anchor_period: Period, num_days: int
) -> DataFrame:
    """Aggregate the sampled players' match activity by label and lookback day, up to ``num_days``."""
    daily_totals = daily_match_totals(
        match_log, lookback_period(anchor_period, [(1, num_days)])
    )
    activity = (
        daily_totals.withColumn(KEY, expr(f"string({KEY})"))
        .join(sample, KEY)
        .groupBy(LABEL, expr(f"{lookback_day_number(DAY, ANCHOR)} AS day_num"))
        .agg(
            count("*").alias("active_players"),
            *[
                F.sum(name).alias(name)
                for name in ("matches", "matches_left", "seconds")
            ],
        )
    )
    cohort_sizes = sample.groupBy(LABEL).agg(count("*").alias("players"))
    return (
        cohort_sizes.selectExpr(
            LABEL, f"explode(sequence(1, {num_days})) AS day_num", "players"
        )
        .join(activity, [LABEL, "day_num"], "left")
        .fillna(0)
        .selectExpr("* EXCEPT (seconds)", "seconds / players AS seconds_per_player")
    )


def weekly_retention(
    accounts: DataFrame, login_log: DataFrame, period: Period
) -> DataFrame:
    """Compute retention for each weekly cohort of new players, from its first week to the end of the period."""
    if period.start.weekday() or period.end.weekday():
        raise ValueError("the period must start and end on a Monday")

    def week_start_expr(time_col: str) -> str:
        return f"date_sub(date({time_col}), weekday(date({time_col})))"

    new_players = select_project_accounts(
        accounts.filter(within("login_first_ts", period)),
        f"{week_start_expr('login_first_ts')} AS cohort_week",
    )
    active_counts = (
        login_days(login_log, period)
        .selectExpr(KEY, f"{week_start_expr(DAY)} AS week")
        .distinct()
        .join(new_players, KEY)
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("active_players"))
    )
    last_week_no = f"int(datediff({date_literal(period.last_day)}, cohort_week) DIV 7)"
    return (
        new_players.groupBy("cohort_week")
        .agg(count("*").alias("players"))
        .selectExpr(
            "cohort_week", f"explode(sequence(0, {last_week_no})) AS week_no", "players"
        )
        .join(active_counts, ["cohort_week", "week_no"], "left")
        .fillna(0)
        .selectExpr("*", "active_players / players AS retention")
    )


def survival_curves(accounts: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute Kaplan-Meier curves for payers and non-payers, censoring players active on or after ``cutoff_date``."""
    lifetimes = select_project_accounts(
        accounts.filter("login_first_ts <= login_last_ts"),
        "donate_first_ts IS NOT NULL AS is_payer",
        f"{days_between('login_first_ts', 'login_last_ts')} AS lifetime_days",
        f"login_last_ts < {date_literal(cutoff_date)} AS has_left",
    )
    histogram = lifetimes.groupBy("is_payer", "lifetime_days").agg(
        expr("count_if(has_left) AS churned"),
        expr("count_if(NOT has_left) AS censored"),
    )
    segment_window = Window.partitionBy("is_payer")
    at_risk = expr("sum(churned + censored)").over(
        segment_window.orderBy(desc("lifetime_days"))
    )
    survival = product(expr("1 - churned / at_risk")).over(
        segment_window.orderBy("lifetime_days")
    )
    return histogram.withColumn("at_risk", at_risk).select(
        "is_payer",
        "lifetime_days",
        "at_risk",
        "churned",
        "censored",
        survival.alias("survival"),
    )


def compute_login_gaps(login_dates: DataFrame) -> DataFrame:
    """Pair each distinct login date (``last_login_dt``) with the player's next one (``return_dt``), if any."""
    return login_dates.distinct().selectExpr(
        KEY,
        f"{DAY} AS last_login_dt",
        f"lead({DAY}) OVER (PARTITION BY {KEY} ORDER BY {DAY}) AS return_dt",
    )


def return_after_absence(
    login_log: DataFrame, period: Period, max_idle_days: int
) -> DataFrame:
    """For each length up to ``max_idle_days``, count absences at least that long and how many end in a return."""
    idle_days_expr = (
        f"datediff(coalesce(return_dt, {date_literal(period.end)}), last_login_dt) - 1"
    )
    histogram = (
        compute_login_gaps(login_days(login_log, period))
        .selectExpr(
            KEY, "return_dt", f"least({idle_days_expr}, {max_idle_days}) AS length"
        )
        .filter("length > 0")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {KEY} ORDER BY length DESC) = 1 AS is_longest",
        )
        .groupBy("length")
        .agg(count("*"), count("return_dt"), count_if("is_longest"))
        .toDF("length", "absences", "returned", "players")
    )
    padding_df = histogram.sparkSession.sql(f"VALUES ({max_idle_days}, 0L, 0L, 0L)")
    return (
        histogram.union(padding_df)
        .selectExpr("*", "explode(sequence(1, length)) AS idle_days")
        .groupBy("idle_days")
        .agg(*[F.sum(name).alias(name) for name in ("absences", "returned", "players")])
        .selectExpr("*", "try_divide(returned, absences) AS return_rate")
    )


def rolling_active_players(login_log: DataFrame, period: Period) -> DataFrame:
    """Return exact daily session counts and approximate distinct players over the trailing 1, 7 and 30 days.

    One sketch is built per day; the longer windows merge the daily sketches.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    scan_period = Period(period.start - timedelta(days=max_window_days - 1), period.end)
    daily_stats = (
        client_sessions(login_log, scan_period)
        .groupBy(DAY)
        .agg(count("*").alias("sessions"), expr(f"{distinct_sketch(KEY)} AS players"))
        .selectExpr("*", f"explode(sequence(0, {max_window_days - 1})) AS age")
        .withColumn(DAY, date_add(DAY, "age"))
        .filter(within(DAY, period))
    )
    date_spine = login_log.sparkSession.sql(
        f"SELECT explode(sequence({date_literal(period.start)}, {date_literal(period.last_day)})) AS {DAY}"
    )
    active_count_exprs = [
        expr(
            f"{distinct_estimate(f'IF(age < {window_days}, players, NULL)')} AS active_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    ]
    return (
        daily_stats.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(DAY)
        .agg(expr("sum(IF(age = 0, sessions, 0)) AS sessions"), *active_count_exprs)
    )
