"""Churned and retained cohorts, with each player's anchor date, level and spend.

The anchor is the reference date for a player's feature lookback windows. For a churned player it is the last
login date. Retained players have no churn date, so they get a deterministic random date in the same window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ebbtide.config import GAME_PROJECT, Period, SampleRules
from ebbtide.functions.dates import date_literal, within
from ebbtide.functions.numbers import deterministic_uniform
from ebbtide.operators.activity import filter_game_payments
from ebbtide.operators.joins import count_and_repartition
from ebbtide.schemas import ANCHOR, KEY, LABEL, STAGING, conform_to_schema

COHORT_NAME_EXPR = (
    f"CASE {LABEL} WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' ELSE 'neither' END"
)


def select_project_accounts(
    accounts: DataFrame, *columns: str, project: int = GAME_PROJECT
) -> DataFrame:
    """Return the project's deduplicated accounts, with ``user_id`` and the given columns or SQL expressions."""
    return (
        accounts.filter(col("project_id") == project)
        .selectExpr(KEY, *columns)
        .distinct()
    )


def churn_label_expr(rules: SampleRules) -> str:
    """Build the SQL for an account's label: 1 if churned in the window, 0 if retained through it, else null."""
    margin = timedelta(days=rules.idle_days)
    return (
        f"CASE WHEN {within('login_last_ts', rules.window)} THEN 1 "
        f"WHEN login_first_ts < {date_literal(rules.window.start - margin)} "
        f"AND login_last_ts > {date_literal(rules.window.end + margin)} THEN 0 END"
    )


def label_cohorts(accounts: DataFrame, rules: SampleRules) -> DataFrame:
    """Assign each account a label and anchor date; both are null for players in neither cohort."""
    offset_expr = f"int(floor({rules.window.days - 1} * {deterministic_uniform(rules.seed, 'anchor', KEY)} + 0.5D))"
    anchor_expr = (
        f"CASE {LABEL} WHEN 1 THEN CAST(login_last_ts AS DATE) "
        f"WHEN 0 THEN date_add({date_literal(rules.window.start)}, {offset_expr}) END"
    )
    labelled_df = select_project_accounts(
        accounts,
        "login_last_ts",
        f"{churn_label_expr(rules)} AS {LABEL}",
        project=rules.project,
    )
    return labelled_df.selectExpr(KEY, LABEL, f"{anchor_expr} AS {ANCHOR}")


def daily_max_level(snapshots: DataFrame, period: Period) -> DataFrame:
    """Return the maximum character level per player and snapshot date."""
    period_snapshots = count_and_repartition(
        snapshots.filter(within("snap_dt", period)), "snap_dt", KEY
    )
    return period_snapshots.groupBy("snap_dt", KEY).agg(F.max("level").alias("level"))


def with_level_at_anchor(
    players: DataFrame, snapshots: DataFrame, anchor_period: Period
) -> DataFrame:
    """Add ``level`` on the exact anchor date and ``has_snapshot``, which is null if no snapshot matches."""
    levels = daily_max_level(snapshots, anchor_period).selectExpr(
        KEY, f"snap_dt AS {ANCHOR}", "level", "true AS has_snapshot"
    )
    return players.join(levels, [KEY, ANCHOR], "left")


def with_spend_to_date(
    players: DataFrame,
    payment_log: DataFrame,
    anchor_period: Period,
    projects: Sequence[int],
) -> DataFrame:
    """Add ``donate_total`` (spend up to and including the anchor date) and ``has_payment``.

    Payments before the earliest possible anchor are pre-aggregated to one row per player, so the join input
    has at most one row per player and anchor date, regardless of the length of the payment history.
    """
    daily_payments = (
        filter_game_payments(payment_log, projects)
        .filter(f"log_dt < {date_literal(anchor_period.end)}")
        .selectExpr(
            f"{KEY} AS payer_id",
            f"greatest(log_dt, {date_literal(anchor_period.start)}) AS paid_dt",
            "pay_amt",
        )
        .groupBy("payer_id", "paid_dt")
        .agg(F.sum("pay_amt").alias("paid"))
    )
    return (
        players.join(
            daily_payments, expr(f"payer_id = {KEY} AND paid_dt <= {ANCHOR}"), "left"
        )
        .groupBy(*players.columns)
        .agg(
            expr("coalesce(sum(paid), 0D) AS donate_total"),
            expr("count(paid_dt) > 0 AS has_payment"),
        )
    )


def build_labelled_sample(
    accounts: DataFrame,
    snapshots: DataFrame,
    payment_log: DataFrame,
    rules: SampleRules,
    *,
    keep_non_payers: bool = False,
) -> DataFrame:
    """Return one row per churned or retained payer whose level on the anchor date is in range.

    With ``keep_non_payers``, also include players who had not paid by that date and add a ``has_payment`` flag.
    """
    cohorts = label_cohorts(accounts, rules).filter(f"{LABEL} IS NOT NULL")
    players_with_level = with_level_at_anchor(cohorts, snapshots, rules.window).filter(
        _level_in_range_expr(rules)
    )
    players = with_spend_to_date(
        players_with_level, payment_log, rules.window, rules.billing_projects
    )
    if keep_non_payers:
        return conform_to_schema(
            players, {**STAGING["sample"], "has_payment": "boolean"}
        )
    return conform_to_schema(players.filter("has_payment"), STAGING["sample"])


def sample_funnel(
    accounts: DataFrame,
    snapshots: DataFrame,
    payment_log: DataFrame,
    rules: SampleRules,
) -> DataFrame:
    """Count the accounts in each cohort by the first sampling rule they fail."""
    players_with_level = with_level_at_anchor(
        label_cohorts(accounts, rules), snapshots, rules.window
    )
    players = with_spend_to_date(
        players_with_level, payment_log, rules.window, rules.billing_projects
    )
    outcomes = players.selectExpr(
        f"{COHORT_NAME_EXPR} AS cohort",
        f"""CASE WHEN {LABEL} IS NULL THEN 'no_cohort'
                 WHEN has_snapshot IS NULL THEN 'no_snapshot'
                 WHEN NOT has_payment THEN 'no_payment'
                 WHEN {_level_in_range_expr(rules)} THEN 'sampled'
                 ELSE 'bad_level' END AS outcome""",
    )
    return outcomes.groupBy("cohort", "outcome").agg(count("*").alias("players"))


def build_active_sample(
    accounts: DataFrame,
    snapshots: DataFrame,
    payment_log: DataFrame,
    period: Period,
    rules: SampleRules = SampleRules(),
) -> DataFrame:
    """Build an unlabelled sample of players whose last login is in the period, anchored on its last day."""
    return build_sample_at_anchor(
        accounts.filter(within("login_last_ts", period)),
        snapshots,
        payment_log,
        period.last_day,
        rules,
    )


def build_sample_at_anchor(
    accounts: DataFrame,
    snapshots: DataFrame,
    payment_log: DataFrame,
    anchor_date: date,
    rules: SampleRules,
) -> DataFrame:
    """Build an unlabelled sample of all given accounts in the project, with a shared anchor date.

    No players are filtered out: the latest known level is used, and non-payers have a spend of 0.
    """
    players = select_project_accounts(
        accounts, f"{date_literal(anchor_date)} AS {ANCHOR}", project=rules.project
    )
    levels = (
        snapshots.filter(
            f"level IS NOT NULL AND snap_dt <= {date_literal(anchor_date)}"
        ).groupBy(KEY)
        # Pack date and level into one numeric ordering key, since a struct would make Spark sort the whole table.
        .agg(expr(f"max_by(level, unix_date(snap_dt) * {2**32} + level) AS level"))
    )
    anchor_period = Period(anchor_date, anchor_date + timedelta(days=1))
    sample = with_spend_to_date(
        players.join(levels, KEY, "left"),
        payment_log,
        anchor_period,
        rules.billing_projects,
    )
    return conform_to_schema(
        sample,
        {name: dtype for name, dtype in STAGING["sample"].items() if name != LABEL},
    )


def _level_in_range_expr(rules: SampleRules) -> str:
    return f"level BETWEEN {rules.min_level} AND {rules.max_level}"
