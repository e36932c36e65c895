"""Maintenance of the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ebbtide.config import GAME_PROJECT, Period, SampleRules
from ebbtide.operators.activity import filter_player_events
from ebbtide.operators.cohorts import COHORT_NAME_EXPR, label_cohorts
from ebbtide.schemas import ANCHOR, KEY, WAREHOUSE, conform_to_schema


def merge_logins(
    accounts_df: DataFrame,
    login_log: DataFrame,
    period: Period,
    project_id: int = GAME_PROJECT,
) -> DataFrame:
    """Upsert the period's logins into the project's accounts, extending the first and last login timestamps.

    ``accounts_df`` must be deduplicated. An account is inserted for each player who logged in without one.
    ``merge_action`` records the outcome for each row. The merge is idempotent.
    """
    logins_df = (
        filter_player_events(login_log, period, "login_ts")
        .groupBy(KEY)
        .agg(
            F.min("login_ts").alias("first_seen"), F.max("login_ts").alias("last_seen")
        )
        .withColumn("project_id", lit(project_id))
    )
    joined_df = accounts_df.withColumn("is_stored", lit(True)).join(
        logins_df, [KEY, "project_id"], "full"
    )
    first_login = "least(login_first_ts, first_seen)"
    last_login = "greatest(login_last_ts, last_seen)"
    action = f"""CASE WHEN is_stored IS NULL THEN 'inserted'
                      WHEN {first_login} <=> login_first_ts AND {last_login} <=> login_last_ts THEN 'unchanged'
                      ELSE 'updated' END"""
    merged_df = joined_df.withColumns(
        {
            "login_first_ts": expr(first_login),
            "login_last_ts": expr(last_login),
            "merge_action": expr(action),
        }
    )
    return conform_to_schema(
        merged_df, {**WAREHOUSE["accounts"], "merge_action": "string"}
    )


def count_label_changes(
    accounts_df: DataFrame, login_log: DataFrame, period: Period, rules: SampleRules
) -> DataFrame:
    """Count players and changed anchor dates, grouped by cohort before and after :func:`merge_logins`."""

    def get_cohorts(df: DataFrame, prefix: str) -> DataFrame:
        return label_cohorts(df, rules).selectExpr(
            KEY, f"{COHORT_NAME_EXPR} AS {prefix}_cohort", f"{ANCHOR} AS {prefix}_dt"
        )

    merged_df = merge_logins(accounts_df.distinct(), login_log, period, rules.project)
    return (
        get_cohorts(merged_df, "merged")
        .join(get_cohorts(accounts_df, "stored"), KEY, "left")
        .fillna("no_account", ["stored_cohort"])
        .groupBy("stored_cohort", "merged_cohort")
        .agg(
            count("*").alias("players"),
            expr("count_if(stored_dt != merged_dt) AS moved_anchors"),
        )
    )
