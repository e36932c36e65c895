"""Player reports on churn, pre-churn activity and play groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    DATA_PERIOD,
    IDLE_SINCE,
    LOGGED_DAYS,
    LOGGED_WEEKS,
    Period,
    SampleRules,
)
from ebbtide.functions.text import string_list
from ebbtide.models.segments import (
    NUM_SEGMENTS,
    assign_segments,
    describe_segments,
    with_distance_to_centroid,
)
from ebbtide.operators import engagement, partners
from ebbtide.operators.cleaning import clean
from ebbtide.operators.scaling import z_scores
from ebbtide.plans.extract import extract_sample
from ebbtide.plans.preparation import read_raw_players
from ebbtide.schemas import get_base_metric
from ebbtide.session import checkpoint, resolve_run_folder
from ebbtide.sources.tables import store_table
from ebbtide.sources.warehouse import Warehouse, read_table


def churn_rate_by_segment(
    spark: SparkSession, data_dir: str, *, rules: SampleRules = SampleRules()
) -> DataFrame:
    """Compute the window's churn rate by country, first login year and payer status, with all subtotals."""
    return engagement.churn_rate_by_segment(
        read_table(spark, data_dir, "accounts"), rules
    )


def activity_before_anchor(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SampleRules = SampleRules(),
    days: int = 31,
) -> DataFrame:
    """Compare the daily activity of churned and retained players leading up to the anchor date."""
    warehouse = Warehouse(spark, data_dir)
    sample_df = checkpoint(extract_sample(warehouse, rules))
    return engagement.activity_before_anchor(
        sample_df, warehouse["match_log"], rules.window, days
    )


def weekly_retention(
    spark: SparkSession, data_dir: str, *, period: Period = LOGGED_WEEKS
) -> DataFrame:
    """Compute login retention in each subsequent week for weekly cohorts of new players."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.weekly_retention(
        warehouse["accounts"], warehouse["login_log"], period
    )


def player_survival(
    spark: SparkSession, data_dir: str, *, idle_since: date = IDLE_SINCE
) -> DataFrame:
    """Compute survival curves for payers and non-payers, treating active players as right-censored."""
    return engagement.survival_curves(
        read_table(spark, data_dir, "accounts"), idle_since
    )


def return_after_absence(
    spark: SparkSession, data_dir: str, *, period: Period = DATA_PERIOD, days: int = 90
) -> DataFrame:
    """Validate the churn rule by measuring how many absences reaching each length end in a return."""
    return engagement.return_after_absence(
        read_table(spark, data_dir, "login_log"), period, days
    )


def approx_rolling_active_players(
    spark: SparkSession, data_dir: str, *, period: Period = LOGGED_DAYS
) -> DataFrame:
    """Estimate daily, weekly and monthly active players (DAU, WAU, MAU) for each day."""
    return engagement.rolling_active_players(
        read_table(spark, data_dir, "login_log"), period
    )


def play_groups(
    spark: SparkSession, data_dir: str, *, idle_since: date = IDLE_SINCE
) -> DataFrame:
    """Find groups of players who regularly play together and count the churned members of each."""
    warehouse = Warehouse(spark, data_dir)
    return partners.find_play_groups(
        warehouse["match_log"], warehouse["accounts"], idle_since
    )


def player_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster players by activity and spend, writing each centroid, size and churn rate to the ``segments`` table."""
    cleaned_df = clean(read_raw_players(spark, data_dir))
    features = [name for name in cleaned_df.columns if get_base_metric(name)]
    assignments_df = assign_segments(z_scores(cleaned_df, features), features, segments)
    summary_df = checkpoint(describe_segments(assignments_df))
    centroid_expr = f"map_from_arrays(array({string_list(features)}), centre) AS centre"
    store_table(
        summary_df.selectExpr("* EXCEPT (centre)", centroid_expr),
        resolve_run_folder(spark, out_dir),
        "segments",
    )
    return with_distance_to_centroid(assignments_df, summary_df).drop("point")
