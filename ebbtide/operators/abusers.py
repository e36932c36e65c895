"""Matches that a player shared with someone whom others had reported.

A match counts for player U on day D if it includes another player reported by anyone other than U on or
before D. A self-join on the match would be quadratic, so each match is aggregated to one row instead. Its
earliest complaint applies to every player except that complaint's reporter and offender. For each of
those two, the row stores the date of the earliest complaint that does not involve them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from ebbtide.config import Period
from ebbtide.functions.dates import date_literal, within
from ebbtide.operators.activity import aggregate_by_player_day
from ebbtide.operators.joins import (
    HotKeys,
    repartition_by_size,
    profile_keys,
    unique_key_join,
)
from ebbtide.schemas import DAY, KEY, STAGING, conform_to_schema
from ebbtide.session import scratch_table


def get_match_participants(match_log: DataFrame) -> DataFrame:
    """Return each participant's match, player id and day. Rows with a null day are kept as proof of participation."""
    return match_log.filter(f"{KEY} IS NOT NULL").select("match_id", KEY, DAY)


def get_valid_complaints(report_log: DataFrame, period: Period) -> DataFrame:
    """Return complaints filed at any time before the period's end, as ``offender``, ``reporter`` and ``since``."""
    complaints_df = report_log.selectExpr(
        "reported_user_id AS offender", f"{KEY} AS reporter", f"{DAY} AS since"
    )
    return complaints_df.filter(
        f"offender IS NOT NULL AND reporter IS NOT NULL AND since < {date_literal(period.end)}"
    )


def get_earliest_complaints(complaints_df: DataFrame) -> DataFrame:
    """Return the first complaints of each offender's two earliest reporters.

    Any player matched with the offender is at most one of the two, so later complaints cannot affect the result.
    """
    earliest_df = complaints_df.groupBy("offender", "reporter").agg(
        F.min("since").alias("since")
    )
    reporter_rank = row_number().over(
        Window.partitionBy("offender").orderBy("since", "reporter")
    )
    return (
        earliest_df.withColumn("place", reporter_rank)
        .filter("place <= 2")
        .drop("place")
    )


def find_exposed_participants(
    participants_df: DataFrame,
    earliest_complaints_df: DataFrame,
    period: Period,
    hot_keys: Mapping[str, HotKeys],
    materialize: Callable[[DataFrame], DataFrame] = scratch_table,
    size: int = 0,
) -> DataFrame:
    """Return the period's participants whose match included another player already reported by someone else.

    ``hot_keys`` holds the skewed player and match ids. The offenders' rows are read twice, so they go through
    ``materialize``. ``size``, the participant row count if known, is used to limit the rows per join task.
    """
    # Exposure starts at `since`, or at `second_since` for the offender's first reporter.
    offenders_df = earliest_complaints_df.groupBy("offender").agg(
        expr("min(struct(since, reporter)).reporter AS reporter"),
        F.min("since").alias("since"),
        expr("IF(count(*) > 1, max(since), NULL) AS second_since"),
    )
    players_df = participants_df.selectExpr("match_id", f"{KEY} AS offender")
    match_offenders_df = materialize(
        unique_key_join(players_df, offenders_df, "offender", hot_keys[KEY], size)
    )
    matches_df = _summarise_matches(
        match_offenders_df,
        hot_keys["match_id"],
        match_offenders_df.count() if size else 0,
    )
    exposed_since = (
        f"CASE {KEY} WHEN first_offender THEN since_for_offender "
        "WHEN first_reporter THEN since_for_reporter ELSE first_since END"
    )
    return (
        unique_key_join(
            participants_df.filter(within(DAY, period)),
            matches_df,
            "match_id",
            hot_keys["match_id"],
            size,
        )
        .filter(f"{DAY} >= {exposed_since}")
        .select(*participants_df.columns)
    )


def count_exposures(exposed_df: DataFrame) -> DataFrame:
    """Count distinct matches per player and day in the output of :func:`find_exposed_participants`."""
    counts_df = aggregate_by_player_day(
        exposed_df, sess_with_abusers_amt="count(DISTINCT match_id)"
    )
    return conform_to_schema(counts_df, STAGING["abusers"])


def daily_abuser_sessions(
    match_log: DataFrame, report_log: DataFrame, period: Period
) -> DataFrame:
    """Count matches shared with a reported player, per player and day. Scans the match log three times.

    Another participant's row may have any date, but its match id falls within the period's id range. When
    ids increase over time, filtering on that range lets the scans skip the rest of the history.
    """
    complaints_df = get_earliest_complaints(get_valid_complaints(report_log, period))
    participants_df = get_match_participants(match_log)
    profiles = profile_keys(
        participants_df.filter(within(DAY, period)), KEY, "match_id"
    )
    in_range_df = participants_df.filter(
        col("match_id").between(
            profiles["match_id"].least, profiles["match_id"].greatest
        )
    )
    hot_keys = {name: profile.hot for name, profile in profiles.items()}
    return count_exposures(
        find_exposed_participants(
            in_range_df, complaints_df, period, hot_keys, size=profiles[KEY].rows
        )
    )


def _summarise_matches(
    match_offenders_df: DataFrame, hot_matches: HotKeys, size: int
) -> DataFrame:
    # Repartition first: min(struct) is sort-based, and one file holds too many of these narrow rows for a task to sort.
    partition_cols = ["match_id", "offender"] if hot_matches else ["match_id"]
    earliest_df = (
        repartition_by_size(match_offenders_df, size, *partition_cols)
        .groupBy("match_id")
        .agg(expr("min(struct(since, offender, reporter)) AS charge"))
        .selectExpr(
            "match_id",
            "charge.since AS first_since",
            "charge.offender AS first_offender",
            "charge.reporter AS first_reporter",
        )
    )

    def exposed_since_expr(player_col: str) -> str:
        return f"min(CASE {player_col} WHEN offender THEN NULL WHEN reporter THEN second_since ELSE since END)"

    return (
        unique_key_join(match_offenders_df, earliest_df, "match_id", hot_matches, size)
        .groupBy(*earliest_df.columns)
        .agg(
            expr(f"{exposed_since_expr('first_offender')} AS since_for_offender"),
            expr(f"{exposed_since_expr('first_reporter')} AS since_for_reporter"),
        )
    )
