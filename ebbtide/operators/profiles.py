"""Derive static player attributes from accounts and versioned personal records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ebbtide.config import GAME_PROJECT
from ebbtide.functions.dates import age_in_years, compact_date, date_literal, day_gap
from ebbtide.operators.cohorts import select_project_accounts
from ebbtide.operators.joins import salted_join
from ebbtide.schemas import ANCHOR, KEY, PROFILE_FEATURES, STAGING, conform_to_schema

_RECORD_STRUCT = "struct(created, birth_date, gender, phone)"

# The preferred record sorts first: null timestamp, then latest, with ties broken by content (nulls last).
_RECORD_SORT_KEY = """struct(
    created IS NOT NULL, TIMESTAMP_NTZ'1970-01-01 00:00:00' - created,
    birth_date IS NULL, birth_date, gender IS NULL, gender, phone IS NULL, phone)"""


def parse_records(personal_records: DataFrame) -> DataFrame:
    """Convert ``account_id`` to the staging tables' join key and parse the birth date."""
    return personal_records.selectExpr(
        f"string(account_id) AS {KEY}",
        "created",
        f"{compact_date('dob')} AS birth_date",
        "gender",
        "phone",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each player's latest records by ``created``, including ties. A null timestamp counts as the latest."""
    return _filter_to_latest(records, _get_latest_timestamps(records)).select(
        *records.columns
    )


def deduplicate_records(records: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest record. Also supports streaming DataFrames."""
    latest = records.groupBy(*keys).agg(
        expr(f"min_by({_RECORD_STRUCT}, {_RECORD_SORT_KEY}) AS record")
    )
    return latest.select(*keys, "record.*")


def build_player_profiles(
    sample: DataFrame,
    accounts: DataFrame,
    personal_records: DataFrame,
    as_of: date,
    *,
    project: int = GAME_PROJECT,
    keep_ties: bool = True,
    null_phone_is_missing: bool = False,
) -> DataFrame:
    """Compute age, gender, lifecycle intervals and flags for sampled players, with or without a personal record.

    With ``keep_ties``, every record tied for latest produces a row; otherwise there is one row per player.
    An empty phone number always counts as missing; a null one does only if ``null_phone_is_missing`` is set.
    """
    players = (
        select_project_accounts(
            accounts,
            f"{day_gap('register_ts', 'login_first_ts')} AS days_between_reg_fl",
            f"{day_gap('login_first_ts', 'donate_first_ts')} AS days_between_fl_df",
            "int(return_ts IS NOT NULL) AS has_return_date",
            project=project,
        )
        .withColumn(KEY, expr(f"string({KEY})"))
        .join(sample, KEY, "left_semi")
    )
    records = parse_records(personal_records)
    if keep_ties:
        players = players.join(_get_latest_timestamps(records), KEY, "left")
        unmatched_players = players.filter("has_record IS NULL")
        joined = _filter_to_latest(records, players).unionByName(
            unmatched_players, allowMissingColumns=True
        )
    else:
        joined = players.join(deduplicate_records(records, KEY), KEY, "left")
    profiles = joined.selectExpr(
        "*",
        f"{age_in_years('birth_date', date_literal(as_of))} AS age",
        f"{_has_phone_expr(null_phone_is_missing)} AS has_phone_number",
    )
    return conform_to_schema(profiles, STAGING["profiles"])


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Keep one profile per player, taking the minimum feature struct so the result is deterministic."""
    deduplicated = profiles.groupBy(KEY).agg(
        F.min(struct(*PROFILE_FEATURES)).alias("profile")
    )
    return deduplicated.select(KEY, "profile.*")


def profile_at_anchor(sample: DataFrame, personal_records: DataFrame) -> DataFrame:
    """Return each sampled player's personal data as of their anchor date, using a point-in-time join.

    Records are first deduplicated to one per player and day, which limits the join fan-out for any player.
    """
    dated_records = parse_records(personal_records).filter("created IS NOT NULL")
    versions = deduplicate_records(
        dated_records.selectExpr("*", "date(created) AS filed_dt"), KEY, "filed_dt"
    )
    as_of_records = sample.select(KEY, ANCHOR).join(
        versions.withColumnRenamed(KEY, "owner"),
        expr(f"owner = {KEY} AND filed_dt <= {ANCHOR}"),
        "left",
    )
    return deduplicate_records(as_of_records, KEY, ANCHOR).selectExpr(
        KEY,
        ANCHOR,
        "created",
        f"{age_in_years('birth_date', ANCHOR)} AS age",
        "gender",
        f"{_has_phone_expr(null_is_missing=True)} AS has_phone_number",
    )


def _get_latest_timestamps(records: DataFrame) -> DataFrame:
    return records.groupBy(KEY).agg(
        expr("IF(bool_or(created IS NULL), NULL, max(created)) AS newest"),
        expr("true AS has_record"),
    )


def _filter_to_latest(records: DataFrame, latest_timestamps: DataFrame) -> DataFrame:
    # Use a salted join to avoid skew: a ranking window would send all of a player's tied records to one task.
    return salted_join(records, latest_timestamps, KEY).filter("created <=> newest")


def _has_phone_expr(null_is_missing: bool) -> str:
    return f"coalesce(int(phone != ''), {0 if null_is_missing else 1})"
