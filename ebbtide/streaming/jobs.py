"""Entry points for the streaming jobs, which read a landing folder and write a table under ``out_dir``.

Without an ``interval``, a job processes the files that arrived since its last run and returns the current table.
With one, such as '10 minutes', it runs until stopped. The period is open-ended by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import OPEN_PERIOD, TRAINING_WINDOW, Period
from ebbtide.schemas import UNLABELLED_DATASET, WAREHOUSE
from ebbtide.sources.staging import StagingArea
from ebbtide.streaming.alerts import InactivityAlertStream, yesterday
from ebbtide.streaming.base import StreamSettings
from ebbtide.streaming.daily_tables import (
    AbuserStream,
    LoginStream,
    MatchStream,
    PingStream,
)
from ebbtide.streaming.deliveries import DeliveryStream
from ebbtide.streaming.features import LookbackStream
from ebbtide.streaming.player_tables import PersonalRecordStream, SpendStream
from ebbtide.streaming.scoring import ScoreStream


def follow_logins(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    period: Period = OPEN_PERIOD,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update daily session and disconnect counts from incoming login log files."""
    job = LoginStream(spark, out_dir, settings, period)
    job.start(job.landed_rows(landing_dir, WAREHOUSE["login_log"])).awaitTermination()
    return job.read()


def follow_pings(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    period: Period = OPEN_PERIOD,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update daily mean pings from incoming ping log files."""
    job = PingStream(spark, out_dir, settings, period)
    job.start(job.landed_rows(landing_dir, WAREHOUSE["ping_log"])).awaitTermination()
    return job.read()


def follow_match_stats(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    period: Period = OPEN_PERIOD,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update daily match statistics from incoming match log files."""
    job = MatchStream(spark, out_dir, settings, period)
    job.start(job.landed_rows(landing_dir, WAREHOUSE["match_log"])).awaitTermination()
    return job.read()


def follow_abuser_sessions(
    spark: SparkSession,
    matches_dir: str,
    reports_dir: str,
    out_dir: str,
    *,
    period: Period = OPEN_PERIOD,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update daily counts of matches with reported players from incoming matches and complaints."""
    job = AbuserStream(spark, out_dir, settings, period)
    matches_df = job.landed_rows(matches_dir, WAREHOUSE["match_log"])
    reports_df = job.landed_rows(reports_dir, WAREHOUSE["report_log"])
    job.start(job.combine(matches_df, reports_df)).awaitTermination()
    return job.read()


def follow_spend(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    before: date = OPEN_PERIOD.end,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update each player's lifetime spend from incoming payment log files."""
    job = SpendStream(spark, out_dir, settings)
    job.start(
        job.landed_rows(landing_dir, WAREHOUSE["payment_log"]), before
    ).awaitTermination()
    return job.read()


def follow_personal_records(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain one current personal record per player from incoming record versions."""
    job = PersonalRecordStream(spark, out_dir, settings)
    job.start(
        job.landed_rows(landing_dir, WAREHOUSE["personal_records"])
    ).awaitTermination()
    return job.read()


def follow_match_features(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    out_dir: str,
    *,
    window: Period = TRAINING_WINDOW,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update lookback match features for the staged sample of a churn window."""
    job = LookbackStream(spark, out_dir, settings, window)
    sample_df = StagingArea(spark, staging_dir).read("sample")
    job.start(
        job.landed_rows(landing_dir, WAREHOUSE["match_log"]), sample_df
    ).awaitTermination()
    return job.read()


def follow_inactivity(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    period: Period = OPEN_PERIOD,
    closed_day: date | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update churn alerts from incoming logins, as of ``closed_day`` (yesterday by default)."""
    job = InactivityAlertStream(spark, out_dir, settings, period)
    logins_df = job.landed_rows(landing_dir, WAREHOUSE["login_log"])
    job.start(logins_df, clock=lambda: closed_day or yesterday()).awaitTermination()
    return job.read()


def follow_deliveries(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Ingest incoming CSV files into typed tables exactly once, and return a summary of the stored data."""
    job = DeliveryStream(spark, out_dir, settings)
    job.start(landing_dir).awaitTermination()
    return job.summary()


def follow_players_to_score(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    out_dir: str,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score incoming feature rows with a saved model."""
    job = ScoreStream(spark, out_dir, settings)
    job.start(
        job.landed_rows(landing_dir, UNLABELLED_DATASET), model_dir
    ).awaitTermination()
    return job.read()
