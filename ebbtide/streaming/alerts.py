"""Churn alerts for inactive players, resolved when they log in again."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import IDLE_DAYS, OPEN_PERIOD, Period, current_day
from ebbtide.functions.dates import date_literal
from ebbtide.operators.activity import login_days
from ebbtide.schemas import DAY, KEY, parse_schema
from ebbtide.sources import files
from ebbtide.streaming.base import StreamSettings
from ebbtide.streaming.player_tables import PlayerTableStream


def yesterday() -> date:
    return current_day() - timedelta(days=1)


class InactivityAlertStream(PlayerTableStream):
    """Emits one alert per login day that is followed by ``idle_days`` days without a login.

    The state holds each player's distinct login days in the period. These determine the stored inactivity
    gaps: past gaps that reached the threshold, plus the ongoing one. A late-arriving login can correct or
    retract a gap. The last completed day is also stored, and a gap becomes an alert once that day reaches its
    ``alert_dt``. Alerts therefore fire without new events, and each batch writes only the players it changed.
    """

    name = "alerts"
    schema = parse_schema(
        "user_id string, last_login_dt date, alert_dt date, return_dt date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: StreamSettings = StreamSettings(),
        period: Period = OPEN_PERIOD,
        idle_days: int = IDLE_DAYS,
    ):
        super().__init__(spark, folder, settings)
        self.period = period
        self.idle_days = idle_days
        self._clock_dir = f"{self.path}.clock"

    def start(
        self, login_log: DataFrame, clock: Callable[[], date] = yesterday
    ) -> StreamingQuery:
        """Start the query. ``clock`` returns the last completed day and is called at startup and after each batch."""

        def process_batch(batch_id: int, players_df: DataFrame) -> None:
            self._table.upsert(batch_id, self._long_or_open_absences(players_df))
            self._close(clock())

        self._close(clock())
        sorted_days = sort_array(collect_set(DAY)).alias("days")
        return self._for_each_update(
            login_days(login_log, self.period).groupBy(KEY).agg(sorted_days),
            process_batch,
        )

    def read(self) -> DataFrame:
        closed_day = max(
            files.list_folder(self.spark, self._clock_dir), default=str(date.min)
        )
        return self._table.rows().filter(
            f"alert_dt <= {date_literal(date.fromisoformat(closed_day))}"
        )

    def _long_or_open_absences(self, players_df: DataFrame) -> DataFrame:
        return (
            players_df.selectExpr("*", "posexplode(days) AS (place, last_login_dt)")
            .selectExpr(
                KEY,
                "last_login_dt",
                f"date_add(last_login_dt, {self.idle_days}) AS alert_dt",
                "get(days, place + 1) AS return_dt",
            )
            .filter("return_dt IS NULL OR return_dt > alert_dt")
        )

    def _close(self, day: date) -> None:
        files.touch(self.spark, f"{self._clock_dir}/{min(day, self.period.last_day)}")
