"""Daily activity tables updated incrementally from event streams.

New events are appended to a ledger partitioned by day, and the affected days are re-aggregated with the
batch operator. Every aggregation ignores duplicates, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import OPEN_PERIOD, Period
from ebbtide.functions.dates import date_literal
from ebbtide.operators import abusers, activity
from ebbtide.operators.joins import find_hot_keys
from ebbtide.schemas import DAY, KEY, STAGING, WAREHOUSE, Schema, parse_schema
from ebbtide.session import checkpoint
from ebbtide.sources.segments import SegmentLog
from ebbtide.sources.tables import PartitionedTable
from ebbtide.streaming.base import StreamJob, StreamSettings

_COMPLAINT_SCHEMA = parse_schema("offender bigint, reporter bigint, since date")


class DailyTableStream(StreamJob, ABC):
    """Keeps the staging table ``name``, partitioned by day, in sync with an event ledger."""

    ledger_schema: Schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: StreamSettings = StreamSettings(),
        period: Period = OPEN_PERIOD,
    ):
        super().__init__(spark, folder, settings)
        self.period = period
        self._table = PartitionedTable(spark, self.path, STAGING[self.name], DAY)
        self._ledger = PartitionedTable(
            spark, f"{self.path}.ledger", self.ledger_schema, DAY
        )

    def start(self, event_log: DataFrame) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint."""
        return self._for_each_batch(event_log, self.take_in)

    def take_in(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process one micro-batch, reading and writing only the affected date partitions."""
        entries_df = self._work_table(
            "entries", self._ledger_entries(batch_id, batch_df)
        )
        affected_days = self._ledger.partitions_of(entries_df)
        if affected_days:
            self._ledger.append(entries_df)
            self._table.replace_partitions(
                self._roll_up(self._ledger.read(affected_days))
            )

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _ledger_entries(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the minimal records that must be stored in the ledger."""

    @abstractmethod
    def _roll_up(self, entries_df: DataFrame) -> DataFrame:
        """Aggregate full date partitions of the ledger into rows of the daily table."""


class LoginStream(DailyTableStream):
    """Daily session and disconnect counts from a login stream with duplicate and late events."""

    name = "logins"
    ledger_schema = parse_schema(
        "session_id bigint, user_id bigint, is_disconnect boolean, log_dt date"
    )

    def _ledger_entries(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        return activity.client_sessions(batch_df, self.period)

    def _roll_up(self, entries_df: DataFrame) -> DataFrame:
        return activity.aggregate_daily_sessions(entries_df.distinct())


class PingStream(DailyTableStream):
    """Daily mean ping to the nearest server. A session's probes may span multiple batches."""

    name = "pings"
    ledger_schema = parse_schema(
        "session_id bigint, user_id bigint, ping_ms int, log_dt date"
    )

    def _ledger_entries(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        return activity.min_ping_per_session(batch_df, self.period)

    def _roll_up(self, entries_df: DataFrame) -> DataFrame:
        return activity.daily_pings(entries_df, self.period)


class MatchStream(DailyTableStream):
    """Daily match statistics from a stream of match rows, deduplicated across batches."""

    name = "sessions"
    ledger_schema = WAREHOUSE["match_log"]

    def _ledger_entries(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        return activity.filter_player_events(batch_df, self.period).distinct()

    def _roll_up(self, entries_df: DataFrame) -> DataFrame:
        return activity.daily_match_stats(entries_df, self.period)


class AbuserStream(DailyTableStream):
    """Daily counts of matches with reported players, from the match and complaint streams.

    Late data in either stream can only increase the counts, so each batch re-evaluates just the matches it
    can affect and appends the exposed participants to the ledger. Lookups use three sorted history tables:
    participants by match, participants by player, and the earliest complaints by offender.
    """

    name = "abusers"
    ledger_schema = parse_schema("match_id bigint, user_id bigint, log_dt date")

    def combine(self, match_log: DataFrame, report_log: DataFrame) -> DataFrame:
        """Union both logs into a single input for :meth:`start`, so that they share a checkpoint."""
        complaints_df = abusers.get_valid_complaints(report_log, self.period)
        return abusers.get_match_participants(match_log).unionByName(
            complaints_df, allowMissingColumns=True
        )

    def _ledger_entries(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        new_participants_df = abusers.get_match_participants(batch_df)
        match_history = self._history("seats_by_match", "match_id")
        player_history = self._history("seats_by_player", KEY)
        match_history.append(batch_id, new_participants_df)
        player_history.append(batch_id, new_participants_df)

        # A new complaint matters only if it is among the offender's earliest, and only from its own date onward.
        complaint_history = self._history("complaints", "offender", _COMPLAINT_SCHEMA)
        incoming_df = checkpoint(
            abusers.get_earliest_complaints(batch_df.filter("offender IS NOT NULL"))
        )
        candidates_df = incoming_df.unionByName(
            complaint_history.lookup(incoming_df.select("offender").distinct())
        )
        new_earliest_df = checkpoint(
            abusers.get_earliest_complaints(candidates_df).join(
                incoming_df, incoming_df.columns, "left_semi"
            )
        )
        complaint_history.append(batch_id, new_earliest_df)

        offender_matches_df = player_history.lookup(
            new_earliest_df.selectExpr(f"offender AS {KEY}", "since")
        )
        batch_matches_df = new_participants_df.selectExpr(
            "match_id", f"{date_literal(self.period.start)} AS since"
        )
        affected_matches_df = (
            batch_matches_df.union(offender_matches_df.select("match_id", "since"))
            .groupBy("match_id")
            .agg(F.min("since").alias("affected_since"))
        )
        participants_df = self._work_table(
            "seats", match_history.lookup(affected_matches_df)
        )
        complaints_df = abusers.get_earliest_complaints(
            complaint_history.lookup(
                participants_df.selectExpr(f"{KEY} AS offender").distinct()
            )
        )
        hot_keys = find_hot_keys(participants_df, KEY, "match_id")
        exposed_df = abusers.find_exposed_participants(
            participants_df,
            complaints_df,
            self.period,
            hot_keys,
            partial(self._work_table, "charges"),
        )
        return (
            exposed_df.filter(f"{DAY} >= affected_since")
            .drop("affected_since")
            .distinct()
        )

    def _roll_up(self, entries_df: DataFrame) -> DataFrame:
        return abusers.count_exposures(entries_df)

    def _history(
        self, name: str, key: str, schema: Schema = ledger_schema
    ) -> SegmentLog:
        return SegmentLog(self.spark, f"{self.path}.{name}", schema, key)
