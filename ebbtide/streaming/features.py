"""Lookback match features for a fixed sample, updated incrementally as match rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import LOOKBACK_WINDOWS, TRAINING_WINDOW, Period, Windows
from ebbtide.functions.dates import lookback_day_number
from ebbtide.operators.activity import daily_match_stats, filter_player_events
from ebbtide.operators.joins import lookup_join
from ebbtide.operators.lookback import lookback_period, window_means
from ebbtide.schemas import ANCHOR, DAY, KEY, STAGING, WAREHOUSE
from ebbtide.sources.segments import PlayerTable, SegmentLog
from ebbtide.streaming.base import StreamJob, StreamSettings


class LookbackStream(StreamJob):
    """Maintains one feature row per player for a sample whose anchor dates fall within ``anchor_period``.

    Only match rows within a sampled player's lookback windows are stored, sorted by player. Each batch looks
    up the history of the players with new matches, recomputes their features and upserts the results.
    """

    name = "match_features"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: StreamSettings = StreamSettings(),
        anchor_period: Period = TRAINING_WINDOW,
        windows: Windows = LOOKBACK_WINDOWS,
    ):
        super().__init__(spark, folder, settings)
        self.windows = windows
        metrics = [name for name in STAGING["sessions"] if name not in (DAY, KEY)]
        self.features = [
            f"{metric}_{i}" for metric in metrics for i in range(1, len(windows) + 1)
        ]
        schema = {KEY: "string", **dict.fromkeys(self.features, "double")}
        self._table = PlayerTable(spark, self.path, schema)
        self._matches = SegmentLog(
            spark, f"{self.path}.matches", WAREHOUSE["match_log"], KEY
        )
        self._period = lookback_period(anchor_period, windows)

    def start(self, match_log: DataFrame, sample_df: DataFrame) -> StreamingQuery:
        """Start the query. ``sample_df`` must be a stored table that does not change between restarts."""
        # Batch 0 seeds the table with the sample, so streaming batch IDs are offset by one.
        self._table.upsert(
            0, sample_df.selectExpr(KEY, *[f"NULL AS {name}" for name in self.features])
        )
        return self._for_each_batch(
            match_log,
            lambda batch_id, batch_df: self._store(batch_id, batch_df, sample_df),
        )

    def read(self) -> DataFrame:
        return self._table.rows()

    def _store(self, batch_id: int, batch_df: DataFrame, sample_df: DataFrame) -> None:
        anchors_df = sample_df.selectExpr(f"bigint({KEY}) AS {KEY}", ANCHOR)
        in_lookback = f"{lookback_day_number(DAY, ANCHOR)} BETWEEN 1 AND {max(last for _, last in self.windows)}"
        new_matches_df = self._work_table(
            "news",
            lookup_join(
                filter_player_events(batch_df, self._period), anchors_df, KEY
            ).filter(in_lookback),
        )
        self._matches.append(batch_id, new_matches_df)
        affected_players_df = new_matches_df.selectExpr(
            f"string({KEY}) AS {KEY}", ANCHOR
        ).distinct()
        daily_df = daily_match_stats(
            self._matches.lookup(new_matches_df.select(KEY).distinct()), self._period
        )
        self._table.upsert(
            batch_id + 1,
            self._work_table(
                "features", window_means(affected_players_df, daily_df, self.windows)
            ),
        )
