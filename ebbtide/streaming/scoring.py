"""Streaming churn scoring of player feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.cleaning import clean
from ebbtide.schemas import conform_to_schema, to_ddl, parse_schema
from ebbtide.sources.fitted import load_statistics
from ebbtide.streaming.base import StreamJob


class ScoreStream(StreamJob):
    """Appends a score and a prediction for every raw feature row, exactly once.

    Rows are cleaned with the statistics saved at training time, so a score does not depend on its micro-batch.
    """

    name = "player_scores"
    schema = parse_schema("user_id string, score double, prediction int")

    def start(self, raw_players: DataFrame, model_dir: str) -> StreamingQuery:
        """Load the model and its cleaning statistics, and start scoring the stream."""
        model = ChurnModel.load(self.spark, model_dir)
        scored_df = model.score(
            clean(raw_players, load_statistics(self.spark, model_dir))
        )
        return (
            self._writer(conform_to_schema(scored_df, self.schema))
            .format("parquet")
            .start(self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)
