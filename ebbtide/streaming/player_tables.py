"""Per-player tables maintained by streaming aggregations.

Spark's state store holds each player's running aggregate and emits the rows updated in each micro-batch. Those rows
are upserted into a table, with each batch writing only its own changes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import OPEN_PERIOD
from ebbtide.operators.activity import lifetime_spend
from ebbtide.operators.profiles import parse_records, deduplicate_records
from ebbtide.schemas import KEY, Schema, parse_schema
from ebbtide.session import checkpoint
from ebbtide.sources.segments import PlayerTable
from ebbtide.streaming.base import StreamJob, StreamSettings


class PlayerTableStream(StreamJob):
    """Base class for streams that maintain the per-player table defined by ``name`` and ``schema``."""

    schema: Schema

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: StreamSettings = StreamSettings(),
    ):
        super().__init__(spark, base_dir, settings)
        self._table = PlayerTable(spark, self.path, self.schema)

    def read(self) -> DataFrame:
        return self._table.rows()

    def _for_each_update(
        self, agg_df: DataFrame, write_batch: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        # Evaluating a batch commits its state. Checkpoint so that happens exactly once, even with nothing to write.
        return self._for_each_batch(
            agg_df,
            lambda batch_id, updates_df: write_batch(batch_id, checkpoint(updates_df)),
        )


class SpendStream(PlayerTableStream):
    """Maintains each player's lifetime spend and first and last payment dates."""

    name = "spend_totals"
    schema = parse_schema(
        "user_id string, donate_total double, trans_amt bigint, first_pay_dt date, last_pay_dt date"
    )

    def start(
        self, payment_log: DataFrame, cutoff_date: date = OPEN_PERIOD.end
    ) -> StreamingQuery:
        """Start aggregating payments dated before ``cutoff_date``."""
        return self._for_each_update(
            lifetime_spend(payment_log, cutoff_date), self._table.upsert
        )


class PersonalRecordStream(PlayerTableStream):
    """Maintains each player's current personal record, deduplicating versions that may arrive out of order."""

    name = "personal_records"
    schema = parse_schema(
        "user_id string, created timestamp_ntz, birth_date date, gender string, phone string"
    )

    def start(self, personal_records: DataFrame) -> StreamingQuery:
        return self._for_each_update(
            deduplicate_records(parse_records(personal_records), KEY),
            self._table.upsert,
        )
