"""Log-structured tables where each batch appends its own folder, so write cost does not grow with history.

A *segment* ``<first>-<last>`` holds that range of batches, sorted by key, and is visible once fully written.
The newest segments are compacted into one when they grow large relative to the preceding segment, so a row is
rewritten only a logarithmic number of times. Nothing is deleted: readers ignore superseded segments, and
:meth:`SegmentLog.superseded` lists them for external cleanup. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from ebbtide.operators.joins import lookup_join
from ebbtide.schemas import KEY, Schema, conform_to_schema, to_ddl
from ebbtide.session import checkpoint, create_small_dataframe
from ebbtide.sources import files
from ebbtide.sources.tables import store_table

SEGMENTS_PER_MERGE = 8

# Maximum number of keys to push down as an IN filter. Larger key sets use a min/max range filter.
_MAX_LISTED_KEYS = 1_000


class Segment(NamedTuple):
    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"


class SegmentLog:
    """An append-only table with lookups by ``key``. Batch IDs must be increasing."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it has already been written, and compact segments if needed."""
        segments = self._segments()
        if segments and segments[-1].last >= batch_id:
            return
        self._write(Segment(batch_id, batch_id), df)
        to_compact = [Segment(batch_id, batch_id)]
        total_size = files.size(self.spark, f"{self.path}/{to_compact[0]}")
        while (
            segments
            and (size := files.size(self.spark, f"{self.path}/{segments[-1]}"))
            <= 2 * total_size
        ):
            to_compact.append(segments.pop())
            total_size += size
        if len(to_compact) >= SEGMENTS_PER_MERGE:
            self._write(
                Segment(to_compact[-1].first, batch_id),
                self._merged(self._read(to_compact)),
            )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Join the stored rows to a narrow DataFrame on the key. The scan skips Parquet pages of other keys."""
        keys_df = checkpoint(keys_df)
        return lookup_join(self.around(keys_df), keys_df, self.key)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the given keys, possibly including other keys within their range."""
        keys = [
            key
            for (key,) in keys_df.select(self.key).limit(_MAX_LISTED_KEYS + 1).collect()
        ]
        if len(keys) <= _MAX_LISTED_KEYS:
            return self._read(self._segments()).filter(col(self.key).isin(keys))
        min_key, max_key = keys_df.agg(F.min(self.key), F.max(self.key)).first()
        return self._read(self._segments()).filter(
            col(self.key).between(min_key, max_key)
        )

    def superseded(self) -> list[str]:
        """Return the paths of segments that have been compacted into another segment."""
        active = self._segments()
        obsolete = [
            seg
            for seg in self._listed()
            if seg not in active and active and seg.last <= active[-1].last
        ]
        return [f"{self.path}/{segment}" for segment in obsolete]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def _listed(self) -> list[Segment]:
        return [
            Segment(*map(int, name.split("-")))
            for name in files.list_folder(self.spark, self.path)
        ]

    def _segments(self) -> list[Segment]:
        """Return the complete segments that have not been superseded, oldest first."""
        active: list[Segment] = []
        for segment in sorted(
            self._listed(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_covered = active and segment.last <= active[-1].last
            if not is_covered and files.is_complete(
                self.spark, f"{self.path}/{segment}"
            ):
                active.append(segment)
        return active

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.spark, [], to_ddl(self.schema))
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *[f"{self.path}/{segment}" for segment in segments]
        )

    def _write(self, segment: Segment, df: DataFrame) -> None:
        """Write a segment sorted by key, rebalancing to avoid small files and split hot keys across files."""
        sorted_df = (
            conform_to_schema(df, self.schema)
            .hint("rebalance", self.key)
            .sortWithinPartitions(self.key)
        )
        store_table(sorted_df, self.path, str(segment))


class PlayerTable(SegmentLog):
    """A table with upserts by player: reads return the rows from each player's latest batch."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, {**schema, "batch": "bigint"}, KEY)

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Replace all stored rows for the players in ``updates_df``, inserting any new players."""
        self.append(batch_id, updates_df.withColumn("batch", lit(batch_id)))

    def rows(self) -> DataFrame:
        return self._merged(self._read(self._segments())).drop("batch")

    def _merged(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(Window.partitionBy(KEY).orderBy(desc("batch")))
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
