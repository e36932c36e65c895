"""Shared source, checkpoint and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from ebbtide.schemas import Schema, to_ddl
from ebbtide.sources.tables import store_table


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and rate limit settings for a stream.

    With an ``interval`` such as '10 minutes', the query runs until stopped. Without one, it processes all
    available data and terminates, which suits scheduled runs.
    """

    interval: str | None = None
    files_per_batch: int | None = None


class StreamJob:
    """Base class for jobs that own ``<folder>/<name>`` and checkpoint to ``<folder>/<name>.checkpoint``."""

    name: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: StreamSettings = StreamSettings(),
    ):
        self.spark = spark
        self.path = f"{folder}/{self.name}"
        self.work_dir = f"{self.path}.batch"
        self.settings = settings

    def landed_rows(self, landing_dir: str, schema: Schema) -> DataFrame:
        """Return a stream of the Parquet files arriving in ``landing_dir`` or its subfolders."""
        return self._reader().schema(to_ddl(schema)).parquet(landing_dir)

    def _work_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize an intermediate result of the current batch, overwriting that of the previous batch."""
        return store_table(df, self.work_dir, name, *partition_by)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        max_files = self.settings.files_per_batch
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.path}.checkpoint"
        )
        interval = self.settings.interval
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )

    def _for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch`` with the ID and new or updated rows of each micro-batch."""
        writer = self._writer(stream_df).outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_id, batch_df)
        ).start()
