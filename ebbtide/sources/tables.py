"""Parquet output tables, including crash-safe tables that are updated incrementally.

All are plain Parquet folders that any reader can open. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ebbtide.schemas import Schema, conform_to_schema, to_ddl
from ebbtide.session import create_small_dataframe
from ebbtide.sources import files


def store_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with ``df`` and return a DataFrame that reads the written files."""
    path = files.require_replaceable(df.sparkSession, f"{folder}/{name}")
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table stored as full snapshots, one folder per version. The latest complete version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current_path(self) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none."""
        newest_first = (
            f"{self.path}/{name}"
            for name in reversed(files.list_folder(self.spark, self.path))
        )
        return next(
            (path for path in newest_first if files.is_complete(self.spark, path)), None
        )

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. It can safely be derived from the current version."""
        versions = [
            int(name[1:])
            for name in files.list_folder(self.spark, self.path)
            if name[1:].isdigit()
        ]
        df.write.parquet(f"{self.path}/v{max(versions, default=0) + 1:08d}")


class PartitionedTable:
    """A partitioned table where each batch reads and rewrites only the affected partitions.

    Overwriting multiple partitions is not atomic, and a merge cannot be recomputed from a partially updated
    table. :meth:`merge` therefore writes its result to a staging folder first and marks the batch as staged.
    A restart completes the overwrite from the staged copy and skips any batch marked as done.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, partition_col: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition_col
        self._merge_dir = f"{path}.merge"
        self._marks_path = f"{self._merge_dir}/batches"

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in ``df``, which are a bounded set of dates or buckets."""
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty before the first write."""
        names = {
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(self.partition)
        }
        if partitions is not None:
            names &= {f"{self.partition}={value}" for value in partitions}
        if not names:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *[f"{self.path}/{name}" for name in sorted(names)]
        ).select(*self.schema)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def replace_partition(self, value: Any, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, which does not need to include the partition column."""
        data_schema = {
            name: dtype for name, dtype in self.schema.items() if name != self.partition
        }
        store_table(
            conform_to_schema(df, data_schema), self.path, f"{self.partition}={value}"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def last_batch(self) -> int | None:
        """Complete any merge that was interrupted after staging, and return the latest merged batch ID."""
        markers = files.list_folder(self.spark, self._marks_path)
        last_id = max(
            (
                int(name.partition(".")[0])
                for name in markers
                if name.endswith(".staged")
            ),
            default=None,
        )
        if last_id is not None and f"{last_id}.done" not in markers:
            self._publish(last_id)
        return last_id

    def merge(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions in ``updates_df`` by applying ``merge_fn`` to their stored rows, exactly once.

        Batch IDs must be increasing. To recover from an interruption, retry the batch or call :meth:`last_batch`.
        """
        if files.exists(self.spark, f"{self._marks_path}/{batch_id}.done"):
            return
        if not files.exists(self.spark, f"{self._marks_path}/{batch_id}.staged"):
            merged_df = merge_fn(self.read(self.partitions_of(updates_df)))
            store_table(
                conform_to_schema(merged_df, self.schema), self._merge_dir, "staged"
            )
            files.touch(self.spark, f"{self._marks_path}/{batch_id}.staged")
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        self.replace_partitions(
            self.spark.read.schema(to_ddl(self.schema)).parquet(
                f"{self._merge_dir}/staged"
            )
        )
        files.touch(self.spark, f"{self._marks_path}/{batch_id}.done")

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], to_ddl(self.schema))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to coalesce each small partition into one file and split large ones across tasks.
        return (
            conform_to_schema(df, self.schema)
            .hint("rebalance", self.partition)
            .write.partitionBy(self.partition)
        )
