"""Streaming ingestion of delivered CSV files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from ebbtide.operators.parsing import parse_known_sources, rejected_lines
from ebbtide.schemas import KEY, STAGING, parse_schema
from ebbtide.session import run_concurrently
from ebbtide.sources import files
from ebbtide.sources.deliveries import LINE_END, number_lines, with_lineage
from ebbtide.sources.tables import PartitionedTable
from ebbtide.streaming.base import StreamJob

_LINEAGE_SCHEMA = parse_schema(
    "file_id bigint, line_no bigint, folder string, source_name string"
)
_SCHEMAS = {
    **{source: {**_LINEAGE_SCHEMA, **schema} for source, schema in STAGING.items()},
    "quarantine": {**_LINEAGE_SCHEMA, "reason": "string", "line": "string"},
    "files": parse_schema("file_id bigint, folder string, source_name string"),
}


class DeliveryStream(StreamJob):
    """Ingests every file under ``<landing_dir>/<folder>/`` exactly once.

    Maintains one typed table per source, ``quarantine`` for rejected lines, and ``files``. Each batch writes
    its own partition of each table, so a replay overwrites any partial output from an interrupted attempt.
    """

    name = "deliveries"

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start watching the landing folder. Files must be added atomically, for example by moving them in."""
        folder_depth = files.depth(self.spark, landing_dir) + 1

        def process_batch(batch_id: int, text_df: DataFrame) -> None:
            self._store(batch_id, number_lines(text_df, folder_depth, self.work_dir))

        return self._for_each_batch(
            with_lineage(self._reader().text(landing_dir, lineSep=LINE_END)),
            process_batch,
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the nine source tables, 'quarantine' or 'files'."""
        return self._table(table).read()

    def summary(self) -> DataFrame:
        """Count the stored files, accepted and rejected lines, and distinct players per folder and source."""

        def read_summary_columns(table: str) -> DataFrame:
            key_expr = KEY if table in STAGING else f"string(NULL) AS {KEY}"
            return self.read(table).selectExpr(
                "folder", "source_name", key_expr, f"'{table}' AS stored_in"
            )

        return (
            reduce(DataFrame.unionByName, map(read_summary_columns, _SCHEMAS))
            .groupBy("folder", "source_name")
            .agg(
                expr("count_if(stored_in = 'files') AS files"),
                count(KEY).alias("accepted"),
                expr("count_if(stored_in = 'quarantine') AS rejected"),
                count_distinct(KEY).alias("users"),
            )
        )

    def _store(self, batch_id: int, lines_df: DataFrame) -> None:
        parsed_df = self._work_table(
            "parsed", parse_known_sources(lines_df), "source_name"
        )
        outputs = {
            "files": lines_df.filter("line_no = 1"),
            "quarantine": rejected_lines(parsed_df),
        }
        for (source,) in (
            parsed_df.filter("reason IS NULL")
            .select("source_name")
            .distinct()
            .collect()
        ):
            outputs[source] = parsed_df.filter(
                f"source_name = '{source}' AND reason IS NULL"
            )

        def write_partition(table: str) -> None:
            self._table(table).replace_partition(batch_id, outputs[table])

        run_concurrently(self.spark, write_partition, outputs)

    def _table(self, table: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/{table}",
            {**_SCHEMAS[table], "batch": "bigint"},
            "batch",
        )
