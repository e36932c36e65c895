"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import date, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbtide.schemas import STAGING, WAREHOUSE, to_ddl, parse_schema
from ebbtide.session import create_small_dataframe

TABLES = (*WAREHOUSE, "export_lines", "train_players", "test_players")

_NON_NULL_COLUMNS = {
    "accounts": {"user_id", "project_id"},
    "personal_records": {"account_id"},
    "level_snapshots": {"user_id", "snap_dt"},
    "login_log": {"session_id"},
    "match_log": {"match_id"},
    "report_log": {"report_id"},
    "shop_log": {"purchase_id"},
    "train_players": {"user_id", "is_churned"},
    "test_players": {"user_id"},
}

# In these tables, rows with the same ID are always exact duplicates.
_ROW_ID_COLUMNS = {
    "accounts": "user_id",
    "login_log": "session_id",
    "report_log": "report_id",
    "shop_log": "purchase_id",
}


def day(text: str) -> date:
    """Parse a full ISO date, or ``MM-DD`` with the year defaulting to 2019."""
    return date.fromisoformat(text if len(text) > 5 else f"2019-{text}")


def moment(text: str) -> datetime:
    """Parse a full ISO timestamp, or ``MM-DD [time]`` with the year defaulting to 2019."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2019-{text}")


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string such as ``"a int, b date"``.

    Dates and timestamps are passed as strings. Missing trailing values are filled with nulls.
    """
    columns = WAREHOUSE.get(schema) or STAGING.get(schema) or parse_schema(schema)
    converters = {"date": day, "timestamp_ntz": moment, "double": float}

    def convert_row(row: tuple) -> list:
        cells = zip_longest(row, columns.values())
        return [
            (
                converters[dtype](value)
                if value is not None and dtype in converters
                else value
            )
            for value, dtype in cells
        ]

    return create_small_dataframe(spark, map(convert_row, rows), to_ddl(columns))


def collect_column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, text: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(text)


def assert_matches_sql(actual: DataFrame, data_dir: str, text: str) -> None:
    expected = run_sql(data_dir, text)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(directory: str | Path) -> set[Path]:
    """Return the part files under a directory. File names are unique to each write."""
    return set(Path(directory).rglob("part-*"))


def copy_tables(
    source_dir: str,
    target_dir: Path,
    names: Iterable[str],
    transform: Callable[[str, pa.Table], pa.Table],
) -> str:
    for name in names:
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def roughen(name: str, rows: pa.Table) -> pa.Table:
    """Inject nulls, infinite feature values and duplicate rows, then randomise the row order."""
    rng = np.random.default_rng(len(rows))
    if name == "export_lines":
        return rows.take(rng.permutation(len(rows)))
    ids = (
        rows[_ROW_ID_COLUMNS[name]].to_numpy()
        if name in _ROW_ID_COLUMNS
        else np.arange(len(rows))
    )
    _, id_indices = np.unique(ids, return_inverse=True)
    for col_index, field in enumerate(rows.schema):
        if field.name not in {"load_dt", *_NON_NULL_COLUMNS.get(name, ())}:
            values = pc.if_else(
                rng.random(len(rows))[id_indices] < 0.03,
                pa.scalar(None, field.type),
                rows[col_index],
            )
            if name.endswith("_players") and field.type == pa.float64():
                values = pc.if_else(
                    rng.random(len(rows)) < 0.01, rng.choice([np.inf, -np.inf]), values
                )
            rows = rows.set_column(col_index, field.name, values)
    return rows.take(
        rng.permutation(
            [*range(len(rows)), *rng.integers(len(rows), size=len(rows) // 20)]
        )
    )


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def round_if_float(value):
        return float(f"{value:.6g}") if isinstance(value, float) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is None, round_if_float(value)) for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
