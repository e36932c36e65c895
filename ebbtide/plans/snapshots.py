"""Point-in-time training data that matches what live scoring would have seen on fixed snapshot dates.

The standard sample anchors a churner on the last login, which is only known in hindsight, and includes
late-arriving rows. A snapshot selects all recently active players, excludes data not yet loaded into the
warehouse, and labels each player by subsequent inactivity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbtide.config import LOOKBACK_WINDOWS, Period, SampleRules, Windows
from ebbtide.functions.dates import date_literal, within
from ebbtide.operators.activity import filter_player_events
from ebbtide.operators.cohorts import build_sample_at_anchor
from ebbtide.operators.reshaping import unpivot_by_window
from ebbtide.plans.features import sample_dataset
from ebbtide.schemas import KEY, LABEL, LOGS, WAREHOUSE
from ebbtide.session import run_concurrently, resolve_run_folder
from ebbtide.sources.tables import PartitionedTable
from ebbtide.sources.warehouse import Tables, Warehouse

SNAPSHOT_DAYS = (
    date(2019, 9, 2),
    date(2019, 10, 2),
    date(2019, 11, 1),
    date(2019, 12, 1),
)


def warehouse_as_of(warehouse: Tables, day: date) -> Tables:
    """Return a point-in-time view of the warehouse as of the end of ``day``."""
    cutoff = date_literal(day + timedelta(days=1))
    ts_cols = [
        name
        for name, dtype in WAREHOUSE["accounts"].items()
        if dtype == "timestamp_ntz"
    ]
    return {
        "accounts": warehouse["accounts"].withColumns(
            {c: expr(f"IF({c} < {cutoff}, {c}, NULL)") for c in ts_cols}
        ),
        "personal_records": warehouse["personal_records"].filter(f"created < {cutoff}"),
        "level_snapshots": warehouse["level_snapshots"].filter(f"snap_dt < {cutoff}"),
        **{table: warehouse[table].filter(f"load_dt < {cutoff}") for table in LOGS},
    }


def build_snapshot_dataset(
    warehouse: Tables, day: date, rules: SampleRules, windows: Windows
) -> DataFrame:
    """Build one wide row per player known to have logged in during the ``idle_days`` ending on ``day``.

    The label is 1 if the full login log, including late-arriving rows, has no login in the next ``idle_days``.
    """
    snapshot = warehouse_as_of(warehouse, day)
    next_day = day + timedelta(days=1)
    horizon = timedelta(days=rules.idle_days)
    lookback = Period(next_day - horizon, next_day)
    label_window = Period(next_day, next_day + horizon)
    was_seen_expr = f"bool_or({within('login_ts', lookback)} AND load_dt <= {date_literal(day)}) AS was_seen"
    labels_df = (
        filter_player_events(
            warehouse["login_log"], Period(lookback.start, label_window.end), "login_ts"
        )
        .groupBy(KEY)
        .agg(
            expr(was_seen_expr),
            expr(f"int(NOT bool_or({within('login_ts', label_window)})) AS {LABEL}"),
        )
        .filter("was_seen")
        .selectExpr(f"string({KEY}) AS {KEY}", LABEL)
    )
    players_df = build_sample_at_anchor(
        snapshot["accounts"],
        snapshot["level_snapshots"],
        snapshot["payment_log"],
        day,
        rules,
    )
    return sample_dataset(
        snapshot,
        players_df.join(labels_df, KEY),
        Period(day, next_day),
        rules,
        day,
        windows,
    )


def snapshot_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date] = SNAPSHOT_DAYS,
    rules: SampleRules = SampleRules(),
    windows: Windows = LOOKBACK_WINDOWS,
) -> DataFrame:
    """Write each day's labelled snapshot to its own partition of ``snapshots`` and return the full table."""
    if not days:
        raise ValueError("name at least one snapshot day")
    warehouse = Warehouse(spark, data_dir)
    path = f"{resolve_run_folder(spark, out_dir)}/snapshots"

    def write_snapshot(day: date) -> PartitionedTable:
        snapshot_df = build_snapshot_dataset(warehouse, day, rules, windows)
        table = PartitionedTable(
            spark,
            path,
            {"snapshot_dt": "date", **dict(snapshot_df.dtypes)},
            "snapshot_dt",
        )
        table.replace_partition(day, snapshot_df)
        return table

    unpivoted_df = unpivot_by_window(
        run_concurrently(spark, write_snapshot, set(days))[0].read()
    )
    return unpivoted_df.selectExpr("snapshot_dt", "* EXCEPT (snapshot_dt)")
