"""Tests comparing sketch-based jobs against exact counts and ranks."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ebbtide.plans.player_reports import approx_rolling_active_players
from ebbtide.plans.preparation import approx_cleaning_statistics
from ebbtide.plans.warehouse import approx_ping_quantiles, approx_table_audit
from ebbtide.schemas import LOGS, PLAYER_COLUMN
from tests.support import assert_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_table_audit_counts_rows_and_players_per_load_month(spark, rough_dir):
    expected = {}
    for table_name in LOGS:
        log_pdf = pd.read_parquet(f"{rough_dir}/{table_name}.parquet")
        for month, group_pdf in [
            ("ALL", log_pdf),
            *log_pdf.groupby(log_pdf.load_dt.astype(str).str[:7]),
        ]:
            expected[table_name, month] = (
                len(group_pdf),
                approx_count(group_pdf[PLAYER_COLUMN[table_name]].nunique()),
            )
    assert {
        row[:2]: row[2:] for row in approx_table_audit(spark, rough_dir).collect()
    } == expected


def test_rolling_active_players(spark, rough_dir):
    logins_pdf = pd.read_parquet(f"{rough_dir}/login_log.parquet").dropna(
        subset=["user_id", "login_ts"]
    )
    login_dates = logins_pdf.login_ts.dt.date
    actual = approx_rolling_active_players(spark, rough_dir).collect()
    assert len(actual) == 153
    for day, session_count, *estimates in actual:
        assert session_count == logins_pdf[login_dates == day].session_id.nunique()
        windows = [
            logins_pdf[login_dates.between(day - timedelta(days=num_days - 1), day)]
            for num_days in (1, 7, 30)
        ]
        assert estimates == [
            approx_count(window_pdf.user_id.nunique()) for window_pdf in windows
        ]


def test_ping_quantiles(spark, rough_dir):
    pings_pdf = pd.read_parquet(f"{rough_dir}/ping_log.parquet").dropna(
        subset=["server_id", "ping_ms", "log_dt"]
    )
    pings_pdf = pings_pdf[[day.year == 2019 for day in pings_pdf.log_dt]]
    groups = pings_pdf.groupby(
        ["server_id", pings_pdf.log_dt.map(lambda day: day.replace(day=1))]
    ).ping_ms
    actual = approx_ping_quantiles(spark, rough_dir).collect()
    assert len(actual) == groups.ngroups
    for server_id, month, response_count, timeout_count, *quantiles in actual:
        pings = groups.get_group((server_id, month))
        valid = pings[pings >= 0].to_numpy()
        assert (response_count, timeout_count) == (len(valid), len(pings) - len(valid))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                value in valid
                and np.mean(valid < value) - 0.005
                <= probability
                <= np.mean(valid <= value) + 0.005
            )


def test_approximate_medians(spark, rough_dir):
    players_pdf = pd.read_parquet(f"{rough_dir}/train_players.parquet")
    actual = approx_cleaning_statistics(spark, rough_dir).collect()
    assert len(actual) == 6
    for feature, count, median in actual:
        values = players_pdf[feature].to_numpy()
        values = values[np.isfinite(values) & ((values >= 0) | (feature == "age"))]
        assert count == len(values) and median in values
        assert max(np.mean(values < median), np.mean(values > median)) <= 0.501


def test_estimates_on_empty_tables(spark, empty_dir):
    assert_rows(
        approx_table_audit(spark, empty_dir),
        [(table_name, "ALL", 0, 0) for table_name in LOGS],
    )
    assert_rows(
        approx_rolling_active_players(spark, empty_dir).drop("log_dt"),
        [(0, 0, 0, 0)] * 153,
    )
    assert_rows(
        approx_cleaning_statistics(spark, empty_dir).drop("feature"), [(0, None)] * 6
    )
