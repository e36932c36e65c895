import random
import re
from collections import Counter

import pytest

from ebbtide.config import DATA_PERIOD
from ebbtide.operators import activity, cohorts, joins
from ebbtide.operators.abusers import daily_abuser_sessions
from tests.support import assert_rows, day, physical_plan, table

MAY_DAY = day("05-01")


def test_daily_payments_counts_identical_payments_within_half_open_period(spark):
    excluded_rows = [
        (1, "2020-01-01", 10, 1),
        (1, "2018-12-31", 10, 1),
        (None, "05-01", 10, 1),
        (1, "05-01", None, 1),
    ]
    payments = table(
        spark,
        "payment_log",
        *[(1, "05-01", 10, 2.5)] * 2,
        (1, "05-01", 30, None),
        *excluded_rows,
    )
    assert_rows(
        activity.daily_payments(payments, DATA_PERIOD), [(MAY_DAY, "1", 5.0, 3)]
    )


def test_daily_logins_deduplicates_sessions(spark):
    logins = table(
        spark,
        "login_log",
        *[(7, 1, "05-01 23:59", True)] * 2,
        (8, 1, "05-01", None),
        (9, 1, None),
    )
    assert_rows(activity.daily_logins(logins, DATA_PERIOD), [(MAY_DAY, "1", 1, 2)])


def test_mean_ping_weights_sessions_equally(spark):
    samples = [(7, 30), (7, 10), (7, 10), (8, -1), (8, 5), (9, None), (None, 1)]
    pings = table(
        spark,
        "ping_log",
        *[(session_id, 1, "05-01", 1, ping_ms) for session_id, ping_ms in samples],
    )
    assert_rows(activity.daily_pings(pings, DATA_PERIOD), [(MAY_DAY, "1", 4.5)])


def test_match_rates_use_daily_totals(spark):
    win_row = (1, 1, "05-01", 6, 1, True, False, 100)
    matches = table(
        spark,
        "match_log",
        win_row,
        win_row,
        (2, 1, "05-01", None, 3, None, True, -1),
        (3, 2, "05-01", 4, 0),
    )
    expected = [
        (MAY_DAY, "1", 1.5, 0.5, 0.5, 99.0),
        (MAY_DAY, "2", None, 0.0, 0.0, 0.0),
    ]
    assert_rows(activity.daily_match_stats(matches, DATA_PERIOD), expected)


def test_shop_currencies_are_normalised(spark):
    purchases = [
        (1, 1, " Gold ", 2**33),
        (1, 1, " Gold ", 2**33),
        (2, 1, "gold", -1),
        (3, 2, "token", 5),
    ]
    shop_log = table(
        spark,
        "shop_log",
        *[
            (purchase_id, user_id, "05-01", *rest)
            for purchase_id, user_id, *rest in purchases
        ],
    )
    assert_rows(
        activity.daily_shop_spend(shop_log, DATA_PERIOD),
        [(MAY_DAY, "1", 0.0, 2**33 - 1)],
    )


def test_abuser_sessions_match_brute_force_self_join(spark, either_join):
    rng = random.Random(3)
    players = [*range(12), None]
    days = [f"05-{number:02d}" for number in range(1, 13)] + [None]
    match_rows = [
        (rng.choice([0, *range(150)]), rng.choice(players), rng.choice(days))
        for _ in range(500)
    ]
    report_rows = [
        (rng.choice(players[:4] + [None]), rng.choice(players), rng.choice(days))
        for _ in range(22)
    ]

    def is_reported_by_others(player, co_player, date):
        return any(
            reporter not in (None, player)
            and reported == co_player
            and report_dt
            and report_dt <= date
            for reporter, reported, report_dt in report_rows
        )

    abuser_sessions = {
        (date, player, match_id)
        for match_id, player, date in match_rows
        for other_match_id, co_player, _ in match_rows
        if other_match_id == match_id
        and None not in (player, co_player, date)
        and co_player != player
        and is_reported_by_others(player, co_player, date)
    }
    expected = Counter((day(date), str(player)) for date, player, _ in abuser_sessions)
    reports = table(
        spark,
        "report_log",
        *[
            (0, reporter, reported, None, report_dt)
            for reporter, reported, report_dt in report_rows
        ],
    )
    result = daily_abuser_sessions(
        table(spark, "match_log", *match_rows), reports, DATA_PERIOD
    )
    assert len(expected) > 50
    assert_rows(result, [(*key, count) for key, count in expected.items()])


def test_match_join_partition_count_scales_with_log_size(spark):
    match_log = spark.range(1_200_000).selectExpr(
        "id DIV 4 AS match_id", "id % 1000 user_id", "DATE'2019-05-01' AS log_dt"
    )
    result = daily_abuser_sessions(
        match_log, table(spark, "report_log", (0, 1, 0, None, "05-01")), DATA_PERIOD
    )
    partition_counts = re.findall(
        r"hashpartitioning\(match_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(result),
    )
    assert partition_counts and all(
        1_200_000 / int(count) <= joins.TASK_ROWS for count in partition_counts
    )
    assert_rows(result, [(MAY_DAY, "2", 1_200), (MAY_DAY, "3", 1_200)])


@pytest.mark.parametrize(
    ("roll_up", "tasks"),
    [
        (activity.daily_reports, 6),
        (activity.daily_logins, 6),
        (activity.daily_pings, 5),
        (activity.daily_match_stats, 6),
        (activity.daily_shop_spend, 6),
        (cohorts.daily_max_level, 6),
    ],
)
def test_large_log_is_repartitioned_before_aggregation(
    spark, monkeypatch, roll_up, tasks
):
    events = spark.range(600).selectExpr("id % 400 AS id")
    log_df = events.selectExpr(
        "nullif(id % 7, 0) AS user_id",
        "'gold' AS currency",
        *[
            f"id AS {name}"
            for name in ("report_id", "session_id", "match_id", "purchase_id")
        ],
        *[
            f"date_add(DATE'2019-05-01', int(id % 3)) AS {name}"
            for name in ("log_dt", "login_ts", "snap_dt")
        ],
        *[
            f"nullif(id % 11, 0) AS {name}"
            for name in ("ping_ms", "kills", "deaths", "duration_s", "amount", "level")
        ],
        *[f"id % 5 = 0 AS {name}" for name in ("is_disconnect", "is_win", "is_left")],
    )
    expected = roll_up(log_df, DATA_PERIOD).collect()
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    result = roll_up(log_df, DATA_PERIOD)
    pre_aggregation_plan = physical_plan(result).rpartition("HashAggregate")[2]
    assert f", {tasks}), REPARTITION_BY_NUM" in pre_aggregation_plan
    assert_rows(result, expected)
