"""Test reports on small datasets against manually calculated results."""

import math

from ebbtide.config import DATA_PERIOD, TRAINING_WINDOW, Period, SampleRules
from ebbtide.operators import (
    accounts,
    activity,
    audits,
    diagnostics,
    engagement,
    parsing,
)
from tests.support import assert_rows, day, table


def make_account(
    user_id, first_login, last_login, paid_at=None, country=None, project=1234
):
    return user_id, project, None, first_login, last_login, None, paid_at, country


def make_login_log(spark, *logins):
    return table(
        spark,
        "login_log",
        *[(login_id, *login) for login_id, login in enumerate(logins)]
    )


def test_weekly_retention_counts_players_returning_after_inactive_week(spark):
    first_logins = [(1, "08-05"), (1, "08-05"), (2, "08-11 23:59"), (3, "08-04")]
    accounts_df = table(
        spark,
        "accounts",
        *[make_account(user_id, ts, None) for user_id, ts in first_logins]
    )
    logins_df = make_login_log(
        spark,
        (1, "08-05"),
        (1, "08-06"),
        (2, "08-11 23:59"),
        (1, "08-19"),
        (3, "08-12"),
        (None, "08-12"),
    )
    retention_df = engagement.weekly_retention(
        accounts_df, logins_df, Period(day("08-05"), day("08-26"))
    )
    assert_rows(
        retention_df,
        [
            (day("08-05"), 0, 2, 2, 1.0),
            (day("08-05"), 1, 2, 0, 0.0),
            (day("08-05"), 2, 2, 1, 0.5),
        ],
    )


def test_survival_curves_keep_active_players_at_risk_until_censored(spark):
    lifetimes = [("09-01 23:00", "09-02 01:00"), ("12-01", "12-02"), ("09-01", "09-06")]
    lifetimes += [("12-01", "12-10"), ("09-02", "09-01")]
    accounts_df = table(
        spark,
        "accounts",
        *[make_account(n, *lifetime) for n, lifetime in enumerate(lifetimes)]
    )
    expected = [
        (False, 1, 4, 1, 1, 3 / 4),
        (False, 5, 2, 1, 0, 3 / 8),
        (False, 9, 1, 0, 1, 3 / 8),
    ]
    assert_rows(engagement.survival_curves(accounts_df, day("12-02")), expected)


def test_absences_count_toward_every_duration_threshold_reached(spark):
    logins_df = make_login_log(
        spark,
        (1, "12-20"),
        (1, "12-20 12:00"),
        (1, "12-23"),
        (1, "12-30"),
        (2, "12-29"),
        (3, "12-31"),
    )
    expected = [
        (1, 4, 2, 2, 1 / 2),
        (2, 3, 2, 2, 2 / 3),
        *[(n, 1, 1, 1, 1.0) for n in range(3, 7)],
        (7, 0, 0, 0, None),
    ]
    assert_rows(engagement.return_after_absence(logins_df, DATA_PERIOD, 7), expected)


def test_churn_rates_normalize_countries_and_exclude_unlabeled_players(spark):
    rows = [
        make_account(1, "05-01", "09-10", "06-01", " PERU "),
        make_account(2, "05-01", "11-05", "09-01", "peru"),
    ]
    accounts_df = table(
        spark, "accounts", *rows, rows[0], make_account(3, "05-01", "10-15")
    )
    by_payer = [("yes", 1, 1, 1.0), ("no", 1, 0, 0.0), ("ALL", 2, 1, 0.5)]
    expected = [
        (country, year, *row)
        for country in ("peru", "ALL")
        for year in ("2019", "ALL")
        for row in by_payer
    ]
    assert_rows(engagement.churn_rate_by_segment(accounts_df, SampleRules()), expected)


def test_activity_is_counted_relative_to_each_players_anchor_date(spark):
    sample_df = table(spark, "sample", ("1", 1, "09-10"), ("2", 1, "09-20"))
    abandoned_match = (1, 1, "09-10", 0, 0, False, True, 100)
    won_match = (2, 2, "09-20", 0, 0, True, False, 50)
    matches_df = table(
        spark,
        "match_log",
        abandoned_match,
        abandoned_match,
        won_match,
        (3, 2, "09-18"),
        (4, 1, "09-11"),
    )
    expected = [
        (1, 1, 2, 2, 2, 1, 75.0),
        (1, 2, 2, 0, 0, 0, 0.0),
        (1, 3, 2, 1, 1, 0, 0.0),
    ]
    assert_rows(
        engagement.activity_before_anchor(sample_df, matches_df, TRAINING_WINDOW, 3),
        expected,
    )


def test_audit_counts_duplicates_null_ids_and_unknown_players_separately(spark):
    accounts_df = table(
        spark,
        "accounts",
        make_account(1, None, None),
        make_account(2, None, None, project=9),
    )
    payments_df = table(spark, "payment_log", (1,), (1,), (2,), (None,), (None,))
    tables = {"payment_log": payments_df, "shop_log": table(spark, "shop_log")}
    assert_rows(
        audits.audit_tables(tables, accounts_df),
        [("payment_log", 5, 2, 2, 1, 2), ("shop_log", 0, 0, 0, 0, 0)],
    )


def test_coverage_counts_players_inside_and_outside_the_sample(spark):
    rows = [
        ("sample", "a"),
        ("sample", "b"),
        ("shop", "a"),
        ("shop", "a"),
        ("shop", "c"),
    ]
    valid_df = table(
        spark,
        "folder string, source_name string, user_id string",
        *[("train", *row) for row in rows]
    )
    coverage_df = parsing.source_coverage(valid_df, ("train", "test")).filter(
        "source_name = 'shop'"
    )
    assert_rows(
        coverage_df, [("train", "shop", 2, 1, 1, 0.5), ("test", "shop", 0, 0, 0, None)]
    )


def test_population_stability_compares_bin_proportions(spark):
    train_df, test_df = (
        table(spark, "x double", *zip(values))
        for values in ([1, 1, 2, None], [1, 2, None, math.inf])
    )
    psi = (1 / 4 - 1 / 2) * math.log(1 / 2) + (1 / 2 - 1 / 4) * math.log(2)
    assert_rows(
        diagnostics.population_stability(train_df, test_df),
        [("x", psi, True, 0.25, 0.5)],
    )


def test_correlations_are_null_for_a_constant_feature(spark):
    df = table(spark, "a double, b double, c double", (1, 1, 7), (2, 3, 7), (3, 2, 7))
    expected = [("a", "b", 0.5, True), ("a", "c", None, False), ("b", "c", None, False)]
    assert_rows(diagnostics.correlations(df, in_model=["a", "b"]), expected)


def test_profile_counts_missing_values_separately(spark):
    df = table(
        spark,
        "is_churned int, x double, gender string",
        (1, -1),
        (1, 5),
        (1, math.nan),
        (0, None),
    )
    expected = [
        ("x", 1, 3, 1, 2.0, 3.0, -1.0, 5.0),
        ("x", 0, 1, 1, None, None, None, None),
    ]
    assert_rows(diagnostics.profile_by_label(df), expected)


def test_daily_reports_are_deduplicated_and_counted_per_reporter(spark):
    rows = [
        (1, 7, 8, None, "09-01"),
        (2, 7, None, None, "09-01"),
        (3, None, 7, None, "09-01"),
    ]
    reports_df = table(
        spark, "report_log", *rows, rows[0], (4, 7, 8, None, "1970-01-01")
    )
    assert_rows(
        activity.daily_reports(reports_df, DATA_PERIOD), [(day("09-01"), "7", 2)]
    )


def test_counts_cohort_and_anchor_changes_for_stale_accounts(spark):
    accounts_df = table(
        spark, "accounts", *[make_account(n, "05-01", "09-10") for n in (1, 2, 3)]
    )
    logins_df = make_login_log(spark, (1, "09-12"), (2, "10-15"), (4, "09-05"))
    changes_df = accounts.count_label_changes(
        accounts_df, logins_df, DATA_PERIOD, SampleRules()
    )
    assert_rows(
        changes_df,
        [
            ("churned", "churned", 2, 1),
            ("churned", "neither", 1, 0),
            ("no_account", "churned", 1, 0),
        ],
    )


def test_arrival_delay_cumulative_share_reaches_one(spark):
    arrivals = [
        ("09-01 23:00", "09-01"),
        ("09-02", "09-02"),
        ("09-02", "09-02"),
        ("09-01", "09-04"),
        (None, "09-01"),
    ]
    logins_df = make_login_log(
        spark,
        *[(1, event_time, False, arrival_date) for event_time, arrival_date in arrivals]
    )
    delays_df = audits.arrival_delays({"login_log": logins_df}, DATA_PERIOD)
    assert_rows(delays_df, [("login_log", 0, 3, 0.75), ("login_log", 3, 1, 1.0)])


def test_daily_volumes_flag_empty_day_as_low_volume(spark):
    snapshots_df = table(
        spark, "level_snapshots", *[(1, "09-01")] * 4, *[(1, "09-03")] * 2
    )
    volumes_df = audits.daily_volumes(
        {"level_snapshots": snapshots_df}, Period(day("09-01"), day("09-04"))
    )
    expected = [
        (day("09-01"), 4, 1.0, False),
        (day("09-02"), 0, 3.0, True),
        (day("09-03"), 2, 2.0, False),
    ]
    assert_rows(volumes_df.drop("table_name"), expected)
