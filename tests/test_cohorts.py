import hashlib
from datetime import timedelta

import pytest

from ebbtide.config import Period, SampleRules
from ebbtide.operators import cohorts
from tests.support import assert_rows, day, table

RULES = SampleRules()


def make_account(user_id, first_login, last_login, project=1234):
    return user_id, project, None, first_login, last_login


def test_cohort_boundaries(spark):
    cases = [
        ("01-01", "09-01 00:00:00", 1),
        (None, "09-30 23:59:59", 1),
        ("01-01", "10-01 00:00:00", None),
        ("08-01", "10-31 00:00:00", None),
        ("08-01 23:59:59", "10-31 00:00:01", 0),
        ("08-02 00:00:00", "12-01", None),
        (None, "12-01", None),
        ("01-01", None, None),
    ]
    rows = [
        make_account(user_id, first_login, last_login)
        for user_id, (first_login, last_login, _) in enumerate(cases)
    ]
    accounts = table(
        spark, "accounts", *rows, rows[0], make_account(99, "01-01", "09-05", project=7)
    )
    labels = cohorts.label_cohorts(accounts, RULES).select("user_id", "is_churned")
    assert_rows(labels, [(user_id, case[2]) for user_id, case in enumerate(cases)])


def test_retained_anchor_dates_match_seeded_hash_and_cover_window(spark):
    def compute_anchor_date(user_id):
        hash_fraction = (
            int(hashlib.md5(f"42:anchor:{user_id}".encode()).hexdigest()[:8], 16)
            / 2**32
        )
        return day("09-01") + timedelta(days=int(29 * hash_fraction + 0.5))

    accounts = table(
        spark,
        "accounts",
        *[make_account(user_id, "01-01", "12-01") for user_id in range(500)],
    )
    anchor_dates = cohorts.label_cohorts(accounts.repartition(5), RULES).select(
        "user_id", "login_last_dt"
    )
    assert_rows(
        anchor_dates,
        [(user_id, compute_anchor_date(user_id)) for user_id in range(500)],
    )
    assert len({compute_anchor_date(user_id) for user_id in range(500)}) == 30


@pytest.fixture
def six_churners(spark):
    accounts = table(
        spark,
        "accounts",
        *[make_account(user_id, "01-01", "09-10 12:00") for user_id in range(1, 7)],
    )
    levels = [
        (1, "09-10", 12),
        (1, "09-10", 15),
        (2, "09-09", 5),
        (3, "09-10", 5),
        (4, "09-10", 101),
    ]
    snapshots = table(
        spark, "level_snapshots", *levels, (5, "09-10", None), (6, "09-10", 100)
    )
    payments = table(
        spark,
        "payment_log",
        *[(1, "2015-01-01", 10, 5)] * 2,
        (1, "09-10", 20, -3),
        (1, "09-11", 10, 9),
        (1, "09-09", 40, 4),
        (1, None, 10, 100),
        (3, "09-11", 10, 1),
        *[(user_id, "09-01", 30, None) for user_id in (2, 4, 5, 6)],
    )
    return accounts, snapshots, payments


def test_sample_requires_level_on_anchor_date_and_prior_payment(six_churners):
    sample = cohorts.build_labelled_sample(*six_churners, RULES)
    assert_rows(
        sample, [("1", 1, day("09-10"), 15, 7.0), ("6", 1, day("09-10"), 100, 0.0)]
    )


def test_non_payers_can_be_kept(six_churners):
    sample = cohorts.build_labelled_sample(*six_churners, RULES, keep_non_payers=True)
    assert_rows(
        sample.select("user_id", "has_payment"),
        [("1", True), ("3", False), ("6", True)],
    )


def test_funnel_reports_first_failed_rule(six_churners):
    outcomes = cohorts.sample_funnel(*six_churners, RULES).drop("cohort")
    assert_rows(
        outcomes,
        [("sampled", 2), ("no_snapshot", 1), ("no_payment", 1), ("bad_level", 2)],
    )


def test_active_sample_uses_latest_known_level(six_churners):
    players = cohorts.build_active_sample(
        *six_churners, Period(day("09-01"), day("09-11"))
    ).drop("login_last_dt")
    expected = [
        ("1", 15, 7.0),
        ("2", 5, 0.0),
        ("3", 5, 0.0),
        ("4", 101, 0.0),
        ("5", None, 0.0),
        ("6", 100, 0.0),
    ]
    assert_rows(players, expected)


def test_rejects_empty_ranges():
    with pytest.raises(ValueError, match="level range"):
        SampleRules(min_level=10, max_level=9)
    with pytest.raises(ValueError, match="must end after"):
        Period(day("09-01"), day("09-01"))
    assert Period.month(2019, 12) == Period(day("12-01"), day("2020-01-01"))
