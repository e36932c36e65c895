import pytest

from ebbtide.operators import profiles
from tests.support import assert_rows, collect_column, day, moment, table

TODAY = day("2020-01-01")


@pytest.fixture
def records(spark):
    # All personal data in this fixture is synthetic.
    return table(
        spark,
        "personal_records",
        (1, "01-01", "19900101", "F", "555-0100"),
        (1, "09-10 23:00", "20000105", "M", ""),
        (1, "09-11", "20000105", "U", " "),
        *[(2, "03-01", None, "F", None)] * 3,
        (2, "03-01", "20300101", "M", ""),
        (3, "05-01", "19800101", "M", "555-0101"),
        (3, None, "bad", None, None),
    )


@pytest.fixture
def sample(spark):
    return table(
        spark, "sample", *[(str(user_id), 0, "09-10") for user_id in (1, 2, 3, 4)]
    )


@pytest.fixture
def accounts(spark):
    complete_row = (1, 1234, "01-01 23:59", "01-02 00:01", "12-01", "06-01", "01-01")
    return table(
        spark,
        "accounts",
        complete_row,
        complete_row,
        (1, 7),
        (2, 1234),
        (3, 1234),
        (4, 1234),
        (5, 1234),
    )


def test_birth_date_parses_only_valid_yyyymmdd(spark):
    malformed = [
        "19000229",
        "1991-04-17",
        " 19870309",
        "19870309\n",
        "199512",
        "00000101",
        "",
        None,
    ]
    records_df = table(
        spark,
        "personal_records",
        *[(1, None, dob) for dob in ["20000229", "10000101", *malformed]],
    )
    parsed = collect_column(profiles.parse_records(records_df), "birth_date")
    assert parsed == [day("2000-02-29"), day("1000-01-01"), *[None] * len(malformed)]


def test_latest_records_keep_ties_and_rank_null_timestamps_first(records, either_join):
    latest_df = profiles.get_latest_records(profiles.parse_records(records)).select(
        "user_id", "gender"
    )
    assert_rows(latest_df, [("1", "U"), *[("2", "F")] * 3, ("2", "M"), ("3", None)])


def test_profiles_keep_ties_and_players_without_a_record(
    sample, accounts, records, either_join
):
    expected = [
        ("1", 20, "U", 1, -1, 1, 1),
        *[("2", None, "F", -1, -1, 0, 1)] * 3,
        ("2", -11, "M", -1, -1, 0, 0),
        ("3", None, None, -1, -1, 0, 1),
        ("4", None, None, -1, -1, 0, 1),
    ]
    assert_rows(
        profiles.build_player_profiles(sample, accounts, records, TODAY), expected
    )


def test_profiles_can_drop_ties_and_treat_null_phone_as_missing(
    sample, accounts, records
):
    deduplicated_df = profiles.build_player_profiles(
        sample, accounts, records, TODAY, keep_ties=False, null_phone_is_missing=True
    )
    expected = [("1", "U", 1), ("2", "M", 0), ("3", None, 0), ("4", None, 0)]
    assert_rows(
        deduplicated_df.select("user_id", "gender", "has_phone_number"), expected
    )


def test_profile_at_anchor_ignores_later_and_undated_records(sample, records):
    expected = [
        ("1", moment("09-10 23:00"), 19, "M", 0),
        ("2", moment("03-01"), -11, "M", 0),
        ("3", moment("05-01"), 39, "M", 1),
        ("4", None, None, None, 0),
    ]
    assert_rows(
        profiles.profile_at_anchor(sample, records).drop("login_last_dt"), expected
    )
