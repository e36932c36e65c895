"""Tests for parsing delivered CSV files. The malformed lines are synthetic test data."""

import json
from pathlib import Path

import pytest

from ebbtide.operators import joins, parsing
from ebbtide.plans.deliveries import check_delivery
from ebbtide.schemas import DAILY_TABLES
from ebbtide.sources.deliveries import read_lines
from tests.support import assert_rows, day, table

LINES_SCHEMA = (
    "file_id bigint, line_no bigint, folder string, source_name string, line string"
)


def parse(spark, *files):
    rows = [
        (file_id, 3 + 2 * i, "train", "shop", line)
        for file_id, file in enumerate(files)
        for i, line in enumerate(file)
    ]
    return (
        parsing.parse_lines(table(spark, LINES_SCHEMA, *reversed(rows)))
        .orderBy("file_id", "line_no")
        .collect()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_column_order_is_resolved_per_file(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    first_file = ["log_dt;user_id;gold_spent", "2019-09-01;007;3"]
    second_file = [
        'gold_spent;note;"user_id";log_dt',
        "",
        '3.0;anything;"007";2019-09-01',
    ]
    parsed = parse(spark, first_file, second_file)
    rows = [
        (row.user_id, row.log_dt, row.gold_spent, row.silver_spent, row.reason)
        for row in parsed
    ]
    assert rows == [("007", day("09-01"), 3, None, None)] * 2


@pytest.mark.parametrize(
    ("field", "accepted", "rejected"),
    [
        (
            "kd",
            {"2.5": 2.5, "-3": -3, ".5": 0.5, "1.0E7": 1e7, '"4"': 4},
            ["1,5", " 1", "1 ", "inf", "1e999", "1d", "0x10", "nan", "-", "."],
        ),
        (
            "level",
            {"3.0": 3, "-0": 0, "+7": 7, "1e3": 1000, "2147483647": 2**31 - 1},
            ["3.5", "2147483648", "1e-1"],
        ),
        (
            "gold_spent",
            {"9007199254740993.00": 2**53 + 1},
            ["9223372036854775808", "1.0000000000000000001"],
        ),
        (
            "log_dt",
            {"2020-02-29": day("2020-02-29")},
            ["2019-09-31", "2019-9-1", "2019-09-01 10:00", "14.09.2019"],
        ),
        (
            "gender",
            {'"M;F"': "M;F", '"a ""b"""': 'a "b"', " M": " M", "none": "none"},
            [],
        ),
    ],
)
def test_values_are_validated_against_column_type(spark, field, accepted, rejected):
    rows = parse(
        spark, [f"user_id;{field}", *[f"a;{text}" for text in [*accepted, *rejected]]]
    )
    expected = [(value, None) for value in accepted.values()] + [
        (None, "bad_value")
    ] * len(rejected)
    assert [(row[field], row.reason) for row in rows] == expected


def test_null_tokens(spark):
    tokens = ["", '""', "\\N", "None", "NULL", "NA", "NaN"]
    rows = parse(
        spark, ["user_id;age;gender", *[f"a;{token};{token}" for token in tokens]]
    )
    assert [(row.age, row.gender, row.reason) for row in rows] == [
        (None, None, None)
    ] * len(tokens)


def test_invalid_line_gets_first_matching_rejection_reason(spark):
    header = "log_dt;user_id;kd"
    expected_reasons = {
        "2019-09-01;a": "field_count",
        "bad;;1;": "field_count",
        '"' + 'x""' * 20_000 + '"': "field_count",
        header: "bad_value",
        "2019-09-01;;x": "bad_value",
        "2019-09-01;\\N;1": "no_key",
        ";a;1": "no_key",
    }
    assert {
        row.line: row.reason for row in parse(spark, [header, *expected_reasons])
    } == expected_reasons
    assert [row.reason for row in parse(spark, ["kd", "1"], ["user_id", "a"])] == [
        "no_key",
        None,
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    delivery_dir = tmp_path / "train"
    (delivery_dir / "shop.csv").mkdir(parents=True)
    (delivery_dir / "logins-2.csv").write_bytes(
        "".join(f"{line_no}\r\n" for line_no in range(1, 3001)).encode()
    )
    (delivery_dir / "shop.csv" / "part-0.csv").write_text("1\n2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_lines(spark, str(delivery_dir)).drop("file_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    line_counts = {"logins": 3000, "shop": 2}
    assert_rows(
        lines_df,
        [
            (n, "train", source, str(n))
            for source, count in line_counts.items()
            for n in range(1, count + 1)
        ],
    )


@pytest.fixture
def delivery(tmp_path):
    """Create a delivery directory with one sampled player and header-only daily source files."""
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "sample.csv").write_text(
        "user_id;login_last_dt;level;donate_total\n0012;2019-09-10;3;9.5\n"
    )
    (delivery_dir / "profiles.csv").write_text("gender;user_id\nF;0012\n")
    for source in DAILY_TABLES:
        (delivery_dir / f"{source}.csv").write_text("log_dt;user_id\n")
    return delivery_dir


def test_carriage_return_inside_field_does_not_end_line(spark, delivery):
    (delivery / "profiles.csv").write_bytes(b"user_id;gender\r\na;M\rF\r\nb;F\n")
    profiles_df = parsing.source_rows(
        parsing.parse_lines(read_lines(spark, str(delivery))), "profiles"
    )
    assert_rows(profiles_df.select("user_id", "gender"), [("a", "M\rF"), ("b", "F")])


@pytest.mark.parametrize(
    "extra",
    [{"sample": {"x": "int"}}, {"shop": {"kd": "int"}}, {"shop": {"x": "string"}}],
)
def test_invalid_extra_metrics_are_rejected(extra):
    with pytest.raises(ValueError):
        parsing.build_source_schemas(extra)
