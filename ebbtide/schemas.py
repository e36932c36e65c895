"""Schemas of all tables that the jobs read or write, as ``{name: Spark SQL type}``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

KEY = "user_id"
LABEL = "is_churned"
DAY = "log_dt"
ANCHOR = "login_last_dt"


def parse_schema(ddl: str) -> Schema:
    """Parse a DDL string such as ``"a int, b string"`` into ``{"a": "int", "b": "string"}``."""
    return dict(column.split() for column in ddl.split(", "))


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types. Fails if a column is missing."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )


WAREHOUSE: Mapping[str, Schema] = {
    "accounts": parse_schema(
        "user_id bigint, project_id int, register_ts timestamp_ntz, login_first_ts timestamp_ntz, "
        "login_last_ts timestamp_ntz, return_ts timestamp_ntz, donate_first_ts timestamp_ntz, "
        "reg_country_name string"
    ),
    "personal_records": parse_schema(
        "account_id bigint, created timestamp_ntz, dob string, gender string, phone string"
    ),
    "level_snapshots": parse_schema("user_id bigint, snap_dt date, level int"),
    "payment_log": parse_schema(
        "global_user_id bigint, log_dt date, project_id int, pay_amt double, load_dt date"
    ),
    "login_log": parse_schema(
        "session_id bigint, user_id bigint, login_ts timestamp_ntz, is_disconnect boolean, load_dt date"
    ),
    "ping_log": parse_schema(
        "session_id bigint, user_id bigint, log_dt date, server_id int, ping_ms int, load_dt date"
    ),
    "match_log": parse_schema(
        "match_id bigint, user_id bigint, log_dt date, kills int, deaths int, is_win boolean, "
        "is_left boolean, duration_s int, load_dt date"
    ),
    "report_log": parse_schema(
        "report_id bigint, user_id bigint, reported_user_id bigint, match_id bigint, log_dt date, "
        "reason string, message string, load_dt date"
    ),
    "shop_log": parse_schema(
        "purchase_id bigint, user_id bigint, log_dt date, currency string, amount bigint, load_dt date"
    ),
}

LOGS = tuple(table for table, schema in WAREHOUSE.items() if "load_dt" in schema)

# Player ID column of each warehouse table.
PLAYER_COLUMN = dict.fromkeys(WAREHOUSE, KEY) | {
    "personal_records": "account_id",
    "payment_log": "global_user_id",
}

# Event time column of each table that has one.
EVENT_TIME = (
    {"level_snapshots": "snap_dt"}
    | dict.fromkeys(LOGS, DAY)
    | {"login_log": "login_ts"}
)

# Staging tables in load order. Delivered CSV sources have the same names and columns.
STAGING: Mapping[str, Schema] = {
    "sample": parse_schema(
        "user_id string, is_churned int, login_last_dt date, level int, donate_total double"
    ),
    "profiles": parse_schema(
        "user_id string, age int, gender string, days_between_reg_fl int, days_between_fl_df int, "
        "has_return_date int, has_phone_number int"
    ),
    "payments": parse_schema(
        "log_dt date, user_id string, pay_amt double, trans_amt bigint"
    ),
    "reports": parse_schema("log_dt date, user_id string, reports_amt bigint"),
    "abusers": parse_schema(
        "log_dt date, user_id string, sess_with_abusers_amt bigint"
    ),
    "logins": parse_schema(
        "log_dt date, user_id string, disconnect_amt bigint, session_amt bigint"
    ),
    "pings": parse_schema("log_dt date, user_id string, avg_min_ping double"),
    "sessions": parse_schema(
        "log_dt date, user_id string, kd double, win_rate double, leavings_rate double, "
        "session_player double"
    ),
    "shop": parse_schema(
        "log_dt date, user_id string, silver_spent double, gold_spent bigint"
    ),
}

DAILY_TABLES = tuple(table for table, schema in STAGING.items() if DAY in schema)
METRICS = tuple(
    name for table in DAILY_TABLES for name in STAGING[table] if name not in (DAY, KEY)
)
PROFILE_FEATURES = tuple(name for name in STAGING["profiles"] if name != KEY)

# Schema of a raw scoring dataset with the five standard look-back windows.
UNLABELLED_DATASET: Schema = {
    **parse_schema("user_id string, level int, donate_total double"),
    **{
        f"{metric}_{window_number}": "double"
        for metric in METRICS
        for window_number in range(1, 6)
    },
    **STAGING["profiles"],
}

# The churn model's 65 features, in input vector order.
MODEL_FEATURES = (
    "session_amt_1",
    "disconnect_amt_1",
    "age",
    "level",
    "session_amt_5",
    "trans_amt_2",
    "sess_with_abusers_amt_1",
    "trans_amt_1",
    "leavings_rate_1",
    "session_player_1",
    "session_amt_4",
    "session_amt_2",
    "reports_amt_1",
    "gender",
    "trans_amt_5",
    "trans_amt_3",
    "sess_with_abusers_amt_2",
    "session_amt_3",
    "win_rate_1",
    "trans_amt_4",
    "reports_amt_2",
    "disconnect_amt_5",
    "reports_amt_4",
    "days_between_fl_df",
    "avg_min_ping_1",
    "kd_1",
    "disconnect_amt_2",
    "reports_amt_5",
    "reports_amt_3",
    "has_return_date",
    "has_phone_number",
    "disconnect_amt_3",
    "sess_with_abusers_amt_5",
    "disconnect_amt_4",
    "session_player_5",
    "kd_5",
    "gold_spent_1",
    "session_player_2",
    "session_player_3",
    "session_player_4",
    "silver_spent_4",
    "silver_spent_2",
    "kd_3",
    "avg_min_ping_2",
    "win_rate_3",
    "leavings_rate_2",
    "pay_amt_1",
    "pay_amt_5",
    "win_rate_5",
    "donate_total",
    "silver_spent_1",
    "sess_with_abusers_amt_3",
    "leavings_rate_5",
    "avg_min_ping_5",
    "avg_min_ping_3",
    "leavings_rate_3",
    "gold_spent_2",
    "silver_spent_5",
    "gold_spent_4",
    "gold_spent_5",
    "silver_spent_3",
    "gold_spent_3",
    "days_between_reg_fl",
    "avg_min_ping_4",
    "pay_amt_2",
)


def feature_columns(df: DataFrame) -> list[str]:
    """Return all columns of a wide dataset except the key and label."""
    return [name for name in df.columns if name not in (KEY, LABEL)]


def get_base_metric(feature: str) -> str | None:
    """Return the metric name of a look-back feature ``<metric>_<i>``, or None for any other column."""
    metric, _, suffix = feature.rpartition("_")
    return metric if suffix.isdigit() else None
