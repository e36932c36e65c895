"""Tests for the rerun and restart behaviour of jobs that write tables."""

import pytest

from ebbtide.config import DATA_PERIOD, ExtractSettings, Period, SampleRules
from ebbtide.plans.extract import (
    StagingExtractor,
    append_days,
    append_to_staging,
    load_staging,
)
from ebbtide.plans.samples import backfill_monthly_samples
from ebbtide.plans.schedule import extract_for_today
from ebbtide.plans.sql import load_query
from ebbtide.plans.upkeep import MatchStatsTable, merge_account_logins
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    data_files,
    day,
    table,
)


def test_restart_reloads_table_and_preserves_earlier_tables(spark, tiny_dir, out_dir):
    extractor = StagingExtractor(spark, tiny_dir, out_dir)
    extractor.run(["reports"])
    files_before = data_files(out_dir)
    StagingExtractor(
        spark, tiny_dir, out_dir, ExtractSettings(period=Period.month(2019, 8))
    ).load("shop")

    extractor.run_from("shop")
    extractor.run_from("shop")

    assert files_before < data_files(out_dir)
    assert_matches_sql(
        extractor.staging.read("shop"), tiny_dir, load_query("daily_shop_spend")
    )
    assert_rows(
        extractor.report().select("table_name", "loaded_in_run"),
        [("reports", 1), ("shop", 3)],
    )


def test_export_can_be_disabled(spark, tiny_dir, out_dir):
    report_df = load_staging(spark, tiny_dir, out_dir, start_with="shop", export=False)
    assert collect_column(report_df, "exported_rows") == [None]
    assert not data_files(f"{out_dir}/exports")


def test_unknown_table_is_rejected_before_any_write(spark, tiny_dir, out_dir):
    with pytest.raises(ValueError, match="unknown staging table 'login'"):
        load_staging(spark, tiny_dir, out_dir, start_with="login")
    assert not data_files(out_dir)


def test_append_rejects_overlapping_period(spark, tiny_dir, out_dir):
    append_days(spark, tiny_dir, out_dir, table="logins", period=Period.month(2019, 9))
    with pytest.raises(ValueError, match="already has rows"):
        append_days(spark, tiny_dir, out_dir, table="logins", period=DATA_PERIOD)


def test_backfill_resumes_and_reprocesses_only_requested_window(
    spark, tiny_dir, out_dir
):
    august = Period.month(2019, 8)
    september = Period.month(2019, 9)
    backfill_monthly_samples(spark, tiny_dir, out_dir, churn_windows=[august])
    august_files = data_files(out_dir)
    resumed_df = backfill_monthly_samples(
        spark, tiny_dir, out_dir, churn_windows=[august, september]
    )
    assert set(collect_column(resumed_df, "window_start")) == {
        august.start,
        september.start,
    }

    no_match_rules = SampleRules(min_level=999, max_level=999)
    rerun_df = backfill_monthly_samples(
        spark,
        tiny_dir,
        out_dir,
        churn_windows=[september],
        rules=no_match_rules,
        redo=True,
    )
    assert set(collect_column(rerun_df, "window_start")) == {august.start}
    assert august_files < data_files(out_dir)


def test_late_arriving_match_updates_only_its_date_partition(spark, out_dir):
    matches_df = table(
        spark,
        "match_log",
        (1, 1, "08-01", 4, 1, True, False, 10, "08-01"),
        (2, 1, "08-02", 4, 0, True, False, 10, "08-02"),
        *[(3, 1, "08-02", 2, 3, False, True, 20, "08-20")] * 2,
    )
    stats = MatchStatsTable(spark, out_dir)
    stats.merge(matches_df, until=day("08-02"))
    stats.merge(matches_df, until=day("08-02"))
    first_partition_files = data_files(f"{out_dir}/match_stats/log_dt=2019-08-01")
    stats.catch_up(matches_df)
    stats.catch_up(matches_df)

    expected = [
        (day("08-01"), "1", 4.0, 1.0, 0.0, 10.0, day("08-01")),
        (day("08-02"), "1", 2.0, 0.5, 0.5, 30.0, day("08-20")),
    ]
    assert_rows(stats.read(), expected)
    assert first_partition_files and first_partition_files < data_files(out_dir)


def test_load_date_can_span_multiple_runs(spark, out_dir):
    morning = (1, 1, "08-01", 4, 1, True, False, 10, "08-01")
    evening = (2, 1, "08-01", 0, 3, False, False, 20, "08-01")
    stats = MatchStatsTable(spark, out_dir)
    stats.catch_up(table(spark, "match_log", morning))
    stats.catch_up(table(spark, "match_log", morning, morning, evening))
    files_before = data_files(out_dir)
    stats.catch_up(table(spark, "match_log", morning, morning, evening))
    assert_rows(stats.read(), [(day("08-01"), "1", 1.0, 0.5, 0.0, 30.0, day("08-01"))])
    assert data_files(out_dir) == files_before


def test_append_to_staging_is_idempotent(spark, tiny_dir, out_dir):
    assert_rows(
        append_to_staging(spark, tiny_dir, out_dir).collect(),
        append_to_staging(spark, tiny_dir, out_dir),
    )


def test_explicit_period_overrides_period_derived_from_run_date(
    spark, tiny_dir, caplog
):
    report = extract_for_today(
        spark, tiny_dir, today=day("11-01"), period=Period.month(2018, 1)
    ).collect()
    assert [row.period_end for row in report] == [day("10-02")] * 2 + [
        day("2018-02-01")
    ] * 7
    assert "logins is empty for 2018-01-01:2018-02-01" in caplog.text


def test_scheduled_run_counts_distinct_players_once_per_table(
    spark, tiny_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    count_exprs = []
    original_select_expr = dataframe_cls.selectExpr

    def spy_select_expr(df, *expressions):
        count_exprs.extend(
            expr for expr in expressions if expr == "count(DISTINCT user_id)"
        )
        return original_select_expr(df, *expressions)

    monkeypatch.setattr(dataframe_cls, "selectExpr", spy_select_expr)
    assert (
        extract_for_today(spark, tiny_dir, today=day("11-01")).count()
        == len(count_exprs)
        == 9
    )


def test_merge_account_logins_is_idempotent(spark, tiny_dir, out_dir):
    first_df = merge_account_logins(spark, tiny_dir, out_dir)
    second_df = merge_account_logins(spark, tiny_dir, out_dir)
    assert set(collect_column(second_df, "merge_action")) == {"unchanged"}
    assert_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))
