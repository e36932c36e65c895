"""Test streaming jobs on small input batches. Each batch is ingested by a new run of the job."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ebbtide.config import DATA_PERIOD, current_day
from ebbtide.plans.sql import load_query
from ebbtide.schemas import WAREHOUSE
from ebbtide.sources.staging import StagingArea
from ebbtide.sources.warehouse import read_table
from ebbtide.streaming import jobs
from ebbtide.streaming.base import StreamJob, StreamSettings
from ebbtide.streaming.deliveries import DeliveryStream
from ebbtide.streaming.player_tables import SpendStream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    data_files,
    day,
    table,
)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a warehouse table's landing directory and returns its path."""

    def append_rows(table_name, *rows):
        table(spark, table_name, *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table_name)
        )
        return str(tmp_path / table_name)

    return append_rows


@pytest.fixture
def after_a_stop(monkeypatch):
    """Provide a helper that makes a job fail between writing and committing a batch, then reruns it."""
    original_for_each_batch = StreamJob._for_each_batch

    def failing_for_each_batch(job, stream_df, write_batch):
        def write_and_fail(batch_id, batch_df):
            write_batch(batch_id, batch_df)
            raise OSError("stopped on purpose")

        return original_for_each_batch(job, stream_df, write_and_fail)

    def fail_and_rerun(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(StreamJob, "_for_each_batch", failing_for_each_batch)
            job(*args)
        return job(*args)

    return fail_and_rerun


def test_deduplicates_logins_across_batches_and_skips_unaffected_partitions(
    spark, land, out_dir, after_a_stop
):
    login = (1, 7, "09-01 10:00", True)
    landing_dir = land("login_log", login, (2, 7, "12-01"), (3, 7, "2030-01-01"))
    jobs.follow_logins(spark, landing_dir, out_dir, period=DATA_PERIOD)
    unaffected_files = data_files(f"{out_dir}/logins/log_dt=2019-12-01")
    logins_df = after_a_stop(
        jobs.follow_logins,
        spark,
        land("login_log", login, (4, 7, "09-01 11:00")),
        out_dir,
    )
    assert_rows(logins_df, [(day("09-01"), "7", 1, 2), (day("12-01"), "7", 0, 1)])
    assert unaffected_files and unaffected_files < data_files(out_dir)


def test_stream_without_period_ingests_current_day_rows(spark, land, out_dir):
    today = current_day()
    assert_rows(
        jobs.follow_logins(spark, land("login_log", (1, 7, str(today))), out_dir),
        [(today, "7", 0, 1)],
    )


def test_lower_ping_in_later_batch_updates_session_minimum(spark, land, out_dir):
    land("ping_log", (1, 7, "09-01", 1, 50), (2, 7, "09-01", 1, 20))
    landing_dir = land("ping_log", (1, 7, "09-01", 2, 10), (2, 7, "09-01", 2, 90))
    pings_df = jobs.follow_pings(
        spark, landing_dir, out_dir, settings=StreamSettings(files_per_batch=1)
    )
    assert_rows(pings_df, [(day("09-01"), "7", 15.0)])


def test_redelivered_match_row_is_deduplicated(spark, land, out_dir):
    won_match = (1, 7, "09-01", 3, 1, True, False, 60)
    jobs.follow_match_stats(spark, land("match_log", won_match), out_dir)
    stats_df = jobs.follow_match_stats(
        spark, land("match_log", won_match, (2, 7, "09-01", 0, 1)), out_dir
    )
    assert_rows(stats_df, [(day("09-01"), "7", 1.5, 0.5, 0.0, 60.0)])


def test_abuser_sessions_include_late_arriving_reports_and_match_rows(
    spark, land, out_dir, after_a_stop
):
    matches_dir = land("match_log", (1, 7, "09-05"), (1, 8, "09-05"), (2, 9, "09-06"))
    reports_dir = land("report_log", (1, 7, 8, None, "09-01"))
    assert_rows(
        jobs.follow_abuser_sessions(spark, matches_dir, reports_dir, out_dir), []
    )
    land("match_log", (2, 8, None))
    assert_rows(
        jobs.follow_abuser_sessions(spark, matches_dir, reports_dir, out_dir),
        [(day("09-06"), "9", 1)],
    )
    land("report_log", (2, 9, 8, None, "09-05"))
    counts_df = after_a_stop(
        jobs.follow_abuser_sessions, spark, matches_dir, reports_dir, out_dir
    )
    assert_rows(counts_df, [(day("09-05"), "7", 1), (day("09-06"), "9", 1)])


def test_abuser_sessions_match_batch_result_for_out_of_order_logs(
    spark, tiny_dir, tmp_path, out_dir
):
    landing_dirs = {
        table_name: str(tmp_path / table_name)
        for table_name in ("match_log", "report_log")
    }
    for table_name, landing_dir in landing_dirs.items():
        read_table(spark, tiny_dir, table_name).repartition(3).write.parquet(
            landing_dir
        )
    settings = StreamSettings(files_per_batch=1)
    counts_df = jobs.follow_abuser_sessions(
        spark, *landing_dirs.values(), out_dir, period=DATA_PERIOD, settings=settings
    )
    assert_matches_sql(counts_df, tiny_dir, load_query("daily_abuser_sessions"))


def test_running_stream_updates_table_as_files_arrive(spark, land, out_dir):
    payment = (7, "09-01", 10, 5)
    job = SpendStream(spark, out_dir, StreamSettings(interval="100 milliseconds"))
    query = job.start(
        job.landed_rows(land("payment_log", payment), WAREHOUSE["payment_log"])
    )
    try:
        query.processAllAvailable()
        assert collect_column(job.read(), "donate_total") == [5]
        land("payment_log", payment)
        query.processAllAvailable()
        assert collect_column(job.read(), "donate_total") == [10]
    finally:
        query.stop()


def test_identical_payments_are_summed_and_batch_replay_is_idempotent(
    spark, land, out_dir, after_a_stop
):
    payment = (7, "09-01", 10, 5)
    jobs.follow_spend(
        spark, land("payment_log", payment, (8, "09-02", 20, None)), out_dir
    )
    totals_df = after_a_stop(
        jobs.follow_spend,
        spark,
        land("payment_log", payment, (7, "2015-01-01", 30, -1)),
        out_dir,
    )
    assert_rows(
        totals_df,
        [
            ("7", 9.0, 3, day("2015-01-01"), day("09-01")),
            ("8", 0.0, 1, day("09-02"), day("09-02")),
        ],
    )


def test_late_arriving_older_record_does_not_overwrite_latest(spark, land, out_dir):
    first_batch = [
        (7, "09-01", None, "F"),
        (8, "09-01", None, "F"),
        (9, "09-01", None, None),
    ]
    jobs.follow_personal_records(spark, land("personal_records", *first_batch), out_dir)
    second_batch = [
        (7, "08-01", None, "A"),
        (8, None, None, "M"),
        (9, "09-01", None, "U"),
    ]
    records_df = jobs.follow_personal_records(
        spark, land("personal_records", *second_batch), out_dir
    )
    assert_rows(
        records_df.select("user_id", "gender"), [("7", "F"), ("8", "M"), ("9", "U")]
    )


def test_match_features_include_all_sampled_players(spark, land, out_dir, after_a_stop):
    staging = StagingArea(spark, f"{out_dir}/staging")
    staging.replace(
        "sample", table(spark, "sample", ("7", 1, "09-10"), ("8", 0, "09-10"))
    )
    match = (1, 7, "09-10", 4, 1)
    landing_dir = land(
        "match_log",
        match,
        (2, 7, "09-09", 1, 1),
        (3, 7, "09-11", 9, 1),
        (1, 9, "09-10", 1, 1),
    )
    jobs.follow_match_features(spark, landing_dir, staging.folder, out_dir)
    land("match_log", match, (4, 7, "09-10", 0, 1))
    features_df = after_a_stop(
        jobs.follow_match_features, spark, landing_dir, staging.folder, out_dir
    )
    assert_rows(
        features_df.select("user_id", "kd_1", "kd_2"),
        [("7", 1.5, None), ("8", None, None)],
    )


def test_inactivity_alerts_trigger_at_threshold_and_are_revised_by_late_logins(
    spark, land, out_dir
):
    def run_inactivity_job(closed_day):
        return jobs.follow_inactivity(
            spark, landing_dir, out_dir, closed_day=day(closed_day)
        )

    landing_dir = land("login_log", (1, 7, "09-01"), (2, 8, "09-01"))
    assert_rows(run_inactivity_job("09-30"), [])
    assert_rows(
        run_inactivity_job("10-01"),
        [(user_id, day("09-01"), day("10-01"), None) for user_id in "78"],
    )
    land("login_log", (3, 7, "10-02"), (4, 8, "10-01"))
    assert_rows(
        run_inactivity_job("10-05"), [("7", day("09-01"), day("10-01"), day("10-02"))]
    )


def test_incremental_batch_writes_only_affected_players(spark, land, out_dir):
    landing_dir = land(
        "login_log", *[(user_id, user_id, "09-01") for user_id in range(20_000)]
    )
    jobs.follow_inactivity(spark, landing_dir, out_dir, closed_day=day("09-30"))
    initial_files = data_files(f"{out_dir}/alerts")
    alerts_df = jobs.follow_inactivity(
        spark, land("login_log", (-1, 7, "09-20")), out_dir, closed_day=day("10-01")
    )
    assert alerts_df.count() == 19_999 and initial_files < data_files(out_dir)
    assert (
        spark.read.parquet(
            *map(str, data_files(f"{out_dir}/alerts") - initial_files)
        ).count()
        == 1
    )


def test_landing_files_are_ingested_exactly_once(
    spark, tmp_path, out_dir, after_a_stop
):
    landing_dir = str(tmp_path / "landing")
    train_dir = Path(landing_dir, "train")
    train_dir.mkdir(parents=True)
    # The malformed and unexpected files are synthetic test data.
    (train_dir / "pings-1.csv").write_text(
        "log_dt;user_id;avg_min_ping\n2019-09-01;a;20\n\n2019-09-01;a\n"
    )
    (train_dir / "shop.csv").write_text("log_dt;user_id\n")
    jobs.follow_deliveries(spark, landing_dir, out_dir)
    (train_dir / "pings-2.csv").write_text(
        "user_id;note;avg_min_ping;log_dt\r\na;x\ry;30;2019-09-02\r\n"
    )
    (train_dir / "notes.txt").write_text("call back\n")

    summary_df = after_a_stop(jobs.follow_deliveries, spark, landing_dir, out_dir).drop(
        "folder"
    )
    assert_rows(
        summary_df, [("pings", 2, 2, 1, 1), ("shop", 1, 0, 0, 0), ("notes", 1, 0, 1, 0)]
    )
    assert_rows(
        DeliveryStream(spark, out_dir).read("pings").select("avg_min_ping"),
        [(20.0,), (30.0,)],
    )
