from types import SimpleNamespace

import pytest

from ebbtide import cli
from ebbtide.config import ExtractSettings, Period, SampleRules
from ebbtide.session import get_shared_folder
from tests.support import collect_column, data_files, day


def parse_job_arguments(command_line):
    return cli.get_job_arguments(cli.build_parser().parse_args(command_line.split()))


def test_options_populate_settings_objects():
    job_args = parse_job_arguments(
        "load-staging --data-dir in --window 2019-10 --max-level 60 --as-of 2019-12-01 --no-export"
    )
    rules = SampleRules(window=Period.month(2019, 10), max_level=60)
    assert job_args["settings"] == ExtractSettings(rules=rules, as_of=day("12-01"))
    assert (job_args["data_dir"], job_args["start_with"], job_args["export"]) == (
        "in",
        "sample",
        False,
    )


def test_parses_windows_periods_and_shared_seed():
    assert parse_job_arguments("prepare-dataset --data-dir in --windows 1-7 8-14")[
        "windows"
    ] == [(1, 7), (8, 14)]
    assert (
        parse_job_arguments("daily-pings --data-dir in --period 2019-09-01:2019-09-08")[
            "period"
        ].days
        == 7
    )
    settings = parse_job_arguments("train-churn-model --data-dir in --seed 1")[
        "settings"
    ]
    assert settings.seed == settings.boosting.seed == 1


def test_parses_dates_relative_to_today(monkeypatch):
    monkeypatch.setattr(cli, "current_day", lambda: day("12-01"))
    job_args = parse_job_arguments(
        "extract-for-today --data-dir in --today today --period 2019-01-01:today-30"
    )
    assert (job_args["today"], job_args["period"]) == (
        day("12-01"),
        Period(day("01-01"), day("11-01")),
    )


def test_train_and_score_as_separate_commands(spark, tiny_dir, out_dir):
    cli.main(
        [
            "train-on-file",
            "--dataset",
            f"{tiny_dir}/train_players.parquet",
            "--out-dir",
            out_dir,
            "--trees",
            "2",
        ]
    )
    score_args = [
        "score-file",
        "--dataset",
        f"{tiny_dir}/test_players.parquet",
        "--model-dir",
        f"{out_dir}/model",
    ]
    cli.main([*score_args, "--out-dir", out_dir, "--save-as", f"{out_dir}/result"])
    user_ids = collect_column(
        spark.read.parquet(f"{tiny_dir}/test_players.parquet"), "user_id"
    )
    assert sorted(
        collect_column(spark.read.parquet(f"{out_dir}/result"), "user_id")
    ) == sorted(user_ids)
    assert data_files(f"{out_dir}/predictions.csv")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
