"""Tests for jobs that fit multiple models. A few trees are enough to test the orchestration logic."""

import json
import math
from pathlib import Path

import pytest

from ebbtide.config import TrainingSettings, TreeSettings
from ebbtide.models.training import HoldOut, fit_balanced
from ebbtide.operators.cleaning import clean
from ebbtide.plans.end_to_end import warehouse_to_predictions
from ebbtide.plans.modelling import train_on_file
from ebbtide.plans.preparation import read_raw_players
from ebbtide.plans.sql import load_query
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    data_files,
    pairwise_auc,
)

FAST_SETTINGS = TrainingSettings(boosting=TreeSettings(trees=3))


def test_validation_labels_do_not_leak_into_training(spark, tiny_dir):
    hold_out = HoldOut.of(
        clean(read_raw_players(spark, tiny_dir).dropDuplicates(["user_id"])),
        FAST_SETTINGS,
    )
    flipped_df = hold_out.validation.withColumn(
        "is_churned", 1 - hold_out.validation.is_churned
    )
    flipped_hold_out = HoldOut.of(flipped_df.union(hold_out.training), FAST_SETTINGS)
    expected_df, actual_df = (
        fit_balanced(split.training, FAST_SETTINGS).score(hold_out.rows)
        for split in (hold_out, flipped_hold_out)
    )
    assert collect_column(expected_df, "score") == collect_column(actual_df, "score")


def test_pipeline_scores_out_of_time_sample_and_restarts_from_stage(
    spark, rough_dir, out_dir
):
    predictions_df = warehouse_to_predictions(
        spark, rough_dir, out_dir, training=FAST_SETTINGS
    )
    october_sql = f"""SELECT user_id, login_last_dt, is_churned FROM ({load_query("backfill_monthly_samples")})
                  WHERE window_start = DATE '2019-10-01'"""
    assert_matches_sql(
        predictions_df.drop("score", "prediction"), rough_dir, october_sql
    )
    assert (
        pairwise_auc(*zip(*predictions_df.select("is_churned", "score").collect()))
        >= 0.7
    )
    assert all(
        "is_churned" not in path.read_text()
        for path in data_files(f"{out_dir}/dataset_raw_test.csv")
    )

    expected = predictions_df.collect()
    upstream_files = data_files(f"{out_dir}/train") | data_files(f"{out_dir}/model")
    assert_rows(
        warehouse_to_predictions(spark, rough_dir, out_dir, start_with="score"),
        expected,
    )
    assert upstream_files < data_files(out_dir)
    with pytest.raises(ValueError, match="unknown stage"):
        warehouse_to_predictions(spark, rough_dir, out_dir, start_with="clean")
