"""Tests for training with production settings and for the jobs that use the saved model."""

import math
import shutil
import threading

import numpy as np
import pytest

from ebbtide.config import THRESHOLD, ScoringSettings, TrainingSettings, TreeSettings
from ebbtide.models.classifier import (
    MAX_TASK_ROWS,
    get_training_partition_count,
    input_vector,
)
from ebbtide.operators.cleaning import clean, fit_cleaning
from ebbtide.plans import model_reports, modelling
from ebbtide.plans.preparation import read_raw_players
from ebbtide.schemas import MODEL_FEATURES
from ebbtide.streaming.jobs import follow_players_to_score
from tests.support import assert_rows, data_files, pairwise_auc


@pytest.fixture(scope="module")
def trained(spark, rough_dir, tmp_path_factory):
    run_dir = str(tmp_path_factory.mktemp("trained"))
    return run_dir, modelling.train_churn_model(spark, rough_dir, run_dir).toPandas()


@pytest.fixture
def run(spark, trained, out_dir):
    """Return a copy of the completed training run in a per-test directory."""
    shutil.copytree(trained[0], out_dir)
    return modelling.TrainingRun(spark, out_dir)


@pytest.fixture
def validation(trained):
    return trained[1].query("part == 'validation'")


def f1(labels, predictions):
    return 2 * np.sum(labels * predictions) / (np.sum(labels) + np.sum(predictions))


def test_model_identifies_churners_in_validation_set(trained, validation):
    scores_pdf = trained[1]
    assert len(validation) == math.ceil(len(scores_pdf) / 4)
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.prediction == (scores_pdf.score > THRESHOLD)).all()
    )
    assert pairwise_auc(validation.is_churned, validation.score) >= 0.7
    validation_f1 = f1(validation.is_churned, validation.prediction)
    assert list(scores_pdf.validation_f1.unique()) == [pytest.approx(validation_f1)]
    assert validation_f1 > f1(validation.is_churned, np.ones(len(validation)))


def test_reloaded_model_reproduces_original_scores(spark, rough_dir, run):
    rescored_df = run.model().score(clean(read_raw_players(spark, rough_dir)))
    columns = ["user_id", "is_churned", "score", "prediction"]
    assert sorted(rescored_df.select(columns).collect()) == sorted(
        run.scores().select(columns).collect()
    )
    assert run.model().trees.getNumTrees == 100


def test_scoring_writes_predictions_without_refitting(spark, rough_dir, run):
    model_files = data_files(run.model_dir)
    scores_pdf = modelling.score_players(spark, rough_dir, run.folder).toPandas()
    lines = [
        line
        for path in data_files(f"{run.folder}/predictions.csv")
        for line in path.read_text().splitlines()
    ]
    assert len(scores_pdf) == read_raw_players(spark, rough_dir, "test").count()
    assert 0.01 <= scores_pdf.prediction.mean() <= 0.25
    assert sorted(lines) == sorted(
        f"{row.user_id};{row.prediction}" for row in scores_pdf.itertuples()
    )
    assert data_files(run.model_dir) == model_files


def test_input_vector_preserves_cleaned_features(spark, rough_dir):
    cleaned_df = clean(read_raw_players(spark, rough_dir, "test"))
    rows = cleaned_df.select(
        input_vector(MODEL_FEATURES).alias("vector"), *MODEL_FEATURES
    ).collect()
    assert all(list(row.vector) == list(row[1:]) for row in rows)
    # Players without sessions have either the imputed median or their own observed ping.
    assert len({row.avg_min_ping_1 for row in rows if row.session_amt_1 == 0} - {0}) > 1


def test_few_active_players_are_flagged_and_low_levels_score_higher(
    spark, rough_dir, run
):
    players_df = read_raw_players(spark, rough_dir, "test")
    active_pdf = (
        run.model()
        .score(
            clean(
                players_df.where("session_amt_1 IS NOT NULL"), fit_cleaning(players_df)
            )
        )
        .toPandas()
    )
    assert 0.01 <= active_pdf.prediction.mean() <= 0.25
    assert (
        active_pdf[active_pdf.level <= 30].score.mean()
        > active_pdf[active_pdf.level > 30].score.mean()
    )


@pytest.mark.parametrize("rows", [10, 10**6, 10**9, 10**12])
def test_training_uses_multiple_partitions_of_bounded_size(rows):
    assert (
        get_training_partition_count(rows) > 1
        and rows / get_training_partition_count(rows) <= MAX_TASK_ROWS
    )


def test_training_partition_count_is_stable_until_max_task_rows():
    assert get_training_partition_count(1_600_000) == get_training_partition_count(
        160_000
    )
    assert get_training_partition_count(9_600_000) == 9_600_000 / MAX_TASK_ROWS


def test_streaming_scores_match_batch_scores(spark, rough_dir, run, tmp_path):
    players_df = read_raw_players(spark, rough_dir, "test")
    landing_dir = str(tmp_path / "landing")
    for condition in ("user_id < '8'", "user_id >= '8'"):
        players_df.where(condition).write.mode("append").parquet(landing_dir)
        streamed_df = follow_players_to_score(
            spark, landing_dir, run.model_dir, run.folder
        )
    batch_settings = ScoringSettings(use_training_statistics=True)
    assert_rows(
        streamed_df,
        modelling.score_dataset(players_df, run.model_dir, run.folder, batch_settings),
    )


def test_tuned_threshold_is_saved_and_applied_only_when_enabled(
    spark, rough_dir, run, validation
):
    curve = (
        model_reports.tune_threshold(spark, rough_dir, run.folder)
        .orderBy("threshold")
        .collect()
    )
    expected = [
        f1(validation.is_churned, validation.score > float(row.threshold))
        for row in curve
    ]
    assert len(curve) == 100 and [row.f1 for row in curve] == pytest.approx(expected)
    assert [row for row in curve if row.is_best] == [curve[np.argmax(expected)]]
    players_df = read_raw_players(spark, rough_dir, "test")
    for use_tuned, threshold in (
        (False, THRESHOLD),
        (True, float(curve[np.argmax(expected)].threshold)),
    ):
        settings = ScoringSettings(use_tuned_threshold=use_tuned)
        scores_pdf = modelling.score_dataset(
            players_df, run.model_dir, run.folder, settings
        ).toPandas()
        assert (scores_pdf.prediction == (scores_pdf.score > threshold)).all()


def test_feature_importance(spark, rough_dir, run):
    report_pdf = (
        model_reports.feature_importance(spark, rough_dir, run.folder)
        .toPandas()
        .sort_values("feature_no")
    )
    assert tuple(
        report_pdf.feature
    ) == MODEL_FEATURES and report_pdf.importance.sum() == pytest.approx(1)
    assert report_pdf.sort_values("importance_rank").importance.is_monotonic_decreasing
    importance_by_window = report_pdf.groupby(
        report_pdf.feature.str[-2:]
    ).importance.sum()
    assert importance_by_window["_1"] > importance_by_window["_5"]


def test_top_decile_has_high_lift(spark, rough_dir, run, validation):
    deciles = (
        model_reports.score_lift_deciles(spark, rough_dir, run.folder)
        .orderBy("decile")
        .collect()
    )
    assert sum(row.players for row in deciles) == len(validation)
    assert deciles[0].lift >= 2 and deciles[-1].captured == 1


def test_calibration_matches_pool_adjacent_violators_reference(
    spark, rough_dir, run, validation
):
    blocks = []
    for score, labels in validation.groupby("score").is_churned:
        blocks.append(([score], list(labels)))
        while len(blocks) > 1 and np.mean(blocks[-2][1]) > np.mean(blocks[-1][1]):
            last, previous = blocks.pop(), blocks.pop()
            blocks.append((previous[0] + last[0], previous[1] + last[1]))
    knots = [(score, np.mean(labels)) for scores, labels in blocks for score in scores]
    result_pdf = model_reports.calibrate_scores(spark, rough_dir, run.folder).toPandas()
    assert list(result_pdf.calibrated) == pytest.approx(
        np.interp(result_pdf.score, *zip(*knots))
    )
    assert data_files(f"{run.model_dir}/calibration")


def test_scoring_applies_calibration_only_to_matching_model(
    spark, rough_dir, tiny_dir, run
):
    players_df = read_raw_players(spark, rough_dir)
    settings = ScoringSettings(use_calibration=True)
    calibrated_df = model_reports.calibrate_scores(spark, rough_dir, run.folder).select(
        "user_id", "score", "calibrated"
    )
    assert_rows(
        modelling.score_dataset(players_df, run.model_dir, run.folder, settings).drop(
            "prediction"
        ),
        calibrated_df,
    )

    run.train(
        read_raw_players(spark, tiny_dir),
        TrainingSettings(minority_ratio=0, boosting=TreeSettings(trees=1)),
    )
    with pytest.raises(ValueError, match="made for other trees"):
        modelling.score_dataset(players_df, run.model_dir, run.folder, settings)
    with pytest.raises(ValueError, match="no threshold has been tuned"):
        modelling.score_dataset(
            players_df,
            run.model_dir,
            run.folder,
            ScoringSettings(use_tuned_threshold=True),
        )


def test_campaign_lists_top_players_by_value_at_risk(spark, rough_dir, run):
    players_pdf = model_reports.revenue_at_risk(spark, rough_dir, run.folder).toPandas()
    top_pdf = players_pdf.nlargest(math.ceil(len(players_pdf) / 20), "value_at_risk")
    campaign_pdf = spark.read.csv(
        f"{run.folder}/campaign.csv", sep=";", header=True
    ).toPandas()
    assert players_pdf.user_id.is_unique
    assert (
        set(top_pdf.user_id)
        == set(players_pdf[players_pdf.in_campaign].user_id)
        == set(campaign_pdf.user_id)
    )


def test_reasons_rank_features_by_score_drop_when_set_to_median(spark, rough_dir, run):
    model = run.model()
    medians = (
        clean(read_raw_players(spark, rough_dir))
        .where("is_churned = 0")
        .select(*MODEL_FEATURES)
        .toPandas()
        .median()
    )
    flagged_pdf = (
        model.score(clean(read_raw_players(spark, rough_dir, "test")))
        .where("prediction = 1")
        .toPandas()
    )
    reasons_pdf = model_reports.explain_predictions(
        spark, rough_dir, run.folder
    ).toPandas()
    assert set(reasons_pdf.user_id) == set(flagged_pdf.user_id)

    player = flagged_pdf.loc[flagged_pdf.score.idxmax()]
    perturbed_rows = [
        [
            float(medians[col] if col == reset_col else player[col])
            for col in MODEL_FEATURES
        ]
        for reset_col in MODEL_FEATURES
    ]
    score_drops = (
        player.score
        - model.score(spark.createDataFrame(perturbed_rows, MODEL_FEATURES))
        .toPandas()
        .score
    )
    actual_pdf = reasons_pdf[reasons_pdf.user_id == player.user_id].sort_values(
        "reason_rank"
    )
    assert list(actual_pdf.feature) == [
        MODEL_FEATURES[i] for i in score_drops.nlargest(3).index
    ]
    assert list(actual_pdf.score_effect) == pytest.approx(list(score_drops.nlargest(3)))


def test_cleaned_dataset_is_written_concurrently_with_oversampling(
    spark, tiny_dir, out_dir, monkeypatch
):
    barrier = threading.Barrier(2, timeout=30)

    def wrap_with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for name in ("clean_and_write", "balanced_rows"):
        monkeypatch.setattr(
            modelling, name, wrap_with_barrier(getattr(modelling, name))
        )
    single_tree_settings = TrainingSettings(
        minority_ratio=0, boosting=TreeSettings(trees=1)
    )
    scores_df = modelling.train_churn_model(
        spark, tiny_dir, out_dir, settings=single_tree_settings
    )
    assert (
        spark.read.csv(f"{out_dir}/dataset_train.csv", sep=";", header=True).count()
        == scores_df.count()
    )
