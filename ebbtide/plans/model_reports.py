"""Jobs that evaluate, tune and apply a trained model.

All jobs reuse the training run in ``out_dir``, so they can share one model. If the directory has no
completed run, the job trains a model first.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ebbtide.config import THRESHOLD
from ebbtide.models.calibration import fit_calibration, save_calibration
from ebbtide.models.explanation import (
    MAX_REASONS,
    get_top_reasons,
    compute_retained_medians,
)
from ebbtide.operators.campaigns import CAMPAIGN_TARGET_FRACTION, value_at_risk
from ebbtide.operators.cleaning import clean
from ebbtide.operators.evaluation import lift_deciles, threshold_curve
from ebbtide.plans.modelling import get_or_create_training_run
from ebbtide.plans.preparation import read_raw_players
from ebbtide.session import checkpoint, create_small_dataframe
from ebbtide.sources.csv_files import write_csv
from ebbtide.sources.fitted import load_statistics
from ebbtide.sources.tables import store_table

CANDIDATE_THRESHOLDS = (
    *(Decimal(percent) / 100 for percent in range(1, 100)),
    Decimal(str(THRESHOLD)),
)


def tune_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the lowest threshold that maximizes validation F1 and save it as the model's tuned threshold."""
    run = get_or_create_training_run(spark, data_dir, out_dir)
    curve_df = checkpoint(
        threshold_curve(run.validation_scores(), CANDIDATE_THRESHOLDS)
    )
    best_threshold = curve_df.orderBy(desc("f1"), "threshold").first().threshold
    replace(run.model(), tuned_threshold=float(best_threshold)).save_settings(
        spark, run.model_dir
    )
    return curve_df.withColumn("is_best", col("threshold") == lit(best_threshold))


def feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by their fraction of the total split gain."""
    importances = (
        get_or_create_training_run(spark, data_dir, out_dir).model().importances()
    )
    ranked = sorted(importances, key=lambda name: -importances[name])
    rows = [
        (name, feature_no, importance, ranked.index(name) + 1)
        for feature_no, (name, importance) in enumerate(importances.items(), 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, feature_no int, importance double, importance_rank int",
    )


def score_lift_deciles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how many actual churners a campaign captures with each score decile of the validation set."""
    return lift_deciles(
        get_or_create_training_run(spark, data_dir, out_dir).validation_scores()
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate scores to correct the upward bias from oversampling, and save the calibration with the model."""
    run = get_or_create_training_run(spark, data_dir, out_dir)
    calibration = fit_calibration(run.validation_scores())
    save_calibration(spark, calibration, run.model(), run.model_dir)
    return calibration.transform(run.scores().drop("prediction"))


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = CAMPAIGN_TARGET_FRACTION,
) -> DataFrame:
    """Weight each player's churn risk by their spend and write the top ``share`` of players to ``campaign.csv``."""
    run = get_or_create_training_run(spark, data_dir, out_dir)
    players_df = value_at_risk(
        run.model().score(clean(read_raw_players(spark, data_dir, "test"))), share
    )
    write_csv(
        players_df.filter("in_campaign").drop("in_campaign"), run.folder, "campaign"
    )
    return players_df


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reasons: int = MAX_REASONS,
) -> DataFrame:
    """Write the features that most increased each flagged player's score to the ``reasons`` table."""
    run = get_or_create_training_run(spark, data_dir, out_dir)
    model = run.model()
    train_df = clean(
        read_raw_players(spark, data_dir, "train"),
        load_statistics(spark, run.model_dir),
    )
    test_df = clean(read_raw_players(spark, data_dir, "test"))
    reasons_df = get_top_reasons(
        model, test_df, compute_retained_medians(train_df, model.features), reasons
    )
    return store_table(reasons_df, run.folder, "reasons")
