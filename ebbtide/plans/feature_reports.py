"""Feature selection and monitoring reports that do not require the boosted model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import THRESHOLD
from ebbtide.functions.numbers import finite_or_null
from ebbtide.models.logistic import fit_logistic_weights
from ebbtide.operators import diagnostics
from ebbtide.operators.cleaning import clean
from ebbtide.operators.evaluation import compare_rules
from ebbtide.plans.preparation import read_raw_players
from ebbtide.schemas import MODEL_FEATURES
from ebbtide.session import create_small_dataframe

# Heuristic baselines: flag every player, or score by leave, disconnect or loss rate over the last three days.
BASELINE_RULES = {
    "flag_all": "1D",
    "leavings": finite_or_null("leavings_rate_1"),
    "disconnects": f"try_divide({finite_or_null('disconnect_amt_1')}, {finite_or_null('session_amt_1')})",
    "losses": f"1 - {finite_or_null('win_rate_1')}",
}


def threshold_rule_f1(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 for the baseline rules that a trained model must beat."""
    return compare_rules(read_raw_players(spark, data_dir), BASELINE_RULES, threshold)


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained players on every raw numeric feature."""
    return diagnostics.profile_by_label(read_raw_players(spark, data_dir))


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned features by univariate predictive power, measured with AUC."""
    return diagnostics.rank_features_by_auc(clean(read_raw_players(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between cleaned features to identify redundant ones."""
    return diagnostics.correlations(clean(read_raw_players(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring datasets."""
    train_df = read_raw_players(spark, data_dir, "train")
    test_df = read_raw_players(spark, data_dir, "test")
    return diagnostics.population_stability(train_df, test_df)


def logistic_churn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each feature's churn odds ratio per standard deviation."""
    weights = fit_logistic_weights(
        clean(read_raw_players(spark, data_dir)), MODEL_FEATURES
    )
    odds_ratios = [(term, math.exp(weight)) for term, weight in weights.items()]
    return create_small_dataframe(spark, odds_ratios, "term string, odds_ratio double")
