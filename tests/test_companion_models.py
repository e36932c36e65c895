"""Test the logistic regression baseline and player segmentation against NumPy reference implementations."""

import numpy as np
import pytest

from ebbtide.models import segments
from ebbtide.models.logistic import fit_logistic_weights
from ebbtide.operators.cleaning import clean
from ebbtide.plans.feature_reports import logistic_churn_baseline
from ebbtide.plans.player_reports import player_segments
from ebbtide.plans.preparation import read_raw_players
from ebbtide.schemas import MODEL_FEATURES
from tests.support import collect_column, table


def z_scores(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def test_odds_ratios_match_newtons_method(spark, rough_dir):
    players = clean(read_raw_players(spark, rough_dir)).toPandas()
    design_matrix = np.column_stack(
        [z_scores(players[list(MODEL_FEATURES)]), np.ones(len(players))]
    )
    penalty = np.diag([0.01] * 65 + [0])
    weights = np.zeros(66)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - players.is_churned) / len(players)
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(players)
            + penalty,
            gradient,
        )
    expected = dict(zip([*MODEL_FEATURES, "intercept"], np.exp(weights)))
    assert dict(logistic_churn_baseline(spark, rough_dir).collect()) == pytest.approx(
        expected, rel=2e-4
    )


def test_constant_feature_has_zero_weight_and_single_class_returns_no_weights(spark):
    df = table(
        spark,
        "is_churned int, x double, constant double",
        (0, 1, 3),
        (0, 2, 3),
        (1, 2, 3),
        (1, 4, 3),
    )
    assert fit_logistic_weights(df, ["x", "constant"])["constant"] == 0
    assert fit_logistic_weights(df.where("is_churned = 0"), ["x"]) == {}


def test_players_are_assigned_to_nearest_centroid(spark, small_dir, out_dir, tmp_path):
    read_raw_players(spark, small_dir).dropDuplicates(["user_id"]).write.parquet(
        f"{tmp_path}/train_players.parquet"
    )
    players = (
        clean(read_raw_players(spark, str(tmp_path))).toPandas().set_index("user_id")
    )
    assignments = (
        player_segments(spark, str(tmp_path), out_dir)
        .toPandas()
        .set_index("user_id")
        .loc[players.index]
    )
    points = z_scores(players.filter(regex=r"_\d$"))
    centroids = np.array(
        [points[assignments.segment == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = np.square(points[:, None] - centroids).sum(axis=2)

    assert list(assignments.sq_distance) == pytest.approx(
        sq_distances[np.arange(len(points)), assignments.segment]
    )
    assert np.mean(sq_distances.argmin(axis=1) == assignments.segment) >= 0.98
    assert assignments.sq_distance.sum() <= 0.9 * np.square(points).sum()
    report = spark.read.parquet(f"{out_dir}/segments").orderBy("segment")
    assert collect_column(report, "churn_rate") == pytest.approx(
        list(assignments.groupby("segment").is_churned.mean())
    )


@pytest.mark.parametrize(
    "values", [[], [1, 1], [0, 0, 1, 9], [0, 1e-3, 1, 1e3, 1e6, 1e9]]
)
def test_small_input_gets_one_segment_per_distinct_point(spark, values):
    df = table(
        spark,
        "user_id string, is_churned int, x double",
        *[("a", 0, value) for value in values],
    )
    assert len(
        set(collect_column(segments.assign_segments(df, ["x"]), "segment"))
    ) == len(set(values))


def test_fills_empty_segments_while_distinct_points_remain(spark):
    rows = [("a", 0, [value], 0) for value in (0.1, 0.1, 0.1, 5.0, 9.0)]
    assignments = table(
        spark, "user_id string, is_churned int, point array<double>, segment int", *rows
    )
    assert collect_column(segments.fill_empty_segments(assignments, 4), "segment") == [
        0,
        0,
        0,
        2,
        1,
    ]
