from decimal import Decimal

import numpy as np
import pytest

from ebbtide.operators import evaluation
from ebbtide.operators.campaigns import value_at_risk
from tests.support import assert_rows, pairwise_auc, table

RNG = np.random.default_rng(2)
SCORES = RNG.random(503)
LABELS = (RNG.random(503) < SCORES).astype(int)


def make_scored_df(spark, labels, scores):
    rows = [
        (str(i), int(label), score)
        for i, (label, score) in enumerate(zip(labels, scores))
    ]
    return table(spark, "user_id string, is_churned int, score double", *rows)


def test_threshold_is_exclusive_and_f1_uses_churn_as_positive_class(spark):
    scored_df = make_scored_df(spark, [1, 1, 0, 0, 0], [0.28555, 0.28554, 0.1, None, 0])
    metrics_df = evaluation.compare_rules(
        scored_df, {"score": "score", "nobody": "0"}, 0.28554
    )
    assert_rows(
        metrics_df,
        [("score", 1, 0, 1, 3, 1.0, 0.5, 2 / 3), ("nobody", 0, 0, 2, 3, 0.0, 0.0, 0.0)],
    )


def test_roc_auc_matches_pairwise_reference(spark, many_partitions):
    df = make_scored_df(spark, LABELS, SCORES.round(2))
    groups_df = df.selectExpr("*", "'all' AS name").union(
        df.filter("is_churned = 1").selectExpr("*", "'one label'")
    )
    expected = [("all", pairwise_auc(LABELS, SCORES.round(2))), ("one label", None)]
    assert_rows(evaluation.compute_roc_auc(groups_df, "score", "name"), expected)


def test_threshold_curve_matches_per_threshold_counts(spark):
    scores = SCORES.round(1)
    thresholds = [Decimal("0.3"), Decimal("0.05"), Decimal("1")]
    curve_df = evaluation.threshold_curve(
        make_scored_df(spark, LABELS, scores), thresholds
    ).select("threshold", "tp", "fp")
    expected = [
        (t, sum(scores[LABELS == 1] > float(t)), sum(scores[LABELS == 0] > float(t)))
        for t in thresholds
    ]
    assert_rows(curve_df, expected)


@pytest.mark.parametrize("count", [503, 4])
def test_lift_deciles_match_sort_based_reference(spark, many_partitions, count):
    order = np.argsort(-SCORES[:count])
    labels, scores = LABELS[order], SCORES[order]
    deciles = np.ceil(10 * np.arange(1, count + 1) / count)

    def summarise_decile(decile):
        mask = deciles == decile
        lift = labels[mask].mean() / labels.mean()
        captured = labels[deciles <= decile].sum() / labels.sum()
        return (
            decile,
            mask.sum(),
            labels[mask].sum(),
            scores[mask].mean(),
            lift,
            captured,
        )

    assert_rows(
        evaluation.lift_deciles(make_scored_df(spark, labels, scores)),
        map(summarise_decile, set(deciles)),
    )


def test_campaign_selects_top_fraction_and_breaks_ties_by_user_id(spark):
    rows = [
        ("a", 0.5, 4),
        ("a", 0.25, 8),
        ("b", 1, 4),
        ("c", 0.5, 20),
        ("d", 1, -3),
        ("e", 1, float("inf")),
    ]
    result_df = value_at_risk(
        table(spark, "user_id string, score double, donate_total double", *rows),
        share=0.25,
    )
    expected = [
        ("a", 4.0, True),
        ("b", 4.0, False),
        ("c", 10.0, True),
        ("d", 0.0, False),
        ("e", 0.0, False),
    ]
    assert_rows(result_df.select("user_id", "value_at_risk", "in_campaign"), expected)
