"""Per-player explanations of churn predictions.

A feature's effect is the drop in a player's score when that feature alone is replaced with its baseline,
the typical value among retained players. This informs retention offers by estimating the impact of
addressing a single factor. Effects do not sum to the score, and redundant features can each show a
small effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from ebbtide.functions.numbers import double_array, double_literal
from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.quantiles import feature_quantiles
from ebbtide.operators.reshaping import feature_name_expr
from ebbtide.schemas import KEY, LABEL

MAX_REASONS = 3


def compute_retained_medians(
    cleaned_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's median among retained players."""
    medians = feature_quantiles(cleaned_df.filter(f"{LABEL} = 0"), features, parts=2)
    return {
        name: medians[i][0].midpoint if i in medians else 0.0
        for i, name in enumerate(features)
    }


def get_top_reasons(
    model: ChurnModel,
    cleaned_df: DataFrame,
    baselines: Mapping[str, float],
    max_reasons: int = MAX_REASONS,
) -> DataFrame:
    """Return up to ``max_reasons`` features that raise each flagged player's score, ranked by largest effect.

    For a player with several rows, the highest-scoring row is used. If no single feature raises a flagged
    player's score, that player gets one row with a null feature.
    """
    score_rank = row_number().over(
        Window.partitionBy(KEY).orderBy(desc("score"), "actual")
    )
    flagged_df = (
        model.score(cleaned_df)
        .filter("prediction = 1")
        .selectExpr(KEY, "score", f"{double_array(model.features)} AS actual")
        .withColumn("place", score_rank)
        .filter("place = 1")
    )
    baseline_literals = ", ".join(
        double_literal(baselines[name]) for name in model.features
    )
    feature_exprs = [
        f"IF(slot = {i}, typical_value, actual[{i}]) AS `{name}`"
        for i, name in enumerate(model.features)
    ]
    # Skip values equal to their baseline, which have no effect. Always keep slot 0 so that every player has a row.
    exploded_df = flagged_df.selectExpr(
        "*", f"posexplode(array({baseline_literals})) AS (slot, typical_value)"
    )
    perturbed_df = exploded_df.filter(
        "slot = 0 OR actual[slot] != typical_value"
    ).selectExpr(
        KEY,
        "score AS actual_score",
        "slot",
        "actual[slot] AS feature_value",
        "typical_value",
        *feature_exprs,
    )
    effects_df = model.score(perturbed_df).selectExpr(
        KEY,
        "actual_score AS score",
        f"{feature_name_expr(model.features)} AS feature",
        "feature_value",
        "typical_value",
        "actual_score - score AS score_effect",
    )
    effect_rank = row_number().over(
        Window.partitionBy(KEY).orderBy(desc("score_effect"), "feature")
    )
    reason_cols = ("feature", "feature_value", "typical_value", "score_effect")
    return (
        effects_df.withColumn("reason_rank", effect_rank)
        .filter(f"reason_rank <= {max_reasons}")
        .filter("score_effect > 0 OR reason_rank = 1")
        .selectExpr(
            KEY,
            "score",
            "reason_rank",
            *[f"IF(score_effect > 0, {c}, NULL) AS {c}" for c in reason_cols],
        )
    )
