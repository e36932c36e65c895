"""Feature diagnostics: per-label profiles, pairwise correlations and drift from the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, count, expr, lit, stddev_pop

from ebbtide.functions.numbers import double_array
from ebbtide.operators.evaluation import compute_roc_auc
from ebbtide.operators.quantiles import exact_quantiles
from ebbtide.operators.reshaping import by_feature, feature_name_expr
from ebbtide.operators.scaling import z_scores
from ebbtide.schemas import LABEL, MODEL_FEATURES, feature_columns
from ebbtide.session import checkpoint, create_small_dataframe

DRIFT_BINS = 10
PSI_THRESHOLD = 0.1

# Lower bound on bin fractions, which keeps the logarithm finite.
_MIN_BIN_FRACTION = 0.0001


def numeric_features(raw_df: DataFrame) -> list[str]:
    string_cols = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    return [name for name in feature_columns(raw_df) if name not in string_cols]


def profile_by_label(raw_df: DataFrame) -> DataFrame:
    """Compute the missing count, mean, standard deviation, min and max of each numeric feature per label."""
    features = numeric_features(raw_df)
    return (
        by_feature(raw_df, features, LABEL)
        .groupBy("slot", LABEL)
        .agg(
            count("*").alias("cnt"),
            expr("count_if(value IS NULL) AS missing"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(f"{feature_name_expr(features)} AS feature", "* EXCEPT (slot)")
    )


def rank_features_by_auc(
    cleaned_df: DataFrame, in_model: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Rank features by the distance of their univariate ROC AUC from 0.5."""
    features = feature_columns(cleaned_df)
    auc_rows = (
        compute_roc_auc(
            by_feature(checkpoint(cleaned_df), features, LABEL), "value", "slot"
        )
        .dropna()
        .collect()
    )
    auc_by_feature = dict.fromkeys(features, 0.5) | {
        features[slot]: auc for slot, auc in auc_rows
    }
    ranked_features = sorted(
        features, key=lambda name: (-round(abs(auc_by_feature[name] - 0.5), 9), name)
    )
    return create_small_dataframe(
        cleaned_df.sparkSession,
        [
            (name, auc_by_feature[name], rank, name in in_model)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, auc double, feature_rank int, in_model boolean",
    )


def correlations(
    cleaned_df: DataFrame, in_model: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either feature is constant.

    Features are standardised first because MLlib treats columns with very small variance as constant.
    """
    features = sorted(feature_columns(cleaned_df))
    pairs = list(combinations(range(len(features)), 2))
    corr_by_pair: dict[tuple[int, int], float] = {}
    if cleaned_df.count() > 1:
        vectors = z_scores(cleaned_df, features).select(
            array_to_vector(expr(double_array(features))).alias("z")
        )
        matrix = Correlation.corr(vectors, "z").first()[0].toArray()
        corr_by_pair = {
            pair: float(matrix[pair].clip(-1, 1))
            for pair in pairs
            if not math.isnan(matrix[pair])
        }
    return create_small_dataframe(
        cleaned_df.sparkSession,
        [
            (
                features[i],
                features[j],
                corr_by_pair.get((i, j)),
                features[i] in in_model and features[j] in in_model,
            )
            for i, j in pairs
        ],
        "feature_a string, feature_b string, correlation double, both_in_model boolean",
    )


def population_stability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI), binned by the exact deciles of ``train_df``.

    Missing values get a separate bin. Metrics that depend on an empty input are null.
    """
    features = numeric_features(train_df)
    bin_edges = broadcast(_compute_bin_edges(train_df, features))
    bin_expr = " + ".join(f"int(cuts[{i}] < value)" for i in range(DRIFT_BINS - 1))

    def build_histogram(df: DataFrame, count_col: str) -> DataFrame:
        feature_values = by_feature(df, features).join(bin_edges, "slot")
        return feature_values.groupBy("slot", expr(f"{bin_expr} AS bin")).agg(
            count("*").alias(count_col)
        )

    def normalise_counts(count_col: str):
        return (
            coalesce(count_col, lit(0))
            / F.sum(count_col).over(Window.partitionBy("slot"))
        ).alias(count_col)

    expected, actual = (
        f"IF({name} < {_MIN_BIN_FRACTION}D, {_MIN_BIN_FRACTION}D, {name})"
        for name in ("train", "test")
    )
    return (
        build_histogram(train_df, "train")
        .unionByName(build_histogram(test_df, "test"), allowMissingColumns=True)
        .unionByName(bin_edges.select("slot"), allowMissingColumns=True)
        .groupBy("slot", "bin")
        .agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
        .select("slot", "bin", normalise_counts("train"), normalise_counts("test"))
        .groupBy("slot")
        .agg(
            expr(f"sum(({actual} - {expected}) * ln({actual} / {expected})) AS psi"),
            expr("max(IF(bin IS NULL, train, NULL)) AS train_missing"),
            expr("max(IF(bin IS NULL, test, NULL)) AS test_missing"),
        )
        .selectExpr(
            f"{feature_name_expr(features)} AS feature",
            "psi",
            f"psi > {PSI_THRESHOLD}D AS drifted",
            "train_missing",
            "test_missing",
        )
    )


def _compute_bin_edges(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's deciles as bin edges. A duplicate edge only adds a bin that is empty in both datasets."""
    deciles = exact_quantiles(by_feature(train_df, features), DRIFT_BINS)
    default_edges = [math.inf] * (DRIFT_BINS - 1)
    rows = [
        (slot, [edge.lower for edge in deciles.get(slot, [])] or default_edges)
        for slot in range(len(features))
    ]
    return create_small_dataframe(
        train_df.sparkSession, rows, "slot int, cuts array<double>"
    )
