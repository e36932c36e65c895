"""Evaluation metrics for churn scores. Churners are the positive class throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, xxhash64

from ebbtide.functions.numbers import double_literal, ratio_or_zero
from ebbtide.functions.text import string_literal
from ebbtide.operators.ordering import with_global_row_number
from ebbtide.operators.reshaping import pad_groups
from ebbtide.schemas import KEY, LABEL
from ebbtide.session import create_small_dataframe

_CONFUSION_CONDITIONS = {
    "tp": f"prediction = 1 AND {LABEL} = 1",
    "fp": f"prediction = 1 AND {LABEL} != 1",
    "fn": f"prediction = 0 AND {LABEL} = 1",
    "tn": f"prediction = 0 AND {LABEL} != 1",
}


def prediction_expr(score_expr: str, threshold: float) -> str:
    """Build the prediction SQL: 1 if the score is strictly above the threshold, else 0 (including null scores)."""
    return f"IF({score_expr} > {double_literal(threshold)}, 1, 0)"


def compute_confusion_matrix(
    predictions: DataFrame, *group_cols: str, weight: str = "1L"
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and the churn class's ``f1``, which is 0 when undefined."""
    counts = [
        expr(f"coalesce(sum(IF({condition}, {weight}, 0)), 0) AS {name}")
        for name, condition in _CONFUSION_CONDITIONS.items()
    ]
    f1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
    return predictions.groupBy(*group_cols).agg(*counts).selectExpr("*", f"{f1} AS f1")


def compare_rules(
    dataset: DataFrame, rules: Mapping[str, str], threshold: float
) -> DataFrame:
    """Compute classification metrics for each named SQL score at the given threshold, in a single pass."""
    prediction_structs = [
        f"struct({string_literal(name)} AS rule, {prediction_expr(score_expr, threshold)} AS prediction)"
        for name, score_expr in rules.items()
    ]
    predictions = dataset.selectExpr(
        LABEL, f"inline(array({', '.join(prediction_structs)}))"
    )
    return compute_confusion_matrix(
        pad_groups(predictions, "rule string", rules), "rule"
    ).selectExpr(
        "* EXCEPT (f1)",
        f"{ratio_or_zero('tp', 'tp + fp')} AS churn_precision",
        f"{ratio_or_zero('tp', 'tp + fn')} AS churn_recall",
        "f1",
    )


def threshold_curve(scored_df: DataFrame, thresholds: Sequence[Decimal]) -> DataFrame:
    """Compute the confusion matrix at each threshold from one count of rows by number of thresholds exceeded."""
    sorted_thresholds = sorted(set(thresholds))
    doubles_sql = ", ".join(
        double_literal(float(threshold)) for threshold in sorted_thresholds
    )
    decimals_sql = ", ".join(
        f"CAST({threshold} AS DECIMAL(6, 5))" for threshold in sorted_thresholds
    )
    predictions = (
        scored_df.groupBy(
            LABEL, expr(f"size(filter(array({doubles_sql}), t -> score > t)) AS passed")
        )
        .count()
        .selectExpr("*", f"posexplode(array({decimals_sql})) AS (place, threshold)")
        .selectExpr("*", "int(place < passed) AS prediction")
    )
    return compute_confusion_matrix(predictions, "threshold", weight="count")


def compute_roc_auc(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute exact ROC AUC per group: the fraction of churned/retained pairs where the churner's value is higher.

    Ties count as half, and ``auc`` is null unless both classes are present. Distinct values are range-partitioned.
    Pairs within a partition are counted locally, and pairs across partitions from the partition totals, so no
    task holds a whole group.
    """
    value_counts = (
        df.groupBy(group_col, col(value_col).alias("value"))
        .agg(
            expr(f"count_if({LABEL} = 1) AS churned"),
            expr(f"count_if({LABEL} = 0) AS retained"),
        )
        .repartitionByRange(group_col, "value")
        .withColumn("range_no", spark_partition_id())
    )
    # Pair counts are doubled so ties stay integral, and use decimals to avoid 64-bit overflow.
    churned_expr = "CAST(churned AS DECIMAL(18, 0))"
    range_totals = (
        value_counts.withColumn(
            "up_to",
            F.sum("retained").over(
                Window.partitionBy(group_col, "range_no").orderBy("value")
            ),
        )
        .groupBy(group_col, "range_no")
        .agg(
            expr(f"sum({churned_expr} * (2 * up_to - retained)) AS wins"),
            F.sum("churned").alias("churned"),
            F.sum("retained").alias("retained"),
        )
    )
    concordance_expr = f"double(sum(wins + {churned_expr} * (2 * (up_to - retained))))"
    return (
        range_totals.withColumn(
            "up_to",
            F.sum("retained").over(Window.partitionBy(group_col).orderBy("range_no")),
        )
        .groupBy(group_col)
        .agg(
            expr(
                f"try_divide({concordance_expr}, 2D * sum(churned) * sum(retained)) AS auc"
            )
        )
    )


def lift_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute churner count, lift and cumulative gain per score decile, highest scores first."""
    ranked_df = with_global_row_number(
        scored_df.select("score", LABEL, xxhash64(KEY).alias("draw")),
        desc("score"),
        "draw",
    )
    deciles = sorted(
        ranked_df.groupBy(expr("int((10 * position + total - 1) DIV total) AS decile"))
        .agg(
            count("*").alias("players"),
            expr(f"count_if({LABEL} = 1) AS churners"),
            # Clamp the mean so that rounding error on tied scores cannot push it above the previous decile's.
            expr("least(greatest(avg(score), min(score)), max(score)) AS mean_score"),
        )
        .collect()
    )
    num_players = sum(row.players for row in deciles)
    num_churners = sum(row.churners for row in deciles)
    report_rows = []
    for row, cum_churners in zip(deciles, accumulate(row.churners for row in deciles)):
        metrics = (
            (
                row.churners * num_players / (row.players * num_churners),
                cum_churners / num_churners,
            )
            if num_churners
            else (None, None)
        )
        report_rows.append((*row, *metrics))
    schema = "decile int, players bigint, churners bigint, mean_score double, lift double, captured double"
    return create_small_dataframe(scored_df.sparkSession, report_rows, schema)
