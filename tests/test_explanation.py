"""Tests that baseline medians are exact and only perturbations that can change a score are scored."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ebbtide.models.explanation import get_top_reasons, compute_retained_medians
from ebbtide.operators import quantiles
from tests.support import assert_rows, table


def players(spark):
    return spark.range(0, 9_000, 1, 3).selectExpr(
        "int(id % 10 = 0) AS is_churned",
        "double(id * id) AS rising",
        "double(id % 2) AS flag",
        "CASE id % 5 WHEN 1 THEN double('inf') WHEN 2 THEN NULL ELSE randn(1) END AS gappy",
        "IF(id = 7, 3D, NULL) AS rare",
    )


def assert_medians(df, features):
    retained_pdf = (
        df.where("is_churned = 0").select(features).toPandas().replace(np.inf, np.nan)
    )
    assert compute_retained_medians(df, features) == retained_pdf.median().to_dict()


def test_medians_are_exact_without_unpivoting_all_rows(spark, monkeypatch):
    input_row_counts = []
    original_by_feature = quantiles.by_feature

    def spy_by_feature(df, features):
        input_row_counts.append(df.count())
        return original_by_feature(df, features)

    monkeypatch.setattr(quantiles, "by_feature", spy_by_feature)
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", 500)
    assert_medians(players(spark), ["rising", "flag", "gappy"])
    assert 0 < sum(input_row_counts) < 600


@pytest.mark.parametrize("features", [["rising", "gappy"], ["flag", "rare"]])
def test_medians_are_exact_with_unrepresentative_sample(spark, monkeypatch, features):
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", 10)
    monkeypatch.setattr(quantiles, "_BRACKET_DEVIATIONS", 0)
    assert_medians(players(spark), features)


def test_features_already_at_baseline_are_not_rescored(spark):
    scored_row_counts = []

    class FakeSumModel:
        features = ("a", "b", "c")

        def score(self, df):
            scored_row_counts.append(df.count())
            return df.withColumns({"score": expr("a + b + c"), "prediction": lit(1)})

    df = table(
        spark,
        "user_id string, a double, b double, c double",
        ("1", 1.0, 1.0, 1.0),
        ("2", 1.0, 1.0, 3.0),
    )
    reasons_df = get_top_reasons(FakeSumModel(), df, dict.fromkeys("abc", 1.0))
    assert_rows(
        reasons_df,
        [("1", 3.0, 1, None, None, None, None), ("2", 5.0, 1, "c", 3.0, 1.0, 2.0)],
    )
    assert scored_row_counts == [2, 3]
