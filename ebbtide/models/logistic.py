"""A logistic regression churn model with interpretable weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbtide.functions.numbers import double_array
from ebbtide.operators.oversampling import ClassBalance
from ebbtide.operators.scaling import z_scores
from ebbtide.schemas import LABEL
from ebbtide.session import checkpoint

WEIGHT_PENALTY = 0.005


def fit_logistic_weights(
    cleaned_df: DataFrame, features: Sequence[str], l2_penalty: float = WEIGHT_PENALTY
) -> dict[str, float]:
    """Return the weights of the standardized features and the 'intercept'; empty unless both classes are present.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of the squared feature weights.
    """
    if not ClassBalance.of(cleaned_df).minority_rows:
        return {}
    vector = array_to_vector(expr(double_array(features))).alias("features")
    training_df = checkpoint(z_scores(cleaned_df, features).select(LABEL, vector))
    # MLlib's L2 penalty is regParam / 2 times the sum of squares.
    estimator = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    )
    model = estimator.fit(training_df)
    return {
        **dict(zip(features, model.coefficients.toArray().tolist())),
        "intercept": model.intercept,
    }
