"""Calibration of model scores to probabilities that match observed churn rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from ebbtide.models.classifier import ChurnModel
from ebbtide.schemas import LABEL
from ebbtide.sources import files


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the label on ``score``. The model adds a ``calibrated`` column.

    Rows with equal scores are pre-aggregated into one weighted point, so a frequent score causes no skew.
    The model interpolates linearly between the fitted scores and is constant outside their range.
    """
    points_df = scored_df.groupBy("score").agg(
        avg(LABEL).alias("rate"), expr("double(count(*)) AS players")
    )
    estimator = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="players",
        predictionCol="calibrated",
    )
    return estimator.fit(points_df)


def save_calibration(
    spark: SparkSession,
    calibration: IsotonicRegressionModel,
    model: ChurnModel,
    folder: str,
) -> None:
    """Save the calibration in the model folder, with the UID of the tree model whose scores it was fitted on."""
    calibration.write().overwrite().save(f"{folder}/calibration")
    files.write_json(spark, f"{folder}/calibration.json", {"trees": model.trees.uid})


def load_calibration(
    spark: SparkSession, model: ChurnModel, folder: str
) -> IsotonicRegressionModel:
    """Load the saved calibration. Raise ``ValueError`` if it is missing or belongs to another training run."""
    if not files.exists(spark, f"{folder}/calibration.json"):
        raise ValueError(f"{folder} has no calibration")
    if files.read_json(spark, f"{folder}/calibration.json")["trees"] != model.trees.uid:
        raise ValueError(f"the calibration in {folder} was made for other trees")
    return IsotonicRegressionModel.load(f"{folder}/calibration")
