"""Model training on a cleaned dataset: hold out a validation set, oversample the training set, and fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbtide.config import TrainingSettings
from ebbtide.models.classifier import ChurnModel, materialize_training_data
from ebbtide.operators.oversampling import oversample
from ebbtide.operators.splitting import TRAINING_FILTER, VALIDATION_FILTER, split
from ebbtide.schemas import KEY


@dataclass(frozen=True)
class HoldOut:
    """A train/validation split of a cleaned dataset, recorded in the ``part`` column."""

    rows: DataFrame

    @classmethod
    def of(cls, cleaned_df: DataFrame, settings: TrainingSettings) -> HoldOut:
        return cls(split(cleaned_df, settings.validation_share, settings.seed))

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(TRAINING_FILTER).drop("part")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(VALIDATION_FILTER).drop("part")


def balanced_rows(training: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Oversample the training rows on all features, not just the model's, and materialize them for fitting."""
    balanced_df = oversample(
        training, settings.minority_ratio, settings.seed, settings.reach
    )
    return materialize_training_data(
        balanced_df.drop(KEY, "is_synthetic", "neighbour_id", "gap")
    )


def fit_balanced(training: DataFrame, settings: TrainingSettings) -> ChurnModel:
    """Oversample the training rows and fit a model on them."""
    return ChurnModel.fit(balanced_rows(training, settings), settings)
