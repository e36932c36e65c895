"""Z-score scaling using the population standard deviation, which MLlib's ``StandardScaler`` does not support."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbtide.functions.numbers import double_array, double_literal


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler holding the mean and population standard deviation of each feature."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, cleaned: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute feature statistics in one pass. Constant features get standard deviation 1 and scale to exactly 0."""
        if cleaned.isEmpty():
            return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))
        vectors = array_to_vector(expr(double_array(features)))
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            vectors
        )
        count, *stats = cleaned.select(summary).first()[0]
        mean, sample_variance, min_values, max_values = (
            vector.toArray() for vector in stats
        )
        means = np.where(min_values == max_values, min_values, mean)
        stddevs = np.where(
            min_values == max_values,
            1.0,
            np.sqrt(sample_variance * (count - 1) / count),
        )
        return cls(
            dict(zip(features, means.tolist())), dict(zip(features, stddevs.tolist()))
        )

    def transform(self, cleaned: DataFrame) -> DataFrame:
        """Replace the fitted features with their z-scores, leaving other columns unchanged."""

        def build_column_expr(name: str) -> str:
            if name not in self.means:
                return f"`{name}`"
            centred = f"`{name}` - {double_literal(self.means[name])}"
            return f"({centred}) / {double_literal(self.deviations[name])} AS `{name}`"

        return cleaned.selectExpr(*map(build_column_expr, cleaned.columns))


def z_scores(cleaned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardize the features using their own means and population standard deviations."""
    return Scaler.fit(cleaned, features).transform(cleaned)
