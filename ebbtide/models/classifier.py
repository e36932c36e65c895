"""The churn classifier: gradient-boosted trees, their input features, and the decision threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from ebbtide.config import TrainingSettings, TreeSettings
from ebbtide.functions.numbers import double_array
from ebbtide.models.boosting import fit_boosted_trees
from ebbtide.models.tree_files import to_mllib_model
from ebbtide.operators.evaluation import prediction_expr
from ebbtide.operators.ordering import with_global_row_number, pack_doubles
from ebbtide.operators.reshaping import require_features
from ebbtide.schemas import LABEL
from ebbtide.session import checkpoint
from ebbtide.sources import files

MAX_TASK_ROWS = 200_000
# Beyond this many small tasks, the per-task histogram overhead outweighs the extra parallelism.
_MAX_SMALL_TASKS = 12


def get_training_partition_count(num_rows: int) -> int:
    """Return a low partition count, subject to ``MAX_TASK_ROWS``: each task sends fixed-size histograms every pass."""
    return max(
        2,
        min(1 + math.isqrt(num_rows) // 32, _MAX_SMALL_TASKS),
        math.ceil(num_rows / MAX_TASK_ROWS),
    )


def materialize_training_data(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint labelled rows for the hundreds of passes that training makes.

    Partitioning and sort order derive from a content hash, because split points are sampled by partition
    and position. This makes the model independent of the input order.
    """
    packed_df, unpack_exprs = pack_doubles(
        df.withColumn("_content", expr("xxhash64(*)")), df.columns
    )
    numbered_df = with_global_row_number(packed_df, "_content")
    partitioned_df = numbered_df.repartition(
        get_training_partition_count(numbered_df.count()), "position"
    ).sortWithinPartitions("position")
    return checkpoint(partitioned_df.drop("_content", "position", "total")).selectExpr(
        *unpack_exprs
    )


def input_vector(features: Sequence[str]) -> Column:
    """Assemble the cleaned features into a vector, unscaled and in the given order."""
    return array_to_vector(expr(double_array(features)))


def build_mllib_estimator(boosting: TreeSettings) -> GBTClassifier:
    """Build a ``GBTClassifier`` from the settings. Its models read ``_vector`` and add ``_probabilities``."""
    estimator = GBTClassifier(
        featuresCol="_vector",
        labelCol=LABEL,
        predictionCol="",
        maxIter=boosting.trees,
        stepSize=boosting.learning_rate,
        maxDepth=boosting.max_depth,
        minInstancesPerNode=boosting.min_leaf_rows,
        maxBins=boosting.max_bins,
        subsamplingRate=boosting.row_fraction,
        featureSubsetStrategy=str(float(boosting.feature_fraction)),
        seed=boosting.seed,
    )
    return estimator.setProbabilityCol("_probabilities").setRawPredictionCol("")


@dataclass(frozen=True)
class ChurnModel:
    """Fitted trees together with everything needed to score cleaned rows.

    ``tuned_threshold`` is the best threshold found by tuning. It is applied only via :meth:`at_tuned_threshold`.
    """

    trees: GBTClassificationModel
    features: Sequence[str]
    threshold: float
    boosting: TreeSettings
    tuned_threshold: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, settings: TrainingSettings) -> ChurnModel:
        """Fit on cleaned, labelled rows. The caller is responsible for splitting and oversampling."""
        require_features(df, settings.features)
        if df.isEmpty():
            raise ValueError("there are no rows to train on")
        boosting = settings.boosting
        features = tuple(settings.features)
        estimator = build_mllib_estimator(boosting)
        if boosting.row_fraction == boosting.feature_fraction == 1:
            vectors_df = df.selectExpr(
                f"double({LABEL}) AS label", f"{double_array(features)} AS vector"
            )
            trees = to_mllib_model(
                df.sparkSession,
                fit_boosted_trees(vectors_df, len(features), boosting),
                len(features),
                estimator,
            )
        else:
            # Only MLlib's implementation supports row and feature subsampling.
            trees = estimator.fit(
                df.select(LABEL, input_vector(features).alias("_vector"))
            )
        return cls(trees, features, settings.threshold, boosting)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ChurnModel:
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        trees = GBTClassificationModel.load(f"{folder}/trees")
        boosting = TreeSettings(**metadata["boosting"])
        return cls(
            trees,
            tuple(metadata["features"]),
            metadata["threshold"],
            boosting,
            metadata.get("tuned_threshold"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as ``trees`` and ``model.json`` in the folder."""
        self.trees.write().overwrite().save(f"{folder}/trees")
        self.save_settings(spark, folder)

    def save_settings(self, spark: SparkSession, folder: str) -> None:
        """Write the features, thresholds and tree settings to ``model.json``, next to the already saved trees."""
        metadata = {
            "features": list(self.features),
            "threshold": self.threshold,
            "boosting": asdict(self.boosting),
        }
        files.write_json(
            spark,
            f"{folder}/model.json",
            metadata | {"tuned_threshold": self.tuned_threshold},
        )

    def at_tuned_threshold(self) -> ChurnModel:
        if self.tuned_threshold is None:
            raise ValueError("no threshold has been tuned for these trees")
        return replace(self, threshold=self.tuned_threshold)

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``score`` (the churn probability) and ``prediction``. Also supports streaming DataFrames."""
        require_features(cleaned_df, self.features)
        classified_df = self.trees.transform(
            cleaned_df.withColumn("_vector", input_vector(self.features))
        )
        # The explode blocks predicate pushdown on the score. If pushed below the cleaning step, such a filter
        # would make the optimizer infer a constraint for every subset of the cleaned features.
        scored_df = classified_df.withColumn(
            "score", explode(array(vector_to_array("_probabilities")[1]))
        )
        return scored_df.selectExpr(
            "* EXCEPT (_vector, _probabilities)",
            f"{prediction_expr('score', self.threshold)} AS prediction",
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain; all 0 if no tree splits."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )
