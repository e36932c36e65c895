"""Training and scoring jobs.

Training writes ``dataset_train.csv``, ``training_scores`` and ``model`` to its output directory. ``model``
holds the trees, their settings and the cleaning statistics. Scoring requires only ``model``, and writes
``dataset_test.csv``, ``scores`` and ``predictions.csv``.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbtide.config import ScoringSettings, TrainingSettings
from ebbtide.models.calibration import load_calibration
from ebbtide.models.classifier import ChurnModel
from ebbtide.models.training import HoldOut, balanced_rows
from ebbtide.operators.cleaning import clean, fit_cleaning
from ebbtide.operators.evaluation import compute_confusion_matrix
from ebbtide.operators.reshaping import require_features
from ebbtide.operators.splitting import VALIDATION_FILTER
from ebbtide.plans.preparation import clean_and_write, read_raw_players
from ebbtide.schemas import KEY, LABEL
from ebbtide.session import run_concurrently, resolve_run_folder
from ebbtide.sources import files
from ebbtide.sources.csv_files import read_raw_dataset, write_predictions
from ebbtide.sources.fitted import load_statistics, save_statistics
from ebbtide.sources.tables import store_table

log = logging.getLogger(__name__)


class TrainingRun:
    """A training run and the artifacts in its output directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_run_folder(spark, out_dir)
        self.model_dir = f"{self.folder}/model"
        self._validation_path = f"{self.folder}/validation.json"

    def train(
        self, raw_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> None:
        """Clean and split the data, oversample the training set, fit and save the model, then score every row."""
        require_features(raw_df, settings.features)
        files.write_json(self.spark, self._validation_path, None)
        statistics = fit_cleaning(raw_df)
        hold_out = HoldOut.of(clean(raw_df, statistics), settings)
        # Run the export concurrently to use the cores left idle by the small oversampling stages.
        export = partial(clean_and_write, raw_df, self.folder, "train", statistics)
        _, balanced_df = run_concurrently(
            self.spark,
            call,
            [export, partial(balanced_rows, hold_out.training, settings)],
        )
        model = ChurnModel.fit(balanced_df, settings)
        model.save(self.spark, self.model_dir)
        save_statistics(self.spark, statistics, self.model_dir)

        scores_df = model.score(hold_out.rows).select(
            KEY, LABEL, "part", "score", "prediction"
        )
        metrics = compute_confusion_matrix(
            store_table(scores_df, self.folder, "training_scores").filter(
                VALIDATION_FILTER
            )
        ).first()
        files.write_json(self.spark, self._validation_path, metrics.asDict())
        log.info("validation F1 is %.4f", metrics.f1)

    def is_finished(self) -> bool:
        """Return whether training completed. Validation metrics are cleared at the start and written last."""
        path = self._validation_path
        return (
            files.exists(self.spark, path)
            and files.read_json(self.spark, path) is not None
        )

    def model(self) -> ChurnModel:
        return ChurnModel.load(self.spark, self.model_dir)

    def scores(self) -> DataFrame:
        """Return the key, label, ``part``, ``score`` and ``prediction`` for every input row."""
        return self.spark.read.parquet(f"{self.folder}/training_scores")

    def validation_scores(self) -> DataFrame:
        return self.scores().filter(VALIDATION_FILTER)

    def validation_f1(self) -> float:
        return files.read_json(self.spark, self._validation_path)["f1"]


def get_or_create_training_run(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TrainingRun:
    """Return the training run in ``out_dir``, training on ``train_players`` first if none has completed."""
    run = TrainingRun(spark, out_dir)
    if not run.is_finished():
        run.train(read_raw_players(spark, data_dir))
    return run


def score_dataset(
    raw_df: DataFrame,
    model_dir: str,
    out_dir: str,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Clean unlabelled player data, score it with a saved model and write the prediction file.

    By default, cleaning statistics come from the input data. Enabling calibration adds a ``calibrated`` column.
    """
    spark = raw_df.sparkSession
    model = ChurnModel.load(spark, model_dir)
    require_features(raw_df, model.features)
    if settings.use_tuned_threshold:
        model = model.at_tuned_threshold()
    calibration = (
        load_calibration(spark, model, model_dir) if settings.use_calibration else None
    )
    statistics = (
        load_statistics(spark, model_dir) if settings.use_training_statistics else None
    )

    scores_df = model.score(
        clean_and_write(raw_df, out_dir, "test", statistics)
    ).select(KEY, "score", "prediction")
    scores_df = store_table(
        calibration.transform(scores_df) if calibration else scores_df,
        out_dir,
        "scores",
    )
    write_predictions(scores_df, out_dir)
    return scores_df


def train_on_file(
    spark: SparkSession,
    dataset: str,
    out_dir: str,
    *,
    features_file: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save a model on the raw dataset at a CSV or Parquet path; return its validation confusion matrix.

    ``features_file`` is a JSON list of the features to use, such as the output of feature elimination.
    """
    if features_file:
        settings = replace(settings, features=files.read_json(spark, features_file))
    run = TrainingRun(spark, out_dir)
    run.train(read_raw_dataset(spark, dataset), settings)
    return compute_confusion_matrix(run.validation_scores())


def score_file(
    spark: SparkSession,
    dataset: str,
    model_dir: str,
    out_dir: str,
    *,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Score the raw dataset at a CSV or Parquet path with a saved model, without retraining."""
    return score_dataset(read_raw_dataset(spark, dataset), model_dir, out_dir, settings)


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save the churn model, and return every row's score with the validation F1."""
    run = TrainingRun(spark, out_dir)
    run.train(read_raw_players(spark, data_dir), settings)
    return run.scores().withColumn("validation_f1", lit(run.validation_f1()))


def score_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict churn for ``test_players`` with the model in ``out_dir``, training one first if needed."""
    run = get_or_create_training_run(spark, data_dir, out_dir)
    return score_dataset(
        read_raw_players(spark, data_dir, "test"), run.model_dir, run.folder
    )
