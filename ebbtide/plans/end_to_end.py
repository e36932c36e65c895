"""End-to-end pipeline: train on one churn window of the warehouse data and score a later one."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    SCORING_WINDOW,
    ExtractSettings,
    Period,
    TrainingSettings,
    validate_choice,
)
from ebbtide.operators.profiles import deduplicate_profiles
from ebbtide.plans.extract import StagingExtractor
from ebbtide.plans.features import dataset_from_sources
from ebbtide.plans.modelling import TrainingRun, score_dataset
from ebbtide.schemas import ANCHOR, DAILY_TABLES, KEY, LABEL
from ebbtide.session import run_concurrently, resolve_run_folder
from ebbtide.sources.csv_files import csv_path, raw_dataset_name, read_raw_dataset

log = logging.getLogger(__name__)

STAGES = ("extract", "features", "train", "score")


class EndToEndPipeline:
    """Implements :data:`STAGES` as methods. Stages share only files, so a run can resume from any of them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        extract: ExtractSettings,
        scoring_window: Period,
        training: TrainingSettings,
    ):
        self.spark = spark
        self.folder = folder
        self.training = training
        test_settings = replace(
            extract, rules=replace(extract.rules, window=scoring_window)
        )
        self.extracts = {
            "train": StagingExtractor(spark, data_dir, f"{folder}/train", extract),
            "test": StagingExtractor(spark, data_dir, f"{folder}/test", test_settings),
        }
        self.run = TrainingRun(spark, folder)

    def extract(self) -> None:
        """Stage and export both windows. The daily tables are shared, so they are loaded only once."""
        self.extracts["train"].run()
        self.extracts["test"].run(["sample", "profiles"])

    def features(self) -> None:
        """Build both raw datasets from the exported files. The scoring dataset omits the label."""
        run_concurrently(self.spark, self._build_dataset, self.extracts)

    def train(self) -> None:
        """Train on the earlier window's dataset, save the model and record its validation F1."""
        self.run.train(self._raw_dataset("train"), self.training)

    def score(self) -> None:
        """Score the later window's dataset with the reloaded model, and write the prediction file."""
        score_dataset(self._raw_dataset("test"), self.run.model_dir, self.folder)

    def outcome(self) -> DataFrame:
        """Join the scored players to their ground-truth labels."""
        labels_df = (
            self.extracts["test"].staging.read("sample").select(KEY, ANCHOR, LABEL)
        )
        return labels_df.join(self.spark.read.parquet(f"{self.folder}/scores"), KEY)

    def _build_dataset(self, mode: str) -> None:
        sources = {
            table: self.extracts["train"].exported(table) for table in DAILY_TABLES
        }
        sources["sample"] = self.extracts[mode].exported("sample")
        sources["profiles"] = deduplicate_profiles(
            self.extracts[mode].exported("profiles")
        )
        dataset_from_sources(sources, self.folder, mode)

    def _raw_dataset(self, mode: str) -> DataFrame:
        return read_raw_dataset(
            self.spark, csv_path(self.folder, raw_dataset_name(mode))
        )


def warehouse_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extract: ExtractSettings = ExtractSettings(),
    scoring_window: Period = SCORING_WINDOW,
    training: TrainingSettings = TrainingSettings(),
    start_with: str = STAGES[0],
) -> DataFrame:
    """Extract, build features, train and score, starting from the ``start_with`` stage."""
    start_index = STAGES.index(validate_choice(start_with, STAGES, "stage"))
    pipeline = EndToEndPipeline(
        spark,
        data_dir,
        resolve_run_folder(spark, out_dir),
        extract,
        scoring_window,
        training,
    )
    for stage in (pipeline.extract, pipeline.features, pipeline.train, pipeline.score)[
        start_index:
    ]:
        log.info("starting the stage %s", stage.__name__)
        stage()
    return pipeline.outcome()
