"""Save and load fitted statistics as JSON, so later jobs can apply the same transformations to new data."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from ebbtide.operators.cleaning import CleaningStatistics
from ebbtide.operators.scaling import Scaler
from ebbtide.sources import files


def save_statistics(
    spark: SparkSession, statistics: CleaningStatistics, folder: str
) -> None:
    files.write_json(spark, f"{folder}/cleaning_statistics.json", asdict(statistics))


def load_statistics(spark: SparkSession, folder: str) -> CleaningStatistics:
    return CleaningStatistics(
        **files.read_json(spark, f"{folder}/cleaning_statistics.json")
    )


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    files.write_json(spark, f"{folder}/scaler.json", asdict(scaler))


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    return Scaler(**files.read_json(spark, f"{folder}/scaler.json"))
