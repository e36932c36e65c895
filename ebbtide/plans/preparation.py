"""Preprocessing jobs: cleaning, feature selection, splitting, oversampling and scaling.

Jobs that take ``data_dir`` read the raw datasets ``train_players`` and ``test_players``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import (
    MINORITY_RATIO,
    MODES,
    SEED,
    VALIDATION_FRACTION,
    Windows,
    validate_choice,
)
from ebbtide.functions.numbers import double_array
from ebbtide.operators.cleaning import (
    CleaningStatistics,
    approximate_medians,
    clean,
    fit_cleaning,
)
from ebbtide.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    approximate_neighbours,
)
from ebbtide.operators.oversampling import NUM_NEIGHBOURS, oversample
from ebbtide.operators.reshaping import (
    by_feature,
    unpivot_by_window,
    feature_name_expr,
    select_model_input,
)
from ebbtide.operators.scaling import Scaler
from ebbtide.operators.splitting import split
from ebbtide.schemas import KEY, LABEL, MODEL_FEATURES, feature_columns
from ebbtide.session import run_concurrently, resolve_run_folder, create_small_dataframe
from ebbtide.sources.csv_files import (
    cleaned_dataset_name,
    read_dataset_csv,
    read_raw_dataset,
    write_csv,
)
from ebbtide.sources.fitted import load_statistics, save_scaler, save_statistics
from ebbtide.sources.warehouse import read_table


def read_raw_players(
    spark: SparkSession, data_dir: str, mode: str = "train"
) -> DataFrame:
    """Read the labelled players in 'train' mode or the players to score in 'test' mode."""
    return read_table(
        spark, data_dir, f"{validate_choice(mode, MODES, 'mode')}_players"
    )


def clean_and_write(
    raw: DataFrame, folder: str, mode: str, statistics: CleaningStatistics | None = None
) -> DataFrame:
    """Clean a raw dataset, write it as ``dataset_<mode>.csv`` and return it."""
    name = cleaned_dataset_name(mode)
    cleaned_df = clean(raw, statistics)
    write_csv(cleaned_df, folder, name)
    return cleaned_df


def load_model_input(
    spark: SparkSession, raw: DataFrame | str, folder: str, mode: str
) -> DataFrame:
    """Clean a raw dataset (DataFrame or path), round-trip it through CSV and select the model input columns."""
    name = cleaned_dataset_name(mode)
    cleaned_df = clean(read_raw_dataset(spark, raw) if isinstance(raw, str) else raw)
    return select_model_input(
        read_dataset_csv(spark, write_csv(cleaned_df, folder, name), cleaned=True), mode
    )


def clean_file(
    spark: SparkSession,
    dataset: str,
    out_dir: str,
    *,
    mode: str,
    windows: Windows | None = None,
) -> DataFrame:
    """Clean the raw dataset at a CSV or Parquet path and write it as ``dataset_<mode>.csv``."""
    validate_choice(mode, MODES, "mode")
    raw_df = read_raw_dataset(spark, dataset)
    return clean_and_write(raw_df, out_dir, mode, fit_cleaning(raw_df, windows))


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "train",
    windows: Windows | None = None,
) -> DataFrame:
    """Impute missing values, correct outliers, encode gender and write the cleaned dataset."""
    raw_df = read_raw_players(spark, data_dir, mode)
    return unpivot_by_window(
        clean_and_write(
            raw_df,
            resolve_run_folder(spark, out_dir),
            mode,
            fit_cleaning(raw_df, windows),
        )
    )


def build_model_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the exact model input for both modes in long format, one row per player record and feature."""
    folder = resolve_run_folder(spark, out_dir)

    def load_long_format(mode: str) -> DataFrame:
        wide_df = load_model_input(
            spark, read_raw_players(spark, data_dir, mode), folder, mode
        )
        return by_feature(wide_df, MODEL_FEATURES, KEY, LABEL).selectExpr(
            f"'{mode}' AS mode",
            KEY,
            LABEL,
            "slot + 1 AS feature_no",
            f"{feature_name_expr(MODEL_FEATURES)} AS feature",
            "value AS feature_value",
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, load_long_format, MODES)
    )


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values for the training and scoring datasets."""
    fitted_stats = run_concurrently(
        spark, lambda mode: fit_cleaning(read_raw_players(spark, data_dir, mode)), MODES
    )
    rows = [
        (
            mode,
            stats.age_median,
            stats.age_median_rounded,
            stats.gender_mode,
            *stats.ping_medians.values(),
        )
        for mode, stats in zip(MODES, fitted_stats)
    ]
    ping_ddl = "".join(
        f", ping_median_{name.rpartition('_')[2]} double"
        for name in fitted_stats[0].ping_medians
    )
    return create_small_dataframe(
        spark,
        rows,
        f"mode string, age_median double, age_median_rounded double, gender_mode string{ping_ddl}",
    )


def approx_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used for cleaning in a single pass."""
    return approximate_medians(read_raw_players(spark, data_dir))


def clean_with_training_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training statistics and use them to clean each row of the scoring dataset independently."""
    folder = resolve_run_folder(spark, out_dir)
    save_statistics(
        spark, fit_cleaning(read_raw_players(spark, data_dir, "train")), folder
    )
    return unpivot_by_window(
        clean(read_raw_players(spark, data_dir, "test"), load_statistics(spark, folder))
    )


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign an exact fraction of the labelled rows to validation using a reproducible random split."""
    return split(read_raw_players(spark, data_dir).select(KEY, LABEL), share, seed)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: float = MINORITY_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Return the cleaned training data with the minority class oversampled to ``ratio`` using SMOTE."""
    return unpivot_by_window(
        oversample(clean(read_raw_players(spark, data_dir)), ratio, seed)
    )


def approx_churner_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    reach: float = APPROXIMATE_RADIUS_FACTOR,
) -> DataFrame:
    """Find each churner's approximate nearest neighbours among the other churners."""
    churners_df = clean(read_raw_players(spark, data_dir)).filter(f"{LABEL} = 1")
    vectors_df = churners_df.selectExpr(
        f"{KEY} AS owner", f"{double_array(feature_columns(churners_df))} AS vector"
    )
    return approximate_neighbours(vectors_df, k, reach).selectExpr(
        f"owner AS {KEY}",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_id",
        "distance",
    )


def standard_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert cleaned training features to z-scores and save the means and standard deviations to ``scaler.json``."""
    cleaned_df = clean(read_raw_players(spark, data_dir))
    scaler = Scaler.fit(cleaned_df, feature_columns(cleaned_df))
    save_scaler(spark, scaler, resolve_run_folder(spark, out_dir))
    return unpivot_by_window(scaler.transform(cleaned_df))
