import math

import numpy as np
import pytest

from ebbtide.operators.cleaning import CleaningStatistics, clean, fit_cleaning
from ebbtide.operators.quantiles import exact_quantiles
from ebbtide.operators.scaling import Scaler
from ebbtide.plans import preparation
from ebbtide.schemas import MODEL_FEATURES
from ebbtide.sources.csv_files import read_dataset_csv, write_csv
from ebbtide.sources.fitted import load_scaler, load_statistics, save_statistics
from tests.support import assert_rows, collect_column, table

RAW_SCHEMA = {
    "age": "int",
    "gender": "string",
    "avg_min_ping_1": "double",
    "days_between_reg_fl": "int",
    "kd_1": "double",
}


def make_raw_dataset(spark, target_column, values):
    rows = [
        tuple(value if column == target_column else None for column in RAW_SCHEMA)
        for value in values
    ]
    return table(spark, ", ".join(map(" ".join, RAW_SCHEMA.items())), *rows)


@pytest.mark.parametrize(
    ("name", "values", "expected"),
    [
        ("age", [5, 26, 27, 90, None], [26, 26, 27, 26, 26.5]),
        ("age", [7, 27, 28, 80, 6, 81], [7, 27, 28, 80, 28, 28]),
        ("age", [90, 91, None], [90, 90, 90]),
        ("age", [None], [0]),
        ("gender", ["M", "F", "X", None], [1, 0, 0, 0]),
        ("gender", ["M", "M", "F", "m", None, None, None], [1, 1, 0, 1, 1, 1, 1]),
        ("gender", ["X", "X", "M", None], [0, 0, 1, 0]),
        (
            "avg_min_ping_1",
            [-1, None, math.nan, math.inf, 0, 10, 50],
            [10, 10, 10, 10, 0, 10, 50],
        ),
        ("avg_min_ping_1", [-1, None], [0, 0]),
        ("days_between_reg_fl", [-1, -5, 3, None], [0, 0, 3, 0]),
        ("kd_1", [-2, math.nan, -math.inf, None], [-2, 0, 0, 0]),
    ],
)
def test_cleaning_rules(spark, name, values, expected):
    assert (
        collect_column(clean(make_raw_dataset(spark, name, values)), name) == expected
    )


def test_cleans_new_rows_with_saved_statistics(spark, out_dir):
    statistics = fit_cleaning(make_raw_dataset(spark, "age", [30, 33]))
    assert statistics == CleaningStatistics(31.5, None, {"avg_min_ping_1": None})
    save_statistics(spark, statistics, out_dir)
    cleaned_df = clean(
        make_raw_dataset(spark, "age", [None, 99, 50]), load_statistics(spark, out_dir)
    )
    assert collect_column(cleaned_df, "age") == [31.5, 32, 50]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, many_partitions, accuracy
):
    rng = np.random.default_rng(1)
    samples = [
        rng.normal(size=4000),
        rng.integers(4, size=1001),
        [*[0] * 900, *rng.random(600)],
        [5],
        [1, 2],
    ]
    rows = [(slot, value) for slot, sample in enumerate(samples) for value in sample]
    values_df = table(spark, "slot int, value double", *rows, (9, None)).repartition(7)
    expected = {
        slot: [
            (ordered[(k * len(ordered) - 1) // 10], ordered[k * len(ordered) // 10])
            for k in range(1, 10)
        ]
        for slot, ordered in enumerate(map(sorted, samples))
    }
    assert exact_quantiles(values_df, 10, accuracy) == expected


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = table(
        spark,
        "x double, constant double, other int",
        *[(x, 0.1, 7) for x in (1, 2, 3, 4)],
    )
    scaled_df = Scaler.fit(df, ["x", "constant"]).transform(df)
    assert_rows(
        scaled_df, [((x - 2.5) / math.sqrt(1.25), 0.0, 7) for x in (1, 2, 3, 4)]
    )


def test_saved_scaler_can_be_loaded(spark, tiny_dir, out_dir):
    preparation.standard_scale(spark, tiny_dir, out_dir)
    scaled_df = load_scaler(spark, out_dir).transform(
        clean(preparation.read_raw_players(spark, tiny_dir))
    )
    assert_rows(scaled_df.selectExpr("avg(level)", "stddev_pop(level)"), [(0.0, 1.0)])


def test_csv_and_table_sources_produce_same_cleaned_data_and_model_input(
    spark, tiny_dir, out_dir
):
    raw_df = preparation.read_raw_players(spark, tiny_dir)
    cleaned_df = clean(raw_df)
    model_input = preparation.load_model_input(
        spark, write_csv(raw_df, out_dir, "raw"), out_dir, "train"
    )
    assert_rows(
        read_dataset_csv(spark, f"{out_dir}/dataset_train.csv", cleaned=True),
        cleaned_df,
    )
    assert_rows(
        model_input, cleaned_df.select("user_id", "is_churned", *MODEL_FEATURES)
    )


def test_load_model_input_rejects_missing_feature_and_unknown_mode(
    spark, tiny_dir, out_dir
):
    raw_df = preparation.read_raw_players(spark, tiny_dir)
    with pytest.raises(ValueError, match="lacks the features kd_1"):
        preparation.load_model_input(spark, raw_df.drop("kd_1"), out_dir, "train")
    with pytest.raises(ValueError, match="unknown mode"):
        preparation.load_model_input(spark, raw_df, out_dir, "score")


def test_clean_sets_codegen_method_limit_unless_overridden(spark, method_limit):
    raw_df = make_raw_dataset(spark, "kd_1", [None])
    statistics = CleaningStatistics(30.0, "M", {})
    assert (
        collect_column(clean(raw_df, statistics), "kd_1") == [0]
        and spark.conf.get(method_limit) == "8000"
    )
    spark.conf.set(method_limit, "20000")
    clean(raw_df, statistics)
    assert spark.conf.get(method_limit) == "20000"
