"""Test that boosting on binned blocks produces the same trees as MLlib without a shuffle per tree level."""

from dataclasses import replace

import pytest

from ebbtide.config import TrainingSettings, TreeSettings
from ebbtide.models import binning, boosting
from ebbtide.models.classifier import ChurnModel, input_vector, build_mllib_estimator
from ebbtide.session import ship_package
from tests.support import collect_column

FEATURES = ("constant", "spread", "mostly_zero", "steps", "noise")


def players(spark, num_rows, num_partitions=3):
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "1D AS constant",
        "randn(1) AS spread",
        "greatest(randn(20) - 0.5, 0D) AS mostly_zero",
        "double(id % 7 - 3) AS steps",
        "rand(300) AS noise",
    )
    return df.selectExpr(
        "*", "int(spread * steps / 2 + mostly_zero + randn(4000) > 1) AS is_churned"
    )


def fit(df, **settings):
    return ChurnModel.fit(
        df, TrainingSettings(features=FEATURES, boosting=TreeSettings(**settings))
    )


def assert_matches_mllib(df, **settings):
    model = fit(df, **settings)
    mllib_model = build_mllib_estimator(model.boosting).fit(
        df.withColumn("_vector", input_vector(FEATURES))
    )
    expected = replace(model, trees=mllib_model)
    assert collect_column(model.score(df), "score") == pytest.approx(
        collect_column(expected.score(df), "score"), abs=1e-10
    )
    assert model.importances() == pytest.approx(expected.importances(), abs=1e-10)


@pytest.mark.parametrize(
    "size, settings",
    [
        (3_000, {"trees": 22, "max_depth": 2}),
        (3_000, {"trees": 1, "max_depth": 9, "min_leaf_rows": 3, "max_bins": 600}),
        (3_000, {"trees": 2, "row_fraction": 0.5, "feature_fraction": 0.5}),
        (100_000, {"trees": 3, "max_depth": 4}),
        (2, {"trees": 2}),
    ],
)
def test_scores_and_importances_match_mllib(spark, size, settings):
    assert_matches_mllib(players(spark, size), **settings)


def test_multi_stage_aggregation_includes_every_block(spark, monkeypatch):
    monkeypatch.setattr(binning, "BLOCK_ROWS", 1)
    monkeypatch.setattr(boosting, "_PARTIAL_SUMS", 3)
    monkeypatch.setattr(boosting, "_PAIRS_AT_ONCE", 3)
    assert_matches_mllib(players(spark, 90_000, 8), trees=2, max_depth=3)


def test_shuffle_count_is_independent_of_tree_count_and_depth(spark):
    sc = spark.sparkContext

    def count_shuffles(job_group, **settings):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit(players(spark, 3_000), **settings)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        return sum(
            len(tracker.getJobInfo(job_id).stageIds) - 1
            for job_id in tracker.getJobIdsForGroup(job_group)
        )

    assert count_shuffles("deep", trees=2, max_depth=8) == count_shuffles(
        "stump", trees=1, max_depth=1
    )


def test_fit_leaves_no_cached_rdds(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit(players(spark, 300), trees=21, max_depth=1)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "name, value",
    [("noise", "double('nan')"), ("is_churned", "2"), ("is_churned", "int(NULL)")],
)
def test_fit_rejects_invalid_rows(spark, name, value):
    with pytest.raises(Exception, match="finite features and labels of 0 or 1"):
        fit(
            players(spark, 30).selectExpr(f"* EXCEPT ({name})", f"{value} AS {name}"),
            trees=1,
        )


def test_cached_margins_are_updated_incrementally(spark, monkeypatch):
    trees_per_update = []
    original_partial = boosting.partial

    def spy_partial(func, *args):
        if func is boosting._update_margins:
            trees_per_update.append(len(args[0]))
        return original_partial(func, *args)

    monkeypatch.setattr(boosting, "partial", spy_partial)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 6)
    assert_matches_mllib(players(spark, 3_000), trees=9, max_depth=2)
    assert trees_per_update == [2, 2, 6, 2]


def test_partition_is_split_into_bounded_blocks(spark):
    ship_package(spark)
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "double(id % 2) AS label", "array(double(id)) AS vector"
    )
    block_sizes = (
        binning.build_binned_blocks(df, [[0.5]])
        .map(lambda block: len(block.signs))
        .collect()
    )
    assert sum(block_sizes) == 100_000 and max(block_sizes) <= 30_000
