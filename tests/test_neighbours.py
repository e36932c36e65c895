from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from ebbtide.operators import neighbours
from ebbtide.operators.cleaning import clean
from ebbtide.operators.oversampling import ClassBalance, oversample
from ebbtide.plans.preparation import (
    approx_churner_neighbours,
    read_raw_players,
    smote_oversample,
)
from tests.support import assert_rows, physical_plan, table


def make_points(spark, owners, vectors):
    return table(
        spark,
        "owner bigint, vector array<double>",
        *zip(owners, np.asarray(vectors, float).tolist()),
    )


def brute_force_distances(owners, vectors):
    """Return the minimum Euclidean distance from each owner to every other owner."""
    min_distances = defaultdict(dict)
    for owner, vector in zip(owners, vectors):
        for other, distance in zip(owners, np.linalg.norm(vectors - vector, axis=1)):
            if other != owner:
                min_distances[owner][other] = min(
                    distance, min_distances[owner].get(other, np.inf)
                )
    return min_distances


def assert_nearly_exact(actual, min_distances):
    assert (
        len(actual)
        == len({(owner, other) for owner, other, _ in actual})
        == 5 * len(min_distances)
    )
    assert [distance for _, _, distance in actual] == pytest.approx(
        [min_distances[owner][other] for owner, other, _ in actual]
    )
    assert (
        np.mean(
            [
                min_distances[owner][other] <= sorted(min_distances[owner].values())[4]
                for owner, other, _ in actual
            ]
        )
        >= 0.9
    )


RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "heavy_tails": np.exp(3 * RNG.normal(size=(400, 6))),
    "lattice_with_ties": RNG.integers(4, size=(400, 4)),
    "a_third_are_copies": np.vstack([RNG.normal(size=(260, 3)), np.zeros((140, 3))]),
    "far_from_the_origin": 1e9 + RNG.normal(size=(200, 3)),
    "three_points": RNG.normal(size=(3, 2)),
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force(spark, cloud):
    vectors = POINT_CLOUDS[cloud]
    owners = [min(i, 349) for i in range(len(vectors))]
    points_df = make_points(spark, owners, vectors).distinct()
    expected = [
        (owner, other, distance, rank)
        for owner, min_distances in brute_force_distances(owners, vectors).items()
        for rank, (distance, other) in enumerate(
            sorted(zip(min_distances.values(), min_distances))[:5], 1
        )
    ]
    assert_rows(neighbours.NeighbourIndex(points_df, 5).search(points_df), expected)


def test_index_splits_iteratively_until_regions_fit_row_limit(spark):
    vectors = np.random.default_rng(8).lognormal(size=(12_000, 3))
    points_df = make_points(spark, range(len(vectors)), vectors)
    index = neighbours.NeighbourIndex(points_df, 5, region_rows=60)
    assert max(index.region_sizes.values()) <= 60 and sum(
        index.region_sizes.values()
    ) == len(vectors)

    # This many queries at the same point must be spread across multiple salt buckets.
    skewed_queries_df = points_df.where("owner = 0").withColumn(
        "owner", explode(sequence(lit(-200), lit(-1)))
    )
    queries_df = points_df.where("owner < 100").union(skewed_queries_df)
    expected = [
        (owner, other)
        for owner in range(-200, 100)
        for other in np.linalg.norm(vectors - vectors[max(owner, 0)], axis=1)
        .argsort()[int(owner >= 0) :][:5]
        .tolist()
    ]
    assert_rows(index.search(queries_df).select("owner", "neighbour"), expected)


def test_small_dataset_is_split_into_multiple_regions(spark):
    assert (
        len(
            neighbours.NeighbourIndex(
                make_points(spark, range(150), POINT_CLOUDS["heavy_tails"]), 5
            ).region_sizes
        )
        >= 4
    )


def test_approximate_search_reports_true_distances(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 12))
    owners = [*range(580), *range(20)]
    result_df = neighbours.approximate_neighbours(
        make_points(spark, owners, vectors), 5
    )
    assert_nearly_exact(
        result_df.select("owner", "neighbour", "distance").collect(),
        brute_force_distances(owners, vectors),
    )


def test_churner_neighbours(spark, rough_dir):
    churners_pdf = (
        clean(read_raw_players(spark, rough_dir)).where("is_churned = 1").toPandas()
    )
    actual = (
        approx_churner_neighbours(spark, rough_dir).drop("neighbour_rank").collect()
    )
    assert_nearly_exact(
        actual,
        brute_force_distances(
            churners_pdf.user_id, churners_pdf.iloc[:, 2:].to_numpy()
        ),
    )


def make_imbalanced_dataset(spark, minority_vectors, majority_count, rare_label=1):
    rows = [(f"m{i}", rare_label, *vector) for i, vector in enumerate(minority_vectors)]
    rows += [(f"c{i}", 1 - rare_label, 0, 0) for i in range(majority_count)]
    return table(spark, "user_id string, is_churned int, x double, y double", *rows)


def test_synthetic_rows_interpolate_between_parent_and_neighbour(spark, either_join):
    minority = np.random.default_rng(7).normal(size=(80, 2))
    input_df = make_imbalanced_dataset(spark, minority, 2000, rare_label=0)
    result_df = oversample(input_df)
    synthetic_rows = result_df.where("is_synthetic").collect()

    assert_rows(result_df.where("NOT is_synthetic").select(*input_df.columns), input_df)
    assert len(synthetic_rows) == 300 - 80
    ranks = set()
    for row in synthetic_rows:
        parent = int(row.user_id[1:])
        neighbour = int(row.neighbour_id[1:])
        ranks.add(
            list(np.argsort(np.linalg.norm(minority - minority[parent], axis=1))).index(
                neighbour
            )
        )
        assert row.is_churned == 0 and 0 <= row.gap < 1
        assert [row.x, row.y] == pytest.approx(
            minority[parent] + row.gap * (minority[neighbour] - minority[parent])
        )
    assert ranks == {1, 2, 3, 4, 5}
    assert len({row.user_id for row in synthetic_rows}) > 65


def test_oversampling_is_deterministic_regardless_of_row_order(spark):
    input_df = make_imbalanced_dataset(spark, [(0, 0), (0, 0), (1, 0), (0, 1)], 200)
    assert_rows(
        oversample(input_df),
        oversample(input_df.orderBy("user_id", ascending=False).repartition(3)),
    )


@pytest.mark.parametrize(
    ("minority", "majority", "added"),
    [(10, 200, 20), (30, 200, 0), (90, 200, 0), (1, 200, 0)],
)
def test_synthetic_row_count(minority, majority, added):
    assert ClassBalance(1, minority, majority).synthetic_rows(0.15) == added


def test_oversampling_job_reaches_target_ratio(spark, rough_dir):
    class_counts = dict(
        smote_oversample(spark, rough_dir)
        .where("window_no = 1")
        .groupBy("is_churned")
        .count()
        .collect()
    )
    assert class_counts[1] == 15 * class_counts[0] // 100


def test_duplicate_vectors_are_grouped_by_hash(spark, monkeypatch):
    plans = []
    original_checkpoint = neighbours.checkpoint

    def spy_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(neighbours, "checkpoint", spy_checkpoint)
    index = neighbours.NeighbourIndex(
        make_points(spark, range(20), np.ones((20, 3))).repartition(2), 5
    )
    assert "xxhash64(vector" in plans[0] and sum(index.region_sizes.values()) == 6
