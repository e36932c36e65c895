from collections import defaultdict

import numpy as np
import pytest

from ebbtide.llm.dimension_scan import DimensionScan
from ebbtide.llm.queries import nearest_embeddings
from ebbtide.llm.vector_search import (
    IndexSettings,
    VectorIndex,
    _random_rotation,
    _rotate,
)
from ebbtide.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import collect_column


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(embeddings, query_id, k):
    scores = (embeddings * embeddings[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.lexsort((np.arange(len(embeddings)), -scores)).tolist()
        if vec_id != query_id
    ][:k]


def recall(result, embeddings, query_ids, k):
    """Return mean recall@k, asserting that every query has k correctly ranked rows with exact scores."""
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        assert score == pytest.approx(
            embeddings[query_id] @ embeddings[vec_id], rel=1e-12, abs=1e-12
        )
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id])
    assert sorted(hits_by_query) == list(query_ids) and all(
        hits == sorted(set(hits))[:k] for hits in hits_by_query.values()
    )
    assert {len(hits) for hits in hits_by_query.values()} == {k}
    return np.mean(
        [
            len(
                {vec_id for _, vec_id in hits_by_query[qid]}
                & {*brute_force_top_k(embeddings, qid, k)}
            )
            / k
            for qid in query_ids
        ]
    )


def test_recall_on_embeddings_table(spark, small_dir):
    embeddings = np.array(
        collect_column(
            spark.read.parquet(f"{small_dir}/embeddings.parquet").sort("vec_id"),
            "embedding",
        )
    )
    assert (
        recall(
            nearest_embeddings(spark, small_dir),
            embeddings,
            range(0, len(embeddings), 20),
            20,
        )
        >= 0.95
    )


def test_recall_with_varying_norms_and_one_third_duplicate_vectors(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(12, 40))[rng.integers(12, size=6_000)] + rng.normal(
        size=(6_000, 40)
    )
    embeddings *= rng.lognormal(0, 0.3, (6_000, 1))
    embeddings[::3] = 2 * embeddings[0]
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    index = VectorIndex(vectors_df, IndexSettings(shelf_rows=300))
    queries = vectors_df.filter("vec_id % 10 = 0")
    result = index.search(queries, 10)
    assert recall(result, embeddings, range(0, 6_000, 10), 10) >= 0.93
    assert index.measure_recall(queries, result, 10) >= 0.95
    partition_sizes = collect_column(index.entries.groupBy("shelf").count(), "count")
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 400


def test_prunes_most_distant_candidates_after_first_block():
    embeddings = np.random.default_rng(1).normal(size=(257, 256))
    embeddings[1] = embeddings[0] + embeddings[1] / 4
    rotated = _rotate(np.arange(257), embeddings, _random_rotation(256, 32, 1))
    query, candidates = rotated[:1], rotated[1:]
    # Copy the query's later blocks so that any candidate not pruned on the first block looks close.
    candidates.blocks[1:] = query.blocks[1:]
    thresholds = np.array([0.85 * embeddings[0] @ embeddings[1]])
    assert DimensionScan(query, thresholds, 256, caution=2.1).survivors(
        query, thresholds, candidates
    )[1].tolist() == [0]
    assert (
        len(
            DimensionScan(query, thresholds, 256, caution=1e9).survivors(
                query, thresholds, candidates
            )[1]
        )
        > 100
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, -9.0])]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(VectorIndex(vectors_df).search(vectors_df, 20, probes=1).collect())
    assert actual == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 1, 2),
        (2, 2, 3, -5),
        (3, 1, 1, 2),
        (3, 2, 2, -5),
    ]


def test_empty_index_returns_no_rows(spark):
    assert (
        VectorIndex(vectors(spark, []))
        .search(vectors(spark, [(1, [1.0])]), 3)
        .isEmpty()
    )
