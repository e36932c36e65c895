import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm.count_tree import CountTree
from ebbtide.llm.jaccard import JaccardJoin, drop_near_duplicates
from ebbtide.llm.linking import find_connected_components
from ebbtide.llm.queries import similar_document_groups
from ebbtide.llm.shingles import ShingleSets
from ebbtide.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }


def brute_force_clusters(texts, size, threshold):
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for pair in find_similar_pairs(sets, threshold):
        low, high = sorted(map(component_ids.get, pair))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return {doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets}


def make_corpus():
    """Build clusters above and below the threshold, a transitive chain, boilerplate, duplicates and short texts."""
    cluster_texts = [
        mutate_text(generate_text(size, size), n, n % (2 + size // 15))
        for size in (12, 40, 90, 400)
        for n in range(25)
    ]
    chain_words = generate_text(7, 400).split()
    return [
        *cluster_texts,
        *[" ".join(chain_words[i : i + 100]) for i in range(0, 120, 4)],
        *[f"{generate_text(8, 60)} {generate_text(100 + n, n)}" for n in range(30)],
        *[
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "A b",
            "a\tB",
            "É",
            "é",
            "a b a b a b a b",
            "b a b a b a",
        ],
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_similar_sets_share_signature_with_arbitrary_rare_shingles(threshold):
    rng = random.Random(1)
    texts = [
        " ".join(map(str, rng.sample(range(n + n // 9), n)))
        for n in range(1, 90)
        for _ in range(3)
    ]
    sets = ShingleSets.of(Texts.of(pa.array(texts)), 1)
    rows, signatures = sets.signatures(Fraction(str(threshold)), sets.hashes % 3 > 0)
    signatures_by_row = [set(signatures[rows == row]) for row in range(len(texts))]
    similar_pairs = find_similar_pairs(
        {row: shingles(text, 1) for row, text in enumerate(texts)}, threshold
    )
    assert similar_pairs and all(
        signatures_by_row[a] & signatures_by_row[b] for a, b in similar_pairs
    )


def test_count_tree_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    counts, cells, labels = rng.poisson(
        rng.uniform(1, 60, (400, 1)), (400, 6)
    ), *rng.integers(4, size=(2, 400))
    batches = CountTree(counts, cells, labels).pairs(Fraction(4, 5))
    expected = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if cells[a] == cells[b] and labels[a] != labels[b]
        if 9 * np.minimum(counts[a], counts[b]).sum()
        >= 4 * (counts[a].sum() + counts[b].sum())
    ]
    assert (
        expected
        and sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )


@pytest.mark.parametrize(
    "size, threshold, groups, tile_rows", [(3, 0.9, 128, 512), (5, 0.8, 4, 6)]
)
def test_components_match_brute_force(
    spark, many_partitions, size, threshold, groups, tile_rows
):
    texts = dict(
        zip(
            random.Random(2).sample(range(-500, 500), len(make_corpus())), make_corpus()
        )
    )
    docs = with_clashing_columns(make_documents(spark, texts.values(), texts))
    components_df = JaccardJoin(docs, size, threshold, groups, tile_rows).components()
    assert collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, size, threshold)


def test_chain_star_and_pair_form_three_components(spark, many_partitions):
    edges = (
        [(n, n + 1) for n in range(2_000)]
        + [(5_000, n) for n in range(5_001, 6_000)]
        + [(-1, -2), (-2, -1)]
    )
    components = (
        find_connected_components(spark.createDataFrame(edges, "a long, b long"))
        .toPandas()
        .groupby("component")
        .node
    )
    assert sorted(map(sorted, components.apply(list))) == [
        [-2, -1],
        list(range(2_001)),
        list(range(5_000, 6_000)),
    ]


def test_pairs_and_members_cover_all_similar_pairs(spark):
    join = JaccardJoin(make_documents(spark, make_corpus()), tile_rows=7)
    set_ids = collect_by_id(join.members(), "set_id")
    similar_pairs = find_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in enumerate(make_corpus())}, 0.8
    )
    expected = {
        (*sorted((set_ids[a], set_ids[b])),): similarity
        for (a, b), similarity in similar_pairs.items()
        if similarity < 1
    }
    assert {
        (a, b): similarity for a, b, similarity in join.pairs().collect()
    } == expected
    assert all(
        (set_ids[a] == set_ids[b]) == (similarity == 1)
        for (a, b), similarity in similar_pairs.items()
    )


def test_link_counts_match_brute_force(spark, either_join):
    similar_pairs = find_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in enumerate(make_corpus())}, 0.8
    )
    expected = {
        doc_id: sum(doc_id in pair for pair in similar_pairs)
        for doc_id in range(len(make_corpus()))
    }
    assert (
        collect_by_id(
            JaccardJoin(make_documents(spark, make_corpus())).link_counts(), "n_links"
        )
        == expected
    )


def test_large_near_duplicate_cluster_needs_few_pair_verifications(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    docs = make_documents(
        spark, [mutate_text(generate_text(1, 150), n, 1) for n in range(3_000)]
    )
    assert set(
        collect_by_id(JaccardJoin(docs).components(), "component_id").values()
    ) == {0}
    assert sum(pair_counts) < 5 * 3_000


def test_cluster_just_below_threshold_avoids_pair_explosion(spark, monkeypatch):
    row_counts = []
    original_search = JaccardJoin._search

    def search_spy(join, *args, **kwargs):
        result_df = original_search(join, *args, **kwargs)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    texts = {n: mutate_text(generate_text(1, 400), n, 3 + n % 3) for n in range(400)}
    join = JaccardJoin(make_documents(spark, texts.values()), 3, 0.9)
    assert collect_by_id(
        join.components(), "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 3, 0.9)
    assert max(row_counts) <= join._buckets.count()


def test_similar_document_groups_match_brute_force_on_dataset(spark, tiny_dir):
    texts = collect_by_id(spark.read.parquet(f"{tiny_dir}/documents.parquet"), "text")
    assert collect_by_id(
        similar_document_groups(spark, tiny_dir), "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 3, 0.9)


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 100)
    docs = with_clashing_columns(
        make_documents(
            spark, [text, text, mutate_text(text, 1, 1), None, ""], [5, 5, 3, 8, 9]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_id(deduplicated_df, "text")
    ) == [3, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents(spark, [])).components().isEmpty()
