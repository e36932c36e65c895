import random
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import masked_lm
from ebbtide.llm.masked_lm import MaskedModel, TrainingSchedule
from ebbtide.llm.queries import pseudo_likelihoods
from ebbtide.llm.texts import Texts
from ebbtide.llm.weights import SharedWeights
from ebbtide.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support import physical_plan

SHAPE = NetworkShape(radius=2, hidden=8, classes=8)


def triples(seed):
    """Generate synthetic word triples in which each word is predictable from its left or right neighbour."""
    return " ".join(
        f"open{n} inside{n} close{n}"
        for n in random.Random(seed).choices(range(15), k=60)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(spark, [*map(triples, range(600)), None])
    return MaskedModel.fit(
        docs, SHAPE, TrainingSchedule(mask_share=1, batch_tokens=128)
    )


@pytest.fixture
def network():
    return WindowNetwork(
        SHAPE,
        np.random.default_rng(1).normal(0, 0.5, len(WindowNetwork(SHAPE).weights)),
    )


def test_token_probabilities_sum_to_one(network):
    contexts = np.tile([[3], [SHAPE.padding], [7], [7]], SHAPE.tokens)
    assert np.exp(
        network.log_probabilities(contexts, np.arange(SHAPE.tokens)[::-1])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(SHAPE.tokens + 1, size=(4, 50))
    targets = rng.integers(SHAPE.tokens, size=50)
    for direction in rng.normal(0, 1e-6, (5, len(network.weights))):
        perturbed_networks = [
            WindowNetwork(SHAPE, network.weights + sign * direction) for sign in (-1, 1)
        ]
        loss_minus, loss_plus = (
            -net.log_probabilities(contexts, targets).sum()
            for net in perturbed_networks
        )
        assert network.gradient(contexts, targets) @ direction == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    words = triples(-1).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(1).sample(words, len(words))),
        "never seen before",
    ]
    ordered_ppl, shuffled_ppl, unseen_ppl = map(
        collect_by_id(model.score(make_documents(spark, texts)), "perplexity").get,
        range(3),
    )
    # With left context only, every third word is one of 15, so perplexity could not drop below 15 ** (1 / 3).
    assert ordered_ppl < 1.5 < 15 ** (1 / 3) and 30 < shuffled_ppl and 30 < unseen_ppl


def test_log_likelihood_sums_tokens_within_document_boundaries(spark, model):
    texts = ["close3 open1 inside1", "close1", triples(5) * 60]
    actual = collect_by_id(
        model.score(make_documents(spark, texts).coalesce(1)),
        "n_tokens",
        "log_likelihood",
    )
    network = WindowNetwork(SHAPE, model.weights)
    padding = [SHAPE.padding] * 2
    for doc_id, text in enumerate(texts):
        tokens, positions, _ = model.lay_out(Texts.of(pa.array([text])))
        ids = padding + tokens[positions].tolist() + padding
        windows = np.array([ids[i : i + 5] for i in range(len(ids) - 4)]).T
        log_probs = network.log_probabilities(
            windows[[0, 1, 3, 4]], windows[2]
        ) - np.log(model.sharers[windows[2]])
        assert actual[doc_id] == (
            len(text.split()),
            pytest.approx(log_probs.sum(), rel=1e-4),
        )


def test_vocabulary_grows_with_corpus(spark):
    for size in (100, 5_000):
        text = " ".join(f"word{n}" for n in range(size))
        fitted_model = MaskedModel.fit(
            make_documents(spark, [text] * 20), schedule=TrainingSchedule(rounds=1)
        )
        tokens, positions, _ = fitted_model.lay_out(
            Texts.of(pa.array([f"{text} unseen"]))
        )
        assert len(set(tokens[positions])) == size + 1


def run_local_steps(model, weights, texts, schedule):
    batches = [pa.record_batch({"text": texts})]
    return pa.concat_batches(
        masked_lm._train_partition(
            batches, SimpleNamespace(value=model), weights, schedule
        )
    )


def test_fit_and_tasks_do_not_load_all_weights_into_memory(spark):
    texts = [
        " ".join(f"word{n}" for n in range(start, start + 500))
        for start in range(0, 400_000, 500)
    ]
    docs = make_documents(spark, texts)
    schedule = TrainingSchedule(rounds=1, mask_share=0.02)
    tracemalloc.start()
    try:
        large_model = MaskedModel.fit(docs, schedule=schedule, min_count=1)
        weights = SharedWeights(spark.sparkContext, large_model.weights)
        assert len(run_local_steps(large_model, weights, texts[:10], schedule))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(large_model.vocabulary.frequent) == 400_000
        and peak_bytes < large_model.weights.nbytes / 2
    )
    assert np.array_equal(weights.value, large_model.weights)


def test_task_at_row_limit_still_trains_on_every_token(model, monkeypatch):
    monkeypatch.setattr(masked_lm, "_TRAINED_ROWS_AT_ONCE", 150)
    texts = [*map(triples, range(5))]
    schedule = TrainingSchedule(mask_share=1, batch_tokens=8)
    example_counts = run_local_steps(
        model, SimpleNamespace(value=model.weights), texts, schedule
    )["examples"].to_numpy()
    assert np.count_nonzero(example_counts) > 5 and example_counts.sum() == 5 * 180


def test_untrained_model_matches_unigram_distribution(spark):
    counts = {f"word{n}": 1 + n % 40 for n in range(400)}
    docs = make_documents(spark, [f"{word} " * count for word, count in counts.items()])
    unigram_model = MaskedModel.fit(docs, SHAPE, TrainingSchedule(epochs=0))
    total = sum(counts.values())
    texts = [*counts, "unseen", *["word3 word3 word39 unseen word12"] * 2]
    scored_df = unigram_model.score(unigram_model.score(make_documents(spark, texts)))
    assert scored_df.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "log_likelihood",
        "perplexity",
    ]
    expected = [
        sum(np.log(counts.get(word, 1) / total) for word in text.split())
        for text in texts
    ]
    assert collect_by_id(scored_df, "log_likelihood") == pytest.approx(
        dict(enumerate(expected)), rel=5e-3
    )


def test_learns_words_under_split_nodes_from_context(spark):
    docs = make_documents(spark, map(triples, range(600)))
    narrow_shape = replace(SHAPE, classes=3)
    fitted_model = MaskedModel.fit(
        docs, narrow_shape, TrainingSchedule(mask_share=1, batch_tokens=128)
    )
    assert (
        fitted_model.score(make_documents(spark, [triples(-1)])).first().perplexity
        < 1.5
    )


@pytest.mark.parametrize("splits", [1, 64, 777])
def test_probabilities_and_gradient_are_correct_with_split_nodes(splits):
    shape = replace(SHAPE, splits=splits)
    rng = np.random.default_rng(3)
    network = WindowNetwork(
        shape, rng.normal(0, 0.5, len(WindowNetwork(shape).weights))
    )
    identical_contexts = np.tile([[3], [shape.padding], [7], [7]], shape.tokens)
    assert np.exp(
        network.log_probabilities(identical_contexts, np.arange(shape.tokens))
    ).sum() == pytest.approx(1)

    contexts = rng.integers(shape.tokens + 1, size=(4, 200))
    targets = rng.integers(shape.tokens, size=200)
    direction = rng.normal(0, 1e-6, len(network.weights))
    perturbed_networks = [
        WindowNetwork(shape, network.weights + sign * direction) for sign in (-1, 1)
    ]
    loss_minus, loss_plus = (
        -net.log_probabilities(contexts, targets).sum() for net in perturbed_networks
    )
    assert network.gradient(contexts, targets) @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_scoring_uses_bounded_memory_and_preserves_example_order():
    shape = NetworkShape(splits=30_000)
    rng = np.random.default_rng(4)
    network = WindowNetwork(shape, rng.normal(0, 0.5, shape.size).astype(np.float32))
    contexts = rng.integers(shape.tokens + 1, size=(4, 50_000))
    targets = rng.integers(shape.tokens, size=50_000)
    tracemalloc.start()
    try:
        batch_log_probs = network.log_probabilities(contexts, targets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        network.log_probabilities(contexts[:, [i]], targets[[i]])[0]
        for i in range(0, 50_000, 499)
    ]
    assert (
        batch_log_probs[::499] == pytest.approx(expected, rel=1e-4)
        and peak_bytes < 10_000_000
    )


def test_merging_few_tasks_shuffles_once_and_matches_two_stage_merge(
    spark, monkeypatch
):
    shuffle_counts = []
    original_streamed = masked_lm.streamed

    def streamed_spy(updates_df, rows_per_file):
        shuffle_counts.append(physical_plan(updates_df).count("REPARTITION_BY_COL"))
        return original_streamed(updates_df, rows_per_file)

    monkeypatch.setattr(masked_lm, "streamed", streamed_spy)
    docs = make_documents(spark, map(triples, range(40)))
    schedule = TrainingSchedule(rounds=1)
    single_stage_model = MaskedModel.fit(docs, SHAPE, schedule)
    monkeypatch.setattr(masked_lm, "_TASKS_PER_MERGE", 1)
    two_stage_model = MaskedModel.fit(docs, SHAPE, schedule)
    assert shuffle_counts == [1, 2] and single_stage_model.weights == pytest.approx(
        two_stage_model.weights, abs=1e-5
    )


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    empty_docs = make_documents(spark, [])
    edge_case_docs = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    uniform_model = MaskedModel.fit(empty_docs, SHAPE, TrainingSchedule(rounds=1))
    assert uniform_model.score(empty_docs).isEmpty() and uniform_model.score(
        edge_case_docs.union(edge_case_docs)
    ).count() == 2 * len(EDGE_CASE_TEXTS)
    actual = collect_by_id(
        uniform_model.score(edge_case_docs), "n_tokens", "log_likelihood", "perplexity"
    )
    assert actual[0] == actual[1] == actual[2] == (0, 0, None) and actual[3][
        2
    ] == pytest.approx(SHAPE.tokens, rel=1e-4)


def test_low_quality_documents_have_higher_perplexity(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scores = pseudo_likelihoods(spark, small_dir).join(labels, "doc_id").toPandas()
    median_perplexity = scores.groupby("quality").perplexity.median()
    assert (
        median_perplexity[0] > 2 * median_perplexity[1]
        and np.isfinite(scores.log_likelihood).all()
    )


@pytest.mark.parametrize("files, scans", [(6, 1), (1, 3)])
def test_rounds_cover_all_texts_and_scan_only_assigned_files(
    spark, tmp_path, files, scans
):
    texts = sorted(map(triples, range(60)))
    make_documents(spark, texts).repartition(files).write.parquet(
        f"{tmp_path}/some docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/some docs")
    round_dfs = masked_lm._split_into_rounds(docs, 3)
    assert (
        sorted(row.text for round_df in round_dfs for row in round_df.collect())
        == texts
    )
    assert (
        sum(round_df.rdd.getNumPartitions() for round_df in round_dfs)
        == scans * docs.rdd.getNumPartitions()
    )


def test_rounds_preserve_row_count_of_derived_dataframes(spark, tmp_path):
    in_memory_df = make_documents(spark, map(triples, range(60)))
    in_memory_df.where("doc_id < 30").repartition(3).write.parquet(f"{tmp_path}/docs")
    parquet_df = spark.read.parquet(f"{tmp_path}/docs")
    for docs, expected_count in (
        (in_memory_df, 60),
        (parquet_df.union(in_memory_df), 90),
        (in_memory_df.join(parquet_df.select("doc_id"), "doc_id", "left"), 60),
    ):
        assert (
            sum(round_df.count() for round_df in masked_lm._split_into_rounds(docs, 3))
            == expected_count
        )


@pytest.mark.parametrize("spread", [0.5, 30])
def test_batch_scores_match_per_example_scores_with_frequent_targets_and_large_weights(
    spread,
):
    shape = replace(SHAPE, splits=777)
    rng = np.random.default_rng(5)
    weights = rng.normal(0, spread, shape.size).astype(np.float32)
    contexts = rng.integers(shape.tokens, size=(4, 600))
    targets = rng.choice([0, 1, 400, shape.tokens - 1], 600)
    float64_network = WindowNetwork(shape, weights.astype(float))
    expected = [
        float64_network.log_probabilities(contexts[:, [i]], targets[[i]])[0]
        for i in range(600)
    ]
    assert WindowNetwork(shape, weights).log_probabilities(
        contexts, targets
    ) == pytest.approx(expected, rel=1e-4)
