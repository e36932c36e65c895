"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a model trained on the corpus.

Tokens are split on whitespace, with A-Z lowercased. Every word that reaches a minimum count gets a dedicated id,
so the network grows with the corpus. Rarer words are hashed into shared buckets, and each gets a share of its
bucket's probability proportional to its count (1 for an unseen word). Those counts stay in a Spark DataFrame.

Training is data-parallel: in each round every task runs Adagrad over its documents from the same weights, and
Spark averages the results (McMahan et al., 2017). The weights therefore depend slightly on how the input is
partitioned. Each document is used in one round per epoch.

The weights are memory-mapped from the temp directory of the driver and of each executor, which should be on disk.
A task copies only the rows it trains. Once it holds a million rows, it emits its weight update and continues as if
starting a new partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from ebbtide.llm.arrays import (
    Batches,
    columns,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from ebbtide.llm.frames import map_batches, materialize, streamed
from ebbtide.llm.texts import WHITESPACE, Texts, iter_chunk_slices, iter_text_chunks
from ebbtide.llm.weights import SharedWeights, add_to_rows, mmap_zeros
from ebbtide.llm.window_network import NetworkShape, WindowNetwork
from ebbtide.session import settle_worker, ship_package

# With 15% of tokens masked, a word below this count is a prediction target fewer than three times per epoch.
MIN_COUNT = 20

_COUNT_BATCH_SIZE = 1 << 21
_SCORE_BATCH_SIZE = 1 << 18
_TRAINED_ROWS_AT_ONCE = 1 << 20
_ROWS_PER_SLICE = 1 << 12
_SLICES_PER_FILE = 4
_TASKS_PER_MERGE = 1 << 10
_EXAMPLES_PER_ROUND = 1 << 20
_MAX_ROUNDS = 3
# Maximum size of a sub-round made of whole files, relative to an even split.
_MAX_ROUND_IMBALANCE = 1.2
_UPDATE_COLUMNS = ["table", "first", "examples", "rows", "step"]

_ExampleBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. ``mask_share`` is the fraction of each document's tokens to mask and predict."""

    epochs: int = 1
    rounds: int = 3
    mask_share: float = 0.15
    batch_tokens: int = 2_048
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to ``size`` ids. ``frequent`` words get the first ids, and all others hash into the rest."""

    frequent: np.ndarray
    size: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        words = hashes.view(np.int64)
        num_frequent = len(self.frequent)
        frequent_ids = self._index.get_indexer(words)
        return np.where(
            frequent_ids >= 0,
            frequent_ids,
            num_frequent + words % (self.size - num_frequent),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. ``sharers`` holds, for each id, 1 plus the total count of rare words hashed to it.

    ``rare_counts`` holds each rare ``word`` and its count ``n``. The broadcast copy of the model omits both
    ``rare_counts`` and ``weights``; the weights are distributed separately.
    """

    shape: NetworkShape
    vocabulary: Vocabulary
    sharers: np.ndarray
    weights: np.ndarray | None
    rare_counts: DataFrame | None
    corpus_tokens: int = 0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        schedule: TrainingSchedule = TrainingSchedule(),
        min_count: int = MIN_COUNT,
    ) -> MaskedModel:
        """Build the vocabulary and train on all non-null texts. With an empty corpus, all ids are equally likely.

        ``shape.splits`` is increased as needed so that every word with at least ``min_count`` occurrences gets an id.
        """
        model = cls._from_counts(docs.select("text"), shape, min_count, schedule.seed)
        expected_examples = (
            model.corpus_tokens * schedule.mask_share / max(schedule.rounds, 1)
        )
        subrounds = _split_into_rounds(
            docs, min(_MAX_ROUNDS, math.ceil(expected_examples / _EXAMPLES_PER_ROUND))
        )
        for round_id in range(schedule.epochs * schedule.rounds):
            in_round = (
                pmod(xxhash64("text"), lit(schedule.rounds))
                == round_id % schedule.rounds
            )
            model._train_on(
                [df.where(in_round) for df in subrounds],
                replace(schedule, seed=schedule.seed + round_id),
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_tokens``, ``log_likelihood`` and ``perplexity`` for every row, including duplicates.

        The log-likelihood sums ``ln P(token | left and right context)`` over all tokens; the perplexity is ``exp`` of
        its negated mean. Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
        """
        ship_package(docs.sparkSession)
        model_bc, weights = self._share(docs)

        @arrow_udf("n_tokens long, n_rare long, log_likelihood double")
        def pseudo_likelihood(texts: pa.Array) -> pa.Array:
            model = replace(model_bc.value, weights=weights.value)
            return pa.concat_arrays(
                [
                    model._score_texts(Texts.of(texts[rows]))
                    for rows in iter_chunk_slices(texts)
                ]
            )

        # Temporary column names are longer than any input column name, so they cannot collide.
        join_key = "_" * max(map(len, docs.columns)) + "key"
        scores_col = f"{join_key}_scores"
        rare_col = f"{join_key}_rare"
        scored = docs.withColumns(
            {join_key: xxhash64("text"), scores_col: pseudo_likelihood("text")}
        )
        joined = scored.join(
            self._mean_log_counts(docs).toDF(join_key, rare_col), join_key, "left"
        )
        total = col(scores_col)["log_likelihood"] + col(scores_col)[
            "n_rare"
        ] * coalesce(rare_col, lit(0.0))
        return (
            joined.withColumns(
                {"n_tokens": col(scores_col)["n_tokens"], "log_likelihood": total}
            )
            .withColumn(
                "perplexity", expr("exp(try_divide(-log_likelihood, n_tokens))")
            )
            .drop(join_key, scores_col, rare_col)
        )

    def _share(self, docs: DataFrame) -> tuple[Broadcast, SharedWeights]:
        sc = docs.sparkSession.sparkContext
        return sc.broadcast(
            replace(self, weights=None, rare_counts=None)
        ), SharedWeights(sc, self.weights)

    def _mean_log_counts(self, docs: DataFrame) -> DataFrame:
        """Return the mean ``ln count`` of rare tokens per text hash. Duplicate texts do not affect the mean."""
        vocabulary = docs.sparkSession.sparkContext.broadcast(self.vocabulary)
        keyed_texts = docs.select(xxhash64("text").alias("key"), "text")
        rare_tokens = map_batches(
            keyed_texts,
            _extract_rare_tokens,
            "key long, word long",
            vocabulary=vocabulary,
        )
        with_counts = rare_tokens.join(self.rare_counts, "word", "left")
        return materialize(
            with_counts.groupBy("key").agg(expr("avg(ln(coalesce(n, 1))) AS mean"))
        )

    def _score_texts(self, texts: Texts) -> pa.StructArray:
        """Return each text's token count, rare token count and pseudo-log-likelihood, taking rare word counts as 1."""
        network = WindowNetwork(self.shape, self.weights)
        tokens, positions, counts = self.lay_out(texts)
        scores = -np.log(self.sharers[tokens[positions]])
        for offset in range(0, len(positions), _SCORE_BATCH_SIZE):
            batch = slice(offset, offset + _SCORE_BATCH_SIZE)
            scores[batch] += network.log_probabilities(
                *self.examples(tokens, positions[batch])
            )
        totals = np.bincount(owners(counts), scores, len(counts)).astype(float)
        n_rare = np.bincount(
            owners(counts)[tokens[positions] >= len(self.vocabulary.frequent)],
            minlength=len(counts),
        )
        return pa.StructArray.from_arrays(
            [counts, n_rare, totals], ["n_tokens", "n_rare", "log_likelihood"]
        )

    def lay_out(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids padded between texts, the token positions, and the token count per text."""
        words = texts.words(~WHITESPACE)
        radius = self.shape.radius
        starts = lengths_to_offsets(words.counts + radius) + radius
        positions = concat_ranges(starts[:-1], words.counts)
        tokens = np.full(starts[-1], self.shape.padding)
        tokens[positions] = self.vocabulary.ids(words.hashes)
        return tokens, positions, words.counts

    def examples(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context windows (excluding the masked center token) and target tokens for the given positions."""
        context_offsets = np.r_[-self.shape.radius : 0, 1 : self.shape.radius + 1]
        return tokens[context_offsets[:, None] + positions], tokens[positions]

    @classmethod
    def _from_counts(
        cls, texts: DataFrame, shape: NetworkShape, min_count: int, seed: int
    ) -> MaskedModel:
        """Build an untrained model from word counts. Both collects to the driver return at most one row per id."""
        partial_counts = map_batches(texts, _count_words, "word long, n long")
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        frequent_df = counts.where(col("n") >= min_count)
        rare_df = counts.where(col("n") < min_count)
        sorted_counts = frequent_df.toArrow().sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        frequent, frequent_counts = columns(sorted_counts, "word", "n")
        shape = replace(
            shape, splits=max(shape.splits, len(frequent) + shape.classes - shape.roots)
        )
        bucket_counts = (
            rare_df.groupBy(pmod("word", lit(shape.tokens - len(frequent))))
            .agg(F.sum("n"))
            .collect()
        )

        totals = np.zeros(shape.tokens, np.int64)
        for bucket, total in bucket_counts:
            totals[len(frequent) + bucket] = total
        normalizers = totals + 1
        totals[: len(frequent)] = frequent_counts
        weights = WindowNetwork.untrained(
            shape, totals, seed, mmap_zeros(shape.size)
        ).weights
        return cls(
            shape,
            Vocabulary(frequent, shape.tokens),
            normalizers,
            weights,
            rare_df,
            int(totals.sum()),
        )

    def _train_on(self, subrounds: list[DataFrame], schedule: TrainingSchedule) -> None:
        """Run one training round in place. Task updates are summed per slice, in two stages if there are many tasks.

        Updates are larger than their input texts, so a large round runs as sequential sub-rounds to limit disk usage.
        """
        model_bc, weights = self._share(subrounds[0])
        schema = "table int, first long, examples long, rows binary, step binary"
        merge_group = expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
        sums = WindowNetwork(self.shape, mmap_zeros(self.shape.size))
        num_examples = 0
        for texts in subrounds:
            merge_keys = [["table", "first"]]
            if texts.rdd.getNumPartitions() > _TASKS_PER_MERGE:
                merge_keys.insert(0, ["lane", "table", "first"])
            updates = map_batches(
                texts,
                _train_partition,
                schema,
                model=model_bc,
                weights=weights,
                schedule=schedule,
            )
            updates = updates.withColumn("lane", merge_group)
            for keys in merge_keys:
                updates = map_batches(
                    updates.repartition(*keys).sortWithinPartitions("first", "table"),
                    _sum_updates,
                    schema,
                )
            for table, first_row, count, *serialized in streamed(
                updates, _SLICES_PER_FILE
            ):
                rows, delta = _deserialize_update(*serialized)
                add_to_rows(sums.tables[table], first_row + rows, delta)
                num_examples += count
        model_bc.destroy()
        weights.destroy()
        if num_examples:
            np.add(
                self.weights,
                np.divide(sums.weights, num_examples, out=sums.weights),
                out=self.weights,
            )


def _split_into_rounds(docs: DataFrame, num_subrounds: int) -> list[DataFrame]:
    """Split texts into roughly equal sub-rounds, by file where possible so that each scans only its own files."""
    if num_subrounds <= 1:
        return [docs.select("text")]
    subround_col = _assign_files_to_rounds(docs, num_subrounds)
    if subround_col is None:
        subround_col = spark_partition_id() % num_subrounds
    return [
        docs.select("text").where(subround_col == subround_id)
        for subround_id in range(num_subrounds)
    ]


def _assign_files_to_rounds(docs: DataFrame, num_subrounds: int) -> Column | None:
    """Return a column mapping each row's file to a sub-round, or None unless the input is files that split evenly."""
    try:
        metadata = docs.metadataColumn("_metadata")
        files = sorted(
            docs.select(metadata["file_path"], metadata["file_size"])
            .dropna()
            .distinct()
            .collect()
        )
    except AnalysisException:
        return None
    sizes = np.array([size for _, size in files])
    subround_ids = ((sizes.cumsum() - sizes / 2) * num_subrounds / sizes.sum()).astype(
        int
    )
    if (
        not files
        or np.bincount(subround_ids, sizes).max()
        > _MAX_ROUND_IMBALANCE * sizes.sum() / num_subrounds
    ):
        return None
    subround_col = lit(0)
    for subround_id, first_index in zip(*np.unique(subround_ids, return_index=True)):
        subround_col = when(
            metadata["file_path"] >= files[first_index][0], int(subround_id)
        ).otherwise(subround_col)
    return subround_col


def _count_words(batches: Batches) -> Batches:
    settle_worker()
    for hashes in _iter_word_batches(batches):
        words, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _iter_word_batches(batches: Batches) -> Iterator[np.ndarray]:
    buffer = []
    for _, texts in iter_text_chunks(batches):
        buffer.append(texts.words(~WHITESPACE).hashes)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _extract_rare_tokens(batches: Batches, vocabulary: Broadcast) -> Batches:
    vocab: Vocabulary = vocabulary.value
    for batch, texts in iter_text_chunks(batches):
        words = texts.words(~WHITESPACE)
        is_rare = vocab.ids(words.hashes) >= len(vocab.frequent)
        keys = batch["key"].take(owners(words.counts)[is_rare])
        yield pa.record_batch(
            {"key": keys, "word": words.hashes[is_rare].view(np.int64)}
        )


def _train_partition(
    batches: Batches,
    model: Broadcast,
    weights: SharedWeights,
    schedule: TrainingSchedule,
) -> Batches:
    """Train on one partition and yield weight deltas, each scaled by its number of training examples."""
    settle_worker()
    minibatches = _generate_masked_examples(batches, model.value, schedule)
    for minibatch in minibatches:
        yield from _compute_update(
            chain([minibatch], minibatches), model.value.shape, weights.value, schedule
        )


def _generate_masked_examples(
    batches: Batches, model: MaskedModel, schedule: TrainingSchedule
) -> _ExampleBatches:
    for _, texts in iter_text_chunks(batches):
        tokens, positions, _ = model.lay_out(texts)
        rng = np.random.default_rng([schedule.seed, int(mix64(tokens).sum())])
        masked_positions = rng.permutation(
            positions[rng.random(len(positions)) < schedule.mask_share]
        )
        for offset in range(0, len(masked_positions), schedule.batch_tokens):
            yield model.examples(
                tokens, masked_positions[offset : offset + schedule.batch_tokens]
            )


def _compute_update(
    minibatches: _ExampleBatches,
    shape: NetworkShape,
    start: np.ndarray,
    schedule: TrainingSchedule,
) -> Batches:
    """Train until the examples run out or the in-memory row limit is reached, then yield the update in slices.

    Only the first slice carries the example count.
    """
    network = WindowNetwork.for_training(shape, start)
    num_examples = 0
    for contexts, targets in minibatches:
        num_examples += len(targets)
        for table, (rows, gradient) in zip(
            network.tables, network.sparse_gradient(contexts, targets)
        ):
            table.descend(rows, gradient, schedule.learning_rate)
        if sum(table.held for table in network.tables) >= _TRAINED_ROWS_AT_ONCE:
            break
    unreported_examples = num_examples
    for table_index, table in enumerate(network.tables):
        for first_row in range(0, len(table), _ROWS_PER_SLICE):
            rows, delta = table.changes(first_row, first_row + _ROWS_PER_SLICE)
            if len(rows):
                yield _serialize_update(
                    table_index,
                    first_row,
                    unreported_examples,
                    rows,
                    delta * num_examples,
                )
                unreported_examples = 0


def _sum_updates(batches: Batches) -> Batches:
    """Sum updates that are already sorted by slice, keeping one slice in memory at a time."""
    settle_worker()
    updates = (
        row for batch in batches for row in zip(*batch.select(_UPDATE_COLUMNS).columns)
    )
    for (table, first_row), group in groupby(
        ([value.as_py() for value in row] for row in updates), lambda row: row[:2]
    ):
        num_examples = 0
        is_changed = np.zeros(_ROWS_PER_SLICE, bool)
        total = None
        for _, _, count, *serialized in group:
            rows, delta = _deserialize_update(*serialized)
            if total is None:
                total = np.zeros((_ROWS_PER_SLICE, delta.shape[1]), np.float32)
            add_to_rows(total, rows, delta)
            is_changed[rows] = True
            num_examples += count
        yield _serialize_update(
            table,
            first_row,
            num_examples,
            np.flatnonzero(is_changed),
            total[is_changed],
        )


def _serialize_update(
    table: int, first_row: int, num_examples: int, rows: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    """Serialize only the changed rows of an update slice, since a task sees just part of the vocabulary."""
    values = (
        table,
        first_row,
        num_examples,
        rows.astype(np.uint16).tobytes(),
        delta.tobytes(),
    )
    return pa.record_batch([[value] for value in values], _UPDATE_COLUMNS)


def _deserialize_update(rows: bytes, delta: bytes) -> tuple[np.ndarray, np.ndarray]:
    changed_rows = np.frombuffer(rows, np.uint16).astype(np.int64)
    return changed_rows, np.frombuffer(delta, np.float32).reshape(len(changed_rows), -1)
