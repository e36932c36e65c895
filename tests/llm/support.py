"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.session import create_small_dataframe

# Column names that operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "bytes cell count doc draw key label length matches offset piece position rank row score shard size slot "
    "spans start stop tree vector width window words"
).split()

EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "\x00\x01", "12 345", "😀 😀", "a" * 30_000)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ru te sa no li é ün"
) -> str:
    """Generate ``num_words`` random words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    return create_small_dataframe(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
