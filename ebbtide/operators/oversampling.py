"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbtide.config import EXACT_SEARCH_FACTOR, MINORITY_RATIO, SEED
from ebbtide.functions.numbers import double_array, deterministic_uniform
from ebbtide.operators.joins import find_hot_keys, salted_join
from ebbtide.operators.neighbours import NeighbourIndex
from ebbtide.operators.ordering import shuffle_players
from ebbtide.schemas import KEY, LABEL, feature_columns
from ebbtide.session import checkpoint

NUM_NEIGHBOURS = 5


class ClassBalance(NamedTuple):
    """A dataset's minority label and the row count of each class."""

    minority_label: int
    minority_rows: int
    majority_rows: int

    @classmethod
    def of(cls, dataset: DataFrame) -> ClassBalance:
        churned, retained = dataset.selectExpr(
            f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)"
        ).first()
        return (
            cls(1, churned, retained)
            if churned <= retained
            else cls(0, retained, churned)
        )

    def synthetic_rows(self, ratio: float) -> int:
        """Return the number of synthetic rows needed to reach the minority-to-majority ``ratio``.

        The result is 0 with fewer than two minority rows, since interpolation needs a pair.
        """
        if self.minority_rows < 2:
            return 0
        return max(
            0,
            math.floor(Fraction(str(ratio)) * self.majority_rows) - self.minority_rows,
        )


def oversample(
    cleaned: DataFrame,
    ratio: float = MINORITY_RATIO,
    seed: int = SEED,
    radius_factor: float = EXACT_SEARCH_FACTOR,
) -> DataFrame:
    """Return the cleaned rows plus synthetic minority-class rows, flagged by ``is_synthetic``.

    Each synthetic row is interpolated at fraction ``gap`` between a random minority row, whose ID it keeps,
    and one of that row's five nearest minority neighbours, ``neighbour_id``. The result is deterministic for
    a given seed, regardless of input order. A ``radius_factor`` below 1 uses approximate neighbours.
    """
    features = feature_columns(cleaned)
    original = cleaned.selectExpr(
        KEY,
        LABEL,
        "false AS is_synthetic",
        "string(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        *features,
    )
    balance = ClassBalance.of(cleaned)
    num_synthetic = balance.synthetic_rows(ratio)
    if not num_synthetic:
        return original

    minority = shuffle_players(
        cleaned.filter(col(LABEL) == balance.minority_label), seed
    ).selectExpr("position AS owner", KEY, LABEL, f"{double_array(features)} AS vector")
    pairs = checkpoint(
        _sample_neighbour_pairs(
            minority, balance.minority_rows, num_synthetic, seed, radius_factor
        )
    )
    hot_keys = find_hot_keys(pairs, "owner", "neighbour")
    targets = minority.selectExpr(
        "owner AS neighbour", f"{KEY} AS neighbour_id", "vector AS target"
    )
    with_parent = salted_join(pairs, minority, "owner", hot=hot_keys["owner"])
    synthetic = salted_join(
        with_parent, targets, "neighbour", hot=hot_keys["neighbour"]
    ).selectExpr(
        KEY,
        LABEL,
        "true AS is_synthetic",
        "neighbour_id",
        "gap",
        *[
            f"vector[{i}] + gap * (target[{i}] - vector[{i}]) AS `{name}`"
            for i, name in enumerate(features)
        ],
    )
    return original.unionByName(synthetic)


def _sample_neighbour_pairs(
    minority: DataFrame, num_rows: int, num_pairs: int, seed: int, radius_factor: float
) -> DataFrame:
    """Sample a parent (``owner``), a ``neighbour`` and a ``gap`` for each synthetic row.

    The neighbour search runs only for the sampled parents.
    """
    k = min(NUM_NEIGHBOURS, num_rows - 1)
    samples = minority.sparkSession.range(num_pairs).selectExpr(
        f"bigint({num_rows} * {deterministic_uniform(seed, 'parent', 'id', bits=52)}) + 1 AS owner",
        f"int({k} * {deterministic_uniform(seed, 'neighbour', 'id')}) + 1 AS drawn_rank",
        f"{deterministic_uniform(seed, 'gap', 'id')} AS gap",
    )
    points = minority.select("owner", "vector")
    parents = checkpoint(
        points.join(samples.select("owner").distinct(), "owner", "left_semi")
    )
    neighbours = (
        NeighbourIndex(points, k)
        .search(parents, radius_factor)
        .withColumnRenamed("rank", "drawn_rank")
    )
    return samples.join(neighbours, ["owner", "drawn_rank"]).select(
        "owner", "neighbour", "gap"
    )
