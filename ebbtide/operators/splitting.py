"""Deterministic train/validation splits and cross-validation folds, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.config import SEED, VALIDATION_FRACTION
from ebbtide.functions.numbers import ceil_fraction, deterministic_uniform
from ebbtide.operators.ordering import shuffle_players
from ebbtide.schemas import KEY

TRAINING_FILTER = "part = 'train'"
VALIDATION_FILTER = "part = 'validation'"


def split(
    dataset: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``part`` column: 'validation' for exactly ``ceil(fraction * n)`` of the n rows, otherwise 'train'.

    Rows are put in pseudorandom order, and one is held out whenever ``ceil(fraction * position)`` increases.
    A player with many rows is therefore represented proportionally in both splits. ``randomSplit`` would
    give approximate sizes that depend on the partitioning.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, got {fraction}"
        )
    is_validation = f"{ceil_fraction('position', fraction)} > {ceil_fraction('position - 1', fraction)}"
    return shuffle_players(dataset, seed).selectExpr(
        "* EXCEPT (position)", f"IF({is_validation}, 'validation', 'train') AS part"
    )


def assign_folds(dataset: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column. All rows for a player share a fold to prevent data leakage."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    return dataset.selectExpr(
        "*",
        f"int({num_folds} * {deterministic_uniform(seed, 'fold', KEY)}) + 1 AS fold",
    )
