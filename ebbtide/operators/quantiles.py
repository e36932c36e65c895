"""Exact quantiles without a global sort, and without holding a column in one aggregation buffer."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, percentile_approx

from ebbtide.config import SEED
from ebbtide.operators.reshaping import by_feature
from ebbtide.session import create_small_dataframe

# At this accuracy, the rank error of percentile_approx is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000

# Sample size for estimating brackets on a wide dataset: the larger of this row count and this fraction.
BRACKET_ROWS = 30_000
_BRACKET_FRACTION = 0.01
# Margin on each side of a bracket, in standard deviations of the sampling error.
_BRACKET_DEVIATIONS = 5


class QuantileBracketError(RuntimeError):
    """Raised when a quantile falls outside its estimated bracket."""


class Quantile(NamedTuple):
    """The values on either side of a cut point. They differ only if it falls exactly between two rows."""

    lower: float
    upper: float

    @property
    def midpoint(self) -> float:
        return self.lower / 2 + self.upper / 2


def exact_quantiles(
    long_df: DataFrame, parts: int, accuracy: int = SKETCH_ACCURACY
) -> dict[int, list[Quantile]]:
    """Return the quantiles that divide each feature into ``parts`` equal-sized buckets, keyed by slot.

    ``long_df`` has the output schema of ``by_feature``; features with no non-null values are omitted. The
    first pass brackets each quantile with a sketch. The second counts the rows below the bracket and at each
    value inside it, so only a small fraction of the distinct values is shuffled.
    """
    long_df = long_df.filter("value IS NOT NULL").select("slot", "value")
    schema = "slot int, cut int, low double, high double"
    brackets_df = create_small_dataframe(
        long_df.sparkSession, _estimate_brackets(long_df, parts, accuracy), schema
    )
    clamp_expr = "CASE WHEN value < low THEN double('-inf') WHEN value > high THEN double('inf') ELSE value END AS value"
    return _quantiles_from_counts(
        long_df.join(broadcast(brackets_df), "slot")
        .groupBy("slot", "cut", expr(clamp_expr))
        .count(),
        parts,
    )


def feature_quantiles(
    dataset: DataFrame, features: Sequence[str], parts: int
) -> dict[int, list[Quantile]]:
    """Compute exact quantiles for many features, avoiding a full unpivot where possible.

    Brackets are estimated from a sample, but the quantiles come from counts over all rows. Falls back to
    :func:`exact_quantiles` if a bracket is missing or does not contain its quantile.
    """
    population_size = max(dataset.count(), BRACKET_ROWS)
    sample_size = max(BRACKET_ROWS, _BRACKET_FRACTION * population_size)
    sample_df = by_feature(
        dataset.sample(sample_size / population_size, SEED), features
    ).filter("value IS NOT NULL")
    brackets = _estimate_brackets(
        sample_df,
        parts,
        SKETCH_ACCURACY // 10,
        _BRACKET_DEVIATIONS / (2 * math.sqrt(sample_size)),
    )

    def count_bracket_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bracket_counts = []
            for slot, cut, low, high in brackets:
                values = batch[slot].to_numpy(zero_copy_only=False)
                values = values[np.isfinite(values)]
                clamped = np.select(
                    [values < low, values > high], [-np.inf, np.inf], values
                )
                bracket_counts.append(
                    np.broadcast_arrays(
                        slot, cut, *np.unique(clamped, return_counts=True)
                    )
                )
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in zip(*bracket_counts)],
                ["slot", "cut", "value", "count"],
            )

    if brackets and len(brackets) == len(features) * (parts - 1):
        numeric_df = dataset.selectExpr(
            *[f"double(`{name}`) AS `{slot}`" for slot, name in enumerate(features)]
        )
        counts_df = numeric_df.mapInArrow(
            count_bracket_values, "slot long, cut long, value double, count long"
        )
        with suppress(QuantileBracketError):
            return _quantiles_from_counts(
                counts_df.groupBy("slot", "cut", "value").agg(
                    F.sum("count").alias("count")
                ),
                parts,
            )
    return exact_quantiles(by_feature(dataset, features), parts)


def _quantiles_from_counts(
    counts_df: DataFrame, parts: int
) -> dict[int, list[Quantile]]:
    """Compute quantiles from per-bracket value counts. Infinities represent values outside the bracket."""
    cut_window = Window.partitionBy("slot", "cut")
    quantile_rows = (
        counts_df.withColumn(
            "running", F.sum("count").over(cut_window.orderBy("value"))
        )
        .withColumn("size", F.sum("count").over(cut_window))
        .groupBy("slot", "cut")
        .agg(
            expr(f"min(IF(running * {parts} >= size * cut, value, NULL)) AS lower"),
            expr(f"min(IF(running * {parts} > size * cut, value, NULL)) AS upper"),
        )
        .collect()
    )
    quantiles: dict[int, list[Quantile]] = {}
    for slot, cut, lower, upper in sorted(quantile_rows):
        if math.isinf(lower) or math.isinf(upper):
            raise QuantileBracketError(
                f"the sketch missed cut {cut} of {parts} of the feature in slot {slot}"
            )
        quantiles.setdefault(slot, []).append(Quantile(lower, upper))
    return quantiles


def _estimate_brackets(
    long_df: DataFrame, parts: int, accuracy: int, sampling_margin: float = 0
) -> list[tuple[int, int, float, float]]:
    margin = 3 / accuracy + sampling_margin
    probabilities = [
        min(max(cut / parts + offset, 0), 1)
        for cut in range(1, parts)
        for offset in (-margin, margin)
    ]
    bounds = percentile_approx(
        "value", [float(probability) for probability in probabilities], accuracy
    )
    return [
        (slot, cut, low, high)
        for slot, edges in long_df.groupBy("slot").agg(bounds).collect()
        for cut, (low, high) in enumerate(zip(edges[::2], edges[1::2]), 1)
    ]
