"""Cleaning of the wide dataset: impute missing values, replace outliers and encode gender.

Fitting computes a small set of statistics. Applying them is a single projection, so it behaves the same
on the original dataset, on a later batch and on a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, percentile_approx

from ebbtide.config import Windows
from ebbtide.functions.numbers import double_literal, finite_or_null
from ebbtide.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from ebbtide.operators.reshaping import by_feature, feature_name_expr, pad_groups
from ebbtide.schemas import KEY, LABEL, get_base_metric
from ebbtide.session import configure_codegen_limit

# Ages outside this range are treated as data entry errors.
MIN_AGE, MAX_AGE = 7, 80
DAY_GAP_COLUMNS = ("days_between_reg_fl", "days_between_fl_df")
PING_METRIC = "avg_min_ping"


@dataclass(frozen=True)
class CleaningStatistics:
    """Fitted imputation values. Each is None if the dataset had no values to compute it from."""

    age_median: float | None
    gender_mode: str | None
    ping_medians: Mapping[str, float | None]

    @property
    def age_median_rounded(self) -> float | None:
        """The median age, rounded half to even."""
        return None if self.age_median is None else float(round(self.age_median))


def ping_columns(raw_df: DataFrame, windows: Windows | None = None) -> list[str]:
    """Return the ping column name for each window, defaulting to all ping columns in the dataset."""
    if windows is None:
        return [name for name in raw_df.columns if get_base_metric(name) == PING_METRIC]
    return [
        f"{PING_METRIC}_{window_number}" for window_number in range(1, len(windows) + 1)
    ]


def fit_cleaning(
    raw_df: DataFrame, windows: Windows | None = None
) -> CleaningStatistics:
    """Compute exact imputation statistics over all rows, including age outliers and invalid gender values."""
    ping_cols = ping_columns(raw_df, windows)
    quantiles = exact_quantiles(_median_inputs(raw_df, ping_cols), parts=2)
    medians = [
        quantiles[slot][0].midpoint if slot in quantiles else None
        for slot in range(1 + len(ping_cols))
    ]
    gender_counts = raw_df.filter("gender IS NOT NULL").groupBy("gender").count()
    mode_row = gender_counts.orderBy(desc("count"), "gender").first()
    return CleaningStatistics(
        age_median=medians[0],
        gender_mode=mode_row.gender if mode_row else None,
        ping_medians=dict(zip(ping_cols, medians[1:])),
    )


def approximate_medians(raw_df: DataFrame) -> DataFrame:
    """Approximate the medians of :func:`fit_cleaning` in a single pass, with a rank error of at most 0.01%."""
    ping_cols = ping_columns(raw_df)
    features = ["age", *ping_cols]
    return (
        pad_groups(_median_inputs(raw_df, ping_cols), "slot int", range(len(features)))
        .groupBy("slot")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )
        .selectExpr(
            f"{feature_name_expr(features)} AS feature", "value_count", "approx_median"
        )
    )


def clean(raw_df: DataFrame, statistics: CleaningStatistics | None = None) -> DataFrame:
    """Clean every feature to a non-null double, fitting ``statistics`` on the input if none are given."""
    configure_codegen_limit(raw_df.sparkSession)
    statistics = statistics or fit_cleaning(raw_df)
    cleaning_exprs = _build_cleaning_exprs(statistics)

    def build_column_expr(name: str) -> str:
        if name in (KEY, LABEL):
            return name
        return f"coalesce({cleaning_exprs.get(name) or finite_or_null(f'`{name}`')}, 0D) AS `{name}`"

    return raw_df.selectExpr(*map(build_column_expr, raw_df.columns))


def _median_inputs(raw_df: DataFrame, ping_cols: Sequence[str]) -> DataFrame:
    """Unpivot age (slot 0) and the ping columns, excluding negative pings, which are timeouts."""
    return by_feature(raw_df, ["age", *ping_cols]).filter("slot = 0 OR value >= 0")


def _build_cleaning_exprs(statistics: CleaningStatistics) -> dict[str, str]:
    age_expr = (
        f"coalesce({finite_or_null('age')}, {double_literal(statistics.age_median)})"
    )
    default_age = double_literal(statistics.age_median_rounded)
    default_gender = double_literal(statistics.gender_mode == "M")
    return {
        "age": f"IF({age_expr} < {MIN_AGE} OR {age_expr} > {MAX_AGE}, {default_age}, {age_expr})",
        "gender": f"CASE gender WHEN 'M' THEN 1D WHEN 'F' THEN 0D ELSE {default_gender} END",
        **{
            gap_col: f"greatest({finite_or_null(gap_col)}, 0D)"
            for gap_col in DAY_GAP_COLUMNS
        },
        **{
            ping_col: f"IF({finite_or_null(ping_col)} >= 0, {ping_col}, {double_literal(median)})"
            for ping_col, median in statistics.ping_medians.items()
        },
    }
