"""Reshaping helpers: unpivot the wide dataset, select model input columns and pad empty groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ebbtide.config import MODES, validate_choice
from ebbtide.functions.numbers import double_array, finite_or_null
from ebbtide.functions.text import string_list
from ebbtide.schemas import KEY, LABEL, MODEL_FEATURES, get_base_metric
from ebbtide.session import create_small_dataframe


def unpivot_by_window(dataset: DataFrame) -> DataFrame:
    """Unpivot ``<metric>_<window_no>`` into ``<metric>``, one row per input row and window. Other columns repeat."""
    fields_by_window: dict[str, list[str]] = {}
    output_columns = [KEY, "window_no"]
    for column in dataset.columns:
        metric = get_base_metric(column)
        if metric:
            fields_by_window.setdefault(column.removeprefix(f"{metric}_"), []).append(
                f"`{column}` AS `{metric}`"
            )
        output_columns.append(metric or column)
    window_structs = [
        f"struct({window_no} AS window_no, {', '.join(fields)})"
        for window_no, fields in fields_by_window.items()
    ]
    long_df = dataset.selectExpr("*", f"inline(array({', '.join(window_structs)}))")
    return long_df.selectExpr(*[f"`{name}`" for name in dict.fromkeys(output_columns)])


def by_feature(dataset: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per input row and feature.

    ``slot`` is the index in ``features``, and ``value`` is null unless finite. Statistics for many features
    can then be computed in one small aggregation with an integer grouping key.
    """
    long_df = dataset.selectExpr(
        *keep, f"posexplode({double_array(features)}) AS (slot, value)"
    )
    return long_df.selectExpr(*keep, "slot", f"{finite_or_null('value')} AS value")


def feature_name_expr(features: Sequence[str]) -> str:
    """Return a SQL expression that maps a ``slot`` from :func:`by_feature` to its feature name."""
    return f"array({string_list(features)})[slot]"


def require_features(dataset: DataFrame, features: Sequence[str]) -> None:
    present = set(dataset.columns)
    missing = [name for name in features if name not in present]
    if missing:
        raise ValueError(f"the dataset lacks the features {', '.join(missing)}")


def select_model_input(
    cleaned_df: DataFrame, mode: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select the key, the label (null in test mode) and the model features in order."""
    require_features(cleaned_df, features)
    label_expr = (
        LABEL
        if validate_choice(mode, MODES, "mode") == "train"
        else f"int(NULL) AS {LABEL}"
    )
    return cleaned_df.selectExpr(KEY, label_expr, *[f"`{name}`" for name in features])


def pad_groups(df: DataFrame, column_ddl: str, groups: Iterable) -> DataFrame:
    """Add a null placeholder row per group so that aggregations also report empty groups.

    ``column_ddl`` is the name and type of the grouping column.
    """
    placeholder_df = create_small_dataframe(
        df.sparkSession, [[group] for group in groups], column_ddl
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)
