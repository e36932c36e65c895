"""SQL expressions that parse CSV text into typed values."""

from __future__ import annotations

from collections.abc import Iterable

from ebbtide.functions.dates import iso_date
from ebbtide.functions.numbers import finite_or_null

SEPARATOR = ";"

# Field values parsed as null. Exports write nulls using the first token.
NULL_TOKENS = ("\\N", "None", "NULL", "NA", "NaN", "")

_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++(\.0*+)?\z"
_SCIENTIFIC_PATTERN = r"^[+-]?\d{1,19}(\.\d{0,18})?[eE][+-]?\d\d?\z"
_FIELD_PATTERN = rf'("[^"]*+(?:""[^"]*+)*+"|[^{SEPARATOR}]*+){SEPARATOR}'


def string_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(string_literal, values))


def split_fields(line: str) -> str:
    """Split a CSV line into fields, using the slower regex parser only for lines that contain a quote."""
    quoted_fields = (
        f"regexp_extract_all(concat({line}, '{SEPARATOR}'), r'{_FIELD_PATTERN}', 1)"
    )
    unquoted = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        f"""IF(contains({line}, '"'), transform({quoted_fields}, field -> {unquoted}), """
        f"split({line}, '{SEPARATOR}'))"
    )


def null_if_token(text: str) -> str:
    """Replace values in :data:`NULL_TOKENS` with null."""
    return f"IF({text} IN ({string_list(NULL_TOKENS)}), NULL, {text})"


def strict_cast(text: str, sql_type: str) -> str:
    """Cast text to the SQL type, returning null for null tokens and malformed or out-of-range values.

    Spark's built-in casts are too permissive for ingested data: they trim whitespace and accept ``1d`` as a
    number and ``2019-9`` as a date. Whole-number decimals such as ``3.0`` are accepted here as integers.
    """
    if sql_type == "string":
        return null_if_token(text)
    if sql_type == "date":
        return iso_date(text)
    if sql_type == "double":
        return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"
    if sql_type in ("int", "bigint"):
        return (
            f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' "
            f"THEN try_cast(substring_index({text}, '.', 1) AS {sql_type}) "
            f"WHEN {text} RLIKE r'{_SCIENTIFIC_PATTERN}' AND try_cast({text} AS DOUBLE) % 1 = 0 "
            f"THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS {sql_type}) END"
        )
    raise ValueError(f"delivered fields cannot have the type {sql_type}")
