"""SQL expressions for numeric operations and deterministic random sampling."""

from __future__ import annotations

from collections.abc import Iterable


def double_literal(value: float | None) -> str:
    """Return a DOUBLE literal for the value without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null(expr: str) -> str:
    """Cast to double, replacing NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def ceil_fraction(count: str, fraction: float) -> str:
    """Compute ``ceil(fraction * count)`` with decimals, so floating-point error cannot round 7% of 100 up to 8."""
    return f"bigint(ceil(({count}) * {fraction:.12f}BD))"


def double_array(columns: Iterable[str]) -> str:
    """Combine the given columns into an ``array<double>``."""
    return "array({})".format(", ".join(f"double(`{name}`)" for name in columns))


def deterministic_uniform(seed: int, salt: str, key: str, bits: int = 32) -> str:
    """Return a uniform value in [0, 1) that depends only on the seed, salt and key.

    Unlike ``rand()``, the result is stable across task retries, repartitioning and reruns.
    """
    digest = f"md5(concat('{seed}:{salt}:', CAST({key} AS STRING)))"
    return (
        f"(CAST(conv(substr({digest}, 1, {bits // 4}), 16, 10) AS BIGINT) / {2**bits}D)"
    )


def content_hash(columns: Iterable[str]) -> str:
    """Return a 64-bit hash of the columns. Null indicators are included because ``xxhash64`` skips nulls."""
    return "xxhash64(0{})".format(
        "".join(f", `{name}`, `{name}` IS NULL" for name in columns)
    )
