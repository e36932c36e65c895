"""Mergeable HyperLogLog sketches for approximate distinct counts."""

# 2 ** 14 HyperLogLog registers: about 8 kB per sketch, with a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(column: str) -> str:
    """Aggregate the column's distinct non-null values into a HyperLogLog sketch."""
    return f"hll_sketch_agg({column}, {_PRECISION})"


def distinct_estimate(sketches: str) -> str:
    """Merge sketches across rows and estimate the distinct count, returning 0 for empty input."""
    return f"hll_sketch_estimate(hll_union_agg({sketches}, true))"
