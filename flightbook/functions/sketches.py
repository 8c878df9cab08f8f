"""Mergeable sketches for the few metrics that are intentionally approximate."""

# 2^15 registers estimate a distinct count with a standard error of about 0.6%.
_REGISTER_BITS = 15
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def distinct_sketch(expression: str) -> str:
    """Build a HyperLogLog sketch aggregate over non-null values of any type."""
    return f"hll_sketch_agg(nvl2({expression}, xxhash64({expression}), NULL), {_REGISTER_BITS})"


def quantiles(expression: str, *probabilities: float) -> str:
    """Build an aggregate returning an array of approximate quantiles, for probabilities 0 to 1."""
    return f"percentile_approx({expression}, array({', '.join(map(str, probabilities))}), {_QUANTILE_ACCURACY})"
