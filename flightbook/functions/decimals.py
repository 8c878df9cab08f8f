"""Exact decimal arithmetic. All rounding is half away from zero and happens once."""

from decimal import Decimal


def round_to_cents(amount: str) -> str:
    """Round an amount to cents."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def rounded_total(amount: str) -> str:
    """Sum an amount, then round to cents. The result is null if there are no values."""
    return round_to_cents(f"sum({amount})")


def exact_total(amount: str) -> str:
    """Sum an amount without rounding. The result is 0 if there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38,6))"


def mul_div(value: str, times: str | int, over: str | int) -> str:
    """Compute `value * times / over` on integers, rounded to the nearest integer.

    Only the remainder of `value` is multiplied before dividing, to avoid overflow in a large
    intermediate product. Rounding uses the identity `round(x) = trunc(2 * x) - trunc(x)`.
    """
    scaled_remainder = f"{value} % {over} * {times}"
    return f"({value} div {over} * {times} + {scaled_remainder} * 2 div {over} - {scaled_remainder} div {over})"


def from_micros(micros: str) -> str:
    """Convert integer micros (millionths of a dollar) to a decimal dollar amount."""
    return f"CAST(({micros}) * 0.000001 AS DECIMAL(18,6))"


def ratio(numerator: str, denominator: str, scale: int, precision: int = 38) -> str:
    """Divide and round to `scale` decimal places. The result is null if the denominator is 0.

    Spark's `/` rounds high-precision decimals to as few as six places, so rounding again can cause
    a double rounding error. Truncating the quotient to one extra digit keeps exactly what is
    needed to round once. Integers use integer division, which is several times faster, unless it
    would overflow.
    """
    scale_factor = 10 ** (scale + 1)
    divisor = f"nullif({denominator}, 0)"
    scaled_quotient = f"""coalesce(
        try_multiply({numerator}, {scale_factor}L) div {divisor},
        CAST({numerator} AS DECIMAL(38,6)) * {scale_factor} div {divisor})"""
    return f"CAST({scaled_quotient} * {1 / Decimal(scale_factor):f} AS DECIMAL({precision},{scale}))"
