"""Exact arithmetic helpers for reported measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals from the exact quotient.

    Computed from the integer part of ``(2 * 10^p * n + d) / (2 * d)`` in 38-digit arithmetic
    for non-negative integer inputs, so binary rounding of the quotient can never move a value
    across a half point, and sums beyond 64 bits are fine. NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10**places
    top, bottom = n * F.lit(2 * scale) + d, d * F.lit(2)
    scaled = (top - top % bottom) / bottom
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale)))


def ceil_fraction(n: str | Column, numerator: int, denominator: int) -> Column:
    """``ceil(n * numerator / denominator)`` for a non-negative integer ``n``, exactly."""
    return integral_div(
        _col(n).cast("decimal(38,0)") * F.lit(numerator) + F.lit(denominator - 1), F.lit(denominator)
    )


def integral_div(a: Column, b: Column) -> Column:
    """Integer part of ``a / b``, exact for integer and decimal operands."""
    return F.call_function("div", a, b)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
