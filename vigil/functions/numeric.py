"""Numeric display helpers: rounding and fixed-point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_nan(c: Column) -> Column:
    """Map NaN to NULL, the single missing-value marker of the library."""
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, exact halves to even, judged on the exact binary value.

    ``p = x * 10^d`` is rounded to the nearest integer with ties to even. A product can
    land exactly on a half although ``x`` itself is not a half (2.675 gives 267.5), so
    the product's rounding error is recovered exactly with a Veltkamp split of ``x``
    (Dekker's two-product; ``10^d`` needs few bits) and decides those cases. For
    ``|x| >= 2^52 / 10^d`` the value has no fractional digits left and passes unchanged.
    """
    scale = float(10 ** digits)
    x = c.cast("double")
    p = x * F.lit(scale)
    split = x * F.lit(134217729.0)
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    on_half = (p - F.floor(p)) == 0.5
    nearest = (F.when(on_half & (err > 0), F.ceil(p).cast("double"))
               .when(on_half & (err < 0), F.floor(p).cast("double"))
               .otherwise(F.rint(p)))
    return F.when(F.abs(x) >= F.lit(2.0 ** 52 / scale), x).otherwise(nearest / F.lit(scale))


def format_fixed2(c: Column) -> Column:
    """Text with exactly two decimals after half-even rounding; NULL and NaN print 'nan'."""
    rounded = round_half_even(c, 2)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(F.format_string("%.2f", rounded))
    )
