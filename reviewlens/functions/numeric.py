"""Ratios and rounding as the reports define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, unrounded; null on an empty denominator."""
    return ratio(numerator, denominator) * F.lit(100.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Like :func:`ratio` but 0.0 when the denominator is 0 (scoring metrics)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding of NumPy floats.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal value,
    so 6.25 would give 6.3 and 1.015 would give 1.02; ``rint`` on the scaled
    double reproduces 6.2 and 1.01.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
