"""Ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts and round to two decimals using half-even rounding.

    Uses integer arithmetic because a double cannot exactly represent halfway values such
    as 1.005.
    """
    scaled = numerator * 100
    hundredths = F.call_function("div", scaled, denominator)
    rounds_up = 2 * (scaled % denominator) + hundredths % 2 > denominator
    return (hundredths + rounds_up.cast("long")) / 100


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, to two decimals: 1 of 32 gives 3.12."""
    return rounded_ratio(count * 100, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets (intersection over union)."""
    return intersection_size / (size_a + size_b - intersection_size)
