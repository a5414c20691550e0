"""Exact arithmetic on counters.

Floating-point error can round ties incorrectly and makes sums depend on row order, so ratios are
rounded and summed as integers and cast to double only on output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName, as_column


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)``."""
    return as_column(value).cast("decimal(38,0)")


def decimal_sum(value: ColumnOrName) -> Column:
    """Sum exactly as decimals, since microsecond totals over a large fleet overflow 64 bits."""
    return F.sum(to_wide_decimal(value))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is not positive."""
    num = as_column(numerator)
    denom = as_column(denominator)
    return F.when(denom > 0, num.cast("double") / denom.cast("double"))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Round the ratio of two integers to the nearest integer, with ties away from zero.

    Returns null if the denominator is not positive.
    """
    num = to_wide_decimal(numerator)
    denom = to_wide_decimal(denominator)
    rounding_offset = F.when(num < 0, -denom).otherwise(denom)
    return F.when(denom > 0, integer_divide(num * 2 + rounding_offset, denom * 2))


def in_units(amount: ColumnOrName, unit: int) -> Column:
    """Convert an exact amount to a double in a larger unit, such as microseconds to minutes."""
    return as_column(amount).cast("double") / unit


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a value with two decimal places to an integer number of hundredths."""
    return F.rint(as_column(value) * 100).cast("long")


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert integer hundredths to a double. Inverse of :func:`to_hundredths`."""
    return in_units(hundredths, 100)


def bucketize(value: ColumnOrName, thresholds: Sequence[int]) -> Column:
    """Return the number of thresholds that a value meets or exceeds, or null for null input."""
    return reduce(
        add, [(as_column(value) >= threshold).cast("int") for threshold in thresholds]
    )
