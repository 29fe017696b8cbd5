"""Exact fixed-point arithmetic for published metrics.

Waits have one decimal place, so their means often fall exactly on a rounding tie, where a
floating-point result would depend on row order. Values are therefore scaled to integer tenths,
summed exactly and rounded once, half away from zero. Extreme waits (millions of years) are still
valid input and could overflow those sums, so metrics that include one fall back to floating point.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound, in tenths, on magnitudes used in exact sums and products.
EXACT_TENTHS_LIMIT = 10**10


def to_tenths(days: Column) -> Column:
    """Scale a double with one decimal place to integer tenths, keeping the double type."""
    return F.rint(days * 10)


def exact(tenths: Column) -> Column:
    """Cast integer tenths to a long; null if the value is too large for exact arithmetic."""
    return F.when(F.abs(tenths) < EXACT_TENTHS_LIMIT, tenths).cast("long")


def all_exact(tenths: Column) -> Column:
    """Check whether all values in a group are small enough for ``exact``; null without values."""
    return F.max(F.abs(tenths)) < EXACT_TENTHS_LIMIT


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for products that could overflow a long."""
    return value.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers and round half away from zero; null on a null or zero divisor."""
    if isinstance(denominator, Column):
        denominator = F.when(denominator != 0, denominator)
    doubled = numerator * 2
    # Decimal division is slow, so use it only for numerators that don't fit in a long.
    doubled_ratio = F.coalesce(
        integer_divide(doubled.try_cast("long"), denominator),
        integer_divide(doubled, denominator),
    )
    return doubled_ratio - integer_divide(doubled_ratio, 2)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(to_wide_decimal(part) * 1000, total) / 10


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null on a null or zero divisor."""
    return F.try_divide(part * 100.0, total)


def rounded_sqrt_ratio(
    numerators: Sequence[Column], denominators: Sequence[Column]
) -> Column:
    """Round ``sqrt(product(numerators) / product(denominators))`` to the nearest integer.

    Uses doubles except near a rounding tie, where it compares exact squares. Returns null on a null
    factor or a zero divisor.
    """

    def multiply_doubles(factors: Sequence[Column]) -> Column:
        return reduce(mul, (factor.cast("double") for factor in factors))

    def multiply_decimals(*factors: Column) -> Column:
        return reduce(F.try_multiply, factors[1:], to_wide_decimal(factors[0]))

    root = F.sqrt(
        F.try_divide(multiply_doubles(numerators), multiply_doubles(denominators))
    )
    floor = F.floor(root)
    tie_offset = root - floor - 0.5
    doubled_tie = floor * 2 + 1
    rounds_up = multiply_decimals(*numerators, F.lit(4)) >= multiply_decimals(
        *denominators, doubled_tie, doubled_tie
    )
    return floor + F.coalesce(
        F.when(F.abs(tie_offset) < 1e-6, rounds_up), tie_offset >= 0
    ).cast("long")
