"""Deterministic sums and rounding, independent of how the rows are partitioned.

Floating-point addition depends on row order, which varies between runs on a cluster and would
change ranks and shares. Amounts are therefore summed as an *exact value*: a struct of a decimal
(`fixed`) and a double (`rest`). `rest` is zero unless a filing contains an extreme magnitude such
as 1e40 or 1e-20, which is then still included instead of failing the job or rounding to zero.

Amounts are rounded to six decimal places. Reported values may have more; see `filed_numbers`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    signum,
    struct,
    try_divide,
    try_mod,
    when,
)

_DIGITS, _PLACES = 28, 6


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to `places` decimals by scaling, rounding half to even and scaling back."""
    scale = float(10**places)
    return rint(value * scale) / scale


def exact(value: Column) -> Column:
    """Convert an amount with at most six decimal places to an exact value; null becomes 0."""
    is_lossless = (F.abs(value) >= 1) | (round_half_even(value, _PLACES) == value)
    fits_decimal = is_lossless & (F.abs(value) < 10.0 ** (_DIGITS - _PLACES - 1))
    return struct(
        when(fits_decimal, value)
        .otherwise(0.0)
        .cast(f"decimal({_DIGITS},{_PLACES})")
        .alias("fixed"),
        when(~fits_decimal, value).otherwise(0.0).alias("rest"),
    )


def exact_sum(value: Column) -> Column:
    """Aggregate exact values into an exact sum. Nulls are ignored, and empty input sums to 0."""
    sums = (
        coalesce(F.sum(value[part]), lit(0)).alias(part) for part in ("fixed", "rest")
    )
    return struct(*sums)


def multiply_exact(value: Column, factor: Column) -> Column:
    """Multiply an exact value by an integer."""
    return struct(*((value[part] * factor).alias(part) for part in ("fixed", "rest")))


def to_double(value: Column) -> Column:
    """Convert an exact value to the nearest double."""
    return value["fixed"].cast("double") + value["rest"]


def rounded_quotient(numerator: Column, denominator: Column, factor: int) -> Column:
    """Compute `factor * numerator / denominator` on exact values, rounded half-even to an integer.

    Ties are detected from the remainder, since floating-point division can miss an exact half.
    The result is a double, or null if the denominator is zero.
    """
    dividend = F.abs(numerator["fixed"]) * factor
    divisor = F.abs(denominator["fixed"])
    remainder = try_mod(dividend, divisor)
    quotient = try_divide(dividend - remainder, divisor)
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (quotient % 2 == 1)
    )
    sign = signum(numerator["fixed"]) * signum(denominator["fixed"])
    rounded = when(
        (numerator["rest"] == 0) & (denominator["rest"] == 0),
        sign * (quotient + round_up.cast("int")).cast("double"),
    ).otherwise(rint(try_divide(to_double(numerator), to_double(denominator)) * factor))
    # Adding zero normalizes -0.0 to 0.0.
    return rounded + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return try_divide(part, total) * 100
