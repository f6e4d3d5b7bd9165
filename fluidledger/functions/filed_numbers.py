"""Exact decimal sums of reported values, preserving up to 17 significant digits.

No single Spark decimal type can represent both 1e15 and 1.2345678901234567e-19. Each value is
therefore split into *parts* that are summed separately: `head`, truncated to 12 decimal places, and
`tail`, the next 24. Out-of-range magnitudes (>= 1e16 or < 1e-20) are summed as a double, `beyond`.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, rint, struct, when

_PARTS = ("head", "tail", "beyond")
_HEAD_PLACES, _ALL_PLACES, _WIDEST = 12, 36, 38
_HEAD_TYPE = f"decimal(28,{_HEAD_PLACES})"
_HEAD_SUM_TYPE = f"decimal({_WIDEST - 1},{_HEAD_PLACES})"
_TAIL_TYPE = f"decimal({_ALL_PLACES},{_ALL_PLACES})"

# The three parts by name, as separate columns or as the fields of a struct.
Parts = dict[str, Column] | Column


@cache
def parts_of(column: str) -> dict[str, Column]:
    """Split a double column into `head`, `tail` and `beyond`; unused parts are null."""
    value = col(column)
    magnitude = F.abs(value)
    millionths = rint(value * 1e6)
    is_out_of_range = (magnitude >= 1e16) | (magnitude < 1e-20)
    # Fast path: nearly all reported values have few digits and can skip the slow string-based cast.
    is_low_precision = (millionths / 1e6 == value) & (magnitude < 1e9)
    fast_decimal = millionths.cast("long").cast("decimal(15,0)") * lit(Decimal("1e-6"))
    small_decimal = value.cast(_TAIL_TYPE)
    large_decimal = value.cast("decimal(34,18)")

    def extract_head(number: Column) -> Column:
        floor = F.floor(number, _HEAD_PLACES)
        ceiling = ceil(number, _HEAD_PLACES)
        return when(value > 0, floor).otherwise(ceiling).cast(_HEAD_TYPE)

    def extract_tail(number: Column) -> Column:
        return (number % lit(Decimal(1).scaleb(-_HEAD_PLACES))).cast(_TAIL_TYPE)

    head_expr = (
        when(is_low_precision, fast_decimal.cast(_HEAD_TYPE))
        .when(is_out_of_range, None)
        .when(magnitude < 1, extract_head(small_decimal))
    )
    tail_expr = when(is_low_precision | is_out_of_range, None).when(
        magnitude < 1, extract_tail(small_decimal)
    )
    return {
        "head": head_expr.otherwise(extract_head(large_decimal)),
        "tail": tail_expr.otherwise(extract_tail(large_decimal)),
        "beyond": when(is_out_of_range, value),
    }


def sum_parts(parts: Parts, over: WindowSpec | None = None) -> Column:
    """Sum each part, as an aggregate or over a window, and return the sums as a struct."""
    sums = (F.sum(parts[name]) for name in _PARTS)
    totals = (total if over is None else total.over(over) for total in sums)
    return struct(*(total.alias(name) for total, name in zip(totals, _PARTS)))


def negate_parts(parts: Parts) -> Column:
    """Return a struct with each part negated."""
    return struct(*((-parts[name]).alias(name) for name in _PARTS))


def parts_to_double(parts: Parts, minus: int = 0) -> Column:
    """Add the parts, subtract `minus`, then round to the nearest double. Null parts count as 0."""
    head = coalesce(parts["head"], lit(0)).cast(_HEAD_SUM_TYPE) - minus

    def try_add_tail(integer_digits: int) -> Column:
        scale = _WIDEST - 1 - integer_digits
        narrowed_head = head.try_cast(
            f"decimal({integer_digits + _HEAD_PLACES},{_HEAD_PLACES})"
        )
        return (narrowed_head + parts["tail"].cast(f"decimal({scale},{scale})")).cast(
            "double"
        )

    head_plus_tail = when(
        parts["tail"].isNotNull(), coalesce(*map(try_add_tail, (1, 6, 17)))
    )
    return coalesce(head_plus_tail, head.cast("double")) + coalesce(
        parts["beyond"], lit(0.0)
    )


@cache
def filed_sum(column: str) -> Column:
    """Sum a column of reported values as decimals and return a double, or 0 for empty input."""
    return parts_to_double(
        {name: F.sum(part) for name, part in parts_of(column).items()}
    )
