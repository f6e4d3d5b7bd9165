"""Tests that sums of reported values match exact rational arithmetic."""

from __future__ import annotations

from fractions import Fraction
from random import Random

from fluidledger.functions.filed_numbers import filed_sum
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows


def test_sums_of_17_digit_values_match_exact_fractions(spark):
    rng = Random(0)

    def generate_value() -> float:
        value = rng.choice([-1, 1]) * rng.uniform(1, 10) * 10.0 ** rng.randint(-19, 14)
        return rng.choice([value, value, round(value, 3)])

    groups = [[generate_value() for _ in range(rng.randint(1, 6))] for _ in range(1500)]
    groups += [[*values, *(-value for value in values[1:])] for values in groups]
    groups += [[0.1, 0.2, -0.3], [0.0, None], [None], [1e300, 1.0], [1e-300]]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    grouped = (
        make_df(spark, "key int, value double", rows).repartition(5).groupBy("key")
    )
    exact_sums = (
        sum(Fraction(repr(value or 0)) for value in values) for values in groups
    )
    assert collect_sorted_rows(grouped.agg(filed_sum("value"))) == list(
        enumerate(map(float, exact_sums))
    )
