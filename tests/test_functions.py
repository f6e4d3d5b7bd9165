"""Tests comparing column expressions with plain Python. The malformed values are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from fluidledger.functions import arithmetic, parsing, text
from fluidledger.functions.hashing import multiset_digest, wide_hash
from tests.support.build import make_df

hypothesis_settings = settings(max_examples=6, deadline=None, database=None)


def apply_column_function(spark, column_fn, values, dtype="string"):
    df = make_df(spark, f"place int, value {dtype}", enumerate(values))
    return [
        value
        for (value,) in df.orderBy("place").select(column_fn(col("value"))).collect()
    ]


def assert_parses(spark, parse_fn, cases):
    assert dict(zip(cases, apply_column_function(spark, parse_fn, cases))) == cases


@hypothesis_settings
@given(
    st.lists(
        st.text("aé \t\n\r\u00a0\u2003\u3000\u0085", max_size=9),
        min_size=80,
        max_size=80,
    )
)
def test_whitespace_handling_matches_python(spark, values):
    assert apply_column_function(spark, text.tidy, values) == [
        " ".join(value.split()) for value in values
    ]
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]


@hypothesis_settings
@given(st.lists(st.text("abéα2 ,-'(中", max_size=12), min_size=80, max_size=80))
def test_title_case_starts_a_word_after_any_uncased_character(spark, values):
    assert apply_column_function(spark, text.title_case, values) == [
        value.title() for value in values
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a|"\\ ,é', max_size=5), min_size=2, max_size=6), min_size=50
    )
)
def test_split_fields_round_trips_csv_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows(records)
    parsed_records = apply_column_function(
        spark, lambda line: text.split_fields(line, "|"), buffer.getvalue().splitlines()
    )
    assert parsed_records == records


def test_split_fields_handles_malformed_quotes_and_long_fields(spark):
    long_field = 'a "b" |' * 30_000
    lines = ['"open|x', 'a"b|"c"d', '"' + long_field.replace('"', '""') + '"|x']
    expected = [['"open', "x"], ['a"b', '"c"d'], [long_field, "x"]]
    assert (
        apply_column_function(spark, lambda line: text.split_fields(line, "|"), lines)
        == expected
    )


def test_null_markers_require_exact_match(spark):
    cases = {
        "": None,
        "NULL": None,
        "#N/A N/A": None,
        "-1.#QNAN": None,
        "none": "none",
        " ": " ",
    }
    assert_parses(spark, text.null_if_missing, cases)


def test_parse_number(spark):
    valid_cases = {
        "1.5": 1.5,
        "\u00a01.5 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+3": 3.0,
        "-2.5E-2": -0.025,
        "1e1": 10.0,
    }
    invalid_inputs = [
        "1,5",
        "1.5f",
        "2d",
        "<0.1",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "1.2.3",
        ".",
    ]
    assert_parses(
        spark,
        parsing.parse_number,
        valid_cases | dict.fromkeys([*invalid_inputs, "1 2", "\x011", "", None]),
    )


def test_parse_whole_number(spark):
    cases = {
        " 0012": 12,
        "12.0": 12,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.5": None,
    }
    assert_parses(spark, parsing.parse_whole_number, cases)


def test_parse_date_requires_valid_timestamp_with_fractional_seconds(spark):
    valid_inputs = ["2016-02-29 00:00:00.0", " 2016-02-29\t 23:59:59.123456\u2003"]
    invalid_inputs = [
        "2015-02-29 00:00:00.0",
        "2016-02-29",
        "2016-02-29 00:00:00",
        "2016-02-29 24:00:00.0",
        "2016-2-29 00:00:00.0",
        "2016-02-29 00:00:00.1234567",
        "0000-01-01 00:00:00.0",
        "00:00.0",
    ]
    assert_parses(
        spark,
        parsing.parse_date,
        dict.fromkeys(valid_inputs, dt.date(2016, 2, 29))
        | dict.fromkeys(invalid_inputs),
    )


def test_licence_validation_and_normalization(spark):
    def parse_licence_key(value):
        return when(parsing.is_licence(value), parsing.licence_key(value))

    cases = {
        " 0002105\u00a0": "2105",
        "000": "",
        "9" * 30: "9" * 30,
        "-1": None,
        "1 2": None,
        "": None,
    }
    assert_parses(spark, parse_licence_key, cases)


def test_round_half_even(spark):
    def round_values(scale, *values):
        return apply_column_function(
            spark,
            lambda value: arithmetic.round_half_even(value, scale),
            values,
            "double",
        )

    assert round_values(0, 2.5, 3.5, -2.5) == [2, 4, -2]
    assert round_values(1, 0.25) == [0.2]
    assert round_values(6, 16.6666665) == [16.666667]


def total(spark, values, partitions=1):
    df = make_df(spark, "value double", zip(values)).repartition(partitions)
    sum_expr = arithmetic.exact_sum(arithmetic.exact(col("value")))
    return df.agg(arithmetic.to_double(sum_expr)).first()[0]


def test_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    values = [rng.randrange(-(10**12), 10**12) / 10**6 for _ in range(3000)]
    expected = float(sum(Decimal(repr(value)) for value in values))
    assert total(spark, values) == total(spark, values, partitions=7) == expected


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], 0.0),
        ([None], 0.0),
        ([1e40, 1.0], 1e40),
        ([1e-20], 1e-20),
        ([math.inf, 1.0], math.inf),
    ],
)
def test_sum_handles_empty_null_and_extreme_inputs(spark, values, expected):
    assert total(spark, values) == expected


def test_rounded_quotient_matches_exact_fractions(spark):
    pairs = [(n / 100, float(d)) for n in range(-120, 120) for d in (1, 2, 3, -7)]
    pairs.append((0.050001, 1.0))
    df = make_df(spark, "n double, d double", [*pairs, (1.0, 0.0)])
    tenths = arithmetic.rounded_quotient(
        *(arithmetic.exact(col(name)) for name in "nd"), 10
    )
    actual = {(n, d): result for n, d, result in df.select("*", tenths).collect()}
    expected = {(n, d): round(Fraction(repr(n)) * 10 / Fraction(d)) for n, d in pairs}
    assert actual == expected | {(1.0, 0.0): None}


def test_digest_depends_on_content_and_duplicates_but_not_order(spark):
    files = {
        1: ["a", "b"],
        2: ["b", "a"],
        3: ["a", "b", "b"],
        4: ["a", "a", "b"],
        5: ["ab", ""],
    }
    df = make_df(
        spark, "id int, value string", [(n, value) for n in files for value in files[n]]
    )
    digests = dict(
        df.groupBy("id").agg(multiset_digest(wide_hash(col("value")))).collect()
    )
    assert digests[1] == digests[2] and len(set(digests.values())) == 4
