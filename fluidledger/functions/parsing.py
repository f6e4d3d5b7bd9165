"""Strict parsers for raw string columns. Invalid input becomes null and never raises."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rint,
    substring,
    when,
)

_NUMBER_PATTERN = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}"


def is_licence(text: Column) -> Column:
    """Check that the text is digits with optional padding, ruling out footers and blank lines."""
    return text.rlike(_padded_pattern("[0-9]++"))


def licence_key(text: Column) -> Column:
    """Strip padding and leading zeros from a licence number that passes `is_licence`."""
    return coalesce(regexp_extract(text, "[1-9][0-9]*+", 0), lit(""))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double.

    A plain cast would also accept '1.5f', 'NaN' and hexadecimal. A cheap check rules these out
    for most values, which then skip the more expensive regex.
    """
    has_digit_ends = (
        (text >= "0") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    is_safe_to_cast = has_digit_ends & ~text.startswith("0x") & ~text.startswith("0X")
    number = (
        when(is_safe_to_cast, text)
        .otherwise(_first_group(text, f"({_NUMBER_PATTERN})"))
        .try_cast("double")
    )
    return when(number.between(-sys.float_info.max, sys.float_info.max), number)


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in an int; both ' 0014' and '14.0' parse as 14."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse the date from a valid timestamp like '2019-04-14 09:13:29.167'.

    Fractional seconds are required.
    """
    return _first_group(text, rf"({_DATE_PATTERN})\s++{_TIME_PATTERN}").try_cast("date")


def _padded_pattern(pattern: str) -> str:
    return rf"(?U)^\s*+{pattern}\s*+\z"


def _first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of a full match, ignoring padding, or null if no match."""
    return nullif(regexp_extract(text, _padded_pattern(pattern), 1), lit(""))
