"""Row-level cleaning. It requires no shuffle, so it works for both batch and streaming input."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from fluidledger.functions.parsing import (
    is_licence,
    licence_key,
    parse_date,
    parse_number,
    parse_whole_number,
)
from fluidledger.functions.text import null_if_missing, tidy
from fluidledger.schema import (
    DATE_FIELDS,
    DOUBLE_FIELDS,
    FIELDS,
    UPPER_CASE_FIELDS,
    WELL,
    INTEGER_FIELDS,
    YEAR,
)


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Drop footers, normalize the licence key and text fields, and parse dates and numbers.

    No row is dropped for data quality reasons: unparseable values become null.
    """
    return clean_fields(filter_valid_licences(raw_df))


def filter_valid_licences(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a numeric licence and normalize it, leaving other columns unchanged."""
    licence = col(WELL)
    return raw_df.filter(is_licence(licence)).withColumn(WELL, licence_key(licence))


def clean_fields(keyed: DataFrame) -> DataFrame:
    """Clean the export fields that are present and append any extra columns unchanged."""
    fields = [field for field in FIELDS if field in keyed.columns and field != WELL]
    extra_columns = [
        column for column in keyed.columns if column not in ("row_no", *FIELDS)
    ]
    clean_df = keyed.select("row_no", WELL, *map(_clean_field, fields), *extra_columns)
    if "start_date" not in fields:
        return clean_df
    date_parts = (f"year(start_date) AS {YEAR}", "month(start_date) AS start_month")
    return clean_df.selectExpr("row_no", WELL, *fields, *date_parts, *extra_columns)


@cache
def _clean_field(field: str) -> Column:
    value = col(field)
    if field in DATE_FIELDS:
        return parse_date(value).alias(field)
    if field in DOUBLE_FIELDS:
        return parse_number(value).alias(field)
    if field in INTEGER_FIELDS:
        return parse_whole_number(value).alias(field)
    text = null_if_missing(tidy(value))
    return (upper(text) if field in UPPER_CASE_FIELDS else text).alias(field)
