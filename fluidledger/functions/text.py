"""String column expressions. Whitespace always means Unicode whitespace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from fluidledger.schema import NULL_TOKENS


def _is_printable_ascii(text: Column) -> Column:
    return text.rlike(r"^\p{Print}*+\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, preserving internal whitespace."""
    stripped = regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")
    return when(_is_printable_ascii(text), trim(text)).otherwise(stripped)


def tidy(text: Column) -> Column:
    """Trim the text and collapse each run of internal whitespace to a single space.

    Most values are already normalized, and checking costs half as much as rewriting them.
    """
    is_normalized = _is_printable_ascii(text) & ~text.contains("  ")
    return trim(
        when(is_normalized, text).otherwise(regexp_replace(text, r"(?U)\s+", " "))
    )


def null_if_missing(text: Column, *more_words: str) -> Column:
    """Return null if the text is empty or exactly matches a null token or one of `more_words`."""
    null_tokens = ("", *NULL_TOKENS, *more_words)
    # Referencing the text twice in the condition also triggers subexpression elimination, so
    # Spark evaluates it once, in a separate generated method.
    return when(
        (octet_length(text) > max(map(len, null_tokens))) | ~text.isin(*null_tokens),
        text,
    )


def title_case(text: Column) -> Column:
    """Capitalize the first letter of each run of cased letters, as in "N,N-Dimethyl (2-Ethyl)".

    `initcap` alone treats only spaces as word boundaries.
    """
    prefix = regexp_extract(text, r"^\P{LC}*+", 0)
    words = regexp_extract_all(text, lit(r"\p{LC}++\P{LC}*+"), 0)
    capitalized = transform(
        words, lambda word: concat(initcap(left(word, lit(1))), substr(word, lit(2)))
    )
    return concat(prefix, array_join(capitalized, ""))


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a delimited line into an array of fields.

    Double-quoted fields are unquoted and may contain the delimiter and doubled quotes. Fields
    with malformed quoting are kept verbatim, and backslashes are treated as literals.
    """
    delimiter_pattern = re.escape(delimiter)
    quoted_pattern = r'"[^"]*+(?:""[^"]*+)*+"'

    def unquote(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"^{quoted_pattern}\z")
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(delimiter)),
        lit(f"({quoted_pattern}|[^{delimiter_pattern}]*+){delimiter_pattern}"),
        1,
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, delimiter_pattern)
    )
