"""Drift checks, evaluated against a file's profile and its nullable `baseline` struct."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from fluidledger.functions.arithmetic import percent
from fluidledger.schema import CRITICAL_FIELDS, DELIMITER, HEADER_LINE, LAST_HEADER_LINE
from fluidledger.sources.exports import expected_titles

PASSED = "PASSED"

# Row count growth (percent) or a null rate increase (absolute) above these thresholds is reported.
MAX_GROWTH_PCT = 50
MAX_NULL_RATE_INCREASE = 0.05


def column_changes() -> Column:
    """Return an array of (change, title) structs for missing, added and reordered columns."""
    actual = col("column_titles")
    expected = expected_titles()

    def tag_changes(change_type: str, titles: Column) -> Column:
        change = lit(change_type).alias("change")
        return transform(titles, lambda title: struct(change, title.alias("title")))

    actual_order = F.filter(actual, lambda title: array_contains(expected, title))
    expected_order = F.filter(expected, lambda title: array_contains(actual, title))
    return concat(
        tag_changes("COLUMN_MISSING", array_except(expected, actual)),
        tag_changes("COLUMN_ADDED", array_except(actual, expected)),
        tag_changes(
            "COLUMN_ORDER",
            array_compact(array(when(actual_order != expected_order, ""))),
        ),
    )


def row_count_check() -> Column:
    """Return a struct of the row count, baseline row count, percent change and status.

    Each download is a full snapshot, so the row count should never decrease.
    """
    row_count = col("row_count")
    baseline_count = col("baseline.row_count")
    change_pct = when(baseline_count == 0, 0.0).otherwise(
        percent(row_count - baseline_count, baseline_count)
    )
    status = (
        when(baseline_count.isNull(), "NO_BASELINE")
        .when(row_count < baseline_count, "ROW_COUNT_DECREASED")
        .when(change_pct > MAX_GROWTH_PCT, "ROW_COUNT_LARGE_INCREASE")
        .otherwise("OK")
    )
    return struct(
        row_count,
        baseline_count.alias("baseline_rows"),
        change_pct.alias("change_pct"),
        status.alias("status"),
    )


def null_rate_checks() -> Column:
    """Return an array of (column_name, null_rate, baseline_rate, spike) for critical columns.

    Columns with no null rate in the file are omitted.
    """

    def check_field(field: str) -> Column:
        null_rate = try_divide(f"null_counts.{field}", "row_count")
        baseline_rate = col(f"baseline.null_rates.{field}")
        return struct(
            lit(field).alias("column_name"),
            null_rate.alias("null_rate"),
            baseline_rate.alias("baseline_rate"),
            (null_rate - baseline_rate > MAX_NULL_RATE_INCREASE)
            .eqNullSafe(True)
            .alias("spike"),
        )

    return F.filter(
        array(*map(check_field, CRITICAL_FIELDS)),
        lambda check: check["null_rate"].isNotNull(),
    )


def findings(profiles_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per finding, or a single 'PASSED' row for a file with no findings."""
    findings_df = profiles_df.select(
        "file_id", *extra_cols, _all_findings().alias("found")
    )
    passed = array(_build_finding(PASSED, "No drift found."))
    results = when(size("found") > 0, col("found")).otherwise(passed)
    return findings_df.select("file_id", *extra_cols, inline(results)).select(
        "file_id", "check_name", "subject", *extra_cols, "expected", "actual", "message"
    )


@cache
def _all_findings() -> Column:
    """Combine layout and content findings into one array.

    A file without a header cannot be parsed, so only the layout checks apply to it.
    """
    layout_findings = _layout_findings()
    combined = concat(layout_findings, _content_findings())
    return array_compact(
        when(isnull("header_row"), layout_findings).otherwise(combined)
    )


def _layout_findings() -> Column:
    header_row = col("header_row")
    delimiter_missing = _build_finding(
        "DELIMITER", f"The first data line has no '{DELIMITER}'."
    )
    header_missing = _build_finding(
        "HEADER_MISSING", f"Lines 0 to {LAST_HEADER_LINE} hold no header."
    )
    header_moved = _build_finding(
        "HEADER_POSITION", "The header has moved.", "", HEADER_LINE, header_row
    )
    return concat(
        array(
            when(~col("delimiter_ok"), delimiter_missing),
            when(header_row.isNull(), header_missing).when(
                header_row != HEADER_LINE, header_moved
            ),
        ),
        transform(
            "missing_markers",
            lambda marker: _build_finding(
                "PREAMBLE", "The preamble lacks this.", marker
            ),
        ),
    )


def _content_findings() -> Column:
    def build_column_finding(change: Column) -> Column:
        return _build_finding(
            change["change"], "The header differs from the usual one.", change["title"]
        )

    def build_spike_finding(check: Column) -> Column:
        details = (check["column_name"], check["baseline_rate"], check["null_rate"])
        return when(
            check["spike"],
            _build_finding("NULL_RATE_SPIKE", "More values are null.", *details),
        )

    count_check = row_count_check()
    unknown_count = col("unknown_suppliers")
    count_finding = _build_finding(
        count_check["status"],
        "The row count is unusual.",
        "",
        count_check["baseline_rows"],
        count_check["row_count"],
    )
    supplier_finding = _build_finding(
        "UNMATCHED_SUPPLIERS",
        "The supplier map lacks some names.",
        "",
        0,
        unknown_count,
    )
    return concat(
        transform(column_changes(), build_column_finding),
        transform(null_rate_checks(), build_spike_finding),
        array(
            when(count_check["status"].startswith("ROW_COUNT"), count_finding),
            when(unknown_count > 0, supplier_finding),
        ),
    )


def _build_finding(
    check_name: str | Column,
    message: str,
    subject: str | Column = "",
    expected: int | Column | None = None,
    actual: Column | None = None,
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        lit(expected).cast("double").alias("expected"),
        lit(actual).cast("double").alias("actual"),
        lit(message).alias("message"),
    )
