"""Data profiling for downloads. All metrics are additive, so a file is profiled in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from fluidledger.functions.hashing import multiset_digest, wide_hash
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.lookups import normalize_supplier_name
from fluidledger.schema import (
    CRITICAL_FIELDS,
    DELIMITER,
    RAW_SUPPLIER,
    HEADER_LINE,
    PREAMBLE_MARKERS,
    TITLES,
)
from fluidledger.sources.exports import Exports, is_header_candidate

_TITLE_BY_FIELD = {field: title for title, field in TITLES.items()}


def profile_layouts(lines_df: DataFrame) -> DataFrame:
    """Profile each file's delimiter, preamble and header position, and hash its lines in order."""
    line_no, line = col("line_no"), col("line")
    in_preamble = line_no.between(0, HEADER_LINE - 1)
    missing_markers = [
        when(~bool_or(in_preamble & line.contains(marker)), marker)
        for marker in PREAMBLE_MARKERS
    ]
    layouts_df = lines_df.groupBy("file_id").agg(
        count("*").alias("line_count"),
        bool_or((line_no == HEADER_LINE + 1) & line.contains(DELIMITER)).alias(
            "delimiter_ok"
        ),
        array_compact(array(*missing_markers)).alias("missing_markers"),
        F.min(when(is_header_candidate(), line_no)).cast("int").alias("header_row"),
        multiset_digest(wide_hash(line_no, line)).alias("file_hash"),
    )
    return layouts_df.withColumn(
        "layout_ok",
        col("delimiter_ok")
        & (size("missing_markers") == 0)
        & col("header_row").eqNullSafe(HEADER_LINE),
    )


def column_titles(exports: Exports) -> DataFrame:
    """Return the non-empty column titles, in order, for each file with a header."""
    return exports.headers.table.select(
        "file_id", array_remove("titles", "").alias("column_titles")
    )


def unknown_suppliers(exports: Exports, supplier_map_df: DataFrame) -> DataFrame:
    """Return the supplier names missing from the raw supplier map, with row counts per file."""
    unknown_df = _count_suppliers(exports, supplier_map_df).filter("is_unknown")
    return unknown_df.select("file_id", "supplier_name", "row_count")


def profile_contents(
    exports: Exports, supplier_map_df: DataFrame | None = None
) -> DataFrame:
    """Profile the titles, `row_count` and critical-column `null_counts` of each file with a header.

    A null count is null if the column is missing or the file has no rows. If a supplier map is
    given, `unknown_suppliers` is counted in the same scan.
    """
    if supplier_map_df is None:
        totals_df = exports.rows().groupBy("file_id").agg(*_row_counters())
    else:
        totals_df = (
            _count_suppliers(exports, supplier_map_df)
            .groupBy("file_id")
            .agg(
                *(
                    F.sum(count_col).alias(count_col)
                    for count_col in ("row_count", *CRITICAL_FIELDS)
                ),
                count_if("is_unknown").alias("unknown_suppliers"),
            )
        )
    null_counts = [
        when(array_contains("column_titles", _TITLE_BY_FIELD[field]), col(field)).alias(
            field
        )
        for field in CRITICAL_FIELDS
    ]
    profiles_df = (
        column_titles(exports)
        .join(totals_df, "file_id", "left")
        .fillna(0, ["row_count"])
    )
    return profiles_df.withColumn("null_counts", struct(*null_counts)).drop(
        *CRITICAL_FIELDS
    )


def profiles(
    lines_df: DataFrame, supplier_map_df: DataFrame | None = None
) -> DataFrame:
    """Profile each file's layout, and its contents if a header is found near the top."""
    exports = Exports(lines_df, header_line=None)
    return profile_layouts(lines_df).join(
        profile_contents(exports, supplier_map_df), "file_id", "left"
    )


def _row_counters() -> list[Column]:
    null_counts = [count_if(isnull(field)).alias(field) for field in CRITICAL_FIELDS]
    return [count("*").alias("row_count"), *null_counts]


def _count_suppliers(exports: Exports, supplier_map_df: DataFrame) -> DataFrame:
    normalized_names = array(
        *(normalize_supplier_name(col(column)) for column in ("variant", "canonical"))
    )
    known_df = supplier_map_df.select(
        explode(normalized_names).alias("known_name")
    ).distinct()
    supplier_name = normalize_supplier_name(col(RAW_SUPPLIER)).alias("supplier_name")
    counts_df = project_with_barrier(
        exports.rows().groupBy("file_id", supplier_name).agg(*_row_counters())
    )
    return counts_df.join(
        known_df, col("supplier_name") == col("known_name"), "left"
    ).withColumn("is_unknown", isnotnull("supplier_name") & isnull("known_name"))
