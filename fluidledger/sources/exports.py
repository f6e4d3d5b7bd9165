"""Parse the numbered lines of pipe-delimited exports into rows with the 24 standard columns.

Column positions are resolved from each file's header, so files with different layouts are read in
a single scan and a malformed file does not affect the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from fluidledger.functions.parsing import is_licence
from fluidledger.functions.text import null_if_missing, split_fields, strip
from fluidledger.operators.joins import Lookup, build_lookup, join_lookup
from fluidledger.schema import (
    DELIMITER,
    FIELDS,
    HEADER_LINE,
    HEADER_MARKER,
    LAST_HEADER_LINE,
    TITLES,
    WELL,
)
from fluidledger.sources.lines import read_lines
from fluidledger.sources.scratch import materialize_measured
from fluidledger.sources.tables import is_parquet, read_parquet


def is_header_candidate() -> Column:
    """Return whether a line is near the top of its file and contains the licence column title."""
    return col("line_no").between(0, LAST_HEADER_LINE) & col("line").contains(
        HEADER_MARKER
    )


@cache
def expected_titles() -> Column:
    """Return the expected header titles, in order, as an array literal."""
    return lit(list(TITLES))


class Exports:
    """Parser for any number of export files, given as numbered lines.

    Ingestion requires the header on its expected line. The monitor passes `header_line=None` to
    auto-detect a header that has moved and report on the rows below it.
    """

    def __init__(self, lines: DataFrame, header_line: int | None = HEADER_LINE) -> None:
        self.lines = lines
        self._header_line = header_line

    @cached_property
    def headers(self) -> Lookup:
        """Lookup of header line number, trimmed `titles` and field positions per file with a header."""
        candidates_df = self.lines.filter(is_header_candidate())
        if self._header_line is not None:
            candidates_df = self.lines.filter(col("line_no") == self._header_line)
        raw_headers_df = candidates_df.groupBy("file_id").agg(
            F.min("line_no").cast("int").alias("header_row"),
            regexp_replace(min_by("line", "line_no"), "^\ufeff", "").alias("header"),
        )
        titles = transform(split_fields(col("header"), DELIMITER), strip)
        positions = transform(
            expected_titles(),
            lambda title: (array_position("titles", title) - 1).cast("int"),
        )
        headers_df = raw_headers_df.select(
            "file_id", "header_row", titles.alias("titles")
        )
        return build_lookup(headers_df.withColumn("places", positions))

    def rows(self) -> DataFrame:
        """Return the data rows as `file_id`, `line_no` and 24 untrimmed string columns.

        Only lines with a numeric licence count as data, which excludes blank lines and footers.
        """
        data_df = self._body(self.lines).filter("is_data")
        return data_df.select("file_id", "line_no", *_standard_columns())

    def disclosures(self) -> DataFrame:
        """Return raw disclosures with `file_id`. Footers are kept so that cleaning can count them."""
        non_blank_df = self._body(self.lines).filter(trim("line") != "")
        return non_blank_df.select(
            "file_id", col("line_no").alias("row_no"), *_standard_columns()
        )

    def extra_columns(self) -> DataFrame:
        """Unpivot columns with unexpected or duplicate titles into one row per value.

        `place` is the 1-based column position. Unnamed columns are dropped.
        """
        # Most files have no extra columns, so filter them out before splitting lines.
        extra_headers_df = self.headers.table.filter(size(_extra_titles()) > 0)
        file_lookup = Lookup(extra_headers_df, self.headers.small)
        lines_df = join_lookup(
            self.lines, file_lookup, ["file_id"], "left_semi", place="line_no"
        )
        exploded_df = (
            self._body(lines_df).filter("is_data").select("*", inline(_extra_titles()))
        )
        value = _normalize_nulls(get("fields", col("place") - 1))
        return exploded_df.select(
            "file_id", "line_no", "place", "title", value.alias("value")
        )

    def unexpected_titles(self) -> DataFrame:
        """Return the `extra_columns` titles for each file whose header has a licence column."""
        readable_df = self.headers.table.filter(array_contains("titles", HEADER_MARKER))
        return readable_df.select(
            "file_id", _extra_titles()["title"].alias("unexpected_titles")
        )

    def report(self) -> DataFrame:
        """Return each file's `status`, data row count, dropped line counts and unexpected titles.

        A file with a misplaced or incorrectly delimited header is 'UNREADABLE', and all its
        non-blank lines count as unreadable. In an 'OK' file, a dropped line with multiple fields
        counts as unreadable, and any other non-blank dropped line counts as a footer.
        """
        is_blank = strip(col("line")) == ""
        is_dropped = ~col("is_data")
        is_delimited = size("fields") > 1
        files_df = self.lines.groupBy("file_id").agg(
            count_if(~is_blank).alias("text_lines")
        )
        counts_df = (
            self._body(self.lines)
            .groupBy("file_id")
            .agg(
                count_if("is_data").alias("data_rows"),
                count_if(is_dropped & is_blank).alias("blank_lines"),
                count_if(is_dropped & ~is_blank & ~is_delimited).alias("footer_lines"),
                count_if(is_dropped & is_delimited).alias("unreadable_lines"),
            )
        )
        is_readable = isnotnull("unexpected_titles")

        def get_line_count(name: str, unreadable_default: Column | int = 0) -> Column:
            return (
                when(is_readable, coalesce(name, lit(0)))
                .otherwise(unreadable_default)
                .alias(name)
            )

        file_stats_df = files_df.join(counts_df, "file_id", "left")
        return file_stats_df.join(self.unexpected_titles(), "file_id", "left").select(
            "file_id",
            when(is_readable, "OK").otherwise("UNREADABLE").alias("status"),
            *map(get_line_count, ("data_rows", "blank_lines", "footer_lines")),
            get_line_count("unreadable_lines", col("text_lines")),
            "unexpected_titles",
        )

    def _body(self, lines: DataFrame) -> DataFrame:
        """Return the lines below each header, split into `fields`, with an `is_data` flag."""
        split_df = lines.withColumn("fields", split_fields(col("line"), DELIMITER))
        joined_df = join_lookup(
            split_df, self.headers, ["file_id"], "inner", place="line_no"
        )
        is_data = coalesce(is_licence(_get_field(WELL)), lit(False))
        return joined_df.filter("line_no > header_row").withColumn("is_data", is_data)


@dataclass(frozen=True)
class Source:
    """Raw disclosures, plus the titles and values of any unexpected columns.

    `extra_columns` has `row_no`, `title` and `value`, or is None if there are no such columns.
    """

    rows: DataFrame
    unexpected_titles: list[str]
    extra_columns: DataFrame | None


def open_source(spark: SparkSession, path: str) -> Source:
    """Load a raw Parquet table or a single export file, whose line numbers define the row order."""
    if is_parquet(path):
        disclosures_df, all_columns_df = read_parquet(
            spark, "disclosures", path
        ), spark.read.parquet(path)
        extra_titles = [
            title
            for title in all_columns_df.columns
            if title not in disclosures_df.columns
        ]
        string_columns = [
            col(f"`{title}`").cast("string").alias(title) for title in extra_titles
        ]
        extra_df = (
            all_columns_df.unpivot("row_no", string_columns, "title", "value")
            if extra_titles
            else None
        )
        return Source(disclosures_df, extra_titles, extra_df)
    exports = Exports(read_lines(spark, path))
    data_file_id = when(is_licence(col(WELL)), col("file_id"))
    disclosures_df, file_id_range = materialize_measured(
        exports.disclosures(), first=F.min(data_file_id), last=F.max(data_file_id)
    )
    if file_id_range["first"] is None:
        raise ValueError(
            f"{path} has no data rows below a header on line {HEADER_LINE}"
        )
    if file_id_range["first"] != file_id_range["last"]:
        raise ValueError(
            f"{path} holds several downloads, and each is a full copy of the source"
        )
    _, extra_titles = (
        exports.unexpected_titles()
        .filter(col("file_id") == file_id_range["first"])
        .first()
    )
    extra_df = exports.extra_columns().selectExpr("line_no AS row_no", "title", "value")
    return Source(
        disclosures_df.drop("file_id"), extra_titles, extra_df if extra_titles else None
    )


def read_disclosures(spark: SparkSession, path: str) -> DataFrame:
    """Return only the raw disclosure rows from `open_source`."""
    return open_source(spark, path).rows


def _get_field(name: str) -> Column:
    return get("fields", col("places")[FIELDS.index(name)])


def _normalize_nulls(value: Column) -> Column:
    return null_if_missing(value, " ")


@cache
def _standard_columns() -> tuple[Column, ...]:
    return tuple(_normalize_nulls(_get_field(name)).alias(name) for name in FIELDS)


def _extra_titles() -> Column:
    """Return (place, title) structs for named columns that don't map to a standard field."""
    indexed_titles = transform(
        "titles", lambda title, i: struct((i + 1).alias("place"), title.alias("title"))
    )
    return F.filter(
        indexed_titles,
        lambda entry: (entry.title != "") & ~array_contains("places", entry.place - 1),
    )
