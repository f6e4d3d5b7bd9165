"""Convert downloads between text files and numbered lines (`file_id`, `line_no`, `line`)."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.sources import filesystem
from fluidledger.sources.scratch import materialize
from fluidledger.sources.tables import is_parquet, read_parquet

# About 128 MB of export text, the most that a single task should write.
LINES_PER_PART = 500_000

_SPLIT_KEYS = ("path", "split_start")
_FILE_ID_PATTERN = r"/file_id=(-?\d+)/"
_PART_FILE_PATTERN = r"/from-line-(\d+)-in-(\d+)-pieces\.txt$"
_FOLDER_OR_ESCAPE_PATTERN = r"^.*/|%[0-9A-Fa-f]{2}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a landed file, all files under a folder, or a Parquet table."""
    if is_parquet(path):
        return read_parquet(spark, "export_lines", path)
    files = list_landed_files(spark, filesystem.require_exists(spark, path))
    return number_lines(scan_text(spark.read, path), empty_files(spark, files))


def list_landed_files(spark: SparkSession, path: str) -> list[str]:
    """List the file URIs under a path, raising ValueError if they mix ordering schemes.

    Sequence numbers, dates in file names and modification times are not mutually comparable.
    """

    def get_ordering_scheme(uri: str) -> str:
        if re.search(_FILE_ID_PATTERN, uri):
            return "by folder"
        # Only a name's first number may vary in length, or 2026-12-1 would precede 2026-11-30.
        masked_name = re.sub("[0-9]", "0", re.sub(_FOLDER_OR_ESCAPE_PATTERN, "", uri))
        template = re.sub("0+", "0", masked_name, count=1)
        return template.rpartition("0")[0].lower() if "0" in template else "by time"

    files = sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())
    examples = list({get_ordering_scheme(uri): uri for uri in files}.values())
    if len(examples) > 1:
        raise ValueError(f"can't tell which is newer, name them alike: {examples[:2]}")
    return files


def empty_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Return the zero-byte files, which produce no rows in a scan. Part files are skipped."""
    non_part_files = (uri for uri in files if not re.search(_PART_FILE_PATTERN, uri))
    return [
        uri
        for uri in non_part_files
        if not filesystem.size_in_bytes(spark, unquote(uri))
    ]


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read LF- or CRLF-terminated UTF-8 lines with their source file and input split metadata."""
    text = make_valid_utf8("value")
    line = when(text.endswith("\r"), regexp_replace(text, r"\r\z", "")).otherwise(text)
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        unix_millis("_metadata.file_modification_time").alias("modified"),
        line.alias("line"),
    )


def number_lines(scanned_df: DataFrame, empty_uris: list[str]) -> DataFrame:
    """Assign a `file_id` and `line_no` to each line from `scan_text`.

    A large file is read by many tasks, so lines are numbered within each split and then offset by
    the line counts of the preceding splits. The scan is materialized in between because a second
    scan might be split differently. Each file in `empty_uris` is represented by one blank line so
    that it still gets validated.

    `file_id` is N for a file in a `file_id=N` folder, falling back to the digits in its name
    (20260326 for `summary_2026-03-26.csv`) and then to its modification time. Raises ValueError if
    two files share an ID or a multipart download is missing parts.
    """
    spark = scanned_df.sparkSession
    if empty_uris:
        blank_rows = [
            (uri, 0, filesystem.modified_millis(spark, unquote(uri)), "")
            for uri in empty_uris
        ]
        scanned_df = scanned_df.union(
            spark.createDataFrame(blank_rows, scanned_df.schema)
        )
    materialized_df = materialize(
        scanned_df.withColumn("serial", monotonically_increasing_id())
    )
    splits = build_lookup(_compute_split_offsets(materialized_df))
    if invalid := splits.table.filter(
        "path != first_path OR missing_pieces > 0"
    ).first():
        if invalid.path != invalid.first_path:
            raise ValueError(
                f"{invalid.first_path} and {invalid.path} are both download {invalid.file_id}"
            )
        raise ValueError(
            f"download {invalid.file_id} lacks {invalid.missing_pieces} of its pieces"
        )
    return join_lookup(
        materialized_df, splits, _SPLIT_KEYS, "inner", place="serial"
    ).select("file_id", (col("serial") + col("shift")).alias("line_no"), "line")


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's `file_id` and the offset (`shift`) from `serial` to line number."""

    def extract_path_number(pattern: str, group: int) -> Column:
        return regexp_extract("path", pattern, group).try_cast("bigint")

    splits = lines.groupBy(*_SPLIT_KEYS, "modified").agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    name_digits = regexp_replace(
        "path", rf"{_FOLDER_OR_ESCAPE_PATTERN}|\D", ""
    ).try_cast("bigint")
    file_id = coalesce(
        extract_path_number(_FILE_ID_PATTERN, 1), name_digits, "modified"
    )
    first_line = coalesce(extract_path_number(_PART_FILE_PATTERN, 1), lit(0))
    file_window = Window.partitionBy("path").orderBy("split_start")
    preceding_lines = F.sum("lines").over(file_window) - col("lines")
    part_count = count_if(col("split_start") == 0).over(Window.partitionBy("file_id"))
    return splits.withColumn("file_id", file_id).select(
        *_SPLIT_KEYS,
        "file_id",
        (first_line + preceding_lines - col("first_serial")).alias("shift"),
        (extract_path_number(_PART_FILE_PATTERN, 2) - part_count).alias(
            "missing_pieces"
        ),
        F.min("path")
        .over(Window.partitionBy("file_id", first_line))
        .alias("first_path"),
    )


def land_lines(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PART
) -> None:
    """Restore archived lines to a folder, as one text file per download under `file_id=N/`.

    Tasks write part files, which the file system then concatenates. If it cannot, the part files
    are kept, with the total part count in their names. Either way, each download's folder is
    published atomically. Lines missing from the archive are written blank to preserve line numbers.
    """
    spark = lines.sparkSession
    line_no = col("line_no")
    staging = filesystem.TemporaryFolder(spark, folder, "_draft")
    partition_columns = ("file_id", "first_line")
    previous_line_no = lag(line_no).over(
        Window.partitionBy(*partition_columns).orderBy(line_no)
    )
    gap_size = (line_no - coalesce(previous_line_no + 1, "first_line")).cast("int")
    (
        lines.withColumn("first_line", line_no - line_no % lines_per_piece)
        .withColumn("text", concat(repeat(lit("\n"), gap_size), "line"))
        .sortWithinPartitions(*partition_columns, line_no)
        .select(*partition_columns, "text")
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
        .text(f"{staging.path}/pieces")
    )
    for download in filesystem.list_folder(spark, f"{staging.path}/pieces"):
        if download.startswith("file_id="):
            merged_folder = _merge_part_files(
                spark, f"{staging.path}/pieces/{download}"
            )
            filesystem.publish(spark, merged_folder, f"{folder}/{download}")
    staging.remove()


def _merge_part_files(spark: SparkSession, folder: str) -> str:
    """Merge one download's part files if possible, and return the folder to publish."""
    starts = sorted(
        int(name.partition("=")[2]) for name in filesystem.list_folder(spark, folder)
    )
    parts = [
        f"{folder}/apart/from-line-{start}-in-{len(starts)}-pieces.txt"
        for start in starts
    ]
    for start, part in zip(starts, parts):
        task_folder = f"{folder}/first_line={start}"
        [name] = (
            name
            for name in filesystem.list_folder(spark, task_folder)
            if name.endswith(".txt")
        )
        filesystem.publish(spark, f"{task_folder}/{name}", part)
    merged_path = parts[0] if len(parts) == 1 else f"{folder}/apart/whole"
    if len(parts) > 1 and not filesystem.concatenate(spark, parts, merged_path):
        return f"{folder}/apart"
    filesystem.publish(spark, merged_path, f"{folder}/whole/export.txt")
    return f"{folder}/whole"
