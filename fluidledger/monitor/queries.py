"""Monitoring queries over the downloads stored in a data directory's `export_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from fluidledger.monitor import checks, history, profile
from fluidledger.monitor.baselines import (
    get_latest_baseline,
    load_baselines,
    save_baselines,
)
from fluidledger.monitor.run import check_downloads
from fluidledger.schema import CRITICAL_FIELDS
from fluidledger.sources.exports import Exports
from fluidledger.sources.scratch import scratch_folder
from fluidledger.sources.tables import read_supplier_map, read_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _read_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(_lines(spark, data_dir), header_line=None)


def _profile_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = get_latest_baseline(
        load_baselines(spark, table_path(data_dir, "monitor_baselines"))
    )
    return profile.profile_contents(_read_exports(spark, data_dir)).withColumn(
        "baseline", baseline
    )


def monitor_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all layout, column, row count, null rate and supplier findings for each download."""
    input_tables = ("export_lines", "monitor_baselines", "supplier_map")
    return check_downloads(
        spark, *(table_path(data_dir, name) for name in input_tables)
    ).findings


def check_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each download's delimiter, preamble markers and header position."""
    return profile.profile_layouts(_lines(spark, data_dir)).drop("file_hash")


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added and reordered columns for each download."""
    titles_df = profile.column_titles(_read_exports(spark, data_dir))
    return titles_df.select("file_id", inline(checks.column_changes()))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download's row count to the baseline, flagging a decrease or growth over 50%."""
    profiles_df = _profile_with_baseline(spark, data_dir)
    return profiles_df.withColumn("check", checks.row_count_check()).select(
        "file_id", "check.*"
    )


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null rates of each download's critical columns to the baseline."""
    profiles_df = _profile_with_baseline(spark, data_dir)
    return profiles_df.select("file_id", inline(checks.null_rate_checks()))


def unmatched_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier names in each download that are missing from the supplier map."""
    supplier_map_df = read_supplier_map(spark, table_path(data_dir, "supplier_map"))
    return profile.unknown_suppliers(_read_exports(spark, data_dir), supplier_map_df)


def detect_repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify downloads that duplicate an earlier one, exactly or with rows reordered."""
    return history.repeats(_read_exports(spark, data_dir))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells added, removed or changed between consecutive downloads."""
    return history.find_changed_wells(_read_exports(spark, data_dir))


def save_source_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each download's profile as a JSON baseline and return the reloaded profiles."""
    output = output or f"{scratch_folder(spark, 'baselines')}/json"
    source_path = table_path(data_dir, "export_lines")
    saved_df = save_baselines(
        profile.profiles(_lines(spark, data_dir)), output, source_path
    )
    null_rates = [
        col(f"null_rates.{field}").alias(f"{field}_null_rate")
        for field in CRITICAL_FIELDS
    ]
    return saved_df.select(
        "file_id", "header_row", "column_titles", "row_count", *null_rates, "file_hash"
    )


def export_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download parses, what is kept and dropped, and any extra columns."""
    return Exports(_lines(spark, data_dir)).report()


def export_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside the 24 standard columns, including columns with duplicate titles."""
    return Exports(_lines(spark, data_dir)).extra_columns()
