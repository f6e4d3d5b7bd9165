"""Baseline profiles for drift detection. The highest-numbered baseline is the active one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    lit,
    localtimestamp,
    max_by,
    rint,
    struct,
    try_divide,
    when,
)

from fluidledger.operators.ranking import with_row_number
from fluidledger.schema import CRITICAL_FIELDS, RAW_TABLE_SCHEMAS
from fluidledger.sources import filesystem
from fluidledger.sources.tables import empty_table, is_parquet

_SCHEMA = f"{RAW_TABLE_SCHEMAS['monitor_baselines']}, file_id bigint"
_RATE_SCALE = 10_000


def load_baselines(spark: SparkSession, path: str | None) -> DataFrame:
    """Load baselines from a JSON Lines directory or a Parquet table.

    Returns an empty DataFrame if the path is None or does not exist.
    """
    if path is None or not filesystem.exists(spark, path):
        return empty_table(spark, _SCHEMA)
    reader = spark.read.schema(_SCHEMA)
    return (
        reader.parquet(path) if is_parquet(path) else reader.json(path, mode="FAILFAST")
    )


def get_latest_baseline(baselines_df: DataFrame) -> Column:
    """Return the latest baseline as a scalar struct, or null if there are no baselines."""
    baseline = struct("file_id", "file_hash", "row_count", "null_rates")
    return baselines_df.agg(max_by(baseline, "baseline_no")).scalar()


def profile_to_baseline() -> Column:
    """Convert a file profile to the `get_latest_baseline` struct, rounding rates to 4 decimals."""
    rates = [
        rint(try_divide(col(f"null_counts.{field}") * _RATE_SCALE, "row_count"))
        / _RATE_SCALE
        for field in CRITICAL_FIELDS
    ]
    null_rates = struct(
        *(rate.alias(field) for rate, field in zip(rates, CRITICAL_FIELDS))
    )
    baseline = struct(
        "file_id", "file_hash", "row_count", null_rates.alias("null_rates")
    )
    return when(isnotnull("header_row"), baseline)


def save_baselines(profiles_df: DataFrame, path: str, source: str) -> DataFrame:
    """Append profiles to a JSON baseline directory, numbered in download order.

    Files without a header are skipped. Returns the newly saved baselines, read back from `path`.
    """
    if is_parquet(path):
        raise ValueError(f"baselines are saved as JSON, but {path} is a Parquet table")
    spark = profiles_df.sparkSession
    last_baseline_no = (
        load_baselines(spark, path).agg(F.max("baseline_no")).first()[0] or 0
    )
    readable_df = profiles_df.filter(isnotnull("header_row")).select(
        "file_id",
        "header_row",
        "column_titles",
        profile_to_baseline().alias("baseline"),
    )
    with_row_number(readable_df, "number", ["file_id"]).select(
        (last_baseline_no + col("number")).alias("baseline_no"),
        localtimestamp().alias("checked_at"),
        format_string("%s (file %d)", lit(source), "file_id").alias("source_file"),
        "header_row",
        "column_titles",
        "baseline.*",
    ).write.json(path, mode="append", ignoreNullFields=False)
    return load_baselines(spark, path).filter(col("baseline_no") > last_baseline_no)
