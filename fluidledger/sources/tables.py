"""Read raw tables and lookup files with fixed schemas, avoiding schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    lit,
    monotonically_increasing_id,
    regexp_count,
)

from fluidledger.schema import RAW_TABLE_SCHEMAS
from fluidledger.sources import filesystem

# Header-to-column mapping for each lookup that lands as a CSV file.
_CSV_TITLES = {
    "supplier_map": {"Variant": "variant", "Canonical": "canonical"},
    "licence_list": {
        "01.Licence Number": "licence_number",
        "02.Company Name": "company_name",
    },
    "field_pools": {
        "Field Code": "field_code",
        "Field Name": "field_name",
        "Production Pool Code": "pool_code",
        "Production Pool Name": "production_pool_name",
        "Geological Pool Name": "geological_pool_name",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def is_parquet(path: str) -> bool:
    """Return whether a path names a Parquet file or folder rather than landed text."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the raw table `name` from a Parquet path."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        filesystem.require_exists(spark, path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `name` from a data folder."""
    return read_parquet(spark, name, table_path(data_dir, name))


def read_lookup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a raw lookup from a Parquet table or from the single file its publisher provides."""
    if is_parquet(path):
        return read_parquet(spark, name, path)
    filesystem.require_exists(spark, path)
    if name == "well_list":
        line = decode(col("value").cast("binary"), "ISO-8859-1")
        return spark.read.text(path).select(_file_order(), line.alias("line"))
    return _read_csv_with_header(spark, path, _CSV_TITLES[name])


def read_supplier_map(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the optional raw supplier map, returning an empty DataFrame if it is missing."""
    if path is None or not filesystem.exists(spark, path):
        return empty_table(spark, RAW_TABLE_SCHEMAS["supplier_map"])
    return read_lookup(spark, "supplier_map", path)


def _read_csv_with_header(
    spark: SparkSession, path: str, column_map: dict[str, str]
) -> DataFrame:
    """Read a CSV file in parallel splits, unless unbalanced quotes indicate multiline records."""
    unbalanced_lines = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    df = spark.read.csv(
        path, header=True, escape='"', multiLine=not unbalanced_lines.isEmpty()
    )
    raw_headers = {header.strip(): header for header in df.columns}
    if missing := [header for header in column_map if header not in raw_headers]:
        raise ValueError(f"{path} lacks the columns {missing}")
    columns = [
        col(f"`{raw_headers[header]}`").alias(column)
        for header, column in column_map.items()
    ]
    return df.select(_file_order(), *columns)


def _file_order() -> Column:
    """Build a `row_no` that increases within a file: split byte offset plus index in the split."""
    index_in_split = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return (col("_metadata.file_block_start") + index_in_split).alias("row_no")
