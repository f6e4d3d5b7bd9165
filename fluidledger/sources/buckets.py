"""Read and write bucketed Parquet directories so that downstream joins can avoid a shuffle.

Spark tracks bucketing only in its catalog, so each directory is temporarily registered as an
external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fluidledger.sources.filesystem import qualify_path


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hash-partitioned by `column` into `number` buckets."""

    column: str
    number: int


def write_bucketed(rows: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write a new bucketed directory. Input partitioned to match yields one file per bucket."""
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(bucket_spec.number, bucket_spec.column)
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(rows.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a bucketed directory through the catalog so that Spark can use its partitioning."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY (`{bucket_spec.column}`) INTO {bucket_spec.number} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fluidledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
