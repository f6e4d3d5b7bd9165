"""Lossless CSV export and import of the star schema, for reporting tools."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluidledger.schema import STAR_TABLES, build_schema_ddl
from fluidledger.session import run_concurrently
from fluidledger.sources import filesystem
from fluidledger.star.model import Star, StoredStar

# RFC 4180 quoting with whitespace preserved; null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_star_csv(star: Star, folder: str, compress_fact: bool = True) -> None:
    """Write `NAME.csv` folders of part files with headers (`NAME.csv.gz` for a compressed fact).

    All five tables are staged before any is published to `folder`. A previous export is replaced
    so that paths stay stable for reporting tools; it is archived in `_replaced/`, which they skip.
    """
    spark = star.spark
    folder = folder.rstrip("/")
    run_id = uuid.uuid4().hex
    staging = filesystem.TemporaryFolder(spark, folder, "_draft")
    tables = star.tables

    def write_table(name: str) -> None:
        writer = tables[name].select(*STAR_TABLES[name]).write.options(**_CSV_OPTIONS)
        if compress_fact and name == "fact_ingredients":
            writer.csv(f"{staging.path}/{name}.csv.gz", compression="gzip")
        else:
            writer.csv(f"{staging.path}/{name}.csv")

    run_concurrently(spark, *(partial(write_table, name) for name in STAR_TABLES))
    # Archive all old tables before publishing new ones, so that readers never see mixed versions.
    for name in filesystem.list_folder(spark, folder):
        if name.removesuffix(".gz") in (f"{table}.csv" for table in STAR_TABLES):
            filesystem.publish(
                spark, f"{folder}/{name}", f"{folder}/_replaced/{run_id}/{name}"
            )
    for name in filesystem.list_folder(spark, staging.path):
        filesystem.publish(spark, f"{staging.path}/{name}", f"{folder}/{name}")
    staging.remove()


def load_star_csv(spark: SparkSession, folder: str) -> StoredStar:
    """Load an export with fixed types, preferring a table's compressed form if both exist.

    Columns are matched by header name, in any order. A missing column raises ValueError, and the
    read fails if a table's part files have inconsistent headers.
    """
    # By default Spark also reads "" as null. A null sentinel that matches no field prevents that.
    null_sentinel = uuid.uuid4().hex

    def load_table(name: str) -> DataFrame:
        csv_path = f"{folder.rstrip('/')}/{name}.csv"
        path = (
            f"{csv_path}.gz" if filesystem.exists(spark, f"{csv_path}.gz") else csv_path
        )
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
        )
        headers = reader.csv(filesystem.require_exists(spark, path)).columns
        if missing := [column for column in STAR_TABLES[name] if column not in headers]:
            raise ValueError(f"{path} lacks the columns {missing}")
        ddl_columns = (
            header if header in STAR_TABLES[name] else f"`{header}`"
            for header in headers
        )
        df = reader.csv(
            path, build_schema_ddl(ddl_columns), enforceSchema=False, mode="FAILFAST"
        )
        return df.select(*STAR_TABLES[name])

    tables = run_concurrently(
        spark, *(partial(load_table, name) for name in STAR_TABLES)
    )
    return StoredStar(dict(zip(STAR_TABLES, tables)))
