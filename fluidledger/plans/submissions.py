"""Maintain a table of clean rows that holds only the latest submission of each job.

Versions are ordered by filing date, then delivery date, with nulls first in each. A newer version
replaces all of a job's rows and an older or equal one is ignored, so merges are idempotent and
deliveries can be applied in any order.

The table is stored in layers (see `sources.layers`). A merge shuffles and writes only the incoming
rows, and reads only four columns of the base layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fluidledger.operators.joins import (
    Lookup,
    build_lookup,
    join_lookup,
    join_null_safe,
)
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.schema import CLEAN_COLUMNS, JOB_KEYS, WELL
from fluidledger.sources.layers import COMPACTION_THRESHOLD, read_layered, upsert_groups
from fluidledger.sources.scratch import materialize, materialize_measured
from fluidledger.sources.store import TableStore

TABLE = "submissions"
VERSION_COLUMNS = ("last_submission_date", "delivered_on")

# File order across both origins: 'base' sorts before 'update'.
ROW_ORDER = ("origin", "row_no")

# Filters on up to this many wells are pushed down so Parquet can skip non-matching row groups.
_MAX_PUSHDOWN_WELLS = 100


def initialize_submissions(disclosures: DataFrame, path: str) -> None:
    """Clean a full export's raw rows, and write them as the target table for later merges."""
    store = TableStore(disclosures.sparkSession, path)
    write_base(store, disclosures)
    store.commit()


def merge_deliveries(
    updates: DataFrame, path: str, compaction_threshold: float = COMPACTION_THRESHOLD
) -> None:
    """Merge the raw rows of complete deliveries into the stored table."""
    store = TableStore(updates.sparkSession, path)
    if (
        upserts_df := select_rows_to_upsert(*load_incoming_and_existing(store, updates))
    ) is not None:
        upsert_groups(store, TABLE, upserts_df, JOB_KEYS, compaction_threshold)
        store.commit()


def read_submissions(store: TableStore, wells: Lookup | None = None) -> DataFrame:
    """Read the clean rows with their `origin` and `delivered_on`, optionally filtered to `wells`."""
    if wells is None:
        return read_layered(store, TABLE, JOB_KEYS)
    well_ids = [
        well for (well,) in wells.table.select(WELL).head(_MAX_PUSHDOWN_WELLS + 1)
    ]

    def filter_to_wells(rows: DataFrame) -> DataFrame:
        if len(well_ids) <= _MAX_PUSHDOWN_WELLS:
            return rows.filter(col(WELL).isin(well_ids))
        return join_lookup(rows, wells, [WELL], "left_semi")

    return read_layered(store, TABLE, JOB_KEYS, filter_to_wells)


def write_base(store: TableStore, disclosures: DataFrame) -> None:
    """Reset the store and write each job's latest submission, without committing.

    Deduplication is needed because even a full export contains two versions of a few jobs.
    """
    filing_keys = (*JOB_KEYS, "last_submission_date")
    latest_date = F.max("last_submission_date").over(Window.partitionBy(*JOB_KEYS))
    # A job's rows repeat the same three raw values, so clean each distinct combination only once.
    filings = clean_rows(
        disclosures.groupBy(*filing_keys).agg(F.min("row_no").alias("row_no"))
    )
    versions = filings.select(*filing_keys).distinct().withColumn("newest", latest_date)
    outdated_versions = versions.filter("NOT (last_submission_date <=> newest)").drop(
        "newest"
    )
    rows = join_lookup(
        clean_rows(disclosures), outdated_versions, filing_keys, "left_anti"
    )
    store.start_over()
    store.write(TABLE, _with_delivery_metadata(rows, "base", lit(None).cast("date")))


def load_incoming_and_existing(
    store: TableStore, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned, materialized incoming rows and the existing rows for the same wells."""
    incoming_df = materialize(
        _with_delivery_metadata(clean_rows(updates), "update", col("delivered_on"))
    )
    return incoming_df, read_submissions(
        store, build_lookup(incoming_df.select(WELL).distinct())
    )


def select_rows_to_upsert(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame | None:
    """Return the materialized incoming rows of new jobs and newer versions, or None if empty."""
    latest_version = F.max(struct(*VERSION_COLUMNS))
    incoming_versions = incoming_df.groupBy(*JOB_KEYS).agg(
        latest_version.alias("offered")
    )
    existing_versions = existing_df.groupBy(*JOB_KEYS).agg(latest_version.alias("held"))
    joined_df = join_null_safe(incoming_versions, existing_versions, JOB_KEYS, "left")
    newer_versions = joined_df.filter("held IS NULL OR offered > held").select(
        *JOB_KEYS, "offered.*"
    )
    upserts_df = join_lookup(
        incoming_df, newer_versions, [*JOB_KEYS, *VERSION_COLUMNS], "left_semi"
    )
    upserts_df, metrics = materialize_measured(upserts_df, rows=count("*"))
    return upserts_df if metrics["rows"] else None


def _with_delivery_metadata(
    clean_df: DataFrame, origin: str, delivered_on: Column
) -> DataFrame:
    return clean_df.select(
        lit(origin).alias("origin"), *CLEAN_COLUMNS, delivered_on.alias("delivered_on")
    )
