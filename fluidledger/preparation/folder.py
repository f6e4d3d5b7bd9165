"""Load common query inputs from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.cleaning import (
    clean_fields,
    clean_rows,
    filter_valid_licences,
)
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.preparation.suppliers import with_clean_supplier
from fluidledger.sources.tables import read_table


def load_folder_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Return the lookup tables in `data_dir`."""
    return Lookups(spark, LookupPaths.in_folder(data_dir))


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the disclosures."""
    return clean_rows(read_table(spark, data_dir, "disclosures"))


def read_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the disclosures, then add canonical supplier names."""
    supplier_entries = load_folder_lookups(spark, data_dir).suppliers
    return with_clean_supplier(read_clean(spark, data_dir), supplier_entries)


def read_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the disclosures, then add pumped and normalized amounts."""
    return with_amounts(
        filter_valid_licences(read_table(spark, data_dir, "disclosures")),
        finish=clean_fields,
    )
