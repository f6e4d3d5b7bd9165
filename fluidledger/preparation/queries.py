"""Run individual preparation steps and their quality reports on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluidledger.preparation import ingredients, lookups, quality, suppliers
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.folder import (
    load_folder_lookups,
    read_clean,
    read_with_suppliers,
)
from fluidledger.sources.tables import read_table


def clean_disclosure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disclosures with footers dropped, text and keys normalized, and values parsed."""
    return clean_rows(read_table(spark, data_dir, "disclosures"))


def canonicalize_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported supplier variant to its canonical name, flagging unmatched variants."""
    supplier_entries = load_folder_lookups(spark, data_dir).suppliers
    return suppliers.summarize_supplier_variants(
        read_clean(spark, data_dir), supplier_entries
    )


def canonical_ingredient_by_cas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name per disclosed CAS number, with row and variant counts."""
    votes = ingredients.count_name_votes(read_clean(spark, data_dir))
    return ingredients.canonical_names(votes)


def infer_carrier_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each well's most likely carrier fluid supplier, with a confidence level."""
    return suppliers.infer_carrier_suppliers(read_with_suppliers(spark, data_dir))


def read_well_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one field and pool code pair per UWI in the well register."""
    return lookups.well_codes(read_table(spark, data_dir, "well_list"))


def read_field_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one set of field, pool and formation names per code pair."""
    return lookups.pool_names(read_table(spark, data_dir, "field_pools"))


def read_licence_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one operator per normalized licence number."""
    return lookups.licence_holders(read_table(spark, data_dir, "licence_list"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of what cleaning dropped, matched, renamed and inferred."""
    raw_df = read_table(spark, data_dir, "disclosures")
    return quality.ingest_report(raw_df, load_folder_lookups(spark, data_dir).suppliers)


def normalize_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null, null, zero and unparseable values in the six measures."""
    return quality.measure_report(read_table(spark, data_dir, "disclosures"))


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and percentage of rows matched by each enrichment lookup."""
    clean_df = read_clean(spark, data_dir)
    return quality.match_report(clean_df, load_folder_lookups(spark, data_dir))
