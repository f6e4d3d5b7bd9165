"""Named curation queries over a folder of raw tables. None of them modifies the supplier map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluidledger.curation import ingredients, products, suppliers
from fluidledger.preparation.folder import (
    load_folder_lookups,
    read_clean,
    read_with_suppliers,
)
from fluidledger.preparation.queries import canonicalize_suppliers
from fluidledger.sources.scratch import materialize


def suggest_supplier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping for each unmatched supplier name, based on the closest known variant."""
    variants = materialize(canonicalize_suppliers(spark, data_dir))
    return suppliers.find_closest_variants(
        variants, load_folder_lookups(spark, data_dir).suppliers.table
    )


def resolve_supplier_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw supplier name to its final owner through successive acquisitions."""
    variants = canonicalize_suppliers(spark, data_dir)
    return suppliers.resolve_final_owners(
        variants, load_folder_lookups(spark, data_dir).suppliers.table
    )


def suggest_ingredient_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a CAS number and canonical name for each ingredient name reported without a CAS."""
    return ingredients.suggest_cas_numbers(read_clean(spark, data_dir))


def ingredient_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CAS numbers linked by shared names to find synonyms and mistyped numbers."""
    return ingredients.build_synonym_groups(read_clean(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of additive products with nearly the same ingredients."""
    return products.find_similar_pairs(read_with_suppliers(spark, data_dir))


def cas_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List misformatted, mistyped and unparseable CAS values, with corrections where possible."""
    return ingredients.find_invalid_cas_numbers(read_clean(spark, data_dir))
