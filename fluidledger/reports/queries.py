"""Named report queries that run against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluidledger.preparation.folder import (
    load_folder_lookups,
    read_clean,
    read_normalized,
    read_with_suppliers,
)
from fluidledger.preparation.ingredients import with_clean_ingredient
from fluidledger.preparation.queries import canonical_ingredient_by_cas
from fluidledger.preparation.suppliers import with_clean_supplier
from fluidledger.reports import (
    audits,
    composition,
    estimates,
    market,
    production,
    water,
)
from fluidledger.schema import AMOUNT, FORMATION, PRODUCT, PURPOSE, SUPPLIER, UNIT, WELL
from fluidledger.sources.scratch import scratch_folder
from fluidledger.sources.tables import read_table
from fluidledger.star.live import open_star


def _read_amounts_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    supplier_lookup = load_folder_lookups(spark, data_dir).suppliers
    return with_clean_supplier(read_normalized(spark, data_dir), supplier_lookup)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and market share per product across all years."""
    facts_df = open_star(spark, data_dir).facts(PRODUCT, AMOUNT)
    return market.totals_with_share(facts_df, PRODUCT, "product")


def supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and market share per supplier across all years."""
    facts_df = open_star(spark, data_dir).facts(SUPPLIER, AMOUNT)
    return market.totals_with_share(facts_df, SUPPLIER, "supplier")


def supplier_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume per supplier and product across all years."""
    return market.totals_by_supplier_product(
        open_star(spark, data_dir).facts(SUPPLIER, PRODUCT, AMOUNT)
    )


def product_formulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's typical formulation as the mean concentration per ingredient."""
    canonical_names_df = canonical_ingredient_by_cas(spark, data_dir)
    normalized_df = with_clean_ingredient(
        _read_amounts_with_suppliers(spark, data_dir), canonical_names_df
    )
    return market.compute_formulations(normalized_df)


def water_use_by_operator_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return water use per operator and year, counting each job once."""
    clean_df = read_clean(spark, data_dir)
    return water.water_by_operator_year(clean_df, load_folder_lookups(spark, data_dir))


def concentration_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product entries whose reported concentrations don't sum to about 100 percent."""
    return audits.find_concentration_violations(read_clean(spark, data_dir))


def undisclosed_share_by_supplier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undisclosed share of additive ingredients per supplier and year."""
    return audits.undisclosed_shares(_read_amounts_with_suppliers(spark, data_dir))


def approx_wells_per_chemical(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct wells per chemical, by year and overall, from persisted sketches."""
    path = output or scratch_folder(spark, "sketches")
    sketches_df = estimates.store_well_sketches(read_clean(spark, data_dir), path)
    return estimates.estimate_wells_per_chemical(sketches_df)


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate concentration quantiles per chemical and purpose."""
    return estimates.estimate_concentration_quantiles(read_normalized(spark, data_dir))


def purpose_amounts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pumped amount per additive purpose, converted to litres and kilograms."""
    return market.amounts_by_unit(
        open_star(spark, data_dir).facts(PURPOSE, UNIT, AMOUNT)
    )


def well_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts between a well's first row, used by the well dimension, and later rows."""
    return audits.find_well_conflicts(read_clean(spark, data_dir))


def whole_fluid_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chemical's share of its job's total fluid, estimated from amounts if unreported."""
    canonical_names_df = canonical_ingredient_by_cas(spark, data_dir)
    return composition.compute_fluid_shares(
        with_clean_ingredient(read_normalized(spark, data_dir), canonical_names_df)
    )


def link_production_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's recipe and water volume with its well's next 12 months of oil and gas."""
    production_df = read_table(spark, data_dir, "well_production")
    return production.job_outcomes(read_clean(spark, data_dir), production_df)


def compare_recipes_by_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-year production of jobs with and without each purpose, supplier or product.

    Jobs are compared within each formation.
    """
    return production.compare_outcomes_by_usage(
        link_production_volumes(spark, data_dir),
        open_star(spark, data_dir).wells(WELL, FORMATION),
        read_with_suppliers(spark, data_dir),
    )
