"""Market reports: volumes and market share by supplier and product, and product formulations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, lower, try_divide, when

from fluidledger.functions.arithmetic import (
    exact,
    exact_sum,
    percent,
    multiply_exact,
    to_double,
)
from fluidledger.preparation.amounts import exact_volume
from fluidledger.schema import CAS, PRODUCT, PURPOSE, SUPPLIER, UNIT
from fluidledger.sources.scratch import materialize

UNKNOWN_UNIT = "unknown"

_FORMULATION_KEYS = (PRODUCT, SUPPLIER, UNIT, PURPOSE, "ingredient_name_clean", CAS)

# Maps (standard unit, conversion factor) to the lowercased unit spellings in the source data.
_UNIT_CONVERSIONS = {
    ("litres", 1): ("litres", "liters", "l"),
    ("litres", 1000): ("m3", "m³"),
    ("kg", 1): ("kg",),
    ("kg", 1000): ("metric tonnes", "tonnes", "t"),
}


def standardize_unit() -> tuple[Column, Column]:
    """Return the standard unit ('litres', 'kg' or UNKNOWN_UNIT) and integer conversion factor."""
    raw_unit = lower(UNIT)
    unit, factor = lit(UNKNOWN_UNIT), lit(1)
    for (standard_unit, multiplier), aliases in _UNIT_CONVERSIONS.items():
        unit = when(raw_unit.isin(*aliases), standard_unit).otherwise(unit)
        factor = when(raw_unit.isin(*aliases), multiplier).otherwise(factor)
    return unit, factor


def totals_with_share(facts_df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the volume and percentage share per non-null value of `column`, renamed to `alias`."""
    volumes_df = facts_df.groupBy(col(column).alias(alias)).agg(
        exact_volume().alias("volume")
    )
    totals_df = materialize(volumes_df.filter(isnotnull(alias)))
    market_total = totals_df.agg(to_double(exact_sum(col("volume")))).scalar()
    volume = to_double(col("volume"))
    return totals_df.select(
        alias, volume.alias("volume"), percent(volume, market_total).alias("share_pct")
    )


def totals_by_supplier_product(facts_df: DataFrame) -> DataFrame:
    """Return the total volume per supplier and product."""
    grouped = facts_df.groupBy(
        col(SUPPLIER).alias("supplier"), col(PRODUCT).alias("product")
    )
    totals_df = grouped.agg(to_double(exact_volume()).alias("volume"))
    return totals_df.dropna(subset=["supplier", "product"])


def compute_formulations(normalized_df: DataFrame) -> DataFrame:
    """Compute the mean normalized concentration of each ingredient in each additive product."""
    concentration = col("normalized_concentration")
    mean = try_divide(to_double(exact_sum(exact(concentration))), count(concentration))
    means_df = normalized_df.groupBy(*_FORMULATION_KEYS).agg(
        mean.alias("normalized_concentration")
    )
    return means_df.dropna(subset=_FORMULATION_KEYS)


def amounts_by_unit(facts_df: DataFrame) -> DataFrame:
    """Sum pumped amounts per purpose in litres and kilograms, grouping other units as 'unknown'.

    Volumes in other reports sum the reported values without unit conversion.
    """
    unit, factor = standardize_unit()
    reported_df = facts_df.groupBy(PURPOSE, UNIT).agg(
        count("*").alias("rows"), exact_volume().alias("filed")
    )
    converted_amount = multiply_exact(col("filed"), factor)
    return (
        reported_df.filter(isnotnull(PURPOSE))
        .groupBy(col(PURPOSE).alias("purpose"), unit.alias("unit"))
        .agg(
            F.sum("rows").alias("fact_rows"),
            to_double(exact_sum(converted_amount)).alias("amount"),
        )
    )
