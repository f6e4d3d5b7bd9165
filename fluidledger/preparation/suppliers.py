"""Canonicalize supplier names and infer the carrier fluid supplier, which filings omit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from fluidledger.operators.grouping import most_frequent
from fluidledger.operators.joins import (
    KEY_ROW_COUNT,
    Lookup,
    build_lookup,
    build_skew_aware_lookup,
    join_lookup,
)
from fluidledger.operators.tallies import count_rows
from fluidledger.schema import (
    CARRIER_COLUMNS,
    CARRIER_FLUID,
    RAW_SUPPLIER,
    SUPPLIER,
    SUPPLIER_COLUMNS,
    UNMATCHED,
    WELL,
)


def with_clean_supplier(
    rows: DataFrame, supplier_entries: DataFrame | Lookup
) -> DataFrame:
    """Add the canonical supplier. Names missing from the map are kept and flagged 'UNMATCHED'.

    The map is applied once. `curation.suppliers.resolve_final_owners` resolves acquisition chains.
    """
    raw_supplier = col(RAW_SUPPLIER)
    canonical = col("canonical")
    joined_df = join_lookup(
        rows.withColumn("variant", raw_supplier), supplier_entries, ["variant"]
    )
    return joined_df.withColumns(
        {
            SUPPLIER: coalesce(canonical, raw_supplier),
            "supplier_flag": when(
                raw_supplier.isNotNull() & canonical.isNull(), UNMATCHED
            ),
        }
    ).drop("variant", "canonical")


def summarize_supplier_variants(
    clean_df: DataFrame, supplier_entries: DataFrame | Lookup
) -> DataFrame:
    """Return each reported supplier variant with its canonical name, flag and row count."""
    variants = clean_df.groupBy(RAW_SUPPLIER).agg(
        count_rows(clean_df, isnotnull(RAW_SUPPLIER)).alias("row_count"),
        F.min("row_no").alias("row_no"),
    )
    mapped_variants = with_clean_supplier(
        variants.filter("row_count > 0"), supplier_entries
    )
    return mapped_variants.select(RAW_SUPPLIER, *SUPPLIER_COLUMNS, "row_count")


def is_carrier() -> Column:
    """Return whether a row describes the carrier fluid; false if the component type is null."""
    return col("component_type").eqNullSafe(CARRIER_FLUID)


def infer_carrier_suppliers(rows: DataFrame) -> DataFrame:
    """For each well with carrier rows, return the most frequent supplier on its non-carrier rows.

    Confidence is 'HIGH' if those rows have one distinct supplier and 'LOW' if they have several.
    """
    return _votes_by_well(rows).filter("carrier_rows > 0").drop(KEY_ROW_COUNT)


def build_carrier_lookup(rows: DataFrame) -> Lookup:
    """Build the `infer_carrier_suppliers` result as a lookup that also reports skew by well."""
    has_carrier = col("carrier_rows") > 0
    return build_skew_aware_lookup(
        _votes_by_well(rows), has_carrier, [WELL, *CARRIER_COLUMNS]
    )


def _votes_by_well(rows: DataFrame) -> DataFrame:
    vote_counts = rows.groupBy(
        WELL, when(~is_carrier(), col(SUPPLIER)).alias("candidate")
    ).agg(
        count_rows(rows).alias("votes"),
        count_rows(rows, is_carrier()).alias("carrier_rows"),
    )
    supplier_column, confidence_column = CARRIER_COLUMNS
    supplier_count = count("candidate")
    return vote_counts.groupBy(WELL).agg(
        F.sum("votes").alias(KEY_ROW_COUNT),
        F.sum("carrier_rows").alias("carrier_rows"),
        supplier_count.alias("suppliers"),
        most_frequent("candidate", "votes").alias(supplier_column),
        when(supplier_count == 1, "HIGH")
        .when(supplier_count > 1, "LOW")
        .alias(confidence_column),
    )


def with_carrier_supplier(
    rows: DataFrame, carrier_lookup: DataFrame | Lookup, by_well: bool = False
) -> DataFrame:
    """Add the result of `infer_carrier_suppliers` to the carrier rows.

    Carrier rows are a few percent of the table, so if the join needs a shuffle, the table is read
    twice and only those rows are shuffled. Rows already partitioned `by_well` aren't reshuffled.
    """
    carrier_lookup = build_lookup(carrier_lookup)
    carrier_values = [
        when(is_carrier(), col(column)).alias(column) for column in CARRIER_COLUMNS
    ]
    if carrier_lookup.small:
        return join_lookup(rows, carrier_lookup, [WELL]).select(
            *rows.columns, *carrier_values
        )
    if by_well:
        joined_df = rows.join(carrier_lookup.table.hint("merge"), WELL, "left")
        return joined_df.select(*rows.columns, *carrier_values)
    carrier_rows = rows.filter(is_carrier())
    non_carrier_rows = rows.filter(~is_carrier())
    joined_df = join_lookup(carrier_rows, carrier_lookup, [WELL]).select(
        *rows.columns, *carrier_values
    )
    return joined_df.unionByName(non_carrier_rows, allowMissingColumns=True)
