"""Control totals for reconciling a stored star after a load or publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.preparation.amounts import exact_volume
from fluidledger.schema import (
    AMOUNT,
    CAS,
    FORMATION,
    OPERATOR,
    PURPOSE,
    SUPPLIER,
    WELL,
    YEAR,
)
from fluidledger.star.model import DIMENSION_KEYS, StoredStar

_COUNTED_DIMENSIONS = {
    "dim_ingredient": "chemicals",
    "dim_supplier": "suppliers",
    "dim_additive_purpose": "purposes",
}


def table_summary(star: StoredStar) -> DataFrame:
    """Count the rows and columns of each table, and the fact rows that join to each dimension."""

    def summarize_table(name: str) -> DataFrame:
        table = star.tables[name]
        matched_count = lit(None).cast("bigint")
        column_count = len(table.columns)
        if name in DIMENSION_KEYS:
            foreign_key, key = DIMENSION_KEYS[name]
            key_counts = star.facts(foreign_key).toDF(key).groupBy(key).count()
            table = table.join(key_counts, key, "left")
            matched_count = coalesce(F.sum("count"), lit(0))
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(column_count).alias("column_count"),
            matched_count.alias("linked_fact_rows"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, star.tables))


def well_totals(star: StoredStar) -> DataFrame:
    """Return each well's operator, formation, year, fact row count, supplier count and volume."""
    by_well_supplier = star.facts(WELL, SUPPLIER, AMOUNT).groupBy(WELL, SUPPLIER)
    totals = (
        by_well_supplier.agg(
            count("*").alias("fact_rows"), exact_volume().alias("volume")
        )
        .groupBy(WELL)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count(SUPPLIER).alias("suppliers"),
            to_double(exact_sum(col("volume"))).alias("volume"),
        )
    )
    wells = star.wells(WELL, OPERATOR, FORMATION, YEAR)
    return wells.join(totals, WELL, "left").fillna(
        0, ["fact_rows", "suppliers", "volume"]
    )


def well_links(star: StoredStar) -> DataFrame:
    """Return each well's fact row count, volume and count of rows referenced per dimension."""
    key_dfs = [
        star.tables[name].select(lit(label).alias("counted"), col(key).alias("key"))
        for name, label in _COUNTED_DIMENSIONS.items()
        for key in DIMENSION_KEYS[name][1:]
    ]
    key_lookup = build_lookup(reduce(DataFrame.unionByName, key_dfs))
    facts = star.facts("row_no", WELL, CAS, SUPPLIER, PURPOSE, AMOUNT)
    foreign_keys = [
        col(DIMENSION_KEYS[name][0]).alias(label)
        for name, label in _COUNTED_DIMENSIONS.items()
    ]
    unpivoted_df = facts.unpivot(["row_no", WELL], foreign_keys, "counted", "key")
    count_columns = list(_COUNTED_DIMENSIONS.values())
    dimension_counts = (
        join_lookup(unpivoted_df, key_lookup, ["counted", "key"], "left_semi")
        .select(WELL, "counted", "key")
        .distinct()
        .groupBy(WELL)
        .agg(*(count_if(col("counted") == name).alias(name) for name in count_columns))
    )
    totals = facts.groupBy(WELL).agg(
        count("*").alias("fact_rows"), to_double(exact_volume()).alias("volume")
    )
    wells = star.wells(WELL, "well_name", OPERATOR, FORMATION, "start_date", YEAR)
    measures = ["fact_rows", *count_columns, "volume"]
    joined_df = wells.join(totals, WELL, "left").join(dimension_counts, WELL, "left")
    return joined_df.select(*wells.columns, *measures).fillna(0, measures)


def supplier_reach(star: StoredStar) -> DataFrame:
    """Return each supplier's volume and counts of fact rows, wells, operators and formations."""
    well_supplier_totals = (
        star.facts(WELL, SUPPLIER, AMOUNT)
        .groupBy(WELL, col(SUPPLIER).alias("supplier_name"))
        .agg(count("*").alias("fact_rows"), exact_volume().alias("volume"))
        .join(star.wells(WELL, OPERATOR, FORMATION), WELL)
    )
    supplier_totals = well_supplier_totals.groupBy("supplier_name").agg(
        F.sum("fact_rows").alias("fact_rows"),
        count("*").alias("wells"),
        count_distinct(OPERATOR).alias("operators"),
        count_distinct(FORMATION).alias("formations"),
        to_double(exact_sum(col("volume"))).alias("volume"),
    )
    return star.tables["dim_supplier"].join(supplier_totals, "supplier_name")
