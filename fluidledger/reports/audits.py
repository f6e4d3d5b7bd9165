"""Audits for issues the prepared tables mask: invalid sums, undisclosed chemicals and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, when

from fluidledger.functions.arithmetic import exact_sum, percent, to_double
from fluidledger.functions.filed_numbers import parts_to_double, parts_of, sum_parts
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.amounts import exact_volume, job_water
from fluidledger.preparation.ingredients import is_undisclosed
from fluidledger.schema import (
    CLEAN_COLUMNS,
    CONCENTRATION,
    JOB_KEYS,
    PRODUCT_ENTRY_KEYS,
    PURPOSE,
    SUPPLIER,
    WATER,
    WELL,
    WELL_COLUMNS,
    YEAR,
)
from fluidledger.sources.scratch import materialize

# Attributes the well dimension takes from a well's first row. All its rows should agree on them.
_REPEATED_WELL_COLUMNS = [
    name for name in WELL_COLUMNS if name in CLEAN_COLUMNS and name not in (WELL, WATER)
]


def find_concentration_violations(clean_df: DataFrame, tolerance: int = 1) -> DataFrame:
    """Return product entries whose reported concentrations don't sum to 100 within `tolerance`."""
    entries = clean_df.groupBy(*PRODUCT_ENTRY_KEYS).agg(
        F.min("row_no").alias("first_row_no"),
        count("*").alias("row_count"),
        count(CONCENTRATION).alias("filled"),
        sum_parts(parts_of(CONCENTRATION)).alias("total"),
    )
    total = col("total")
    violation_type = (
        when(col("filled") == 0, "MISSING")
        .when(col("concentration_sum") <= 0, "NOT_POSITIVE")
        .when(parts_to_double(total, minus=100 - tolerance) < 0, "UNDER")
        .when(parts_to_double(total, minus=100 + tolerance) > 0, "OVER")
    )
    flagged_df = entries.withColumn(
        "concentration_sum", parts_to_double(total)
    ).withColumn("problem", violation_type)
    output_columns = (
        "first_row_no",
        *PRODUCT_ENTRY_KEYS,
        "row_count",
        "concentration_sum",
        "problem",
    )
    return project_with_barrier(flagged_df, *output_columns).filter(
        isnotnull("problem")
    )


def undisclosed_shares(normalized_df: DataFrame) -> DataFrame:
    """Summarize additive rows, wells and volume with an undisclosed CAS, per supplier and year."""
    additives = normalized_df.filter(isnotnull(PURPOSE))
    # Disclosed rows are grouped under a null well, so wells can be counted without a distinct.
    subtotals = additives.groupBy(
        col(SUPPLIER).alias("supplier"),
        col(YEAR).alias("year"),
        when(is_undisclosed(), col(WELL)).alias("withholding_well"),
    ).agg(count("*").alias("rows"), exact_volume().alias("part"))
    undisclosed = isnotnull("withholding_well")
    volume = to_double(exact_sum(col("part")))
    undisclosed_volume = to_double(exact_sum(when(undisclosed, col("part"))))
    return (
        subtotals.groupBy("supplier", "year")
        .agg(
            F.sum("rows").alias("additive_rows"),
            F.sum(when(undisclosed, col("rows")).otherwise(0)).alias(
                "undisclosed_rows"
            ),
            count_if(undisclosed).alias("undisclosed_wells"),
            volume.alias("volume"),
            when(volume > 0, percent(undisclosed_volume, volume)).alias(
                "undisclosed_pct"
            ),
        )
        .dropna(subset=["supplier", "year"])
    )


def find_well_conflicts(clean_df: DataFrame) -> DataFrame:
    """Find attributes where a well's later rows conflict with its first, used by the star schema.

    Returns one row per well and attribute with the first value (`shown`), the number of conflicting
    values (`other_values`) and the number of rows that have them (`other_rows`). A later null isn't
    a conflict, but a value after an initial null is. Water is reported on carrier rows only, so
    each row is compared using its job's water volume.
    """
    first_row_no = F.min("row_no").alias("row_no")
    well_variants = materialize(
        clean_df.groupBy(WELL, *_REPEATED_WELL_COLUMNS).agg(
            first_row_no, count("*").alias("rows"), F.max(WATER).alias(WATER)
        )
    )
    jobs = well_variants.groupBy(*JOB_KEYS).agg(
        first_row_no, F.sum("rows").alias("rows"), job_water().alias(WATER)
    )

    def unpivot_attributes(df: DataFrame, attributes: list[str]) -> DataFrame:
        string_columns = [
            col(attribute).cast("string").alias(attribute) for attribute in attributes
        ]
        return df.unpivot(
            [WELL, "row_no", "rows"], string_columns, "attribute", "value"
        )

    value_counts = (
        unpivot_attributes(well_variants, _REPEATED_WELL_COLUMNS)
        .union(unpivot_attributes(jobs, [WATER]))
        .groupBy(WELL, "attribute", "value")
        .agg(
            first_row_no,
            F.sum(when(isnotnull("value"), col("rows")).otherwise(0)).alias("filled"),
        )
    )
    first_value = min_by("value", "row_no")
    conflicts = value_counts.groupBy(WELL, "attribute").agg(
        first_value.alias("shown"),
        (count("value") - first_value.isNotNull().cast("int")).alias("other_values"),
        (F.sum("filled") - min_by("filled", "row_no")).alias("other_rows"),
    )
    return conflicts.filter("other_values > 0")
