"""Compute each job's overall fluid composition, estimating it where it isn't reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, when

from fluidledger.functions.arithmetic import (
    exact,
    exact_sum,
    percent,
    multiply_exact,
    to_double,
)
from fluidledger.functions.filed_numbers import filed_sum
from fluidledger.operators.joins import join_group_summary, collect_salt_mask
from fluidledger.preparation.suppliers import is_carrier
from fluidledger.reports.market import UNKNOWN_UNIT, standardize_unit
from fluidledger.schema import AMOUNT, CAS, JOB_KEYS
from fluidledger.sources.scratch import materialize

_CHEMICAL_KEYS = (*JOB_KEYS, CAS, "ingredient_name_clean")
_REPORTED_SHARE = "concentration_hff"


def compute_fluid_shares(normalized_df: DataFrame) -> DataFrame:
    """Return each chemical's percentage of its job's fluid, as reported or else estimated by mass.

    Mass is derived from positive normalized amounts in a known unit, assuming one kilogram per
    litre. The carrier makes up most of a fluid, so jobs with no carrier mass get no estimates.
    Chemicals without a disclosed CAS are distinguished by name.
    """
    unit, factor = standardize_unit()
    has_mass = (col(AMOUNT) > 0) & (unit != UNKNOWN_UNIT)
    mass = exact_sum(
        when(has_mass, multiply_exact(exact(col(AMOUNT)), factor.cast("decimal(4,0)")))
    )
    chemicals = materialize(
        normalized_df.groupBy(*_CHEMICAL_KEYS).agg(
            F.min("row_no").alias("first_row_no"),
            when(count(_REPORTED_SHARE) > 0, filed_sum(_REPORTED_SHARE)).alias(
                "reported_pct"
            ),
            when(bool_or(has_mass), mass).alias("mass"),
            bool_or(has_mass & is_carrier()).alias("carries"),
        )
    )
    job_mass = when(bool_or("carries"), to_double(exact_sum(col("mass"))))
    jobs = chemicals.groupBy(*JOB_KEYS).agg(
        job_mass.alias("job_kg"), collect_salt_mask("first_row_no")
    )
    mass_kg = to_double(col("mass"))
    estimate = percent(mass_kg, col("job_kg"))
    basis = when(isnotnull("reported_pct"), "REPORTED").when(
        estimate.isNotNull(), "ESTIMATED"
    )
    return join_group_summary(
        chemicals, jobs, JOB_KEYS, "inner", "first_row_no"
    ).select(
        "first_row_no",
        *_CHEMICAL_KEYS,
        "reported_pct",
        mass_kg.alias("mass_kg"),
        estimate.alias("estimated_pct"),
        coalesce("reported_pct", estimate).alias("fluid_pct"),
        basis.alias("basis"),
    )
