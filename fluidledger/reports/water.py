"""Water use reports, computed from all jobs since the well dimension has only a well's first row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, year

from fluidledger.functions.filed_numbers import filed_sum
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.amounts import job_water
from fluidledger.preparation.enrichment import with_operator
from fluidledger.preparation.lookups import Lookups
from fluidledger.schema import JOB_KEYS, OPERATOR


def water_by_operator_year(clean_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate job counts and water use per operator and year, counting each job's volume once."""
    jobs_df = clean_df.groupBy(*JOB_KEYS).agg(
        F.min("row_no").alias("row_no"), job_water().alias("water")
    )
    grouped = with_operator(project_with_barrier(jobs_df), lookups).groupBy(
        col(OPERATOR).alias("operator"), year("start_date").alias("year")
    )
    return grouped.agg(
        count("*").alias("jobs"),
        count("water").alias("jobs_with_water"),
        filed_sum("water").alias("water_m3"),
        try_divide(filed_sum("water"), count("water")).alias("avg_water_m3"),
    ).dropna(subset=["operator", "year"])
