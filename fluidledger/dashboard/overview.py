"""Overview page: KPIs and well counts by year, operator and field centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from fluidledger.dashboard.filters import FilteredView
from fluidledger.dashboard.rankings import rank_by_well_count
from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.schema import CAS, CENTRE, FORMATION, OPERATOR, PURPOSE, SUPPLIER, YEAR


def headline(view: FilteredView) -> DataFrame:
    """Return one row of KPIs: well, disclosure and volume totals, plus distinct counts.

    Distinct counts cover operators, chemicals, suppliers and purposes. Wells and facts are
    pre-aggregated separately, then unioned for a single final aggregation.
    """
    well_lookup = view.kept_wells(OPERATOR)
    operator_counts = well_lookup.table.groupBy(OPERATOR).agg(count("*").alias("wells"))
    fact_totals = (
        view.per_well(CAS, SUPPLIER, PURPOSE, kept=well_lookup)
        .groupBy(CAS, SUPPLIER, PURPOSE)
        .agg(
            F.sum("fact_rows").alias("disclosures"),
            exact_sum(col("volume")).alias("volume"),
        )
    )
    return fact_totals.unionByName(operator_counts, allowMissingColumns=True).agg(
        coalesce(F.sum("wells"), lit(0)).alias("wells"),
        coalesce(F.sum("disclosures"), lit(0)).alias("disclosures"),
        to_double(exact_sum(col("volume"))).alias("volume"),
        count_distinct(OPERATOR).alias("operators"),
        count_distinct(CAS).alias("chemicals"),
        count_distinct(SUPPLIER).alias("suppliers"),
        count_distinct(PURPOSE).alias("purposes"),
    )


def wells_per_year(view: FilteredView) -> DataFrame:
    """Count wells per start year, in total and with a known formation."""
    by_year = (
        view.wells(YEAR, FORMATION)
        .filter(isnotnull(YEAR))
        .groupBy(col(YEAR).alias("year"))
    )
    return by_year.agg(
        count("*").alias("wells"), count(FORMATION).alias("formation_wells")
    )


def top_operators(view: FilteredView, k: int = 10) -> DataFrame:
    """Return the top `k` operators by well count."""
    return rank_by_well_count(view, OPERATOR, "operator", k)


def centres(view: FilteredView) -> DataFrame:
    """All field centres, ranked by their wells."""
    return rank_by_well_count(view, CENTRE, "centre")
