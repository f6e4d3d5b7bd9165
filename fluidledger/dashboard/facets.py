"""Facet values for the dashboard filters, and their precomputed totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
)

from fluidledger.dashboard.filters import (
    DEFAULT_FIRST_YEAR,
    FilterState,
    FilteredView,
    matches,
)
from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.operators.ranking import with_row_number
from fluidledger.schema import (
    CENTRE,
    FORMATION,
    OPERATOR,
    PURPOSE,
    SUPPLIER,
    WELL,
    YEAR,
)
from fluidledger.sources.store import TableStore
from fluidledger.star.model import Star

# Maps each filter column to its facet name, in cascade order.
FACETS = {
    OPERATOR: "operator",
    CENTRE: "centre",
    FORMATION: "formation",
    SUPPLIER: "supplier",
    PURPOSE: "purpose",
}


def year_bounds(star: Star) -> DataFrame:
    """Return the min and max well start years, and the year filter's default lower bound."""
    min_year = F.min(YEAR)
    default_start = when(min_year < DEFAULT_FIRST_YEAR, DEFAULT_FIRST_YEAR).otherwise(
        min_year
    )
    return star.wells(YEAR).agg(
        min_year.alias("year_min"),
        F.max(YEAR).alias("year_max"),
        default_start.alias("default_start"),
    )


def facet_choices(star: Star, state: FilterState) -> DataFrame:
    """Return each facet's sorted values, filtered by upstream selections but not by year."""
    well_filters = {
        OPERATOR: state.operators,
        CENTRE: state.centres,
        FORMATION: state.formations,
    }
    fact_filters = {SUPPLIER: state.suppliers, PURPOSE: state.purposes}
    well_state = replace(state, year_min=None, year_max=None, suppliers=(), purposes=())
    choices = _cascade_facet_values(
        star.wells(*well_filters), well_filters
    ).unionByName(
        _cascade_facet_values(
            FilteredView(star, well_state).facts(*fact_filters), fact_filters
        )
    )
    ranked = with_row_number(
        choices.dropna().distinct(), "position", ["value"], by=["facet"]
    )
    return ranked.withColumn("position", col("position").cast("int"))


def _cascade_facet_values(
    rows: DataFrame, filters: dict[str, Sequence[str]]
) -> DataFrame:
    """Unpivot to (facet, value) in one scan, nulling values whose row fails an upstream filter."""
    exprs, upstream_filters = [], {}
    for column, values in filters.items():
        exprs.append(when(matches(upstream_filters), col(column)).alias(FACETS[column]))
        upstream_filters[column] = values
    return rows.select(*exprs).unpivot(
        [], [FACETS[column] for column in filters], "facet", "value"
    )


def facet_totals(view: FilteredView) -> DataFrame:
    """Aggregate wells, fact rows and volume for each facet value, per year and for 'all' years.

    Each well has one start year, so the yearly totals are additive across years.
    """

    def agg_exprs(well_count: Column) -> list[Column]:
        return [
            well_count.alias("wells"),
            F.sum("fact_rows").alias("fact_rows"),
            exact_sum(col("volume")).alias("volume"),
        ]

    yearly_totals = (
        view.per_well(YEAR, *FACETS)
        .withColumnsRenamed(FACETS)
        .unpivot(
            [WELL, YEAR, "fact_rows", "volume"], list(FACETS.values()), "facet", "value"
        )
        .filter(isnotnull("value"))
        .groupBy("facet", "value", YEAR)
        .agg(*agg_exprs(count_distinct(WELL)))
    )
    periods = array_compact(array(col(YEAR).cast("string"), lit("all")))
    return (
        yearly_totals.withColumn("period", explode(periods))
        .groupBy("facet", "value", "period")
        .agg(*agg_exprs(F.sum("wells")))
        .withColumn("volume", to_double(col("volume")))
    )


def publish_facet_totals(view: FilteredView, path: str) -> DataFrame:
    """Write `facet_totals`, overwriting any previous rollup, and return the stored DataFrame."""
    totals = facet_totals(view)
    store = TableStore(totals.sparkSession, path)
    stored = store.write("dashboard_rollup", totals)
    store.commit()
    return stored
