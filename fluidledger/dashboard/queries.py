"""Named query entry points, one per dashboard table.

`data_dir` points to a published star schema or a directory of raw tables. `state` defaults to all
wells since 2011.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fluidledger.dashboard import (
    chemicals,
    facets,
    formations,
    overview,
    packages,
    purposes,
    search,
    suppliers,
)
from fluidledger.dashboard.filters import (
    DEFAULT_STATE,
    FilterState,
    FilteredView,
    well_activity,
)
from fluidledger.sources.scratch import scratch_folder
from fluidledger.star.live import open_star

# Saved filters and search terms, used as defaults.
AREA_STATE = FilterState(
    year_min=2012,
    year_max=2024,
    operators=("Orvanth Energy Ltd.", "Quillmarr Resources Inc."),
    centres=("Askerholt", "Brindlemarr"),
    formations=("KELVORN", "MARROWICK"),
)
SUPPLY_STATE = FilterState(
    year_min=2011,
    year_max=2025,
    suppliers=("VANTHORP WELL SERVICES", "ISKARRA PUMPING LTD."),
    purposes=("Friction Reducer", "Gel Splitter"),
)
PACKAGE_STATE = FilterState(formations=("KELVORN",))
FACET_STATE = replace(AREA_STATE, suppliers=SUPPLY_STATE.suppliers)
SAVED_VIEWS = {
    "area": (AREA_STATE, False),
    "supply": (SUPPLY_STATE, False),
    "package": (replace(SUPPLY_STATE, formations=PACKAGE_STATE.formations), True),
}
SAVED_SEARCHES = ("Velmanol", "(2-", "32-74", "Secret", "no such thing")


def _load_view(spark: SparkSession, data_dir: str, state: FilterState) -> FilteredView:
    return FilteredView(open_star(spark, data_dir), state)


def filter_star(
    spark: SparkSession,
    data_dir: str,
    views: Mapping[str, tuple[FilterState, bool]] = SAVED_VIEWS,
) -> DataFrame:
    """Return the row count and volume per well for each named (state, ignore_purposes) pair."""
    return well_activity(open_star(spark, data_dir), views)


def cascading_facets(
    spark: SparkSession, data_dir: str, state: FilterState = FACET_STATE
) -> DataFrame:
    """Return each filter's options, narrowed by the selections in the preceding filters."""
    return facets.facet_choices(open_star(spark, data_dir), state)


def facet_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year filter's bounds and default start year."""
    return facets.year_bounds(open_star(spark, data_dir))


def dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    output: str | None = None,
) -> DataFrame:
    """Write the well count, row count and volume of every filter value, per year and overall."""
    output = output or scratch_folder(spark, "rollup")
    return facets.publish_facet_totals(_load_view(spark, data_dir, state), output)


def overview_kpis(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return total volume and the well, disclosure, operator, chemical, supplier and purpose counts."""
    return overview.headline(_load_view(spark, data_dir, state))


def activity_by_year(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Count wells per start year, in total and with a known formation."""
    return overview.wells_per_year(_load_view(spark, data_dir, state))


def wells_by_operator(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 10 operators by well count."""
    return overview.top_operators(_load_view(spark, data_dir, state))


def wells_by_centre(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """All field centres, ranked by their wells."""
    return overview.centres(_load_view(spark, data_dir, state))


def formation_coverage(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the share of wells with a null formation, overall and by centre and field."""
    return formations.coverage(_load_view(spark, data_dir, state))


def wells_by_formation(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 15 formations by well count."""
    return formations.top_by_wells(_load_view(spark, data_dir, state))


def volume_by_formation(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 15 formations by pumped volume."""
    return formations.top_by_volume(_load_view(spark, data_dir, state))


def formation_top_chemicals(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 10 additive chemicals by volume in wells with a known formation."""
    return formations.top_chemicals(_load_view(spark, data_dir, state))


def formation_top_purposes(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 8 purposes by volume in wells with a known formation."""
    return formations.top_purposes(_load_view(spark, data_dir, state))


def supplier_kpis(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the supplier count, product count and top supplier by volume."""
    return suppliers.headline(_load_view(spark, data_dir, state))


def supplier_market_share(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Rank all suppliers by pumped volume, with their market share."""
    return suppliers.market_share(_load_view(spark, data_dir, state))


def top_suppliers_with_others(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 10 suppliers by volume, plus one row aggregating the rest."""
    return suppliers.top_k_with_others(_load_view(spark, data_dir, state))


def volume_by_product(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 12 products by pumped volume."""
    return suppliers.top_products(_load_view(spark, data_dir, state))


def purpose_kpis(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the additive purpose count, the top purpose and its share of volume."""
    return purposes.headline(_load_view(spark, data_dir, state))


def volume_by_purpose(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Rank all additive purposes by volume and number them alphabetically."""
    return purposes.rank_purposes(_load_view(spark, data_dir, state))


def purpose_trend_top6(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the yearly volume of the top 6 additive purposes."""
    return purposes.yearly_volume_trend(_load_view(spark, data_dir, state))


def purpose_top_chemicals(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    purpose: str | None = None,
) -> DataFrame:
    """Return the top 12 chemicals by volume for one additive purpose."""
    return purposes.top_chemicals(_load_view(spark, data_dir, state), purpose)


def purpose_top_suppliers(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    purpose: str | None = None,
) -> DataFrame:
    """Return the top 10 suppliers by volume for one additive purpose."""
    return purposes.top_suppliers(_load_view(spark, data_dir, state), purpose)


def chemical_kpis(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return counts of chemicals and wells with trade secrets, and the top disclosed chemical."""
    return chemicals.compute_kpis(_load_view(spark, data_dir, state))


def top_chemicals(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 15 additive chemicals by pumped volume."""
    return chemicals.top_chemicals(_load_view(spark, data_dir, state))


def chemical_by_purpose_top8(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the top 8 additive chemicals by volume, broken down by purpose."""
    return chemicals.top_chemicals_by_purpose(_load_view(spark, data_dir, state))


def chemical_search(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    terms: str | Sequence[str] = SAVED_SEARCHES,
    patterns: bool = False,
) -> DataFrame:
    """Return every additive row whose chemical name or CAS number contains a search term."""
    return search.search(_load_view(spark, data_dir, state), terms, patterns)


def chemical_search_kpis(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    terms: str | Sequence[str] = SAVED_SEARCHES,
    patterns: bool = False,
) -> DataFrame:
    """Return each term's first matching name and CAS number, well count and total volume."""
    return search.summarize_hits(
        chemical_search(spark, data_dir, state, terms, patterns)
    )


def chemical_search_breakdown(
    spark: SparkSession,
    data_dir: str,
    state: FilterState = DEFAULT_STATE,
    terms: str | Sequence[str] = SAVED_SEARCHES,
    patterns: bool = False,
) -> DataFrame:
    """Break down each term's volume by purpose and by its top 8 suppliers."""
    return search.breakdown(chemical_search(spark, data_dir, state, terms, patterns))


def package_cards(
    spark: SparkSession, data_dir: str, state: FilterState = PACKAGE_STATE
) -> DataFrame:
    """Return one formation's top 10 suppliers and operators, with product counts and depths."""
    return packages.cards(open_star(spark, data_dir), state)


def package_recipes(
    spark: SparkSession, data_dir: str, state: FilterState = PACKAGE_STATE
) -> DataFrame:
    """Return the products on each package card, with the average amount per well."""
    return packages.recipes(open_star(spark, data_dir), state)


def packages_all_formations(
    spark: SparkSession, data_dir: str, state: FilterState = DEFAULT_STATE
) -> DataFrame:
    """Return the package cards and recipes of every formation."""
    return packages.build_all_packages(open_star(spark, data_dir), state)
