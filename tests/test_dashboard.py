"""Tests for dashboard filter states, options and edge cases on a small star schema."""

from __future__ import annotations

import pytest

from fluidledger.dashboard import (
    facets,
    overview,
    packages,
    purposes,
    search,
    suppliers,
)
from fluidledger.dashboard.filters import FilterState, FilteredView
from fluidledger.schema import (
    AMOUNT,
    CAS,
    CENTRE,
    DEPTH,
    FORMATION,
    OPERATOR,
    PRODUCT,
    PURPOSE,
    STAR_TABLES,
    SUPPLIER,
    WELL,
    YEAR,
    build_schema_ddl,
)
from fluidledger.star.model import StoredStar
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows

WELLS = [
    ("1", 2015, "Op A", "North", "KELVORN", 1000.0),
    ("2", 2020, "Op A", "South", "KELVORN", None),
    ("3", 2009, "Op B", "North", None, 500.0),
    ("4", None, None, "West", "OTHER", None),
]
FACTS = [
    ("1", "S1", "Gel", "P1", "50-00-0", 0.5),
    ("2", "S1", "Acid", "P2", "64-19-7", 0.7),
    ("2", "S2", None, "Sand", "50-00-0", 90.0),
    ("3", "S2", "Gel", "P1", "50-00-0", 7.0),
]


def build_star(spark, fact_rows):
    def make_table(columns, rows):
        return make_df(spark, build_schema_ddl(columns), rows)

    ingredient_rows = [
        ("50-00-0", "methanal (aq)", None, "Methanal (Aq)"),
        ("64-19-7", None, None, None),
    ]
    fact_columns = ("row_no", WELL, SUPPLIER, PURPOSE, PRODUCT, CAS, AMOUNT)
    return StoredStar(
        {
            "dim_well": make_table(
                (WELL, YEAR, OPERATOR, CENTRE, FORMATION, DEPTH), WELLS
            ),
            "fact_ingredients": make_table(
                fact_columns, [(n, *row) for n, row in enumerate(fact_rows)]
            ),
            "dim_ingredient": make_table(
                STAR_TABLES["dim_ingredient"], ingredient_rows
            ),
        }
    )


@pytest.fixture(scope="module")
def star(spark):
    return build_star(spark, FACTS)


@pytest.mark.parametrize(
    ("state", "ignore_purposes", "wells", "facts"),
    [
        (FilterState(), False, "12", [0, 1, 2]),
        (FilterState(year_min=None), False, "1234", [0, 1, 2, 3]),
        (
            FilterState(2009, 2015, centres=["North"], operators=["Op B"]),
            False,
            "3",
            [3],
        ),
        (FilterState(suppliers=["S1"], purposes=["Acid"]), False, "12", [1]),
        (FilterState(suppliers=["S1"], purposes=["Acid"]), True, "12", [0, 1]),
        (FilterState(formations=["kelvorn"]), False, "", []),
    ],
)
def test_view_filters_wells_and_facts(star, state, ignore_purposes, wells, facts):
    view = FilteredView(star, state, ignore_purposes)
    assert collect_sorted_rows(view.wells(WELL)) == list(zip(wells))
    assert collect_sorted_rows(view.facts("row_no")) == list(zip(facts))


def test_filter_selection_rejects_bare_string():
    with pytest.raises(TypeError):
        FilterState(formations="KELVORN")


def test_supplier_filter_does_not_drop_wells(star):
    headline_df = overview.headline(
        FilteredView(star, FilterState(suppliers=["Nobody"]))
    )
    assert collect_sorted_rows(headline_df) == [(2, 0, 0.0, 1, 0, 0, 0)]


def test_selection_filters_only_downstream_facets(star):
    choices = collect_sorted_rows(
        facets.facet_choices(star, FilterState(centres=["North"], suppliers=["S2"]))
    )
    choices_by_facet = {
        name: [value for facet, value, _ in choices if facet == name]
        for name in facets.FACETS.values()
    }
    assert choices_by_facet == {
        "operator": ["Op A", "Op B"],
        "centre": ["North", "South", "West"],
        "formation": ["KELVORN"],
        "supplier": ["S1", "S2"],
        "purpose": ["Gel"],
    }


def test_drill_down_defaults_to_first_purpose(star):
    assert collect_sorted_rows(purposes.top_suppliers(FilteredView(star))) == [
        ("Acid", "S1", 0.7, 1)
    ]
    assert collect_sorted_rows(purposes.top_chemicals(FilteredView(star))) == []
    assert collect_sorted_rows(purposes.top_chemicals(FilteredView(star), "Gel")) == [
        ("Gel", "Methanal (Aq)", 0.5, 1)
    ]


@pytest.mark.parametrize(
    ("terms", "patterns", "hits"),
    [
        (
            ["(", "METH", "METH", "-19-", "m.th"],
            False,
            [("(", 0), ("-19-", 1), ("METH", 0)],
        ),
        ([r"^M.th\S+", r"^\d+-19"], True, [(r"^M.th\S+", 0), (r"^\d+-19", 1)]),
        ("", False, []),
    ],
)
def test_search(star, terms, patterns, hits):
    assert (
        collect_sorted_rows(
            search.search(FilteredView(star), terms, patterns), "term", "row_no"
        )
        == hits
    )


@pytest.mark.parametrize(
    ("smallest", "remainder"),
    [
        ([], []),
        ([1.0, -1.0], []),
        ([1.0, 2.0], [(11, "All others", 3.0)]),
    ],
)
def test_all_others_row_requires_positive_volume(spark, smallest, remainder):
    fact_rows = [
        ("1", f"S{n}", None, None, None, volume)
        for n, volume in enumerate([9.0] * 10 + smallest)
    ]
    ranked_df = suppliers.top_k_with_others(FilteredView(build_star(spark, fact_rows)))
    assert (
        collect_sorted_rows(ranked_df, "rank", "supplier", "volume")[10:] == remainder
    )


@pytest.mark.parametrize("formations", [[], ["KELVORN", "OTHER"]])
@pytest.mark.parametrize("build", [packages.cards, packages.recipes])
def test_packages_require_exactly_one_formation(star, build, formations):
    with pytest.raises(ValueError, match="exactly one formation"):
        build(star, FilterState(formations=formations))


def test_recipes_ignore_purpose_filter_and_round_half_even(star):
    state = FilterState(formations=["KELVORN"], purposes=["Gel"])
    assert collect_sorted_rows(
        packages.recipes(star, state).filter("group_kind = 'supplier'")
    ) == [
        ("supplier", "S1", "Acid", "P2", 0.4, 0.4, 1),
        ("supplier", "S1", "Gel", "P1", 0.2, 0.2, 2),
    ]
