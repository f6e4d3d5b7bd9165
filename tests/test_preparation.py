"""Tests for the data preparation rules, using small inputs and hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.folder import read_normalized
from fluidledger.preparation.ingest import build_ingested_rows
from fluidledger.preparation.lookups import get_active_supplier_entries
from fluidledger.schema import (
    AMOUNT_COLUMNS,
    CARRIER_COLUMNS,
    PRODUCT_ENTRY_KEYS,
    SUPPLIER_COLUMNS,
)
from tests.support.build import make_disclosure_row, make_raw_table
from tests.support.compare import collect_sorted_rows


def collect_in_row_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "row_no", *columns)]


def ingest(spark, disclosures, mappings=()):
    supplier_map = [
        {"variant": variant, "canonical": canonical} for variant, canonical in mappings
    ]
    return build_ingested_rows(
        make_raw_table(spark, "disclosures", disclosures),
        get_active_supplier_entries(
            make_raw_table(spark, "supplier_map", supplier_map)
        ),
    )


def test_cleaning_tolerates_missing_columns_and_preserves_extra_columns(spark):
    raw_df = make_raw_table(
        spark,
        "disclosures",
        [
            make_disclosure_row(well=" 07 ", licensee=" a\tb"),
            make_disclosure_row(well="footer"),
        ],
    )
    partial_df = raw_df.select(
        "row_no", "well_licence_number", "licensee", lit(" as is ").alias("note")
    )
    assert collect_sorted_rows(clean_rows(partial_df)) == [(1, "7", "A B", " as is ")]


def test_supplier_mapping_uses_last_entry_and_is_not_transitive(spark):
    mappings = [
        ("acme", "First"),
        ("ACME ", "Apex"),
        ("Apex", "Zenith"),
        ("Old", "New"),
        ("old", None),
    ]
    disclosures = [
        make_disclosure_row(supplier=name)
        for name in (" Acme", "zenith", "Old", "NULL")
    ]
    assert collect_in_row_order(
        ingest(spark, disclosures, mappings), *SUPPLIER_COLUMNS
    ) == [
        ("APEX", None),
        ("ZENITH", "UNMATCHED"),
        ("OLD", "UNMATCHED"),
        (None, None),
    ]


def test_uses_most_frequent_ingredient_name_per_disclosed_cas(spark):
    ingredients = [
        ("1", "b"),
        ("1", "B"),
        ("1", "a"),
        ("1", " A"),
        ("1", None),
        ("2", None),
    ]
    ingredients += [
        ("Trade Secret", "Own  Name"),
        ("Trade Secret", "Other"),
        (None, "Mine"),
    ]
    ingested_df = ingest(
        spark, [make_disclosure_row(cas=cas, name=name) for cas, name in ingredients]
    )
    names = [
        name for (name,) in collect_in_row_order(ingested_df, "ingredient_name_clean")
    ]
    assert names == ["a"] * 5 + [None, "own name", "other", "mine"]


def test_infers_carrier_supplier_from_other_rows_of_same_well(spark):
    carriers = [
        make_disclosure_row(well=well, kind="Carrier Fluid", supplier="Ignored")
        for well in "123"
    ]
    non_carriers = [make_disclosure_row(well="2", kind=None, supplier="B")]
    non_carriers += [make_disclosure_row(well="3", supplier=name) for name in "ABB"]
    inferred = collect_in_row_order(
        ingest(spark, carriers + non_carriers), *CARRIER_COLUMNS
    )
    assert inferred == [(None, None), ("B", "HIGH"), ("B", "LOW")] + [(None, None)] * 4


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_normalizes_concentrations_per_product_entry(request, session):
    cases = [
        (dict(product=None, percent="60"), (60.0, 40.0, 40.0)),
        (dict(product=None, percent="90", quantity=None), (None, 60.0, None)),
        (dict(product=None, percent=None), (None, None, None)),
        (dict(product="cancels", percent="0.1"), (0.1, 0.0, 0.0)),
        (dict(product="cancels", percent="0.2"), (0.2, 0.0, 0.0)),
        (dict(product="cancels", percent="-0.3"), (-0.3, 0.0, 0.0)),
        (dict(product="unstated", percent=None), (None, 0.0, 0.0)),
        (dict(product="trace", percent="1e-20"), (0.0, 100.0, 100.0)),
        (dict(product="absurd", percent="1e40", quantity="1e-38"), (1.0, 100.0, 0.0)),
    ]
    raw_df = make_raw_table(
        request.getfixturevalue(session),
        "disclosures",
        [make_disclosure_row(**overrides) for overrides, _ in cases],
    )
    assert collect_in_row_order(with_amounts(clean_rows(raw_df)), *AMOUNT_COLUMNS) == [
        amounts for _, amounts in cases
    ]


def test_sample_concentrations_sum_to_100_or_0_per_entry(spark, sample_dir):
    by_entry = read_normalized(spark, sample_dir).groupBy(*PRODUCT_ENTRY_KEYS)
    sums_df = by_entry.agg(F.round(F.sum("normalized_concentration"), 3).alias("sum"))
    assert collect_sorted_rows(sums_df.select("sum").distinct()) == [(0.0,), (100.0,)]
