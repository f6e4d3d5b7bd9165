"""Test that jobs that persist tables share input scans without changing their results.

All disclosures, names and malformed values in these tests are synthetic.
"""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from fluidledger.operators.tallies import ROW_WEIGHT, count_by_grouping_sets
from fluidledger.plans import queries, star_refresh
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.preparation.quality import source_counts
from fluidledger.schema import CONCENTRATION, STAR_TABLES
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_table
from fluidledger.star.csv_files import load_star_csv
from fluidledger.star.live import LiveStar
from fluidledger.star.model import StoredStar
from tests.support.build import (
    make_delivery_row,
    make_disclosure_row,
    make_df,
    make_raw_table,
    format_timestamp,
    write_tables,
)
from tests.support.compare import collect_sorted_rows
from tests.support.scans import count_rows_read

TYPICAL_ROWS = [
    make_disclosure_row(
        well=str(well), cas=f"{n % 7}-11-1", kind="Additive" if n else "Carrier Fluid"
    )
    for well in range(1, 41)
    for n in range(100)
]
SUPPLIER_MAPPINGS = [{"variant": "Vanthorp Ltd", "canonical": "Vanthorp"}]
EDGE_CASE_ROWS = [
    # Duplicates count even with the same row_no, so they outnumber the two "Alum" variants.
    *[make_disclosure_row(supplier="Zed", name="Zinc", percent="<1") | {"row_no": 100}]
    * 3,
    make_disclosure_row(well="001", supplier="Vanthorp Ltd", name=" Alum"),
    make_disclosure_row(well=" 1", supplier="vanthorp  ltd", name="ALUM"),
    *[make_disclosure_row(supplier="Vanthrop Ltd", cas="Trade Secret", name=None)] * 2,
    make_disclosure_row(kind="Carrier Fluid", supplier=None, purpose=None, cas=None),
    dict.fromkeys(make_disclosure_row()) | {"well_licence_number": "2"},
    *[
        make_disclosure_row(well=well, supplier="Footer", purpose="Footer", percent="?")
        for well in (None, "x")
    ],
]


@pytest.fixture(scope="module")
def ordinary_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ordinary"), disclosures=TYPICAL_ROWS)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        disclosures=EDGE_CASE_ROWS,
        supplier_map=SUPPLIER_MAPPINGS,
    )


def passes(spark, query, data_dir):
    return count_rows_read(spark, lambda: query(spark, data_dir).collect()) // len(
        TYPICAL_ROWS
    )


def assert_matches_live_star(star, data_dir, lookup_paths):
    live_star = LiveStar(
        read_table(star.spark, data_dir, "disclosures"),
        Lookups(star.spark, lookup_paths),
    )
    for name, columns in STAR_TABLES.items():
        assert collect_sorted_rows(star.tables[name], *columns) == collect_sorted_rows(
            live_star.tables[name], *columns
        )


def assert_edge_case_counts(report):
    unparseable_counts = {
        name: count
        for name, count in report["unreadable_numbers"].items()
        if count != 0
    }
    assert (report["raw_rows"], unparseable_counts) == (
        len(EDGE_CASE_ROWS),
        {CONCENTRATION: 3},
    )


def test_grouping_sets_distinguish_null_values_from_other_sets(spark):
    rows = [(1, None, "x"), (2, "p", None), (2, "p", None), (3, None, None)]
    df = make_df(spark, "row_no bigint, a string, b string", rows)
    counts_by_a, counts_by_b = count_by_grouping_sets(df, ["a"], ["b"])
    assert collect_sorted_rows(counts_by_a, "a", "row_no", ROW_WEIGHT) == [
        (None, 1, 2),
        ("p", 2, 2),
    ]
    assert collect_sorted_rows(counts_by_b, "b", "row_no", ROW_WEIGHT) == [
        (None, 2, 3),
        ("x", 1, 1),
    ]
    assert [
        collect_sorted_rows(counts_df)
        for counts_df in count_by_grouping_sets(df.limit(0), ["a"], ["b"])
    ] == [[], []]


def test_restatement_computes_star_schema_once(spark, ordinary_dir):
    assert passes(spark, queries.restate_after_map_update, ordinary_dir) == 7


def test_edge_case_restatement_matches_rebuild_with_extended_map(
    spark, odd_dir, tmp_path
):
    changes_df = queries.restate_after_map_update(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(changes_df) == [
        ("VANTHORP", 1, 1, 2, 4, 0, 0, 0, 1),
        ("VANTHROP LTD", 2, None, 2, 0, 2, 0, 0, 0),
        ("ZED", 3, 2, 3, 3, 3, 3, 1, 0),
    ]
    report_store = TableStore(spark, f"{tmp_path}/report")
    new_map_path = f"{tmp_path}/map.parquet"
    assert collect_sorted_rows(report_store.read("still_unmatched")) == [("ZED", 3)]
    assert_edge_case_counts(report_store.notes["report"])
    report_store.read("supplier_map").write.parquet(new_map_path)
    lookup_paths = replace(LookupPaths.in_folder(odd_dir), supplier_map=new_map_path)
    assert_matches_live_star(
        load_star_csv(spark, f"{tmp_path}/csv"), odd_dir, lookup_paths
    )


def test_rebuild_shares_scans_for_names_and_counts(spark, ordinary_dir):
    assert passes(spark, queries.rebuild_with_restart, ordinary_dir) == 10


def test_edge_case_rebuild_preserves_value_frequencies_and_counts(
    spark, odd_dir, tmp_path
):
    queries.rebuild_with_restart(spark, odd_dir, str(tmp_path))
    assert_edge_case_counts(TableStore(spark, f"{tmp_path}/clean").notes["report"])
    star = StoredStar.load(spark, f"{tmp_path}/star")
    expected_ingredients = [
        ("11-11-1", "zinc", "Alum", "Zinc"),
        ("Trade Secret", None, None, None),
    ]
    assert collect_sorted_rows(star.tables["dim_ingredient"]) == expected_ingredients
    assert_matches_live_star(star, odd_dir, LookupPaths.in_folder(odd_dir))


def test_malformed_and_overflowing_numbers_count_as_unparseable(spark):
    valid_values = ["-999999999", "2147483647", "14.0", " 7\n", "1e1", "", "N/A", None]
    raw_values = [*valid_values, "1.5", "2147483648", "9" * 400, "1.2.3", "-", "1,5"]
    rows = [
        make_disclosure_row(percent=value, number_of_stages=value)
        for value in raw_values
    ]
    counts = source_counts(make_raw_table(spark, "disclosures", rows))[
        "unreadable_numbers"
    ]
    assert (counts[CONCENTRATION], counts["number_of_stages"]) == (4, 6)


def test_star_refresh_shares_scans_of_base_rows(spark, ordinary_dir, tmp_path):
    lookup_paths = LookupPaths.in_folder(ordinary_dir)
    star_path = str(tmp_path)
    updates_df = make_raw_table(
        spark, "disclosure_updates", [make_delivery_row("2026-01-28", well="20")]
    )

    def start_and_refresh():
        star_refresh.start_star(
            read_table(spark, ordinary_dir, "disclosures"), lookup_paths, star_path
        )
        star_refresh.refresh_star(
            updates_df, lookup_paths, star_path, fold_above=math.inf
        )

    assert count_rows_read(spark, start_and_refresh) // len(TYPICAL_ROWS) == 6


def test_edge_case_initial_load_matches_live_star(spark, odd_dir, tmp_path):
    lookup_paths = LookupPaths.in_folder(odd_dir)
    star = star_refresh.start_star(
        read_table(spark, odd_dir, "disclosures"), lookup_paths, str(tmp_path)
    )
    assert_matches_live_star(star, odd_dir, lookup_paths)


def test_retains_first_row_when_another_with_same_row_no_is_replaced(spark, tmp_path):
    lookup_paths = LookupPaths.in_folder(write_tables(tmp_path / "data"))
    star_path = f"{tmp_path}/star"
    first_row, colliding_row = (
        make_disclosure_row(well=well, name=None, start=None) | {"row_no": 1}
        for well in "12"
    )
    base_rows = [
        first_row,
        colliding_row,
        colliding_row,
        make_disclosure_row(well="3", name="Later"),
    ]
    star_refresh.start_star(
        make_raw_table(spark, "disclosures", base_rows), lookup_paths, star_path
    )

    def resubmit(well):
        rows = [make_delivery_row("2026-01-28", well=well, start=None, cas=None)]
        star = star_refresh.refresh_star(
            make_raw_table(spark, "disclosure_updates", rows), lookup_paths, star_path
        )
        return collect_sorted_rows(
            star.tables["dim_ingredient"], "ingredient_name_clean", "ingredient_name"
        )

    assert resubmit("2") == [("later", None)]
    assert resubmit("1") == [("later", "Later")]
