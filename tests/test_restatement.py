"""Test that extending the supplier map reassigns rows idempotently. Suppliers are synthetic."""

from __future__ import annotations

from fluidledger.plans.queries import restate_after_map_update
from fluidledger.sources.store import TableStore
from fluidledger.star.csv_files import load_star_csv
from tests.support.build import make_disclosure_row, write_tables
from tests.support.compare import collect_sorted_rows


def test_reassigns_rows_of_suggested_variant_to_canonical_supplier(spark, tmp_path):
    carrier = make_disclosure_row(well="2", kind="Carrier Fluid", supplier=None)
    rows = [
        make_disclosure_row(supplier="Vanthorp"),
        make_disclosure_row(well="2", supplier="Vanthrop Ltd"),
        carrier,
    ]
    rows += [make_disclosure_row(well="3", supplier="Zed")]
    mappings = [
        {"variant": name, "canonical": "Vanthorp"}
        for name in ("Vanthorp", "Vanthorp Ltd")
    ]
    data_dir = write_tables(tmp_path / "data", disclosures=rows, supplier_map=mappings)
    for _ in range(2):
        assert collect_sorted_rows(
            restate_after_map_update(spark, data_dir, f"{tmp_path}/out")
        ) == [
            ("VANTHORP", 1, 1, 1, 2, 0, 0, 0, 1),
            ("VANTHROP LTD", 2, None, 1, 0, 1, 0, 1, 0),
            ("ZED", 3, 2, 1, 1, 1, 1, 0, 0),
        ]
    published_tables = load_star_csv(spark, f"{tmp_path}/out/csv").tables
    assert collect_sorted_rows(published_tables["dim_supplier"]) == [
        ("VANTHORP", 1),
        ("ZED", 2),
    ]
    report_store = TableStore(spark, f"{tmp_path}/out/report")
    assert collect_sorted_rows(report_store.read("still_unmatched")) == [("ZED", 1)]
    assert collect_sorted_rows(report_store.read("supplier_map"))[-1] == (
        3,
        "VANTHROP LTD",
        "VANTHORP",
    )


def test_restatement_preserves_row_counts_and_reduces_unmatched_rows(spark, sample_dir):
    totals = restate_after_map_update(spark, sample_dir).groupBy().sum().first()
    for metric in ("fact_rows", "carrier_rows"):
        assert totals[f"sum({metric}_before)"] == totals[f"sum({metric}_after)"] > 0
    assert totals["sum(unmatched_rows_before)"] > totals["sum(unmatched_rows_after)"]
