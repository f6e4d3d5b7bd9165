"""Tests that reordered, replayed or interrupted incremental jobs match a single clean run."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fluidledger.plans import ingredient_names, star_refresh, submissions
from fluidledger.preparation.lookups import LookupPaths
from fluidledger.schema import STAR_TABLES
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_table
from fluidledger.star.model import StoredStar
from tests.support.awkward import write_edge_case_tables
from tests.support.build import (
    make_delivery_row,
    make_disclosure_row,
    make_raw_table,
    format_timestamp,
    write_tables,
)
from tests.support.compare import SqlOracle, assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_before_commit

BASE_ROWS = [
    make_disclosure_row(well="1", name="replaced"),
    make_disclosure_row(well="1", name="replaced"),
    make_disclosure_row(well="2", name="kept", start=format_timestamp("2012-01-01")),
    make_disclosure_row(
        well="2",
        name="outdated in the export",
        start=format_timestamp("2012-01-01"),
        filed=None,
    ),
    make_disclosure_row(well="3", name="replaced", start=None, filed=None),
]
JANUARY_UPDATES = [
    make_delivery_row(
        "2026-01-28",
        well="001",
        name="replaced again",
        filed=format_timestamp("2026-01-05"),
    ),
    make_delivery_row("2026-01-28", well="3", name="undated", start=None, filed=None),
]
FEBRUARY_UPDATES = [
    make_delivery_row(
        "2026-02-28", well="1", name="final", filed=format_timestamp("2026-01-05")
    ),
    make_delivery_row(
        "2026-02-28",
        well="2",
        name="late",
        start=format_timestamp("2012-01-01"),
        filed=format_timestamp("2012-02-01"),
    ),
    make_delivery_row(
        "2026-02-28", well="4", name="new", start=format_timestamp("2026-02-01")
    ),
]


def make_updates_df(spark, rows):
    return make_raw_table(spark, "disclosure_updates", rows)


@pytest.mark.parametrize(
    ("runs", "fold_above"),
    [
        ([JANUARY_UPDATES, FEBRUARY_UPDATES, JANUARY_UPDATES], math.inf),
        ([FEBRUARY_UPDATES, JANUARY_UPDATES, FEBRUARY_UPDATES], 0),
    ],
    ids=["in order, never folded", "reversed, always folded"],
)
def test_merge_deliveries_is_idempotent_and_order_independent(
    spark, tmp_path, runs, fold_above
):
    path = str(tmp_path)

    def read_ingredient_names():
        df = submissions.read_submissions(TableStore(spark, path))
        return [
            name
            for _, name in collect_sorted_rows(
                df, "well_licence_number", "ingredient_name"
            )
        ]

    submissions.initialize_submissions(
        make_raw_table(spark, "disclosures", BASE_ROWS), path
    )
    base_dirs = TableStore(spark, path).folders(submissions.TABLE)
    with stopped_before_commit():
        submissions.merge_deliveries(make_updates_df(spark, runs[0]), path, fold_above)
    assert read_ingredient_names() == ["replaced", "replaced", "kept", "replaced"]

    for rows in runs:
        submissions.merge_deliveries(make_updates_df(spark, rows), path, fold_above)
    assert read_ingredient_names() == ["final", "kept", "undated", "new"]
    assert TableStore(spark, path).version == 3
    base_unchanged = TableStore(spark, path).folders(submissions.TABLE) == base_dirs
    assert base_unchanged == (fold_above == math.inf)


def test_update_names_tracks_changes_and_counts_each_delivery_once(spark, tmp_path):
    path, cas = str(tmp_path), "11-11-1"
    january_rows = [make_delivery_row("2026-01-28", name="A")] * 2
    february_rows = [make_delivery_row("2026-02-28", name="b")]
    ingredient_names.initialize_names(
        make_raw_table(spark, "disclosures", [make_disclosure_row(name="b")] * 2), path
    )
    for rows in (january_rows, january_rows, january_rows + february_rows):
        changes_df = ingredient_names.update_names(make_updates_df(spark, rows), path)
    assert collect_sorted_rows(changes_df) == [
        (dt.date(2026, 1, 28), cas, "b", "a", 2),
        (dt.date(2026, 2, 28), cas, "a", "b", 3),
    ]
    assert collect_sorted_rows(TableStore(spark, path).read("names")) == [
        (cas, "b", 5, 2)
    ]


def test_incremental_star_refresh_matches_full_rebuild(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "data", seed=5)
    path = f"{tmp_path}/star"
    lookups = LookupPaths.in_folder(data_dir)
    deliveries_df = read_table(spark, data_dir, "disclosure_updates")
    initial_star = star_refresh.start_star(
        read_table(spark, data_dir, "disclosures"), lookups, path
    )
    with stopped_before_commit():
        star_refresh.refresh_star(deliveries_df, lookups, path)
    assert collect_sorted_rows(
        StoredStar.load(spark, path).facts("*")
    ) == collect_sorted_rows(initial_star.facts("*"))

    for month_filter in ("> 2", "<= 2", "> 0"):
        star = star_refresh.refresh_star(
            deliveries_df.filter(f"month(delivered_on) {month_filter}"), lookups, path
        )
    assert TableStore(spark, path).version == 3
    assert_matches_full_rebuild(star, data_dir)


def test_single_row_delivery_does_not_rewrite_base_files(spark, tmp_path):
    base_rows = [
        make_disclosure_row(well="1", name="First", supplier="Gone", purpose="Gone")
    ] * 3
    base_rows += [
        make_disclosure_row(well=str(n), name=f"Name {n}") for n in range(2, 3000)
    ]
    delivery_rows = [
        make_delivery_row(
            "2026-01-28", well="1", cas="22-22-2", filed=format_timestamp("2026-01-05")
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", disclosures=base_rows, disclosure_updates=delivery_rows
    )
    lookups = LookupPaths.in_folder(data_dir)
    path = f"{tmp_path}/star"
    star_refresh.start_star(read_table(spark, data_dir, "disclosures"), lookups, path)
    store_before = TableStore(spark, path)

    star = star_refresh.refresh_star(
        make_updates_df(spark, delivery_rows), lookups, path, fold_above=0.5
    )
    store_after = TableStore(spark, path)
    for name in ("fact_ingredients", "dim_well", submissions.TABLE):
        assert store_after.folders(name) == store_before.folders(name)
        assert store_after.read(f"{name}_recent").count() == 1
    assert_matches_full_rebuild(star, data_dir)


def assert_matches_full_rebuild(star, data_dir):
    oracle = SqlOracle(data_dir)
    oracle.use_merged_rows()
    for name, columns in STAR_TABLES.items():
        compared_columns = [column for column in columns if column != "row_no"]
        _, rows = oracle.select(
            f"SELECT {', '.join(compared_columns)} FROM {name}", name
        )
        assert_same_rows(
            collect_sorted_rows(star.tables[name], *compared_columns), rows
        )


def test_supplier_map_change_applies_to_wells_without_updates(spark, tmp_path):
    old_lookups = LookupPaths.in_folder(write_tables(tmp_path / "before"))
    mapping = {"variant": "Acme", "canonical": "Apex"}
    new_lookups = LookupPaths.in_folder(
        write_tables(tmp_path / "after", supplier_map=[mapping])
    )
    star_refresh.start_star(
        make_raw_table(spark, "disclosures", BASE_ROWS), old_lookups, f"{tmp_path}/star"
    )
    star = star_refresh.refresh_star(
        make_updates_df(spark, []), new_lookups, f"{tmp_path}/star"
    )
    assert collect_sorted_rows(star.tables["dim_supplier"]) == [("APEX", 1)]
