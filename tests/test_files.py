"""Tests for landed text files, lookup files and the CSV export. All test data is synthetic."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fluidledger.plans.downloads import load_exports
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.schema import STAR_TABLES, TITLES, build_schema_ddl
from fluidledger.sources.exports import Exports, read_disclosures
from fluidledger.sources.filesystem import concatenate
from fluidledger.sources.lines import land_lines, read_lines
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_lookup
from fluidledger.star.csv_files import export_star_csv, load_star_csv
from fluidledger.star.model import StoredStar
from tests.support.build import (
    PREAMBLE,
    make_export_lines,
    make_disclosure_row,
    make_df,
    make_export_line_rows,
    make_raw_table,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def small_splits(spark):
    """Return a session that reads even small files in many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    session.conf.set("spark.sql.files.openCostInBytes", 10)
    return session


@pytest.mark.parametrize("lines_per_piece", [10_000, 400])
def test_landing_preserves_line_order(small_splits, tmp_path, lines_per_piece):
    rng = random.Random(4)
    texts = ["", "é|α", ' "quoted" ', "x" * 90, "inner\rreturn"]
    lines = make_export_line_rows(
        {3: [rng.choice(texts) for _ in range(1000)], 12: ["only", "", ""]}
    )
    land_lines(
        make_raw_table(small_splits, "export_lines", rng.sample(lines, len(lines))),
        f"{tmp_path}/in",
        lines_per_piece,
    )

    assert len(list(tmp_path.rglob("*.txt"))) == 2
    assert collect_sorted_rows(read_lines(small_splits, f"{tmp_path}/in")) == [
        tuple(line.values()) for line in lines
    ]


def test_concatenate_uses_one_task_per_local_part_file(spark, tmp_path):
    contents = {tmp_path / f"piece {n}": f"é{n}\n".encode() * n for n in (30_000, 0, 7)}
    for part_path, content in contents.items():
        part_path.write_bytes(content)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "joining")
    try:
        assert concatenate(
            spark, [str(part_path) for part_path in contents], f"file:{tmp_path}/whole"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (tmp_path / "whole").read_bytes() == b"".join(contents.values())
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("joining"))
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ] == [3]


def test_reading_unmerged_file_requires_all_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fluidledger.sources.filesystem.concatenate", lambda *_: False)
    lines = make_export_line_rows({3: [str(n) for n in range(25)]})
    land_lines(
        make_raw_table(spark, "export_lines", lines), str(tmp_path), lines_per_piece=10
    )
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        tuple(line.values()) for line in lines
    ]
    with pytest.raises(ValueError, match="lacks 2 of its pieces"):
        read_lines(spark, str(min(tmp_path.rglob("*.txt"))))


@pytest.mark.parametrize(
    "old", ["Summary.csv", "Summary (1).csv", "Summary_2026-4-1.csv"]
)
def test_rejects_file_names_with_ambiguous_order(spark, tmp_path, old):
    for name in (old, "Summary_2026-03-26.csv"):
        (tmp_path / name).write_text("a line")
    with pytest.raises(ValueError, match="which is newer"):
        read_lines(spark, str(tmp_path))


def test_report_distinguishes_dropped_rows_from_footers_and_keeps_duplicate_headers(
    spark,
):
    rows = [make_disclosure_row(), make_disclosure_row(well="no number")]
    files = {
        1: make_export_lines(rows, [*TITLES, "Licensee"]),
        5: make_export_lines(rows, delimiter=","),
        6: make_export_lines(rows, preamble=["", "", *PREAMBLE]),
    }
    exports = Exports(
        make_raw_table(spark, "export_lines", make_export_line_rows(files))
    )
    assert collect_sorted_rows(exports.report()) == [
        (1, "OK", 1, 2, 2, 1, ["Licensee"]),
        (5, "UNREADABLE", 0, 0, 0, 10, None),
        (6, "UNREADABLE", 0, 0, 0, 10, None),
    ]
    assert collect_sorted_rows(exports.extra_columns()) == [
        (1, 8, 25, "Licensee", "Orvanth")
    ]


def test_landing_fills_missing_lines_with_blanks(spark, tmp_path):
    lines = [
        {"file_id": 1, "line_no": 1, "line": "b"},
        {"file_id": 1, "line_no": 3, "line": "d"},
    ]
    land_lines(make_raw_table(spark, "export_lines", lines), f"{tmp_path}/in")
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/in")) == [
        (1, 0, ""),
        (1, 1, "b"),
        (1, 2, ""),
        (1, 3, "d"),
    ]


def test_load_exports_reads_directory_and_writes_side_outputs(spark, tmp_path):
    rows = [
        make_disclosure_row(well=" 007 ", well_name='A|"B"', name="N/A", cas=" N/A")
        | {"Source": "river"}
    ]
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    text = "\r\n".join(make_export_lines(rows, ["Source", *reversed(TITLES), ""]))
    (landing_dir / "summary 2026-03-26.csv").write_text(
        text, encoding="utf-8", newline=""
    )
    (landing_dir / "summary 2026-04-02.csv").write_bytes(
        b"<html>\xff Service unavailable</html>"
    )

    loaded_df = load_exports(spark, str(landing_dir), f"{tmp_path}/out")
    columns = (
        "file_id",
        "line_no",
        "well_licence_number",
        "well_name",
        "ingredient_name",
        "cas_hmirc",
    )
    assert collect_sorted_rows(loaded_df, *columns) == [
        (20260326, 8, " 007 ", 'A|"B"', None, " N/A")
    ]
    store = TableStore(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(store.read("extra_columns")) == [
        (20260326, 8, 1, "Source", "river")
    ]
    assert collect_sorted_rows(store.read("report")) == [
        (20260326, "OK", 1, 2, 2, 0, ["Source"]),
        (20260402, "UNREADABLE", 0, 0, 0, 1, None),
    ]


def test_rejects_duplicate_file_ids(spark, tmp_path):
    for name in ("7-north.txt", "7-south.txt"):
        (tmp_path / name).write_text("a line")
    with pytest.raises(ValueError, match="both download 7"):
        read_lines(spark, str(tmp_path))


def test_ingest_requires_exactly_one_readable_download(spark, tmp_path):
    for name in ("1.txt", "2.txt"):
        (tmp_path / name).write_text(
            "\n".join(make_export_lines([make_disclosure_row()])), encoding="utf-8"
        )
    (tmp_path / "3.txt").write_text("Service unavailable")
    assert collect_sorted_rows(
        read_disclosures(spark, f"{tmp_path}/1.txt"), "row_no"
    ) == [(8,), (10,), (12,)]
    with pytest.raises(ValueError, match="several downloads"):
        read_disclosures(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no data rows"):
        read_disclosures(spark, f"{tmp_path}/3.txt")


def test_reads_lookups_in_source_formats(small_splits, tmp_path):
    later_duplicates = "".join(
        f"CÔTE/1\t1\t\tname\t{code}\t1\n" for code in range(100, 700)
    )
    wells_tsv = "too\tmany\t\t\t1\t1\t\t\tfields\n\n"
    wells_tsv += 'CÔTE/1\t1\t\t"open\t0012\t5.0\tK\tSEALED\r\n' + later_duplicates
    pools_header = "Geological Pool Name,Notes,Field Code, Field Name,"
    pools_header += "Production Pool Code,Production Pool Name\n"
    superseded_mappings = "".join(f"acme,Owner {n}\n" for n in range(600))
    licences_csv = '01.Licence Number,02.Company Name\nW 0002105,"Tendum, LP(X015)"\nW 2105,Later\n'
    files = {
        "wells.txt": wells_tsv.encode("latin-1"),
        "pools.csv": (
            pools_header + 'KELVORN,x,012,"North, ""upper""",5,NULL\n'
        ).encode("utf-8-sig"),
        "licences.csv": licences_csv.encode(),
        "map.csv": f"Variant,Canonical\n{superseded_mappings}ACME ,Acme Ltd.\n".encode(
            "utf-8-sig"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    lookups = Lookups(
        small_splits, LookupPaths(*(str(tmp_path / name) for name in files))
    )
    assert collect_sorted_rows(lookups.codes.table) == [("CÔTE/1", 12, 5)]
    assert collect_sorted_rows(lookups.pools.table) == [
        (12, 5, 'North, "upper"', None, "KELVORN")
    ]
    assert collect_sorted_rows(lookups.holders.table) == [("2105", "Tendum, LP")]
    assert collect_sorted_rows(lookups.suppliers.table) == [("ACME", "ACME LTD.")]


@pytest.mark.parametrize(
    ("name", "header", "width"),
    [
        ("supplier_map", "Variant,Canonical", 2),
        ("licence_list", "01.Licence Number,02.Company Name", 2),
        (
            "field_pools",
            "Field Code,Field Name,Production Pool Code,Production Pool Name,Geological Pool Name",
            5,
        ),
    ],
)
def test_read_lookup_handles_quoted_newlines(
    small_splits, tmp_path, name, header, width
):
    records = [f'"1 Main St\nTown",{",".join([str(n)] * width)}\n' for n in range(200)]
    (tmp_path / "list.csv").write_text(
        f"Address,{header}\n" + "".join(records), "utf-8-sig"
    )
    rows = collect_sorted_rows(read_lookup(small_splits, name, f"{tmp_path}/list.csv"))
    assert [row[1:] for row in rows] == [(str(n),) * width for n in range(200)]


def test_read_lookup_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "map.csv").write_text("Variant,Owner\na,b\n")
    with pytest.raises(ValueError, match="Canonical"):
        read_lookup(spark, "supplier_map", f"{tmp_path}/map.csv")


@pytest.mark.parametrize("compress_fact", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, compress_fact):
    values_by_type = {
        "string": [
            None,
            "",
            " ",
            "007",
            'a,"b"',
            "back\\",
            '\\"',
            "é™α",
            "#1",
            "NULL",
            "x\ny",
            "x\r\ny",
            '""',
        ],
        "double": [None, 0.1, -1e-7, 1.2345678901234567e20],
        "date": [None, dt.date(2020, 2, 29), dt.date(1500, 1, 1)],
        "int": [None, -3],
        "bigint": [2**62, 1],
    }
    tables = {}
    for name, columns in STAR_TABLES.items():
        dtypes = [build_schema_ddl([column]).split()[1] for column in columns]
        rows = [
            [values_by_type[dtype][n % len(values_by_type[dtype])] for dtype in dtypes]
            for n in range(13)
        ]
        tables[name] = make_df(spark, build_schema_ddl(columns), rows)

    export_star_csv(StoredStar(tables), f"{tmp_path}/csv", compress_fact)
    assert (
        bool(list(tmp_path.glob("csv/fact_ingredients.csv.gz/*.csv.gz")))
        == compress_fact
    )
    for name, loaded_df in load_star_csv(spark, f"{tmp_path}/csv").tables.items():
        assert loaded_df.dtypes == tables[name].dtypes
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(tables[name])

    limited_tables = {name: df.limit(2) for name, df in tables.items()}
    export_star_csv(StoredStar(limited_tables), f"{tmp_path}/csv", not compress_fact)
    assert {
        df.count() for df in load_star_csv(spark, f"{tmp_path}/csv").tables.values()
    } == {2}


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    for name, columns in STAR_TABLES.items():
        (tmp_path / f"{name}.csv").write_text(",".join(columns))
    (tmp_path / "dim_supplier.csv").write_text(
        "supplier_id,my note,supplier_name\n7,x,ACME\n"
    )
    assert collect_sorted_rows(
        load_star_csv(spark, str(tmp_path)).tables["dim_supplier"]
    ) == [("ACME", 7)]
    (tmp_path / "dim_supplier.csv").write_text("supplier_id,name\n7,ACME\n")
    with pytest.raises(ValueError, match="supplier_name"):
        load_star_csv(spark, str(tmp_path))
