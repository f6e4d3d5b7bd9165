"""CLI tests: each command writes the expected output for a synthetic export and delivery."""

from __future__ import annotations

import shutil

import pytest

from fluidledger import cli
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import table_path
from fluidledger.star.csv_files import load_star_csv
from fluidledger.streaming.deliveries import start_supplier_alerts
from tests.support.build import (
    make_delivery_row,
    make_export_lines,
    make_disclosure_row,
    write_tables,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to `tmp_path` and `LOOKUPS` to the lookup options."""
    data_dir = write_tables(
        tmp_path / "data",
        disclosure_updates=[
            make_delivery_row("2026-01-28", well="2", supplier="Newcomer")
        ],
        licence_list=[{"licence_number": "W 01", "company_name": "Holder (K1)"}],
        supplier_map=[{"variant": "Acme", "canonical": "Acme Ltd."}],
    )
    for folder in ("downloads", "deliveries"):
        (tmp_path / folder).mkdir()
    (tmp_path / "downloads" / "1.txt").write_text(
        "\n".join(make_export_lines([make_disclosure_row()])), "utf-8"
    )
    shutil.copy(
        table_path(data_dir, "disclosure_updates"),
        tmp_path / "deliveries" / "january.parquet",
    )
    lookup_names = ("well_list", "field_pools", "licence_list", "supplier_map")
    lookup_options = " ".join(
        f"--{name.replace('_', '-')} @/data/{name}.parquet" for name in lookup_names
    )

    def run_command(command):
        args = command.replace("LOOKUPS", lookup_options).split()
        assert cli.main([arg.replace("@", str(tmp_path)) for arg in args]) == 0

    return run_command


def test_batch_stages_and_csv_export_run_end_to_end(spark, run, tmp_path):
    run("ingest @/downloads/1.txt @/clean --supplier-map @/data/supplier_map.parquet")
    run("normalize @/clean @/normalized")
    run("enrich @/normalized @/enriched LOOKUPS")
    run("publish @/enriched @/star")
    run("export-csv @/star @/csv")
    run("query supplier_market_share @/star --operators Holder --write @/shares")
    assert collect_sorted_rows(
        load_star_csv(spark, f"{tmp_path}/csv").wells("licensee_clean")
    ) == [("Holder",)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/shares")) == [
        ("ACME LTD.", 100.0, 100.0, 1)
    ]


def test_apply_deliveries_updates_star_schema(spark, run, tmp_path):
    run("start-star @/downloads/1.txt @/star LOOKUPS")
    run("apply-deliveries @/deliveries/january.parquet @/star LOOKUPS")
    suppliers_df = TableStore(spark, f"{tmp_path}/star").read("dim_supplier")
    assert collect_sorted_rows(suppliers_df) == [("ACME LTD.", 1), ("NEWCOMER", 2)]


def test_refresh_skips_rebuild_for_unchanged_download(spark, run, tmp_path):
    for _ in range(2):
        run("refresh @/downloads @/workspace LOOKUPS")
        assert TableStore(spark, f"{tmp_path}/workspace/star").version == 1


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("load-exports @/downloads @/out", "rows"),
        ("prepare @/downloads/1.txt @/out LOOKUPS", "enriched"),
        ("stream-monitor @/downloads @/out", "findings"),
        ("stream-rows @/deliveries @/out LOOKUPS", "rows"),
        ("stream-submissions @/deliveries @/out", "latest"),
        ("stream-activity @/deliveries @/out", "activity"),
        ("stream-alerts @/deliveries @/out", "alerts"),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, line, table):
    run(line)
    assert TableStore(spark, f"{tmp_path}/out").read(table).count() == 1


def test_stream_with_trigger_interval_stays_active(spark, run, tmp_path):
    output_path = f"{tmp_path}/out"
    query = start_supplier_alerts(
        spark, f"{tmp_path}/deliveries", None, output_path, "1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and TableStore(spark, output_path).read("alerts").count() == 1
        )
    finally:
        query.stop()
