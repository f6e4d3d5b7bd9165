"""Tests for stage output, reporting and restart behavior via the Python API and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from fluidledger import cli
from fluidledger.dashboard import queries as dashboard
from fluidledger.plans import stages
from fluidledger.plans.rebuild import rebuild, refresh, star_folder
from fluidledger.preparation.lookups import LookupPaths
from fluidledger.schema import STAR_TABLES, TITLES
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import table_path
from fluidledger.star.model import StoredStar
from tests.support.awkward import write_edge_case_tables
from tests.support.build import make_export_lines, make_disclosure_row, write_tables
from tests.support.compare import SqlOracle, assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_before_commit

STAGE_FOLDERS = ("clean", "normalized", "enriched", "star")


def versions(spark, workspace):
    return [
        TableStore(spark, f"{workspace}/{folder}").version for folder in STAGE_FOLDERS
    ]


def run_stages(spark, data_dir, workspace, stop_after="publish"):
    lookups = LookupPaths.in_folder(data_dir)
    rebuild(
        spark, table_path(data_dir, "disclosures"), lookups, str(workspace), stop_after
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("data"), seed=11)


@pytest.fixture(scope="module")
def expected(data_dir):
    return SqlOracle(data_dir)


@pytest.fixture(scope="module")
def workspace(spark, data_dir, tmp_path_factory):
    """Build a workspace by stopping after normalize, failing during enrich, then resuming."""
    workspace_dir = str(tmp_path_factory.mktemp("workspace"))
    run_stages(spark, data_dir, workspace_dir, stop_after="normalize")
    with stopped_before_commit():
        run_stages(spark, data_dir, workspace_dir)
    assert versions(spark, workspace_dir) == [1, 1, 0, 0]
    run_stages(spark, data_dir, workspace_dir)
    return workspace_dir


def test_restart_skips_completed_stages(spark, workspace):
    assert versions(spark, workspace) == [1, 1, 1, 1]


@pytest.mark.parametrize("name", STAR_TABLES)
def test_restarted_run_publishes_expected_tables(spark, workspace, expected, name):
    published_df = StoredStar.load(spark, star_folder(workspace)).tables[name]
    expected_columns, expected_rows = expected.result(name)
    assert published_df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(published_df), expected_rows)


def test_each_stage_stores_its_report(spark, workspace, expected):
    ingest_report, normalize_report, enrich_report, publish_report = (
        TableStore(spark, f"{workspace}/{folder}").notes["report"]
        for folder in STAGE_FOLDERS
    )
    columns, [counts] = expected.result("ingest_quality_report")
    parse_errors = ingest_report.pop("unreadable_numbers")
    assert ingest_report == dict(zip(columns, counts), unexpected_columns=[])
    measures = {row[0]: row for row in expected.result("normalize_quality_report")[1]}
    assert all(
        parse_errors[name] == measures[name][4]
        for name in measures.keys() & parse_errors
    )
    assert normalize_report["null_pumped_amounts"] == measures["pumped_amount"][2]
    assert (
        normalize_report["zero_concentrations"]
        == measures["normalized_concentration"][3]
    )
    for lookup, matched, _, pct in expected.result("join_match_rate")[1]:
        assert (enrich_report[f"{lookup}_matched"], enrich_report[f"{lookup}_pct"]) == (
            matched,
            pct,
        )
    for name, row_count, _, _ in expected.result("publish_star_schema")[1]:
        assert (
            publish_report[name]["rows"] == row_count
            and publish_report[name]["bytes"] > 0
        )


@pytest.mark.parametrize(
    "name", ["overview_kpis", "chemical_search", "package_recipes", "filter_star"]
)
def test_dashboard_reads_published_star_schema(spark, workspace, expected, name):
    result_df = getattr(dashboard, name)(spark, star_folder(workspace))
    assert_same_rows(collect_sorted_rows(result_df), expected.result(name)[1])


def test_published_star_schema_supports_sql_queries(spark, workspace, expected):
    StoredStar.load(spark, star_folder(workspace)).create_views()
    assert spark.sql("SELECT * FROM dim_well").count() == len(
        expected.result("dim_well")[1]
    )


def test_refresh_skips_rebuild_without_valid_download(
    spark, data_dir, workspace, tmp_path
):
    (tmp_path / "1.txt").write_text("Service unavailable")
    result = refresh(
        spark, str(tmp_path), None, LookupPaths.in_folder(data_dir), workspace
    )
    assert result.star is None and ("HEADER_MISSING",) in collect_sorted_rows(
        result.findings, "check_name"
    )
    assert versions(spark, workspace) == [1, 1, 1, 1]


def test_changed_lookup_reruns_enrich_but_not_upstream_stages(spark, tmp_path):
    old_dir = write_tables(tmp_path / "first", disclosures=[make_disclosure_row()])
    new_dir = write_tables(
        tmp_path / "other",
        licence_list=[{"licence_number": "1", "company_name": "New"}],
    )
    run_stages(spark, old_dir, tmp_path, stop_after="enrich")
    lookups = replace(
        LookupPaths.in_folder(old_dir), licence_list=table_path(new_dir, "licence_list")
    )
    rebuild(
        spark,
        table_path(old_dir, "disclosures"),
        lookups,
        str(tmp_path),
        stop_after="enrich",
    )
    assert versions(spark, tmp_path) == [1, 1, 2, 0]
    enriched_df = TableStore(spark, f"{tmp_path}/enriched").read("enriched")
    assert collect_sorted_rows(enriched_df, "licensee_clean") == [("New",)]


def test_stage_requires_committed_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stages.normalize(spark, f"{tmp_path}/clean", f"{tmp_path}/normalized")


def test_cli_ingests_export_without_supplier_map(spark, tmp_path):
    (tmp_path / "export.txt").write_text(
        "\n".join(make_export_lines([make_disclosure_row()])), encoding="utf-8"
    )
    args = [
        f"{tmp_path}/export.txt",
        f"{tmp_path}/clean",
        "--supplier-map",
        f"{tmp_path}/none.csv",
    ]
    assert cli.main(["ingest", *args]) == 0
    clean_df = TableStore(spark, f"{tmp_path}/clean").read("clean")
    assert collect_sorted_rows(clean_df, "supplier_flag") == [("UNMATCHED",)]
    assert TableStore(spark, f"{tmp_path}/clean").notes["report"]["dropped_rows"] == 2


def test_ingest_reports_extra_columns_and_unparseable_numbers(spark, tmp_path):
    rows = [
        make_disclosure_row(percent="<0.1", depth="N/A") | {"Source": "river"},
        make_disclosure_row(quantity="1,5"),
    ]
    (tmp_path / "export.txt").write_text(
        "\n".join(make_export_lines(rows, [*TITLES, "Source"])), "utf-8"
    )
    stages.ingest(spark, f"{tmp_path}/export.txt", None, f"{tmp_path}/clean")
    store = TableStore(spark, f"{tmp_path}/clean")
    report = store.notes["report"]
    parse_errors = {
        name: count for name, count in report["unreadable_numbers"].items() if count
    }
    assert parse_errors == {
        "concentration_component": 1,
        "total_component_volume_weight": 1,
    }
    assert report["unexpected_columns"] == ["Source"]
    assert collect_sorted_rows(store.read("extra_columns")) == [
        (8, "Source", "river"),
        (9, "Source", None),
    ]


def test_cli_query_applies_filters_and_rejects_invalid_arguments(
    spark, workspace, capsys
):
    star_dir = star_folder(workspace)
    assert (
        cli.main(["query", "wells_by_centre", star_dir, "--centres", "Brindlemarr"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Brindlemarr" in stdout and "Askerholt" not in stdout
    assert cli.main(["query", "no_such_query", star_dir]) == 2
    assert cli.main(["query", "dim_well", star_dir, "--terms", "water"]) == 2
    assert (
        cli.main(["list"]) == 0 and "supplier_market_share: " in capsys.readouterr().out
    )
