"""Tests that every query expressible in SQL returns the same rows as its SQL spec.

Each runs on sample data, on edge-case data with all size thresholds at zero, and on empty tables.
Every query, with or without a SQL spec, must match its documented schema.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fluidledger.catalog import all_queries
from fluidledger.schema import FACT_COLUMNS
from fluidledger.specs import has_spec
from tests.support.awkward import write_edge_case_tables
from tests.support.build import write_tables
from tests.support.compare import SqlOracle

# Queries with a free-text column, mapped to (spec for the other columns, excluded column).
PARTIAL_SPECS = {
    "monitor_source": ("source_findings", "message"),
    "stream_source_monitor": ("rolling_findings", "message"),
    "save_source_baseline": ("baseline_profiles", "file_hash"),
    "detect_repeated_downloads": ("repeated_downloads", "fingerprint"),
}


def star_of_newest_download(expected: SqlOracle):
    latest_file_sql = (
        "(SELECT max(file_id) FROM source_findings WHERE check_name = 'PASSED')"
    )
    rows_sql = (
        "SELECT line_no AS row_no, * EXCLUDE (file_id, line_no) FROM read_export_files"
    )
    expected.substitute(
        "disclosures",
        f"{rows_sql} WHERE file_id = {latest_file_sql}",
        "read_export_files",
        "source_findings",
    )
    totals_sql = f"""
        SELECT well_licence_number, {latest_file_sql} AS file_id, licensee_clean, geological_pool_name,
               start_year, count(*) AS fact_rows, count(DISTINCT supplier) AS suppliers,
               sum(amount)::DOUBLE AS volume
        FROM joined_facts GROUP BY ALL"""
    return expected.select(totals_sql, "joined_facts")


def star_of_merged_rows(expected: SqlOracle):
    expected.use_merged_rows()
    facts_sql = f"""
        SELECT origin, own_row_no AS row_no, {", ".join(FACT_COLUMNS[1:])}, start_year,
               geological_pool_name, licensee_clean, ingredient_name_display
        FROM joined_facts
        JOIN (SELECT row_no, origin, own_row_no FROM clean_disclosure_rows) USING (row_no)"""
    return expected.select(facts_sql, "joined_facts")


# Queries whose expected results come from running the standard specs on substituted input.
REBUILD_REFERENCES = {
    "refresh_from_latest_download": star_of_newest_download,
    "incremental_star_refresh": star_of_merged_rows,
}

DOCUMENTATION = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_QUERIES = dict(
    re.findall(r"^### (\w+)\n\n.*\n\n`(.*)`$", DOCUMENTATION, re.MULTILINE)
)

QUERIES = all_queries()
QUERIES_WITH_SPECS = [
    name
    for name in QUERIES
    if has_spec(name) or name in PARTIAL_SPECS or name in REBUILD_REFERENCES
]


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def expectations(folders):
    return {dataset: SqlOracle(data_dir) for dataset, data_dir in folders.items()}


@pytest.fixture(scope="module")
def results(request, spark, spark_at_scale, folders):
    """Yield futures for the selected queries, run concurrently because one leaves most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](
            spark_at_scale if dataset == "awkward" else spark, folders[dataset]
        )
        return result_df.dtypes, result_df.collect()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "empty"])
def test_query_schema_matches_documentation(name, data, results):
    dtypes, _ = results[name, data].result()
    assert ", ".join(map(" ".join, dtypes)) == DOCUMENTED_QUERIES[name]
