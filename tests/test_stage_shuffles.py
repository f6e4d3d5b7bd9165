"""Test that stages shuffle full rows once, even with large lookup tables. All data is synthetic."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from fluidledger.plans import queries
from fluidledger.schema import CAS, ENRICHED_COLUMNS, WELL, build_schema_ddl
from fluidledger.session import BROADCAST_BYTES, TASK_ROWS
from fluidledger.sources.buckets import BucketSpec
from fluidledger.sources.store import TableStore
from fluidledger.star.model import ingredient_dimension, well_dimension
from tests.support.build import make_disclosure_row, make_df, write_tables
from tests.support.compare import SqlOracle, assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    wells = range(300)
    pools = [
        {
            "field_code": "1",
            "pool_code": code,
            "field_name": "Field",
            "geological_pool_name": code,
        }
        for code in "01"
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        disclosures=[
            make_disclosure_row(well=str(n), uwi=uwi, kind=kind)
            for n in wells
            for uwi in (f"u{n}", f"u{n + 1}", None)
            for kind in ("Additive", "Carrier Fluid" if n % 5 else "Proppant")
        ],
        well_list=[{"line": f"u{n}\t{n}\t\tName\t1\t{n % 3}"} for n in wells],
        field_pools=pools,
        licence_list=[
            {"licence_number": f"W {n + 9}", "company_name": f"Co {n}"} for n in wells
        ],
    )


@pytest.fixture
def written_plans(spark, data_dir, capsys):
    """Return a function that verifies a query's result and returns the plan of each table write.

    Broadcast thresholds are lowered so that no well-level table can be broadcast.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS, 500)
    session.conf.set(BROADCAST_BYTES, 5000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    original_write, plans = TableStore.write, {}

    def explain_and_write(store, name, df, *layout):
        df.explain("formatted")
        plans[name] = capsys.readouterr().out
        return original_write(store, name, df, *layout)

    def run_query(query_name):
        with patch.object(TableStore, "write", explain_and_write):
            rows = collect_sorted_rows(getattr(queries, query_name)(session, data_dir))
        assert_same_rows(rows, SqlOracle(data_dir).result(query_name)[1])
        assert (
            session.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
        )
        return plans

    return run_query


def count_full_row_shuffles(plan):
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return sum(CAS in exchange and "well_name" in exchange for exchange in exchanges)


def test_restarted_rebuild_enriches_without_reshuffling(written_plans):
    plans = written_plans("rebuild_with_restart")
    tables = ("normalized", "enriched")
    assert [count_full_row_shuffles(plans[name]) for name in tables] == [1, 0]


def test_bucketing_persists_until_append_and_leaves_catalog_unchanged(spark, tmp_path):
    path = str(tmp_path / "a well's 100%")
    bucket_spec = BucketSpec(WELL, 3)
    df = spark.range(20).selectExpr(f"string(id) AS {WELL}")
    schema = f"{WELL} string"
    tables_before = spark.catalog.listTables()
    writer = TableStore(spark, path)
    writer.write("wells", df, bucket_spec)
    writer.commit()
    store = TableStore(spark, path)
    assert store.buckets("wells") == bucket_spec
    assert collect_sorted_rows(
        store.read_in_buckets("wells", schema)
    ) == collect_sorted_rows(df)
    store.append("wells", df)
    assert (
        store.buckets("wells") is None
        and store.read_in_buckets("wells", schema).count() == 40
    )
    assert spark.catalog.listTables() == tables_before


def test_single_pass_preparation_enriches_without_reshuffling(written_plans):
    plans = written_plans("enrich_disclosures")
    tables = ("normalized", "enriched")
    assert [count_full_row_shuffles(plans[name]) for name in tables] == [1, 0]


def test_publishing_from_raw_rows_shuffles_once(written_plans):
    assert (
        count_full_row_shuffles(written_plans("publish_star_schema")["enriched"]) == 1
    )


@pytest.mark.parametrize("dimension", [well_dimension, ingredient_dimension])
def test_dimension_aggregates_before_sorting(spark, capsys, dimension):
    row = ["1" if column in (WELL, CAS) else None for column in ENRICHED_COLUMNS]
    dimension(make_df(spark, build_schema_ddl(ENRICHED_COLUMNS), [row] * 2)).explain()
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage_plan and "Sort" not in scan_stage_plan
