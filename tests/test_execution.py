"""Tests for job execution: column pruning, predicate pushdown, shuffles, skew and task retries."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from fluidledger.dashboard import queries
from fluidledger.dashboard.filters import FilterState, FilteredView
from fluidledger.dashboard.search import search
from fluidledger.operators import joins
from fluidledger.preparation.amounts import with_amounts
from fluidledger.schema import (
    AMOUNT,
    CAS,
    CONCENTRATION,
    PRODUCT,
    PURPOSE,
    QUANTITY,
    UNIT,
    WELL,
)
from fluidledger.session import BROADCAST_BYTES
from fluidledger.sources.scratch import materialize, materialize_measured
from fluidledger.star.live import open_star
from fluidledger.star.model import StoredStar
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_behind(plan_of):
    """Return a helper that captures the query plans of a result and its materialized lookups."""

    def explain(build_df):
        with patch.object(
            joins, "materialize_measured", wraps=materialize_measured
        ) as materialize_spy:
            result_df = build_df()
        return "".join(
            map(
                plan_of,
                [result_df, *(call.args[0] for call in materialize_spy.call_args_list)],
            )
        )

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def make_ingredient_rows(session, well_expr):
    return session.range(240_000, numPartitions=4).selectExpr(
        "id AS row_no",
        f"string({well_expr}) AS {WELL}",
        "date'2020-05-01' AS start_date",
        f"string(NULL) AS {PRODUCT}",
        f"'kg' AS {UNIT}",
        f"5.0D AS {CONCENTRATION}",
        f"8.0D AS {QUANTITY}",
    )


def test_year_bounds_query_scans_three_columns(spark, sample_dir, plan_of):
    plan = plan_of(queries.facet_year_bounds(spark, sample_dir))
    assert get_scanned_columns(plan) == [{"row_no", WELL, "start_date"}]


def test_ranking_prunes_columns_and_avoids_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(queries.formation_top_chemicals(spark, sample_dir))
    assert (
        max(map(len, get_scanned_columns(plan))) <= 9
        and "TakeOrderedAndProject" in plan
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_filters_are_pushed_down_to_stored_star_scans(spark, plans_behind):
    keys_df = spark.range(3).selectExpr(f"string(id) AS {WELL}")
    facts_df = keys_df.selectExpr("*", "'Gel' AS additive_purpose", f"1.0D AS {AMOUNT}")
    tables = {
        "dim_well": keys_df.selectExpr("*", "2020 AS start_year"),
        "fact_ingredients": facts_df,
    }
    star = StoredStar({name: materialize(df) for name, df in tables.items()})
    view = FilteredView(star, FilterState(purposes=["Gel"]))
    plan = plans_behind(view.per_well)
    assert (
        "GreaterThanOrEqual(start_year,2011)" in plan
        and "EqualTo(additive_purpose,Gel)" in plan
    )


def test_wells_are_filtered_before_first_shuffle(spark, sample_dir):
    view = FilteredView(open_star(spark, sample_dir), queries.PACKAGE_STATE)
    plan = view.per_well(PRODUCT)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan.rpartition("Exchange hashpartitioning")[2]


def test_wells_are_filtered_before_normalization_without_broadcasts(
    spark, sample_dir, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sort_merge_df, broadcast_df = (
        FilteredView(
            open_star(spark_session, sample_dir), queries.PACKAGE_STATE
        ).per_well(PRODUCT)
        for spark_session in (session, spark)
    )
    plan = plan_of(sort_merge_df)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert sum(PRODUCT in exchange for exchange in exchanges) == 1
    assert "LeftSemi" in plan.partition("Window")[2].partition("Exchange")[0]
    assert collect_sorted_rows(sort_merge_df) == collect_sorted_rows(broadcast_df) != []


@pytest.mark.parametrize("query", [queries.overview_kpis, queries.chemical_search])
def test_facts_are_shuffled_once_without_broadcasts(spark, sample_dir, plan_of, query):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(query(session, sample_dir))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert sum(CAS in exchange and WELL in exchange for exchange in exchanges) == 1


def test_rare_chemical_search_shuffles_only_matching_wells(spark, sample_dir):
    view = FilteredView(open_star(spark, sample_dir))
    cas_counts_df = view.facts(CAS, PURPOSE).dropna().groupBy(CAS).count()
    rare_cas = cas_counts_df.filter("count > 3").orderBy("count", CAS).first()[CAS]
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 5000)
    low_threshold_view = FilteredView(open_star(session, sample_dir))
    assert not low_threshold_view.kept_wells().small
    hits_df = search(low_threshold_view, rare_cas)
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "LeftSemi" in plan.partition("REPARTITION_BY_COL")[2].partition("FileScan")[0]
    )
    assert (
        collect_sorted_rows(hits_df)
        == collect_sorted_rows(search(view, rare_cas))
        != []
    )


def test_small_wells_are_normalized_and_summed_with_one_shuffle(spark, plan_of):
    well_totals_df = (
        with_amounts(make_ingredient_rows(spark, "id div 40")).groupBy(WELL).sum(AMOUNT)
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(well_totals_df), re.MULTILINE))
        == 1
    )


def test_hot_key_is_normalized_across_multiple_partitions(spark_at_scale):
    normalized_df = with_amounts(
        make_ingredient_rows(spark_at_scale, "if(id % 3 = 0, -1, id div 40)")
    )
    is_hot_row = (col(WELL) == "-1") & (col("normalized_concentration") == 100 / 80_000)
    partition_counts = (
        normalized_df.groupBy(spark_partition_id()).agg(count_if(is_hot_row)).collect()
    )
    assert sum(count for _, count in partition_counts) == 80_000
    assert max(count for _, count in partition_counts) < 45_000


def test_adaptive_execution_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 400)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 20_000)
    summary_df = with_amounts(make_ingredient_rows(session, "1")).agg(
        F.count(AMOUNT), F.max("row_no")
    )
    assert tuple(summary_df.collect()[0]) == (240_000, 239_999)
    assert "skew=true" in plan_of(summary_df)


def test_task_retry_does_not_duplicate_rows_or_inflate_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(100_000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, metrics = materialize_measured(df, rows=F.count("*"))
    assert (
        metrics["rows"]
        == materialized_df.count()
        == materialized_df.distinct().count()
        == 100_000
    )
