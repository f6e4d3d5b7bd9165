"""Tests that task count, rather than task size, grows with the input.

All wells, features and labels are synthetic.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fluidledger.dashboard.filters import FilterState, FilteredView
from fluidledger.dashboard.overview import headline
from fluidledger.learning.classifier import classify
from fluidledger.operators.grouping import prune_duplicate_candidates
from fluidledger.operators.joins import KEY_ROW_COUNT
from fluidledger.preparation.folder import read_normalized
from fluidledger.schema import AMOUNT, CENTRE, PRODUCT
from fluidledger.session import TASK_ROWS
from fluidledger.star.live import open_star
from tests.support.build import (
    make_disclosure_row,
    make_df,
    format_timestamp,
    write_tables,
)
from tests.support.compare import collect_sorted_rows

ROWS_PER_TASK = 500


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, ROWS_PER_TASK)
    return session


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    disclosures = [
        make_disclosure_row(
            well=str(n), start=format_timestamp(f"{2010 + n % 10}-05-01"), cas=cas
        )
        for n in range(1, 1001)
        for cas in "abcd"
    ]
    return write_tables(tmp_path_factory.mktemp("data"), disclosures=disclosures)


def max_count_per_task(df, column):
    partition_counts = df.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    return max(count for _, count in partition_counts)


@pytest.mark.parametrize(("count", "labels"), [(600, 10), (600, 40), (1800, 10)])
def test_scoring_partitions_scale_with_examples_times_labels(
    spark, small_tasks, count, labels
):
    def predict(session):
        examples_df = session.range(count).selectExpr(
            "id AS example",
            "if(id % 7 = 0, 'test', 'train') AS split",
            f"id % {labels} AS label",
        )
        features_df = examples_df.selectExpr(
            "*", "explode(array('common', string(label))) AS clue"
        )
        return classify(examples_df, features_df, 1.0)

    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    predictions_df = predict(small_tasks)
    assert max_count_per_task(predictions_df, "predicted") * labels < 4 * ROWS_PER_TASK
    columns = ("example", "predicted", F.round("confidence", 9))
    assert collect_sorted_rows(predictions_df.select(*columns)) == collect_sorted_rows(
        predict(spark).select(*columns)
    )


def test_normalization_partitions_scale_with_row_count(small_tasks, data_dir):
    assert (
        max_count_per_task(read_normalized(small_tasks, data_dir), AMOUNT)
        < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("broadcasts", "first_year", "wells"),
    [("10m", 2011, 900), (-1, 2011, 900), (-1, 2016, 400)],
)
def test_view_partitions_scale_with_row_count_in_one_shuffle(
    small_tasks, data_dir, capsys, broadcasts, first_year, wells
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    small_tasks.conf.set("spark.sql.shuffle.partitions", 11)
    view = FilteredView(
        open_star(small_tasks, data_dir), FilterState(year_min=first_year)
    )
    facts_df = view.facts(PRODUCT, AMOUNT)
    facts_df.explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert sum(PRODUCT in exchange for exchange in exchanges) == 1
    assert max_count_per_task(facts_df, AMOUNT) < 2 * ROWS_PER_TASK
    assert collect_sorted_rows(headline(view)) == [
        (wells, 4 * wells, 100.0 * wells, 0, 4, 1, 1)
    ]


def test_well_rows_are_aggregated_before_sorting(spark, data_dir, capsys):
    wells_df = open_star(spark, data_dir).wells(CENTRE, KEY_ROW_COUNT)
    wells_df.explain()
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage_plan and "Sort" not in scan_stage_plan
    assert collect_sorted_rows(wells_df) == [("Askerholt", 4)] * 1000


def test_deduplication_by_string_columns_preserves_first_row_numeric_values(spark):
    rows = [
        (2, "a", 5.0),
        (1, "a", None),
        (4, None, 0.0),
        (3, None, -0.0),
        (5, "b", 1.0),
    ]
    deduplicated_df = prune_duplicate_candidates(
        make_df(spark, "row_no bigint, name string, depth double", rows)
    )
    assert repr(
        collect_sorted_rows(deduplicated_df, "row_no", "name", "depth")
    ) == repr([rows[1], rows[3], rows[4]])
