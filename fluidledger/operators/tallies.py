"""Grouped counts from one scan, so majority votes and distinct lists don't each rescan all rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fluidledger.sources.scratch import scratch_folder

ROW_WEIGHT = "_tally"


def count_by_grouping_sets(
    rows: DataFrame, *grouping_sets: Sequence[str], also: Sequence[Column] = ()
) -> list[DataFrame]:
    """Return each grouping set's distinct values with their minimum `row_no` and row count.

    The count is in the ROW_WEIGHT column. Each set is aggregated independently, so cardinalities
    add up instead of multiplying, and is written to its own partition, so it can be read on its
    own. `also` lists additional aggregates to compute for each group.
    """
    spark = rows.sparkSession
    columns = list(dict.fromkeys(chain(*grouping_sets)))
    counts_df = rows.groupingSets(
        [list(group_columns) for group_columns in grouping_sets], *columns
    ).agg(
        F.min("row_no").alias("row_no"),
        count("*").alias(ROW_WEIGHT),
        *also,
        F.grouping_id().alias("grouping_set"),
    )
    path = f"{scratch_folder(spark, 'tallies')}/rows"
    counts_df.write.partitionBy("grouping_set").parquet(path)
    stored_df = spark.read.schema(counts_df.schema).parquet(path)

    def read_grouping_set(group_columns: Sequence[str]) -> DataFrame:
        excluded = [column for column in columns if column not in group_columns]
        # `grouping_id` sets a bit per excluded column; the last column is the least significant.
        grouping_id = sum(
            2**bit for bit, column in enumerate(reversed(columns)) if column in excluded
        )
        return stored_df.filter(col("grouping_set") == grouping_id).drop(
            "grouping_set", *excluded
        )

    return [read_grouping_set(group_columns) for group_columns in grouping_sets]


def count_rows(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return a row count aggregate, optionally filtered, and weighted by ROW_WEIGHT if present."""
    if ROW_WEIGHT not in rows.columns:
        return count("*") if condition is None else count_if(condition)
    return coalesce(
        F.sum(ROW_WEIGHT if condition is None else when(condition, col(ROW_WEIGHT))),
        lit(0),
    )
