"""Skew detection, partition sizing and per-group selection using map-side partial aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from fluidledger.session import SINGLE_TASK_ROWS, TASK_ROWS, get_setting

# A key is hot above this fraction of all rows. The minimum excludes keys too small to cause skew.
_HOT_KEY_FRACTION = 0.02
_HOT_KEY_MIN_ROWS = 1000


class ShufflePlan(NamedTuple):
    """Whether any key is `hot` and, if not, the partition count (`tasks`) for a shuffle by key."""

    hot: bool
    tasks: int | None


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether any key has too many rows for one task. Scans only the key column."""
    return plan_shuffle(rows, key).hot


def plan_shuffle(rows: DataFrame, key: str) -> ShufflePlan:
    """Plan a shuffle by `key` from its row counts. Scans only the key column."""
    max_key_rows, total_rows = (
        rows.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return plan_shuffle_from_counts(rows.sparkSession, max_key_rows, total_rows)


def plan_shuffle_from_counts(
    spark: SparkSession, max_key_rows: int | None, total_rows: int | None
) -> ShufflePlan:
    """Plan a shuffle from the row count of the most frequent key and the total row count."""
    is_skewed = is_hot_key(spark, max_key_rows, total_rows)
    return ShufflePlan(
        is_skewed, None if is_skewed else estimate_num_partitions(spark, total_rows)
    )


def is_hot_key(
    spark: SparkSession, max_key_rows: int | None, total_rows: int | None
) -> bool:
    """Return whether a key with `max_key_rows` out of `total_rows` is too large for one task."""
    if total_rows is None:
        return False
    skew_threshold = max(total_rows * _HOT_KEY_FRACTION, _HOT_KEY_MIN_ROWS)
    return max_key_rows > min(skew_threshold, get_setting(spark, SINGLE_TASK_ROWS))


def estimate_num_partitions(spark: SparkSession, rows: int | None) -> int | None:
    """Estimate the partition count, rounded up to a multiple of the default parallelism.

    Returns None if all rows fit in a single task.
    """
    min_partitions = (rows or 0) / get_setting(spark, TASK_ROWS)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        math.ceil(min_partitions / parallelism) * parallelism
        if min_partitions > 1
        else None
    )


def repartition_by_key(
    rows: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Repartition by `key`, using the partition count from `estimate_num_partitions` if set.

    By default, adaptive query execution (AQE) sizes partitions by compressed bytes, a poor estimate
    of the memory needed to join, sort and group the rows.
    """
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = ("row_no",),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`.

    The row is kept intact: its nulls are never filled from later rows. `also` adds aggregates
    computed over all rows of the key.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    first_row = min_by(struct(*value_cols), sort_key).alias("_first")
    return (
        rows.groupBy(*keys).agg(first_row, *also).select("*", "_first.*").drop("_first")
    )


def prune_duplicate_candidates(
    rows: DataFrame, order_by: Sequence[str] = ("row_no",), also: Sequence[Column] = ()
) -> DataFrame:
    """Among rows with identical string columns, keep intact those that may sort first.

    `first_per_key` needs a sort aggregate to carry string values, whereas this uses a hash
    aggregate. Run it first when the key is a string and string values mostly repeat, as with the
    well attributes on a job's rows. `also` adds aggregates over each group of collapsed rows.
    """
    *leading_cols, last_col = order_by
    group_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" or name in leading_cols
    ]
    first_values = [
        min_by(name, last_col).alias(name)
        for name in rows.columns
        if name not in group_cols
    ]
    return rows.groupBy(*group_cols).agg(*first_values, *also)


def vote_sort_key(value: Column, frequency: Column) -> Column:
    """Build a struct that sorts by frequency descending, then by value ascending."""
    return when(
        value.isNotNull(), struct((-frequency).alias("deficit"), value.alias("value"))
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to the most frequent non-null one; ties go to the lowest value.

    Unlike `mode`, counting first avoids holding each group's distinct values in memory.
    """
    return F.min(vote_sort_key(col(value_col), col(count_col)))["value"]
