"""Ranking and gapless row numbering. `order_by` must be a total order for deterministic results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from fluidledger.operators.joins import join_null_safe
from fluidledger.session import SINGLE_TASK_ROWS, get_setting
from fluidledger.sources.scratch import materialize, materialize_measured


def ranking_order(metric_col: str, label_col: str) -> list[Column]:
    """Return the standard ranking order: metric descending, then label in code-point order."""
    return [desc(metric_col), asc(label_col)]


def top_k(
    rows: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per `by` group, with a 1-based `rank`.

    In both cases, each task keeps only its local top `k` before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return rows.withColumn("rank", rank).filter(col("rank") <= k)
    return rows.orderBy(*order_by).limit(k).withColumn("rank", rank)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, overall or within each `by` group.

    The input is materialized and counted first unless `count` is given. Small inputs are sorted in
    a single task. Large inputs are range-partitioned and numbered in parallel, with each partition
    offset by the row counts of the preceding partitions.
    """
    if count is None:
        rows, metrics = materialize_measured(rows, count=F.count("*"))
        count = metrics["count"]
    if count <= get_setting(rows.sparkSession, SINGLE_TASK_ROWS):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return rows.withColumn(output_col, row_number.cast("bigint"))

    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    running_total = F.sum("count").over(Window.partitionBy(*by).orderBy("_range"))
    counts_df = partitioned_df.groupBy("_range", *by).count()
    offsets_df = counts_df.select(
        "_range", *by, (running_total - col("count")).alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", *by).orderBy(*order_by)
    )
    numbered_df = join_null_safe(
        partitioned_df.withColumn(output_col, local_row_number),
        offsets_df,
        ["_range", *by],
    )
    return numbered_df.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_range", "_offset"
    )
