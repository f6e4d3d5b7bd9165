"""Helpers shared by the dashboard pages: rankings by well count or volume, and top-k filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull

from fluidledger.dashboard.filters import FilteredView, roll_up_volumes
from fluidledger.functions.arithmetic import to_double
from fluidledger.operators.ranking import ranking_order, with_row_number, top_k
from fluidledger.schema import CAS
from fluidledger.sources.scratch import materialize
from fluidledger.star.model import Star


def with_rank(
    rows: DataFrame, measure: str, label: str, k: int | None = None
) -> DataFrame:
    """Add `rank` by `measure`, breaking ties by `label`; keep only the top `k` if `k` is given."""
    order = ranking_order(measure, label)
    if k is not None:
        return top_k(rows, k, order)
    return with_row_number(rows, "rank", order).withColumn(
        "rank", col("rank").cast("int")
    )


def rank_by_well_count(
    view: FilteredView, column: str, label: str, k: int | None = None
) -> DataFrame:
    """Rank the non-null values of a well column, aliased as `label`, by well count."""
    values = view.wells(column).toDF(label).dropna()
    return with_rank(
        values.groupBy(label).agg(count("*").alias("wells")), "wells", label, k
    )


def rank_by_volume(
    volumes: DataFrame, column: str, label: str, k: int | None = None
) -> DataFrame:
    """Rank the non-null values of a column, aliased as `label`, by total exact volume."""
    totals = roll_up_volumes(
        volumes.filter(isnotnull(column)), col(column).alias(label)
    )
    return with_rank(with_double_volume(totals), "volume", label, k)


def filter_top_k_by_volume(volumes: DataFrame, column: str, k: int) -> DataFrame:
    """Keep the rows whose `column` value is in the top `k` by total volume."""
    materialized = materialize(volumes)
    top_values = rank_by_volume(materialized, column, column, k).select(column)
    return with_double_volume(
        materialized.join(broadcast(top_values), column, "left_semi")
    )


def with_chemical_name(cas_totals: DataFrame, star: Star) -> DataFrame:
    """Add the display name, as `chemical`, to rows already aggregated by CAS value."""
    names = star.ingredients(CAS, "ingredient_name_display").toDF(CAS, "chemical")
    return cas_totals.join(names, CAS, "left")


def with_double_volume(volumes: DataFrame) -> DataFrame:
    """Convert the exact `volume` to a double for display."""
    return volumes.withColumn("volume", to_double(col("volume")))
