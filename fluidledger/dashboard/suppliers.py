"""Suppliers page. Includes only reported suppliers, not those inferred for carrier fluid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, least, lit, when

from fluidledger.dashboard.filters import FilteredView
from fluidledger.dashboard.rankings import rank_by_volume, with_rank
from fluidledger.functions.arithmetic import (
    exact_sum,
    percent,
    rounded_quotient,
    to_double,
)
from fluidledger.operators.grouping import most_frequent
from fluidledger.schema import PRODUCT, SUPPLIER

OTHERS_LABEL = "All others"


def headline(view: FilteredView) -> DataFrame:
    """Return one row of KPIs: supplier count, product count and top supplier by volume."""
    grouped = view.per_well(SUPPLIER, PRODUCT).groupingSets(
        [[SUPPLIER], [PRODUCT]], SUPPLIER, PRODUCT
    )
    return grouped.agg(to_double(exact_sum(col("volume"))).alias("volume")).agg(
        count(SUPPLIER).alias("suppliers"),
        count(PRODUCT).alias("products"),
        most_frequent(SUPPLIER, "volume").alias("top_supplier"),
    )


def market_share(view: FilteredView) -> DataFrame:
    """Rank all suppliers by volume, with their percentage share rounded to one decimal place."""
    return _rank_suppliers(view).select(
        "supplier", "volume", _rounded_share().alias("share_pct"), "rank"
    )


def top_k_with_others(view: FilteredView, k: int = 10) -> DataFrame:
    """Return the top `k` suppliers, plus one row for the rest if their total volume is positive."""
    is_top_k = col("rank") <= k
    grouped = _rank_suppliers(view).groupBy(
        least("rank", lit(k + 1)).alias("rank"), "market"
    )
    totals = grouped.agg(
        F.min("supplier").alias("name"), exact_sum(col("exact")).alias("exact")
    )
    volume = to_double(col("exact"))
    unrounded_share = percent(volume, to_double(col("market")))
    share = when(is_top_k, _rounded_share()).otherwise(unrounded_share)
    return totals.filter(is_top_k | (volume > 0)).select(
        "rank",
        when(is_top_k, col("name")).otherwise(OTHERS_LABEL).alias("supplier"),
        volume.alias("volume"),
        share.alias("share_pct"),
    )


def top_products(view: FilteredView, k: int = 12) -> DataFrame:
    """Return the top `k` products by volume, across suppliers and component types."""
    return rank_by_volume(view.per_well(PRODUCT), PRODUCT, "product", k)


def _rank_suppliers(view: FilteredView) -> DataFrame:
    """Rank suppliers by volume, with each one's `exact` volume and the `market` total."""
    totals = (
        view.volume_by(SUPPLIER).filter(isnotnull(SUPPLIER)).toDF("supplier", "exact")
    )
    suppliers = with_rank(
        totals.withColumn("volume", to_double(col("exact"))), "volume", "supplier"
    )
    return suppliers.withColumn(
        "market", suppliers.agg(exact_sum(col("exact"))).scalar()
    )


def _rounded_share() -> Column:
    return rounded_quotient(col("exact"), col("market"), 1000) / 10
