"""Queries for the chemicals page. Only additives are counted, as water and sand would dominate.

Chemicals are keyed by display name in the ingredient dimension; CAS values sharing one are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fluidledger.dashboard.filters import FilteredView, roll_up_volumes
from fluidledger.dashboard.rankings import (
    rank_by_volume,
    filter_top_k_by_volume,
    with_chemical_name,
)
from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.operators.grouping import most_frequent
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.schema import CAS, PURPOSE, TRADE_SECRET


def compute_kpis(view: FilteredView) -> DataFrame:
    """Return one row: CAS count, trade secret well count and top disclosed chemical by volume."""
    by_cas = (
        view.per_well(CAS, additives=True)
        .groupBy(CAS)
        .agg(
            count_if(col(CAS) == TRADE_SECRET).alias("secret_wells"),
            exact_sum(col("volume")).alias("volume"),
        )
    )
    by_name = (
        with_chemical_name(by_cas, view.star)
        .groupBy(when(is_disclosed(), col("chemical")).alias("name"))
        .agg(
            count(CAS).alias("cas_values"),
            F.sum("secret_wells").alias("secret_wells"),
            to_double(exact_sum(col("volume"))).alias("volume"),
        )
    )
    return by_name.agg(
        coalesce(F.sum("cas_values"), lit(0)).alias("chemicals"),
        coalesce(F.sum("secret_wells"), lit(0)).alias("trade_secret_wells"),
        most_frequent("name", "volume").alias("top_chemical"),
    )


def top_chemicals(view: FilteredView, k: int = 15) -> DataFrame:
    """Return the top `k` additive chemicals by volume."""
    volumes = with_chemical_name(view.volume_by(CAS, additives=True), view.star)
    return rank_by_volume(volumes, "chemical", "chemical", k)


def top_chemicals_by_purpose(view: FilteredView, k: int = 8) -> DataFrame:
    """Return the volume of the top `k` additive chemicals, broken down by purpose."""
    volumes = with_chemical_name(
        view.volume_by(CAS, PURPOSE, additives=True), view.star
    )
    return filter_top_k_by_volume(
        roll_up_volumes(volumes, "chemical", PURPOSE), "chemical", k
    )
