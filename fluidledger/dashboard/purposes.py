"""Additive purposes page: KPIs, rankings, yearly trends and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from fluidledger.dashboard.filters import FilteredView, roll_up_volumes
from fluidledger.dashboard.rankings import (
    rank_by_volume,
    with_rank,
    filter_top_k_by_volume,
    with_chemical_name,
    with_double_volume,
)
from fluidledger.functions.arithmetic import exact_sum, percent, to_double
from fluidledger.operators.grouping import most_frequent
from fluidledger.operators.ranking import with_row_number
from fluidledger.schema import CAS, PURPOSE, SUPPLIER, YEAR
from fluidledger.sources.scratch import materialize

# Default purpose for the drill-down, if present in the view.
PREFERRED_PURPOSE = "Friction Reducer"


def headline(view: FilteredView) -> DataFrame:
    """Return one row of KPIs: purpose count, top purpose and its share of additive volume."""
    totals = view.volume_by(PURPOSE, additives=True).withColumn(
        "plain", to_double(col("volume"))
    )
    grand_total = to_double(exact_sum(col("volume")))
    return totals.agg(
        count("*").alias("purposes"),
        most_frequent(PURPOSE, "plain").alias("top_purpose"),
        when(grand_total > 0, percent(F.max("plain"), grand_total))
        .otherwise(0.0)
        .alias("top_purpose_pct"),
    )


def rank_purposes(view: FilteredView) -> DataFrame:
    """Rank all purposes by volume and number them alphabetically for the drill-down list."""
    ranked = rank_by_volume(view.per_well(PURPOSE), PURPOSE, "purpose")
    numbered = with_row_number(
        ranked.withColumn("in_top8", col("rank") <= 8), "option_no", ["purpose"]
    )
    return numbered.withColumn("option_no", col("option_no").cast("int"))


def yearly_volume_trend(view: FilteredView, k: int = 6) -> DataFrame:
    """Return the volume per well start year for the overall top `k` purposes."""
    yearly = filter_top_k_by_volume(view.volume_by(YEAR, PURPOSE), PURPOSE, k)
    return yearly.select(
        col(YEAR).alias("year"), col(PURPOSE).alias("purpose"), "volume"
    )


def top_chemicals(
    view: FilteredView, purpose: str | None = None, k: int = 12
) -> DataFrame:
    """Return the top `k` chemicals by volume for `purpose`, or for the drill-down default."""
    volumes = _filter_by_purpose(view.volume_by(PURPOSE, CAS), purpose)
    return _rank_within_purpose(with_chemical_name(volumes, view.star), "chemical", k)


def top_suppliers(
    view: FilteredView, purpose: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` suppliers by volume for `purpose`, or for the drill-down default."""
    volumes = _filter_by_purpose(view.volume_by(PURPOSE, SUPPLIER), purpose)
    return _rank_within_purpose(
        volumes.withColumnRenamed(SUPPLIER, "supplier"), "supplier", k
    )


def _filter_by_purpose(volumes: DataFrame, purpose: str | None) -> DataFrame:
    """Filter to `purpose`, defaulting to `PREFERRED_PURPOSE` if present, else the first by name."""
    if purpose is not None:
        return volumes.filter(col(PURPOSE) == purpose)
    materialized = materialize(volumes)
    preferred = F.max(when(col(PURPOSE) == PREFERRED_PURPOSE, PREFERRED_PURPOSE))
    default_purpose = materialized.agg(coalesce(preferred, F.min(PURPOSE))).scalar()
    return materialized.filter(col(PURPOSE) == default_purpose)


def _rank_within_purpose(volumes: DataFrame, label: str, k: int) -> DataFrame:
    totals = roll_up_volumes(
        volumes.filter(isnotnull(label)), col(PURPOSE).alias("purpose"), label
    )
    return with_rank(with_double_volume(totals), "volume", label, k)
