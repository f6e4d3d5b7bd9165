"""Formations page: formation rankings, additive usage and missing-formation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from fluidledger.dashboard.filters import FilteredView, roll_up_volumes
from fluidledger.dashboard.rankings import (
    rank_by_volume,
    rank_by_well_count,
    with_chemical_name,
)
from fluidledger.functions.arithmetic import percent
from fluidledger.schema import CAS, CENTRE, FORMATION, PURPOSE


def coverage(view: FilteredView) -> DataFrame:
    """Return the share of wells with a null formation: overall, per field centre and per field."""
    wells = view.wells(CENTRE, "field_name", FORMATION)
    levels = wells.select(
        lit(1).alias("wells"),
        isnull(FORMATION).alias("missing"),
        lit("").alias("all"),
        col(CENTRE).alias("centre"),
        col("field_name").alias("field"),
    ).unpivot(["wells", "missing"], ["all", "centre", "field"], "level", "name")
    # Add a zero-count row so that an empty view still reports its overall total.
    placeholder_row = wells.sparkSession.sql(
        "SELECT 0 wells, false missing, 'all' level, '' name"
    )
    counts = (
        levels.filter(isnotnull("name"))
        .unionByName(placeholder_row)
        .groupBy("level", "name")
        .agg(F.sum("wells").alias("wells"), count_if("missing").alias("missing_wells"))
    )
    return counts.withColumn("null_pct", percent(col("missing_wells"), col("wells")))


def top_by_wells(view: FilteredView, k: int = 15) -> DataFrame:
    """Return the top `k` formations by well count."""
    return rank_by_well_count(view, FORMATION, "formation", k)


def top_by_volume(view: FilteredView, k: int = 15) -> DataFrame:
    """Return the top `k` formations by pumped volume."""
    return rank_by_volume(view.per_well(FORMATION), FORMATION, "formation", k)


def top_chemicals(view: FilteredView, k: int = 10) -> DataFrame:
    """Return the top `k` additive chemicals by volume in wells with a known formation."""
    well_volumes = view.per_well(FORMATION, CAS, additives=True).filter(
        isnotnull(FORMATION)
    )
    chemical_volumes = with_chemical_name(roll_up_volumes(well_volumes, CAS), view.star)
    return rank_by_volume(chemical_volumes, "chemical", "chemical", k)


def top_purposes(view: FilteredView, k: int = 8) -> DataFrame:
    """Return the top `k` additive purposes by volume in wells with a known formation."""
    well_volumes = view.per_well(FORMATION, PURPOSE).filter(isnotnull(FORMATION))
    return rank_by_volume(well_volumes, PURPOSE, "purpose", k)
