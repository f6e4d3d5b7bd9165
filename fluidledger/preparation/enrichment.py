"""Add field, pool, formation and operator from the registers, preserving the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fluidledger.operators.joins import (
    Lookup,
    join_group_summary,
    join_lookup,
    collect_salt_mask,
)
from fluidledger.preparation.lookups import POOL_CODES, Lookups
from fluidledger.schema import WELL
from fluidledger.sources.scratch import materialize

_WELL_KEYS = (WELL, "uwi")


def enrich(
    rows: DataFrame,
    lookups: Lookups,
    same_rows: DataFrame | None = None,
    by_well: bool = False,
) -> DataFrame:
    """Add the well register's codes, their corresponding names, and the operator.

    The registers grow with the number of wells. If any is too large to broadcast, all lookups
    are resolved per well and joined back together, so that the wide rows are shuffled only once.
    Rows already partitioned `by_well` aren't shuffled at all within `joining_in_place`.
    `same_rows` is an optional, cheaper source of the same row numbers, licences and UWIs.
    """
    if lookups.codes.small and lookups.pools.small and lookups.holders.small:
        return with_operator(with_formation(rows, lookups), lookups)
    well_groups = (rows if same_rows is None else same_rows).groupBy(*_WELL_KEYS)
    wells = well_groups.agg(F.min("row_no").alias("row_no"), collect_salt_mask())
    enriched_wells = with_operator(with_formation(wells, lookups), lookups)
    if by_well:
        added_columns = [
            column for column in enriched_wells.columns if column not in wells.columns
        ]
        return _join_by_well(
            rows, materialize(enriched_wells.select(*_WELL_KEYS, *added_columns))
        )
    return join_group_summary(rows, enriched_wells.drop("row_no"), _WELL_KEYS)


def with_formation(wells: DataFrame, lookups: Lookups) -> DataFrame:
    """Look up field and pool codes by `uwi`, then field, pool and formation names by code pair."""
    wells_with_codes = _join_well_lookup(
        wells.withColumn("uwi_display", col("uwi")), lookups.codes, ["uwi_display"]
    )
    return _join_well_lookup(
        wells_with_codes.drop("uwi_display"), lookups.pools, POOL_CODES
    )


def with_operator(wells: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the current licence holder, with no fallback to the reported name."""
    return _join_well_lookup(wells, lookups.holders, [WELL])


def _join_by_well(rows: DataFrame, wells: DataFrame) -> DataFrame:
    """Left join well attributes. Reusing the partitioning requires a plain `=` on the licence."""
    renamed_wells = wells.withColumnsRenamed({WELL: "_well", "uwi": "_uwi"}).hint(
        "shuffle_hash"
    )
    join_condition = expr(f"{WELL} = _well AND uwi <=> _uwi")
    return rows.join(renamed_wells, join_condition, "left").drop("_well", "_uwi")


def _join_well_lookup(
    wells: DataFrame, lookup: Lookup, join_keys: Sequence[str]
) -> DataFrame:
    """Join a lookup to the wells, materializing them first if the lookup is large.

    A salted join reads its input twice, and materializing is cheaper than recomputing the wells.
    """
    return join_lookup(wells if lookup.small else materialize(wells), lookup, join_keys)
