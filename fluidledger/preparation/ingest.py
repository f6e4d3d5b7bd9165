"""Run raw disclosures through stage one (ingest) and optionally stage two (normalize)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from fluidledger.operators.joins import Lookup, build_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.census import NAME_VOTE_COLUMNS, RawValueCounts
from fluidledger.preparation.cleaning import (
    clean_fields,
    clean_rows,
    filter_valid_licences,
)
from fluidledger.preparation.ingredients import (
    canonical_names,
    count_name_votes,
    with_clean_ingredient,
)
from fluidledger.preparation.suppliers import (
    build_carrier_lookup,
    with_carrier_supplier,
    with_clean_supplier,
)
from fluidledger.schema import CAS, RAW_SUPPLIER, WELL
from fluidledger.session import run_concurrently

VOTING_COLUMNS = (
    "row_no",
    WELL,
    "component_type",
    RAW_SUPPLIER,
    CAS,
    "ingredient_name",
)


class VoteResults(NamedTuple):
    """Lookups for each chemical's canonical name and each well's carrier supplier."""

    names: Lookup
    carriers: Lookup


def compute_votes(
    raw_df: DataFrame,
    supplier_entries: Lookup,
    value_counts: RawValueCounts | None = None,
) -> VoteResults:
    """Compute the ingredient name and carrier supplier votes concurrently.

    Each scans three columns. If `value_counts` is given, the name vote uses it instead of a scan.
    """
    clean_df = clean_rows(raw_df.select(*VOTING_COLUMNS))
    name_rows = value_counts.clean(NAME_VOTE_COLUMNS) if value_counts else clean_df
    names, carriers = run_concurrently(
        raw_df.sparkSession,
        lambda: build_lookup(canonical_names(count_name_votes(name_rows))),
        lambda: build_carrier_lookup(with_clean_supplier(clean_df, supplier_entries)),
    )
    return VoteResults(names, carriers)


def build_ingested_rows(
    raw_df: DataFrame,
    supplier_entries: DataFrame | Lookup,
    amounts: bool = False,
    votes: VoteResults | None = None,
) -> DataFrame:
    """Clean rows and add canonical supplier and ingredient names, flags and carrier suppliers.

    Source columns are never overwritten. `amounts` adds the stage two columns in the same pass.
    `votes` are computed first if not provided; only the final pass reads all columns.
    """
    supplier_entries = build_lookup(supplier_entries)
    names, carriers = votes or compute_votes(raw_df, supplier_entries)
    if amounts:
        rows = build_rows_with_amounts(filter_valid_licences(raw_df), carriers)
    else:
        # Fusing cleaning and joins generates a method too large for the JVM to compile, so add a
        # codegen barrier, unless a large lookup's split filters must be pushed down to the scan.
        clean_df = clean_rows(raw_df)
        rows = with_carrier_supplier(
            project_with_barrier(clean_df) if carriers.small else clean_df, carriers
        )
    return with_clean_ingredient(with_clean_supplier(rows, supplier_entries), names)


def build_rows_with_amounts(keyed: DataFrame, carriers: Lookup) -> DataFrame:
    """Clean rows that have a normalized licence key, and add amounts and carrier suppliers.

    A large carrier lookup reuses the shuffle by well. If a well is a hot key, the join splits the
    rows into two branches. The split must happen at the scan, or all upstream work would run twice.
    """
    by_well = carriers.hot is False
    if carriers.small or by_well:
        normalized_df = with_amounts(
            keyed, _clean_with_codegen_barrier, carriers.hot, carriers.tasks
        )
        return with_carrier_supplier(normalized_df, carriers, by_well)
    return with_amounts(
        with_carrier_supplier(clean_fields(keyed), carriers), hot=carriers.hot
    )


def _clean_with_codegen_barrier(keyed: DataFrame) -> DataFrame:
    """Clean the fields and add a codegen barrier.

    Fusing cleaning and summing generates a method too large for the JVM to compile.
    """
    return project_with_barrier(clean_fields(keyed), passing=WELL)
