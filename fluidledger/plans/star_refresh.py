"""Refresh the star schema incrementally from monthly deliveries, always matching a full rebuild.

Fact rows and well attributes depend only on their own well, so only wells with a changed job are
recomputed and upserted into the delta layer of those two tables. The other dimensions depend on
all wells. They are derived from the stored counts in `tallies`, adjusted by subtracting replaced
rows and adding new ones, and from each ingredient's first row in `first_rows`. All tables share one
commit, so an interrupted refresh leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when

from fluidledger.operators.grouping import first_per_key
from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.operators.tallies import count_rows, count_by_grouping_sets
from fluidledger.plans import submissions
from fluidledger.plans.stages import lookup_signatures
from fluidledger.plans.submissions import ROW_ORDER
from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.census import (
    CARRIER_VOTE_COLUMNS,
    DIMENSION_FIELDS,
    NAME_VOTE_COLUMNS,
)
from fluidledger.preparation.enrichment import with_formation, with_operator
from fluidledger.preparation.ingredients import canonical_names
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.preparation.suppliers import (
    build_carrier_lookup,
    is_carrier,
    with_carrier_supplier,
    with_clean_supplier,
)
from fluidledger.schema import (
    CARRIER_FLUID,
    CAS,
    FACT_COLUMNS,
    FORMATION,
    JOB_KEYS,
    OPERATOR,
    PURPOSE,
    SUPPLIER,
    WELL,
    WELL_COLUMNS,
    YEAR,
)
from fluidledger.session import run_concurrently
from fluidledger.sources.layers import COMPACTION_THRESHOLD, replace_all, upsert_groups
from fluidledger.sources.scratch import materialize
from fluidledger.sources.store import TableStore
from fluidledger.star.model import (
    StoredStar,
    purpose_dimension,
    supplier_dimension,
    with_display_name,
)

_FIRST_ROW_COLUMNS = (CAS, *ROW_ORDER, "ingredient_name")


def start_star(
    disclosures: DataFrame, lookup_paths: LookupPaths, path: str
) -> StoredStar:
    """Publish an incrementally refreshable star schema from a full export's raw rows."""
    store = TableStore(disclosures.sparkSession, path)
    submissions.write_base(store, disclosures)
    _rebuild(store, lookup_paths)
    return StoredStar.load(store.spark, path)


def refresh_star(
    updates: DataFrame,
    lookup_paths: LookupPaths,
    path: str,
    fold_above: float = COMPACTION_THRESHOLD,
) -> StoredStar:
    """Apply the raw rows of complete deliveries. A changed lookup triggers a full rebuild."""
    store = TableStore(updates.sparkSession, path)
    incoming_df, existing_df = submissions.load_incoming_and_existing(store, updates)
    if store.notes.get("lookups") != lookup_signatures(store.spark, lookup_paths):
        if (
            upserts_df := submissions.select_rows_to_upsert(incoming_df, existing_df)
        ) is not None:
            upsert_groups(store, submissions.TABLE, upserts_df, JOB_KEYS, fold_above)
        _rebuild(store, lookup_paths)
    else:
        # Materialize so that comparing versions and recomputing wells share one base layer scan.
        existing_df = materialize(existing_df)
        if (
            upserts_df := submissions.select_rows_to_upsert(incoming_df, existing_df)
        ) is not None:
            _apply_incremental_update(
                store,
                Lookups(store.spark, lookup_paths),
                existing_df,
                upserts_df,
                fold_above,
            )
    return StoredStar.load(store.spark, path)


def denormalize_facts(star: StoredStar) -> DataFrame:
    """Add the well's year, formation and operator and the ingredient's name to each fact row."""
    facts = star.facts("origin", *FACT_COLUMNS)
    facts_with_wells = join_lookup(
        facts, star.wells(WELL, YEAR, FORMATION, OPERATOR), [WELL]
    )
    return join_lookup(
        facts_with_wells, star.ingredients(CAS, "ingredient_name_display"), [CAS]
    )


def _rebuild(store: TableStore, lookup_paths: LookupPaths) -> None:
    lookups = Lookups(store.spark, lookup_paths)
    rows = submissions.read_submissions(store)
    # The carrier vote only distinguishes carrier rows from the rest, so group other types together.
    classified_df = rows.withColumn("component_type", when(is_carrier(), CARRIER_FLUID))
    carrier_counts, name_counts, dimension_counts = count_by_grouping_sets(
        classified_df,
        CARRIER_VOTE_COLUMNS,
        ("origin", *NAME_VOTE_COLUMNS),
        DIMENSION_FIELDS,
    )
    usage_counts = name_counts.unionByName(dimension_counts, allowMissingColumns=True)
    run_concurrently(
        store.spark,
        lambda: replace_all(
            store, "fact_ingredients", _build_facts(rows, carrier_counts, lookups)
        ),
        lambda: replace_all(store, "dim_well", _build_well_dimension(rows, lookups)),
        lambda: _write_shared_dimensions(
            store, _tallies(usage_counts, lookups), name_counts
        ),
    )
    store.commit(lookups=lookup_signatures(store.spark, lookup_paths))


def _apply_incremental_update(
    store: TableStore,
    lookups: Lookups,
    existing_df: DataFrame,
    upserts_df: DataFrame,
    fold_above: float,
) -> None:
    changed_jobs = build_lookup(upserts_df.select(*JOB_KEYS).distinct())
    affected_df = join_lookup(
        existing_df, changed_jobs.table.select(WELL).distinct(), [WELL], "left_semi"
    )
    unchanged_df, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            join_lookup(affected_df, changed_jobs, JOB_KEYS, "left_anti")
        ),
        lambda: upsert_groups(
            store, submissions.TABLE, upserts_df, JOB_KEYS, fold_above
        ),
    )
    replaced_df = join_lookup(existing_df, changed_jobs, JOB_KEYS, "left_semi")
    merged_df = unchanged_df.unionByName(upserts_df)

    def upsert_wells(table_name: str, recomputed_df: DataFrame) -> None:
        upsert_groups(store, table_name, materialize(recomputed_df), [WELL], fold_above)

    def update_shared_dimensions() -> None:
        retractions = _tallies(replaced_df, lookups).withColumn("votes", -col("votes"))
        partial_counts = (
            store.read("tallies")
            .union(retractions)
            .union(_tallies(upserts_df, lookups))
        )
        _write_shared_dimensions(
            store, partial_counts, _first_row_candidates(store, replaced_df, upserts_df)
        )

    run_concurrently(
        store.spark,
        lambda: upsert_wells(
            "fact_ingredients", _build_facts(merged_df, merged_df, lookups)
        ),
        lambda: upsert_wells("dim_well", _build_well_dimension(merged_df, lookups)),
        update_shared_dimensions,
    )
    store.commit()


def _first_row_candidates(
    store: TableStore, replaced_df: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    """Return the candidates for each ingredient's first row.

    History is read only for ingredients whose stored first row was replaced.
    """
    first_rows = store.read("first_rows").select(*_FIRST_ROW_COLUMNS)
    invalidated_keys = build_lookup(
        join_lookup(replaced_df, first_rows, _FIRST_ROW_COLUMNS, "left_semi").select(
            CAS
        )
    )
    valid_first_rows = join_lookup(first_rows, invalidated_keys, [CAS], "left_anti")
    candidates = valid_first_rows.unionByName(upserts_df.select(*_FIRST_ROW_COLUMNS))
    if invalidated_keys.table.isEmpty():
        return candidates
    history = submissions.read_submissions(store).select(*_FIRST_ROW_COLUMNS)
    return candidates.unionByName(
        join_lookup(history, invalidated_keys, [CAS], "left_semi")
    )


def _tallies(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Return partial counts (`votes`) per `value` and `kind`: CAS with `name`, supplier, purpose."""
    standardized_df = with_clean_supplier(rows, lookups.suppliers)
    lowercase_name = lower("ingredient_name")
    grouped = standardized_df.groupBy(
        CAS, lowercase_name.alias("name"), SUPPLIER, PURPOSE
    )
    usage_counts = grouped.agg(count_rows(rows).alias("count"))
    stack_args = f"'{CAS}', {CAS}, name, '{SUPPLIER}', {SUPPLIER}, NULL, '{PURPOSE}', {PURPOSE}, NULL"
    unpivoted_df = usage_counts.selectExpr(
        f"stack(3, {stack_args}) AS (kind, value, name)", "count AS votes"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def _write_shared_dimensions(
    store: TableStore, partial_counts: DataFrame, candidates: DataFrame
) -> None:
    totals = partial_counts.groupBy("kind", "value", "name").agg(
        F.sum("votes").alias("votes")
    )
    first_rows = first_per_key(
        candidates.select(*_FIRST_ROW_COLUMNS).dropna(subset=[CAS]), [CAS], ROW_ORDER
    )
    totals, first_rows = run_concurrently(
        store.spark,
        lambda: store.write("tallies", totals.filter("votes > 0")),
        lambda: store.write("first_rows", first_rows),
    )

    def get_value_counts(column: str) -> DataFrame:
        return totals.filter(col("kind") == column).withColumnRenamed("value", column)

    clean_name = coalesce("ingredient_name_clean", lower("ingredient_name"))
    ingredients = first_rows.join(canonical_names(get_value_counts(CAS)), CAS, "left")
    ingredients = with_display_name(
        ingredients.withColumn("ingredient_name_clean", clean_name)
    )
    run_concurrently(
        store.spark,
        lambda: store.write("dim_ingredient", ingredients),
        lambda: store.write(
            "dim_supplier", supplier_dimension(get_value_counts(SUPPLIER))
        ),
        lambda: store.write(
            "dim_additive_purpose", purpose_dimension(get_value_counts(PURPOSE))
        ),
    )


def _build_facts(rows: DataFrame, vote_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the fact rows for a set of wells, given all of their rows.

    Carrier suppliers are inferred from `vote_rows`: the same rows or their pre-aggregated counts.
    """
    standardized_df = with_clean_supplier(rows, lookups.suppliers)
    carriers = build_carrier_lookup(with_clean_supplier(vote_rows, lookups.suppliers))
    facts = with_amounts(
        with_carrier_supplier(standardized_df, carriers),
        hot=carriers.hot,
        tasks=carriers.tasks,
    )
    return facts.select("origin", *FACT_COLUMNS)


def _build_well_dimension(rows: DataFrame, lookups: Lookups) -> DataFrame:
    available_columns = [column for column in WELL_COLUMNS if column in rows.columns]
    first_rows = first_per_key(
        rows.select(*ROW_ORDER, *available_columns), [WELL], ROW_ORDER
    )
    return with_operator(with_formation(first_rows, lookups), lookups).select(
        *WELL_COLUMNS
    )
