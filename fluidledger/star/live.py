"""A star schema computed on demand from raw disclosures, for querying before publication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lower, min_by, when

from fluidledger.operators.grouping import (
    first_per_key,
    prune_duplicate_candidates,
    most_frequent,
)
from fluidledger.operators.joins import KEY_ROW_COUNT, Lookup, build_skew_aware_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.operators.tallies import count_rows
from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.cleaning import clean_fields, filter_valid_licences
from fluidledger.preparation.enrichment import with_formation, with_operator
from fluidledger.preparation.ingest import build_rows_with_amounts
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.preparation.suppliers import build_carrier_lookup, with_clean_supplier
from fluidledger.schema import (
    AMOUNT_COLUMNS,
    CARRIER_COLUMNS,
    CAS,
    CONCENTRATION,
    FIELDS,
    RAW_SUPPLIER,
    OPERATOR,
    POOL_COLUMNS,
    PRODUCT_ENTRY_KEYS,
    PURPOSE,
    QUANTITY,
    STAR_TABLES,
    SUPPLIER,
    SUPPLIER_COLUMNS,
    WELL,
)
from fluidledger.session import run_concurrently
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_table
from fluidledger.star.model import (
    Star,
    StoredStar,
    prefilter_by_wells,
    purpose_dimension,
    supplier_dimension,
    with_display_name,
)


class LiveStar:
    """Computes the same rows as a published star, running only the steps requested columns need."""

    _fact_columns = STAR_TABLES["fact_ingredients"]

    def __init__(self, raw_df: DataFrame, lookups: Lookups) -> None:
        self.spark = raw_df.sparkSession
        self._keyed = filter_valid_licences(raw_df)
        self._lookups = lookups

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """All five tables, keyed by their names in `STAR_TABLES`."""
        table_dfs = run_concurrently(
            self.spark,
            lambda: self.facts(*self._fact_columns),
            lambda: self.wells(*STAR_TABLES["dim_well"]),
            lambda: self.ingredients(*STAR_TABLES["dim_ingredient"]),
            lambda: supplier_dimension(self._in_use(SUPPLIER)),
            lambda: purpose_dimension(self._in_use(PURPOSE)),
        )
        return dict(zip(STAR_TABLES, table_dfs))

    def facts(self, *columns: str, near: Lookup | None = None) -> DataFrame:
        """Select fact columns, filtered to the wells in `near` if it is small enough to broadcast.

        No value depends on another well's rows, so the filter is applied at the scan. With a larger
        `near`, other wells may still be filtered out before normalization.
        """
        requested = set(columns)
        input_columns = (
            [*columns, RAW_SUPPLIER] if requested & set(SUPPLIER_COLUMNS) else columns
        )
        amount_inputs = [*input_columns, *PRODUCT_ENTRY_KEYS, CONCENTRATION, QUANTITY]
        if requested & set(CARRIER_COLUMNS):
            carriers = build_carrier_lookup(self._carrier_voters(near))
            filtered_df = prefilter_by_wells(
                self._fields(*amount_inputs, "component_type"), near
            )
            df = build_rows_with_amounts(filtered_df, carriers)
        elif requested & set(AMOUNT_COLUMNS):
            df = _amounts_for_wells(self._fields(*amount_inputs), near)
        else:
            df = project_with_barrier(
                clean_fields(prefilter_by_wells(self._fields(*input_columns), near))
            )
        if requested & set(SUPPLIER_COLUMNS):
            df = with_clean_supplier(df, self._lookups.suppliers)
        return df.select(*columns)

    def wells(self, *columns: str) -> DataFrame:
        """Select columns from the well dimension. Only each well's first row is cleaned."""
        needs_formation = any(column in POOL_COLUMNS for column in columns)
        df = self._fields(*columns, "start_date", *(["uwi"] if needs_formation else []))
        candidates = prune_duplicate_candidates(df, also=[count("*").alias("_rows")])
        count_aggs = (
            [F.sum("_rows").alias(KEY_ROW_COUNT)] if KEY_ROW_COUNT in columns else []
        )
        first_rows = first_per_key(candidates, [WELL], also=count_aggs).drop("_rows")
        wells = project_with_barrier(clean_fields(first_rows))
        if needs_formation:
            wells = with_formation(wells, self._lookups)
        if OPERATOR in columns:
            wells = with_operator(wells, self._lookups)
        return wells.select(*columns)

    def pick_wells(
        self, predicate: Column, filter_columns: Sequence[str], columns: Sequence[str]
    ) -> Lookup:
        """Build a lookup of wells matching `predicate`, counting all wells' rows to detect skew."""
        wells = self.wells(*dict.fromkeys([*columns, *filter_columns, KEY_ROW_COUNT]))
        return build_skew_aware_lookup(wells, predicate, columns)

    def ingredients(self, *columns: str) -> DataFrame:
        """Select columns from the ingredient dimension."""
        return build_ingredient_dimension(self._name_voters()).select(*columns)

    def _carrier_voters(self, near: Lookup | None) -> DataFrame:
        return self.facts(WELL, SUPPLIER, "component_type", near=near)

    def _name_voters(self) -> DataFrame:
        return clean_fields(self._fields(CAS, "ingredient_name"))

    def _in_use(self, column: str) -> DataFrame:
        """Return rows covering every supplier or purpose value in the fact table."""
        return self.facts(column)

    def _fields(self, *columns: str) -> DataFrame:
        """Select `row_no`, the well key and any requested export fields from valid-licence rows."""
        return self._keyed.select(
            "row_no", *(field for field in FIELDS if field in {WELL, *columns})
        )


def _amounts_for_wells(df: DataFrame, wells: Lookup | None) -> DataFrame:
    """Clean rows and add amounts, prefiltering by `wells` where it is cheap to do so.

    A lookup too large to broadcast is still semi-joined if it removes most rows and has no hot
    keys. The join reuses the shuffle by well that normalization needs, so it costs only a sort.
    """
    if wells is None:
        return with_amounts(df, clean_fields)
    if wells.small or wells.hot or not wells.selective:
        return with_amounts(
            prefilter_by_wells(df, wells), clean_fields, wells.hot, wells.tasks
        )
    licences = wells.table.select(WELL)
    num_partitions = wells.tasks
    if num_partitions:
        # A join reuses one side's partition count only if it is at least the session's setting.
        num_partitions = max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        licences = licences.repartition(num_partitions, WELL)
    filtered_df = project_with_barrier(df).join(
        licences.hint("merge"), WELL, "left_semi"
    )
    return with_amounts(filtered_df, clean_fields, wells.hot, num_partitions)


def build_ingredient_dimension(clean_df: DataFrame) -> DataFrame:
    """Build the ingredient dimension, finding the most frequent and first names in one scan."""
    name_counts = clean_df.groupBy(CAS, lower("ingredient_name").alias("name")).agg(
        count_rows(clean_df).alias("votes"),
        F.min("row_no").alias("first_seen"),
        min_by("ingredient_name", "row_no").alias("as_filed"),
    )
    clean_name = when(is_disclosed(), most_frequent("name", "votes")).otherwise(
        min_by("name", "first_seen")
    )
    chemicals = name_counts.groupBy(CAS).agg(
        clean_name.alias("ingredient_name_clean"),
        min_by("as_filed", "first_seen").alias("ingredient_name"),
    )
    return with_display_name(project_with_barrier(chemicals).filter(isnotnull(CAS)))


def open_star(spark: SparkSession, path: str) -> Star:
    """Load the star published in a folder, falling back to a live star over its raw tables."""
    if TableStore(spark, path).has("fact_ingredients"):
        return StoredStar.load(spark, path)
    raw_df = read_table(spark, path, "disclosures")
    return LiveStar(raw_df, Lookups(spark, LookupPaths.in_folder(path)))
