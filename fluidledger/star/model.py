"""The five tables of the star schema, and the dimension builders over enriched rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull

from fluidledger.functions.text import title_case
from fluidledger.operators.grouping import first_per_key, prune_duplicate_candidates
from fluidledger.operators.joins import Lookup, build_lookup
from fluidledger.operators.ranking import with_row_number
from fluidledger.schema import CAS, PURPOSE, STAR_TABLES, SUPPLIER, WELL, WELL_COLUMNS
from fluidledger.sources.layers import read_layered
from fluidledger.sources.store import TableStore

# Dimension name -> (foreign key in the fact table, key in the dimension).
DIMENSION_KEYS = {
    "dim_well": (WELL, WELL),
    "dim_ingredient": (CAS, CAS),
    "dim_supplier": (SUPPLIER, "supplier_name"),
    "dim_additive_purpose": (PURPOSE, PURPOSE),
}


class Star(Protocol):
    """Read interface to a stored or on-demand star schema, used by the dashboard and reports."""

    spark: SparkSession
    tables: dict[str, DataFrame]

    def facts(self, *columns: str, near: Lookup | None = None) -> DataFrame:
        """Select fact columns, filtered to the wells in `near` if it can be broadcast."""

    def wells(self, *columns: str) -> DataFrame:
        """Select columns from the well dimension."""

    def pick_wells(
        self, predicate: Column, filter_columns: Sequence[str], columns: Sequence[str]
    ) -> Lookup:
        """Build a lookup of `columns` for the wells whose `filter_columns` match `predicate`."""

    def ingredients(self, *columns: str) -> DataFrame:
        """Select columns from the ingredient dimension."""


class StoredStar:
    """A star schema backed by existing tables, keyed by their names in `STAR_TABLES`."""

    def __init__(self, tables: dict[str, DataFrame]) -> None:
        self.tables = tables
        self.spark = tables["fact_ingredients"].sparkSession

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredStar:
        """Load the latest star published in a folder, reading all five tables from one commit."""
        store = TableStore(spark, path)
        return cls({name: read_layered(store, name, [WELL]) for name in STAR_TABLES})

    def facts(self, *columns: str, near: Lookup | None = None) -> DataFrame:
        """Select fact columns, filtered to the wells in `near` if it can be broadcast."""
        return prefilter_by_wells(self.tables["fact_ingredients"], near).select(
            *columns
        )

    def pick_wells(
        self, predicate: Column, filter_columns: Sequence[str], columns: Sequence[str]
    ) -> Lookup:
        """Build a lookup of wells matching `predicate`, which is pushed down to the file scan."""
        return build_lookup(self.tables["dim_well"].filter(predicate).select(*columns))

    def wells(self, *columns: str) -> DataFrame:
        """Select columns from the well dimension."""
        return self.tables["dim_well"].select(*columns)

    def ingredients(self, *columns: str) -> DataFrame:
        """Select columns from the ingredient dimension."""
        return self.tables["dim_ingredient"].select(*columns)

    def create_views(self) -> None:
        """Register each table as a temporary view for use in `spark.sql`."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)


def prefilter_by_wells(rows: DataFrame, wells: Lookup | None) -> DataFrame:
    """Filter rows with a broadcast semi-join if `wells` is small; otherwise return all rows."""
    if wells is None or not wells.small:
        return rows
    return rows.join(broadcast(wells.table.select(WELL)), WELL, "left_semi").select(
        *rows.columns
    )


def well_dimension(
    enriched: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by well, keeping the attributes of the first row in file order."""
    candidates = prune_duplicate_candidates(
        enriched.select(*order, *WELL_COLUMNS), order
    )
    return first_per_key(candidates, [WELL], order).select(*WELL_COLUMNS)


def ingredient_dimension(
    ingested: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by CAS value, including undisclosed variants, keeping the first row's names."""
    rows = ingested.select(*order, CAS, "ingredient_name_clean", "ingredient_name")
    candidates = prune_duplicate_candidates(rows.filter(isnotnull(CAS)), order)
    return with_display_name(first_per_key(candidates, [CAS], order))


def with_display_name(chemicals: DataFrame) -> DataFrame:
    """Add the title-cased display name for charts and select the ingredient dimension columns."""
    display_name = title_case(col("ingredient_name_clean"))
    df = chemicals.withColumn("ingredient_name_display", display_name)
    return df.select(*STAR_TABLES["dim_ingredient"])


def supplier_dimension(rows: DataFrame) -> DataFrame:
    """Return the distinct suppliers, including unmatched ones, numbered from 1 in name order."""
    names = rows.select(col(SUPPLIER).alias("supplier_name")).dropna().distinct()
    return with_row_number(names, "supplier_id", ["supplier_name"])


def purpose_dimension(rows: DataFrame) -> DataFrame:
    """Return the distinct additive purposes, numbered from 1 in name order."""
    return with_row_number(
        rows.select(PURPOSE).dropna().distinct(), "purpose_id", [PURPOSE]
    )
