"""A star schema that is computed once and published with multiple supplier maps."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame

from fluidledger.operators.joins import Lookup
from fluidledger.preparation.census import (
    CARRIER_VOTE_COLUMNS,
    DIMENSION_FIELDS,
    NAME_VOTE_COLUMNS,
    RawValueCounts,
)
from fluidledger.preparation.lookups import Lookups
from fluidledger.preparation.suppliers import (
    build_carrier_lookup,
    with_carrier_supplier,
    with_clean_supplier,
)
from fluidledger.schema import (
    CARRIER_COLUMNS,
    FACT_COLUMNS,
    RAW_SUPPLIER,
    SUPPLIER,
    SUPPLIER_COLUMNS,
)
from fluidledger.session import run_concurrently
from fluidledger.sources.scratch import materialize
from fluidledger.star.live import LiveStar
from fluidledger.star.model import StoredStar, supplier_dimension

# The other two dimensions already materialize their names when assigning row numbers.
_STORED = ("fact_ingredients", "dim_well", "dim_ingredient")


class RemappableStar(LiveStar):
    """A live star with materialized `tables`, whose fact table retains the raw supplier.

    Most frequent and distinct values come from `value_counts`, which counts the raw rows by
    `CARRIER_VOTE_COLUMNS`, `NAME_VOTE_COLUMNS` and `DIMENSION_FIELDS`.
    """

    _fact_columns = (*FACT_COLUMNS, RAW_SUPPLIER)

    def __init__(
        self, raw_df: DataFrame, lookups: Lookups, value_counts: RawValueCounts
    ) -> None:
        super().__init__(raw_df, lookups)
        self._census = value_counts

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """All five tables, keyed by their names in `STAR_TABLES`."""
        live_tables = super().tables
        materialized_dfs = run_concurrently(
            self.spark, *(partial(materialize, live_tables[name]) for name in _STORED)
        )
        return live_tables | dict(zip(_STORED, materialized_dfs))

    def remapped(self, supplier_map: Lookup) -> StoredStar:
        """Apply another supplier map, matching a full rebuild without rereading the raw rows."""
        carriers = build_carrier_lookup(
            with_clean_supplier(self._census.clean(CARRIER_VOTE_COLUMNS), supplier_map)
        )
        unmapped_df = self.tables["fact_ingredients"].drop(
            *SUPPLIER_COLUMNS, *CARRIER_COLUMNS
        )
        facts = with_clean_supplier(
            with_carrier_supplier(unmapped_df, carriers), supplier_map
        )
        suppliers = supplier_dimension(
            with_clean_supplier(self._census.clean(DIMENSION_FIELDS), supplier_map)
        )
        updated_tables = {
            "fact_ingredients": facts.select(*FACT_COLUMNS),
            "dim_supplier": suppliers,
        }
        return StoredStar(self.tables | updated_tables)

    def _carrier_voters(self, near: Lookup | None) -> DataFrame:
        return with_clean_supplier(
            self._census.clean(CARRIER_VOTE_COLUMNS), self._lookups.suppliers
        )

    def _name_voters(self) -> DataFrame:
        return self._census.clean(NAME_VOTE_COLUMNS)

    def _in_use(self, column: str) -> DataFrame:
        df = self._census.clean(DIMENSION_FIELDS)
        return (
            with_clean_supplier(df, self._lookups.suppliers)
            if column == SUPPLIER
            else df
        )
