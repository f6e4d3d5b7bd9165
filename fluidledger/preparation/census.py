"""Compute value counts for votes, dimensions and quality metrics in one scan of the raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from fluidledger.functions.parsing import is_licence
from fluidledger.operators.tallies import count_by_grouping_sets
from fluidledger.preparation.cleaning import clean_fields, clean_rows
from fluidledger.schema import CAS, RAW_SUPPLIER, PURPOSE, WELL

# Grouping sets for the carrier vote, the name vote, and the supplier and purpose dimensions.
CARRIER_VOTE_COLUMNS = (WELL, "component_type", RAW_SUPPLIER)
NAME_VOTE_COLUMNS = (CAS, "ingredient_name")
DIMENSION_FIELDS = (RAW_SUPPLIER, PURPOSE)

_IS_DATA = "_is_data"


class RawValueCounts:
    """Raw row counts per grouping set, including the number of rows matching each of `flags`.

    Values are counted before cleaning, so each spelling is cleaned once rather than once per row.
    """

    def __init__(
        self, raw_df: DataFrame, *groups: tuple[str, ...], **flags: Column
    ) -> None:
        flagged_df = raw_df.withColumns({_IS_DATA: is_licence(col(WELL)), **flags})
        flag_counts = [count_if(name).alias(name) for name in flags]
        counts = count_by_grouping_sets(
            flagged_df, *((_IS_DATA, *group) for group in groups), also=flag_counts
        )
        self._tallies = dict(zip(groups, counts))

    def raw(self, group: tuple[str, ...]) -> DataFrame:
        """Return the raw value counts for a grouping set, including footer rows."""
        return self._tallies[group].drop(_IS_DATA)

    def clean(self, group: tuple[str, ...]) -> DataFrame:
        """Return the cleaned counts for a grouping set. Values that become equal aren't merged."""
        if WELL in group:
            return clean_rows(self.raw(group))
        counts = self._tallies[group].filter(_IS_DATA).drop(_IS_DATA)
        return clean_fields(counts.withColumn(WELL, lit(None))).drop(WELL)
