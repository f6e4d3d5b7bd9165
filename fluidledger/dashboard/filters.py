"""Dashboard filter state and the filtered view of the star schema."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.operators.joins import Lookup, join_lookup
from fluidledger.preparation.amounts import exact_volume
from fluidledger.schema import (
    AMOUNT,
    CENTRE,
    FACT_COLUMNS,
    FORMATION,
    OPERATOR,
    PURPOSE,
    SUPPLIER,
    WELL,
    WELL_COLUMNS,
    YEAR,
)
from fluidledger.star.model import Star

# Filings before this year are too sparse to chart.
DEFAULT_FIRST_YEAR = 2011


@dataclass(frozen=True)
class FilterState:
    """An inclusive range of start years and five multi-select filters.

    An empty list or a year of None disables that filter. Values match exactly; nulls never match.
    """

    year_min: int | None = DEFAULT_FIRST_YEAR
    year_max: int | None = None
    operators: Sequence[str] = ()
    centres: Sequence[str] = ()
    formations: Sequence[str] = ()
    suppliers: Sequence[str] = ()
    purposes: Sequence[str] = ()

    def __post_init__(self) -> None:
        selections = (
            self.operators,
            self.centres,
            self.formations,
            self.suppliers,
            self.purposes,
        )
        if any(isinstance(values, str) for values in selections):
            raise TypeError("a pick is a list of values, not a single string")

    def well_picks(self) -> dict[str, Sequence[str]]:
        """Return the selected values of each active well filter, keyed by column."""
        filters = {
            OPERATOR: self.operators,
            CENTRE: self.centres,
            FORMATION: self.formations,
        }
        return {column: values for column, values in filters.items() if values}

    def keeps_well(self) -> Column:
        """Return a predicate for wells that match the year range and the well filters."""
        predicate = matches(self.well_picks())
        if self.year_min is not None:
            predicate &= col(YEAR) >= self.year_min
        if self.year_max is not None:
            predicate &= col(YEAR) <= self.year_max
        return predicate

    def fact_picks(self, ignore_purposes: bool = False) -> dict[str, Sequence[str]]:
        """Return the selected values of each active fact filter, keyed by column."""
        filters = {
            SUPPLIER: self.suppliers,
            PURPOSE: () if ignore_purposes else self.purposes,
        }
        return {column: values for column, values in filters.items() if values}


DEFAULT_STATE = FilterState()


def matches(filters: Mapping[str, Sequence[str]]) -> Column:
    """Return a predicate for rows that match every non-empty filter."""
    predicates = [
        col(column).isin(*values) for column, values in filters.items() if values
    ]
    return reduce(operator.and_, predicates, lit(True))


class FilteredView:
    """The wells that match a filter state, along with their matching fact rows.

    Supplier and purpose filters apply only to facts; a well is kept even if none of its rows match.
    """

    def __init__(
        self,
        star: Star,
        state: FilterState = DEFAULT_STATE,
        ignore_purposes: bool = False,
    ) -> None:
        self.star = star
        self.state = state
        self._fact_picks = state.fact_picks(ignore_purposes)

    def wells(self, *columns: str) -> DataFrame:
        """Return the filtered wells with the given columns (all by default)."""
        columns = columns or WELL_COLUMNS
        wells = self.star.wells(
            *_deduplicate_columns(*columns, YEAR, *self.state.well_picks())
        )
        return wells.filter(self.state.keeps_well()).select(*columns)

    def facts(self, *columns: str) -> DataFrame:
        """Return the filtered fact rows with the given columns (all by default)."""
        columns = columns or FACT_COLUMNS
        return self.facts_of(self.kept_wells(), *columns).select(*columns)

    def kept_wells(self, *columns: str) -> Lookup:
        """Return a lookup of the filtered wells, with their licence and the given columns."""
        filter_columns = [YEAR, *self.state.well_picks()]
        return self.star.pick_wells(
            self.state.keeps_well(),
            filter_columns,
            _deduplicate_columns(WELL, *columns),
        )

    def facts_of(self, wells: Lookup, *columns: str) -> DataFrame:
        """Inner-join the given columns of the filtered fact rows to a well lookup.

        Unless a well is a hot key, the well is the only join key, so the join reuses the shuffle
        from normalization.
        """
        facts = self._picked_facts(wells, "row_no", WELL, *columns)
        if wells.small and wells.table.columns == [WELL]:
            return facts
        if not wells.small and wells.hot is False:
            return facts.join(wells.table.hint("merge"), WELL)
        return join_lookup(facts, wells, [WELL], "inner")

    def per_well(
        self,
        *group_columns: str,
        additives: bool = False,
        volume: bool = True,
        kept: Lookup | None = None,
    ) -> DataFrame:
        """Aggregate `fact_rows` and the exact `volume` by filtered well and `group_columns`.

        Group columns can be fact or well columns; `additives` counts only rows with a purpose.
        If the well lookup is small, other wells' rows are filtered out at the scan. Otherwise facts
        are pre-aggregated, so even a heavily skewed well contributes few rows to the join. Pass an
        existing `kept_wells` result as `kept` to reuse it.
        """
        well_columns = [column for column in group_columns if column in WELL_COLUMNS]
        fact_columns = [
            column for column in group_columns if column not in WELL_COLUMNS
        ]
        kept = kept or self.kept_wells(*well_columns)
        facts = self._picked_facts(
            kept, WELL, PURPOSE, *fact_columns, *([AMOUNT] if volume else [])
        )
        if additives:
            facts = facts.filter(isnotnull(PURPOSE))
        measures = [exact_volume().alias("volume")] if volume else []
        totals = facts.groupBy(WELL, *fact_columns).agg(
            count("*").alias("fact_rows"), *measures
        )
        if kept.small and not well_columns:
            return totals
        wells = kept.table.select(WELL, *well_columns)
        return totals.join(wells.hint("broadcast" if kept.small else "merge"), WELL)

    def volume_by(self, *group_columns: str, additives: bool = False) -> DataFrame:
        """Sum the exact `volume` by `group_columns`, including groups with null keys."""
        return roll_up_volumes(
            self.per_well(*group_columns, additives=additives), *group_columns
        )

    def _picked_facts(self, wells: Lookup, *columns: str) -> DataFrame:
        facts = self.star.facts(
            *_deduplicate_columns(*columns, *self._fact_picks), near=wells
        )
        return facts.filter(matches(self._fact_picks)).select(
            *_deduplicate_columns(*columns)
        )


def roll_up_volumes(volumes: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Sum exact volumes to the coarser grain given by `group_columns`."""
    return volumes.groupBy(*group_columns).agg(exact_sum(col("volume")).alias("volume"))


def well_activity(
    star: Star, views: Mapping[str, tuple[FilterState, bool]]
) -> DataFrame:
    """Return the fact row count and volume per well for each named (state, ignore_purposes) pair.

    All states are evaluated in one pass over the wells and one over the facts.
    """
    well_predicates = {name: state.keeps_well() for name, (state, _) in views.items()}
    well_columns = [
        column for state, _ in views.values() for column in state.well_picks()
    ]
    fact_filters = {
        name: state.fact_picks(ignore_purposes)
        for name, (state, ignore_purposes) in views.items()
    }
    fact_columns = [column for filters in fact_filters.values() for column in filters]

    def explode_matching_states(predicates: Mapping[str, Column]) -> Column:
        state_names = array(
            *(when(predicate, name) for name, predicate in predicates.items())
        )
        return explode(array_compact(state_names)).alias("state")

    wells = star.wells(*_deduplicate_columns(WELL, YEAR, *well_columns)).select(
        explode_matching_states(well_predicates), WELL
    )
    totals = (
        star.facts(*_deduplicate_columns(WELL, AMOUNT, *fact_columns))
        .select(
            "*",
            explode_matching_states(
                {name: matches(filters) for name, filters in fact_filters.items()}
            ),
        )
        .groupBy("state", WELL)
        .agg(count("*").alias("fact_rows"), to_double(exact_volume()).alias("volume"))
    )
    return wells.join(totals, ["state", WELL], "left").fillna(
        0, ["fact_rows", "volume"]
    )


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))
