"""Chemical search by name or CAS number, and summaries of the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    struct,
    when,
)

from fluidledger.dashboard.filters import FilteredView, roll_up_volumes
from fluidledger.dashboard.rankings import with_double_volume
from fluidledger.functions.arithmetic import exact_sum, to_double
from fluidledger.operators.joins import Lookup, build_lookup, join_lookup
from fluidledger.operators.ranking import ranking_order, with_row_number
from fluidledger.preparation.amounts import exact_volume
from fluidledger.schema import AMOUNT, CAS, PURPOSE, SUPPLIER, WELL
from fluidledger.session import run_concurrently
from fluidledger.sources.scratch import materialize


def search(
    view: FilteredView, terms: str | Sequence[str], use_regex: bool = False
) -> DataFrame:
    """Return one row per term and additive row whose chemical name or CAS value contains it.

    Matching is case-insensitive for names and case-sensitive for CAS values. Terms are literal text
    unless `use_regex` is set, and empty terms are ignored. Only the ingredient dimension is
    searched; the facts are shuffled at most once, regardless of the number of terms.
    """
    terms = [
        term
        for term in dict.fromkeys([terms] if isinstance(terms, str) else terms)
        if term
    ]
    matching_terms = array(*(when(_is_match(term, use_regex), term) for term in terms))
    chemicals = view.star.ingredients(
        CAS, "ingredient_name_clean", "ingredient_name_display"
    )
    matched_chemicals = chemicals.select(
        explode(array_compact(matching_terms.cast("array<string>"))).alias("term"),
        CAS,
        col("ingredient_name_display").alias("chemical"),
    )
    chemical_lookup, well_lookup = run_concurrently(
        view.star.spark, lambda: build_lookup(matched_chemicals), view.kept_wells
    )
    columns = (CAS, PURPOSE, SUPPLIER, AMOUNT)
    if chemical_lookup.small and well_lookup.small:
        hits = join_lookup(
            view.facts_of(well_lookup, *columns), chemical_lookup, [CAS], "inner"
        )
    else:
        facts = view.facts_of(
            _matches_by_well(view, chemical_lookup, well_lookup), *columns
        )
        row_matches = F.filter("matches", lambda match: match["cas"] == col(CAS))
        hits = facts.select("*", inline(row_matches))
    return hits.filter(isnotnull(PURPOSE)).select(
        "term", "row_no", WELL, CAS, "chemical", PURPOSE, SUPPLIER, AMOUNT
    )


def _matches_by_well(
    view: FilteredView, chemical_lookup: Lookup, well_lookup: Lookup
) -> Lookup:
    """Build a lookup of filtered wells that use a matched chemical, each with a `matches` array.

    If the result is small, other wells' rows are filtered out at the scan, regardless of the view's
    size. If the chemical lookup is too large to broadcast, attaching matches to wells reuses the
    facts' existing partitioning by well and avoids a second shuffle by chemical.
    """
    usage = view.star.facts(WELL, CAS, near=well_lookup)
    if chemical_lookup.small:
        usage = join_lookup(usage, chemical_lookup, [CAS], "left_semi")
    matched_usage = join_lookup(
        materialize(usage.distinct()),
        chemical_lookup,
        [CAS],
        "inner",
        f"xxhash64({WELL})",
    )
    matches = collect_list(struct(col(CAS).alias("cas"), "term", "chemical"))
    by_well = (
        matched_usage.groupBy(WELL)
        .agg(matches.alias("matches"))
        .join(well_lookup.table, WELL, "left_semi")
    )
    return replace(build_lookup(by_well), hot=well_lookup.hot, tasks=well_lookup.tasks)


def _is_match(term: str, use_regex: bool) -> Column:
    name = col("ingredient_name_clean")
    cas = col(CAS)
    if use_regex:
        return name.rlike(f"(?iu){term}") | cas.rlike(term)
    return name.contains(term.lower()) | cas.contains(term)


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Return each term's first matching CAS value and chemical, well count and total volume."""
    per_well = hits.groupBy("term", WELL).agg(
        F.min(struct("row_no", CAS, "chemical")).alias("first"),
        exact_volume().alias("volume"),
    )
    first_hit = F.min("first")
    return per_well.groupBy("term").agg(
        first_hit[CAS].alias(CAS),
        first_hit["chemical"].alias("chemical"),
        count("*").alias("wells"),
        to_double(exact_sum(col("volume"))).alias("volume"),
    )


def breakdown(hits: DataFrame, max_suppliers: int = 8) -> DataFrame:
    """Break down each term's volume by purpose and by its top suppliers."""
    grouped = hits.groupBy(
        "term", col(PURPOSE).alias("purpose"), col(SUPPLIER).alias("supplier")
    )
    unpivoted = grouped.agg(exact_volume().alias("volume")).unpivot(
        ["term", "volume"], ["purpose", "supplier"], "breakdown", "label"
    )
    totals = roll_up_volumes(
        unpivoted.filter(isnotnull("label")), "term", "breakdown", "label"
    )
    ranked = with_row_number(
        with_double_volume(totals),
        "rank",
        ranking_order("volume", "label"),
        ["term", "breakdown"],
    )
    filtered = ranked.filter(
        (col("breakdown") == "purpose") | (col("rank") <= max_suppliers)
    )
    return filtered.withColumn("rank", col("rank").cast("int"))
