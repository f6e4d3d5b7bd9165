"""Supplier map maintenance: suggest missing entries and resolve owners after acquisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from fluidledger.operators.graph import resolve_terminal_nodes
from fluidledger.operators.joins import join_lookup
from fluidledger.schema import RAW_SUPPLIER

# Fuzzy match threshold: at most one edit per this many characters of the longer string.
_CHARACTERS_PER_EDIT = 5
_PARTITION_EXPR = "xxhash64(supplier_name)"


def find_closest_variants(variant_summary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each unmatched supplier name with its closest fuzzy match in the map, if any.

    Takes the output of `summarize_supplier_variants`. To avoid a cross join, a variant that allows
    k edits is split into k + 1 segments, so any matching name must contain one segment unchanged,
    near its original position. Levenshtein distance is computed only for pairs that share such a
    segment, with no false negatives.
    """
    names = variant_summary.filter(isnotnull("supplier_flag")).select(
        col(RAW_SUPPLIER).alias("supplier_name"), "row_count"
    )
    max_edits = expr(
        f"greatest(length(supplier_name), length(variant)) div {_CHARACTERS_PER_EDIT}"
    )
    candidates = (
        join_lookup(
            _explode_substrings(names),
            _pieces(mapping),
            ["piece"],
            "inner",
            _PARTITION_EXPR,
        )
        .filter(F.abs(col("name_place") - col("variant_place")) <= max_edits)
        .filter(F.abs(length("supplier_name") - length("variant")) <= max_edits)
    )
    best_matches = (
        candidates.withColumn("distance", levenshtein("supplier_name", "variant"))
        .filter(col("distance") <= max_edits)
        .groupBy("supplier_name")
        .agg(F.min(struct("distance", "variant", "canonical")).alias("best"))
    )
    return names.join(best_matches, "supplier_name", "left").select(
        "supplier_name",
        "row_count",
        "best.variant",
        col("best.canonical").alias("suggested_canonical"),
        "best.distance",
    )


def _pieces(mapping: DataFrame) -> DataFrame:
    """Split each variant into segments to use as blocking keys.

    Insertions lengthen a name, so a match can have up to one edit per four variant characters.
    """
    num_segments = expr(f"int(length(variant) div {_CHARACTERS_PER_EDIT - 1}) + 1")
    width = (length("variant") / num_segments).cast("int")
    positions = explode(sequence(lit(1), (num_segments - 1) * width + 1, width))
    exploded = mapping.withColumn("variant_place", positions)
    return exploded.withColumn("piece", substr("variant", "variant_place", width))


def _explode_substrings(names: DataFrame) -> DataFrame:
    """Explode each name into all substrings up to the maximum segment length."""
    widths = explode(sequence(lit(1), lit(_CHARACTERS_PER_EDIT - 2)))
    positions = explode(sequence(lit(1), length("supplier_name")))
    exploded = names.withColumn("width", widths).withColumn("name_place", positions)
    segment = substr("supplier_name", "name_place", "width")
    return exploded.select("supplier_name", "name_place", segment.alias("piece"))


def resolve_final_owners(variant_summary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Resolve each raw supplier name to its final owner by following the map transitively.

    A chain that enters a cycle is flagged `cyclic` and resolves to the smallest name in the cycle.
    """
    owners = resolve_terminal_nodes(
        mapping.filter("variant != canonical").select("variant", "canonical")
    )
    names = variant_summary.select(col(RAW_SUPPLIER).alias("node"), "row_count")
    is_linked = isnotnull("final")
    return names.join(owners, "node", "left").select(
        col("node").alias("supplier_name"),
        "row_count",
        coalesce("final", "node").alias("final_name"),
        when(is_linked, col("hops")).otherwise(0).cast("int").alias("hops"),
        (is_linked & isnull("hops")).alias("cyclic"),
    )
