"""Canonicalize ingredient names. Names are free text, so variants are grouped by CAS number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower

from fluidledger.operators.grouping import most_frequent
from fluidledger.operators.joins import Lookup, join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.operators.tallies import count_rows
from fluidledger.schema import CAS, UNDISCLOSED_CAS


def is_undisclosed() -> Column:
    """Return whether the CAS field marks the chemical as undisclosed; null if CAS is null."""
    return col(CAS).isin(*UNDISCLOSED_CAS)


def is_disclosed() -> Column:
    """Return whether the CAS field identifies a chemical, in any format; null if CAS is null."""
    return ~is_undisclosed()


def count_name_votes(clean_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows (`votes`) per CAS and lower-cased `name`, including nulls."""
    name_groups = clean_df.groupBy(
        *group_columns, CAS, lower("ingredient_name").alias("name")
    )
    return project_with_barrier(name_groups.agg(count_rows(clean_df).alias("votes")))


def canonical_names(votes: DataFrame) -> DataFrame:
    """Return the most frequent name per disclosed CAS from the output of `count_name_votes`.

    Ties go to the name that sorts first.
    """
    return (
        votes.filter(is_disclosed())
        .groupBy(CAS)
        .agg(
            most_frequent("name", "votes").alias("ingredient_name_clean"),
            F.sum("votes").alias("row_count"),
            count("name").alias("name_variants"),
        )
    )


def with_clean_ingredient(rows: DataFrame, names: DataFrame | Lookup) -> DataFrame:
    """Add the name from `canonical_names`, falling back to the lower-cased reported name."""
    clean_name = coalesce("ingredient_name_clean", lower("ingredient_name"))
    joined_df = join_lookup(rows, names, [CAS])
    return joined_df.select(*rows.columns, clean_name.alias("ingredient_name_clean"))
