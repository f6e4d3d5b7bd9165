"""Find chemicals reported with multiple, missing or invalid CAS numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    sequence,
    substr,
    when,
)

from fluidledger.operators.graph import connected_components
from fluidledger.operators.grouping import most_frequent
from fluidledger.operators.joins import (
    join_group_summary,
    join_lookup,
    collect_salt_mask,
)
from fluidledger.preparation.ingredients import (
    canonical_names,
    is_disclosed,
    count_name_votes,
)
from fluidledger.schema import CAS, WELL
from fluidledger.sources.scratch import materialize

# CAS number format: two to seven digits, two digits and a check digit.
CAS_PATTERN = r"^[0-9]{2,7}-[0-9]{2}-[0-9]\z"
_SEPARATOR = r"[\p{Pd} ._/]++"


def suggest_cas_numbers(clean_df: DataFrame) -> DataFrame:
    """For each name reported without a disclosed CAS, suggest its most common CAS in other rows."""
    votes = materialize(count_name_votes(clean_df))
    has_disclosed_cas = is_disclosed().eqNullSafe(True)
    candidates = votes.filter(isnotnull("name")).withColumns(
        {
            "candidate": when(has_disclosed_cas, col(CAS)),
            "evidence": when(has_disclosed_cas, col("votes")).otherwise(0),
        }
    )
    name_stats = candidates.groupBy("name").agg(
        F.sum(col("votes") - col("evidence")).alias("fallback_rows"),
        F.sum("evidence").alias("evidence_rows"),
        most_frequent("candidate", "evidence").alias("suggested_cas"),
        F.max("evidence").alias("supporting_rows"),
    )
    canonical = canonical_names(votes).select(
        col(CAS).alias("suggested_cas"),
        col("ingredient_name_clean").alias("suggested_name"),
    )
    names_missing_cas = name_stats.filter("fallback_rows > 0")
    return join_lookup(
        names_missing_cas, canonical, ["suggested_cas"], place="xxhash64(name)"
    )


def build_synonym_groups(clean_df: DataFrame) -> DataFrame:
    """Group well-formed CAS numbers into connected components linked by shared names.

    Each name's CAS numbers are linked to their minimum (the anchor) rather than pairwise, so the
    edge count stays linear even for a name reported with many numbers.
    """
    votes = count_name_votes(clean_df).filter(
        col(CAS).rlike(CAS_PATTERN) & isnotnull("name")
    )
    pairs = materialize(votes.select(CAS, "name"))
    salt = f"xxhash64({CAS})"
    anchors = pairs.groupBy("name").agg(
        F.min(CAS).alias("anchor"), collect_salt_mask(salt)
    )
    edges = join_group_summary(pairs, anchors, ["name"], "inner", salt)
    components = connected_components(edges.select(CAS, "anchor")).toDF(
        CAS, "component"
    )

    # Every name has exactly one anchor, so summing `anchored` over a group counts each name once.
    nodes = edges.groupBy(CAS).agg(
        count_if(col(CAS) == col("anchor")).alias("anchored")
    )
    members = nodes.join(components, CAS, "left").select(
        CAS, coalesce("component", CAS).alias("group_cas"), "anchored"
    )
    groups = members.groupBy("group_cas").agg(
        count("*").alias("group_size"),
        F.sum("anchored").alias("group_names"),
        collect_salt_mask(salt),
    )
    return join_group_summary(
        members.drop("anchored"), groups, ["group_cas"], "inner", salt
    )


def find_invalid_cas_numbers(clean_df: DataFrame) -> DataFrame:
    """Return the invalid disclosed CAS values, which split a chemical's volume across keys.

    A value is parsed as a CAS number if its digit groups fit the format, with any separators.
    Digit-only values could be any id, and one in ten passes the checksum by chance, so they are
    parsed only if the hyphenated form also occurs. 'MISFORMATTED' includes a `repaired` value,
    'BAD_CHECK_DIGIT' indicates a typo, and 'NOT_A_CAS' is anything else, such as a date.
    """
    cas_counts = materialize(
        clean_df.groupBy(CAS).agg(
            count("*").alias("row_count"), count_distinct(WELL).alias("wells")
        )
    )

    def normalize_cas(separator: str) -> Column:
        pattern = rf"^0*+([0-9]{{2,7}}){separator}([0-9]{{2}}){separator}([0-9])\z"
        return when(col(CAS).rlike(pattern), regexp_replace(CAS, pattern, "$1-$2-$3"))

    reported_cas = cas_counts.select(col(CAS).alias("also_filed"))
    formatted = coalesce(normalize_cas(_SEPARATOR), "also_filed")
    # The check digit is the sum of the other digits, weighted by position from the right, mod 10.
    weighted_sum = aggregate(
        sequence(lit(1), length("digits") - 1),
        lit(0),
        lambda acc, pos: acc + pos * substr("digits", -pos - 1, lit(1)).cast("int"),
    )
    error_code = (
        when(isnull("digits"), "NOT_A_CAS")
        .when(
            weighted_sum % 10 != right("digits", lit(1)).cast("int"), "BAD_CHECK_DIGIT"
        )
        .when(col("formatted") != col(CAS), "MISFORMATTED")
    )
    return (
        cas_counts.filter(is_disclosed())
        .join(reported_cas, normalize_cas("") == col("also_filed"), "left")
        .withColumns({"formatted": formatted, "digits": replace(formatted, lit("-"))})
        .withColumn("problem", error_code)
        .filter(isnotnull("problem"))
        .selectExpr(
            CAS,
            "problem",
            "if(problem = 'MISFORMATTED', formatted, NULL) AS repaired",
            "row_count",
            "wells",
        )
    )
