"""Data quality metrics on what each stage dropped, matched and inferred.

The counters are plain aggregates, so a stage collects them during its write without a second pass.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fluidledger.functions.arithmetic import percent
from fluidledger.functions.parsing import is_licence, parse_number, parse_whole_number
from fluidledger.functions.text import null_if_missing, tidy
from fluidledger.operators.joins import Lookup
from fluidledger.operators.tallies import count_rows
from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.enrichment import with_formation, with_operator
from fluidledger.preparation.ingest import VOTING_COLUMNS, build_ingested_rows
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.preparation.lookups import Lookups
from fluidledger.preparation.suppliers import is_carrier
from fluidledger.schema import (
    AMOUNT,
    AMOUNT_COLUMNS,
    CONCENTRATION,
    DOUBLE_FIELDS,
    RAW_SUPPLIER,
    FORMATION,
    OPERATOR,
    QUANTITY,
    WELL,
    INTEGER_FIELDS,
)

_RAW_MEASURES = (CONCENTRATION, "concentration_hff", QUANTITY)
_PARSERS = {
    **dict.fromkeys(DOUBLE_FIELDS, parse_number),
    **dict.fromkeys(INTEGER_FIELDS, parse_whole_number),
}

# For each lookup, the column that is non-null when a row matched.
LOOKUP_MATCH_COLUMNS = {
    "well_list": "field_code",
    "field_pools": "field_name",
    "formation": FORMATION,
    "licence_list": OPERATOR,
}


def source_counts(raw: DataFrame) -> dict[str, Any]:
    """Return the raw row count and, per numeric column, the number of unparseable data rows.

    `raw` may be pre-aggregated by a `RawValueCounts` that counted the `parse_failure_flags`.
    """
    failure_aggs = [
        coalesce(F.sum(name), lit(0)) if name in raw.columns else count_if(flag)
        for name, flag in parse_failure_flags().items()
    ]
    raw_row_count, *failure_counts = raw.agg(count_rows(raw), *failure_aggs).first()
    return {
        "raw_rows": raw_row_count,
        "unreadable_numbers": dict(zip(_PARSERS, failure_counts)),
    }


def parse_failure_flags() -> dict[str, Column]:
    """Return a flag per numeric field that marks raw data rows whose value fails to parse."""
    is_data = is_licence(col(WELL))
    return {
        f"unreadable_{name}": _is_unparseable(
            _text_to_validate(name), parse(_text_to_validate(name))
        )
        & is_data
        for name, parse in _PARSERS.items()
    }


def _text_to_validate(field: str) -> Column:
    """Return a numeric field's text, or null to skip parsing values that are trivially valid."""
    fraction_pattern = "" if field in INTEGER_FIELDS else r"(?:\.[0-9]++)?"
    return when(~col(field).rlike(rf"^-?[0-9]{{1,9}}+{fraction_pattern}\z"), col(field))


def _is_unparseable(raw_value: Column, parsed_value: Column) -> Column:
    return parsed_value.isNull() & null_if_missing(tidy(raw_value)).isNotNull()


def ingest_counters() -> dict[str, Column]:
    """Return the quality metric aggregates for stage one (ingest)."""
    confidence = col("carrier_fluid_supplier_confidence")
    lacks_cas = ~is_disclosed().eqNullSafe(True)
    return {
        "clean_rows": count("*"),
        "supplier_matched": count(RAW_SUPPLIER) - count("supplier_flag"),
        "supplier_unmatched": count("supplier_flag"),
        "disclosed_cas_rows": count_if(is_disclosed()),
        "fallback_name_rows": count_if(lacks_cas & isnotnull("ingredient_name")),
        "null_name_rows": count_if(isnull("ingredient_name_clean")),
        "carrier_rows": count_if(is_carrier()),
        "carrier_high": count_if(confidence == "HIGH"),
        "carrier_low": count_if(confidence == "LOW"),
        "carrier_unknown": count_if(is_carrier() & confidence.isNull()),
    }


def normalize_counters() -> dict[str, Column]:
    """Return the quality metric aggregates for stage two (normalize)."""
    return {
        "rows": count("*"),
        "null_pumped_amounts": count_if(isnull("pumped_amount")),
        "null_normalized_amounts": count_if(isnull(AMOUNT)),
        "zero_concentrations": count_if(col("normalized_concentration") == 0),
    }


def enrich_counters() -> dict[str, Column]:
    """Return the quality metric aggregates for stage three (enrich).

    Apply them before the code columns are dropped.
    """
    counters = {"rows": count("*")}
    for lookup, column in LOOKUP_MATCH_COLUMNS.items():
        counters[f"{lookup}_matched"] = count(column)
        counters[f"{lookup}_pct"] = percent(count(column), count("*"))
    return counters


def ingest_report(raw: DataFrame, supplier_entries: DataFrame | Lookup) -> DataFrame:
    """Return a one-row summary of what stage one would drop, match, rename and infer."""
    counters = ingest_counters()
    counts = build_ingested_rows(raw.select(*VOTING_COLUMNS), supplier_entries).agg(
        *(counter.alias(name) for name, counter in counters.items())
    )
    return counts.withColumn("raw_rows", raw.agg(count("*")).scalar()).select(
        "raw_rows",
        "clean_rows",
        (col("raw_rows") - col("clean_rows")).alias("dropped_rows"),
        *(name for name in counters if name != "clean_rows"),
    )


def measure_report(raw: DataFrame) -> DataFrame:
    """Count each measure's non-null, null and zero values, and the nulls due to parse failures."""
    with_originals_df = raw.withColumns(
        {f"filed_{name}": col(name) for name in _RAW_MEASURES}
    )

    def profile_measure(name: str) -> Column:
        value, is_unparseable = col(name), lit(False)
        if name in _RAW_MEASURES:
            is_unparseable = _is_unparseable(col(f"filed_{name}"), value)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("filled_rows"),
            count_if(value.isNull()).alias("null_rows"),
            count_if(value == 0).alias("zero_rows"),
            count_if(is_unparseable).alias("unreadable_rows"),
        )

    measures = array(*map(profile_measure, (*_RAW_MEASURES, *AMOUNT_COLUMNS))).alias(
        "measures"
    )
    return (
        with_amounts(clean_rows(with_originals_df))
        .agg(measures)
        .select(inline("measures"))
    )


def match_report(clean_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each lookup's match rate. Wells are looked up once and weighted by row count."""
    wells = clean_df.groupBy(WELL, "uwi").agg(
        count("*").alias("rows"), F.min("row_no").alias("row_no")
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    counts = with_operator(with_formation(wells, lookups), lookups).agg(
        count_rows_where(lit(True)).alias("total"),
        *(
            count_rows_where(isnotnull(column)).alias(name)
            for name, column in LOOKUP_MATCH_COLUMNS.items()
        ),
    )
    return counts.unpivot(
        "total", list(LOOKUP_MATCH_COLUMNS), "lookup", "matched"
    ).select(
        "lookup", "matched", "total", percent(col("matched"), col("total")).alias("pct")
    )
