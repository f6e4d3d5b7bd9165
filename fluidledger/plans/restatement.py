"""End-to-end supplier map maintenance: extend the map, republish, and report the changes."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fluidledger.curation.suppliers import find_closest_variants
from fluidledger.operators.ranking import with_row_number
from fluidledger.preparation.census import (
    CARRIER_VOTE_COLUMNS,
    DIMENSION_FIELDS,
    NAME_VOTE_COLUMNS,
    RawValueCounts,
)
from fluidledger.preparation.lookups import LookupPaths, Lookups
from fluidledger.preparation.quality import source_counts, parse_failure_flags
from fluidledger.preparation.suppliers import summarize_supplier_variants
from fluidledger.schema import CARRIER_COLUMNS, SUPPLIER
from fluidledger.session import run_concurrently
from fluidledger.sources.exports import open_source
from fluidledger.sources.scratch import materialize, scratch_folder
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_supplier_map, table_path
from fluidledger.star.csv_files import export_star_csv, load_star_csv
from fluidledger.star.model import Star, StoredStar
from fluidledger.star.remapping import RemappableStar

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("fact_rows", "unmatched_rows", "carrier_rows")


def restate(
    spark: SparkSession, source_path: str, lookup_paths: LookupPaths, workspace: str
) -> DataFrame:
    """Export the star schema to `csv/`, add suggested variants to a copy of the map, and re-export.

    Returns each supplier's ID and row counts before and after, as loaded from the exports. The
    `report/` store holds that table (`changes`), the extended `supplier_map` and the names that are
    `still_unmatched`; its metadata counts unparseable numbers and lists unexpected input columns.
    The input map isn't modified, so the job is idempotent.
    """
    source = open_source(spark, source_path)
    lookups = Lookups(spark, lookup_paths)
    store = TableStore(spark, f"{workspace}/report")
    csv_path = f"{workspace}/csv"
    value_counts = RawValueCounts(
        source.rows,
        CARRIER_VOTE_COLUMNS,
        NAME_VOTE_COLUMNS,
        DIMENSION_FIELDS,
        **parse_failure_flags(),
    )
    star = RemappableStar(source.rows, lookups, value_counts)

    def export_and_compute_metrics(star_version: Star) -> DataFrame:
        export_star_csv(star_version, csv_path)
        return materialize(_compute_supplier_metrics(load_star_csv(spark, csv_path)))

    def suggest_mappings() -> DataFrame:
        variants = materialize(
            summarize_supplier_variants(
                value_counts.clean(DIMENSION_FIELDS), lookups.suppliers
            )
        )
        return materialize(find_closest_variants(variants, lookups.suppliers.table))

    metrics_before, suggestions, source_metrics = run_concurrently(
        spark,
        lambda: export_and_compute_metrics(star),
        suggest_mappings,
        lambda: source_counts(value_counts.raw(DIMENSION_FIELDS)),
    )
    extended_map = extend_supplier_map(
        read_supplier_map(spark, lookup_paths.supplier_map), suggestions
    )
    extended_map_path = table_path(scratch_folder(spark, "map"), "supplier_map")
    store.write("supplier_map", extended_map).write.parquet(extended_map_path)
    metrics_after = export_and_compute_metrics(
        star.remapped(
            Lookups(
                spark, replace(lookup_paths, supplier_map=extended_map_path)
            ).suppliers
        )
    )

    unresolved_df = suggestions.filter("suggested_canonical IS NULL")
    unmatched_df = store.write(
        "still_unmatched", unresolved_df.select("supplier_name", "row_count")
    )
    changes = store.write(
        "changes", _compare_supplier_metrics(metrics_before, metrics_after)
    )
    report = {
        "unexpected_columns": source.unexpected_titles,
        "still_unmatched": unmatched_df.count(),
    }
    store.commit(report=source_metrics | report)
    log.info(
        "restate: wrote %s and %s: %s", csv_path, store.path, store.notes["report"]
    )
    return changes


def extend_supplier_map(supplier_map: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Append `find_closest_variants` suggestions after the raw map, so they take precedence."""
    new_entries = suggestions.selectExpr(
        "supplier_name AS variant", "suggested_canonical AS canonical"
    )
    max_row_no = coalesce(supplier_map.agg(F.max("row_no")).scalar(), lit(0))
    numbered_entries = with_row_number(new_entries.dropna(), "row_no", ["variant"])
    return supplier_map.unionByName(
        numbered_entries.withColumn("row_no", col("row_no") + max_row_no)
    )


def _compute_supplier_metrics(star: StoredStar) -> DataFrame:
    carrier_column = CARRIER_COLUMNS[0]
    grouped_facts = star.facts(SUPPLIER, "supplier_flag", carrier_column).groupBy(
        SUPPLIER, carrier_column
    )
    pair_counts = grouped_facts.agg(
        count("*").alias("rows"), count("supplier_flag").alias("flagged")
    )
    unpivoted_df = pair_counts.selectExpr(
        f"stack(2, {SUPPLIER}, rows, flagged, 0L, {carrier_column}, 0L, 0L, rows)"
    )
    by_supplier = unpivoted_df.toDF("supplier_name", *_COUNT_COLUMNS).groupBy(
        "supplier_name"
    )
    totals = by_supplier.agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    return star.tables["dim_supplier"].join(totals, "supplier_name")


def _compare_supplier_metrics(
    metrics_before: DataFrame, metrics_after: DataFrame
) -> DataFrame:
    joined_df = metrics_before.alias("before").join(
        metrics_after.alias("after"), "supplier_name", "full"
    )
    sides = ("before", "after")
    id_columns = [
        col(f"{side}.supplier_id").alias(f"supplier_id_{side}") for side in sides
    ]
    count_columns = [
        coalesce(f"{side}.{column}", lit(0)).alias(f"{column}_{side}")
        for column in _COUNT_COLUMNS
        for side in sides
    ]
    return joined_df.select("supplier_name", *id_columns, *count_columns)
