"""Entry points that run each batch job end to end on a folder of raw tables.

Results are written to `output`, or to shared scratch space that lasts as long as the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fluidledger.plans import ingredient_names, stages, star_refresh, submissions
from fluidledger.plans.downloads import load_exports
from fluidledger.plans.rebuild import rebuild, refresh, star_folder
from fluidledger.plans.restatement import restate
from fluidledger.preparation.lookups import LookupPaths
from fluidledger.schema import STAR_TABLES, WELL, build_schema_ddl
from fluidledger.sources.lines import land_lines
from fluidledger.sources.scratch import scratch_folder
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import empty_table, read_table, table_path
from fluidledger.star import summaries
from fluidledger.star.csv_files import export_star_csv, load_star_csv
from fluidledger.star.live import open_star
from fluidledger.star.model import StoredStar


def _read_raw_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disclosures")


def _prepare_stage_input(spark: SparkSession, data_dir: str, enriched: bool) -> str:
    """Write the input table for a downstream stage, and return its folder."""
    folder = scratch_folder(spark, "prepared")
    lookup_paths = LookupPaths.in_folder(data_dir)
    stages.prepare(
        spark, table_path(data_dir, "disclosures"), lookup_paths, folder, enriched
    )
    return folder


def _split_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the deliveries into two batches at the midpoint of their date range."""
    updates = read_table(spark, data_dir, "disclosure_updates")
    min_date, max_date = updates.agg(
        F.min("delivered_on"), F.max("delivered_on")
    ).first()
    if min_date is None:
        return [updates]
    in_first_batch = col("delivered_on") <= min_date + (max_date - min_date) / 2
    return [updates.filter(in_first_batch), updates.filter(~in_first_batch)]


def read_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the archived downloads as text files, and parse them into the 24 standard columns."""
    folder = scratch_folder(spark, "exports")
    land_lines(read_table(spark, data_dir, "export_lines"), f"{folder}/landed")
    return load_exports(spark, f"{folder}/landed", output or f"{folder}/loaded")


def ingest_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean table, with canonical names, flags and inferred carrier suppliers."""
    input_paths = (
        table_path(data_dir, name) for name in ("disclosures", "supplier_map")
    )
    return stages.ingest(spark, *input_paths, output or scratch_folder(spark, "clean"))


def normalize_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the normalized table, with pumped amounts and concentrations that sum to 100."""
    clean_path = scratch_folder(spark, "clean")
    ingest_clean(spark, data_dir, clean_path)
    return stages.normalize(
        spark, clean_path, output or scratch_folder(spark, "normalized")
    )


def enrich_disclosures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched table, with field, pool, formation and operator on every row."""
    normalized_path = _prepare_stage_input(spark, data_dir, enriched=False)
    lookup_paths = LookupPaths.in_folder(data_dir)
    return stages.enrich(
        spark,
        normalized_path,
        lookup_paths,
        output or scratch_folder(spark, "enriched"),
    )


def publish_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema, and return each table's size and count of linked fact rows."""
    enriched_path = _prepare_stage_input(spark, data_dir, enriched=True)
    star = stages.publish(spark, enriched_path, output or scratch_folder(spark, "star"))
    return summaries.table_summary(star)


def export_and_load_star_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, and return per-well totals from the reloaded tables."""
    folder = output or f"{scratch_folder(spark, 'export')}/csv"
    export_star_csv(open_star(spark, data_dir), folder)
    return summaries.well_links(load_star_csv(spark, folder))


def rebuild_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a rebuild after stage two, resume it, and return a per-supplier summary."""
    workspace = output or scratch_folder(spark, "workspace")
    disclosures_path = table_path(data_dir, "disclosures")
    lookup_paths = LookupPaths.in_folder(data_dir)
    rebuild(spark, disclosures_path, lookup_paths, workspace, stop_after="normalize")
    rebuild(spark, disclosures_path, lookup_paths, workspace)
    return summaries.supplier_reach(StoredStar.load(spark, star_folder(workspace)))


def refresh_from_latest_download(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest download that passes the monitor checks, and return per-well totals."""
    result = refresh(
        spark,
        table_path(data_dir, "export_lines"),
        table_path(data_dir, "monitor_baselines"),
        LookupPaths.in_folder(data_dir),
        output or scratch_folder(spark, "refresh"),
    )
    star = result.star or StoredStar(
        {
            name: empty_table(spark, build_schema_ddl(columns))
            for name, columns in STAR_TABLES.items()
        }
    )
    well_totals = summaries.well_totals(star)
    file_id = lit(result.file_id).cast("bigint").alias("file_id")
    return well_totals.select(WELL, file_id, *well_totals.drop(WELL).columns)


def merge_resubmissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored clean rows, keeping each job's latest submission."""
    path = output or scratch_folder(spark, "submissions")
    submissions.initialize_submissions(_read_raw_disclosures(spark, data_dir), path)
    for batch in _split_deliveries(spark, data_dir):
        submissions.merge_deliveries(batch, path)
    return submissions.read_submissions(TableStore(spark, path))


def incremental_ingredient_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the deliveries, and return the change log of canonical ingredient names."""
    path = output or scratch_folder(spark, "names")
    ingredient_names.initialize_names(_read_raw_disclosures(spark, data_dir), path)
    return ingredient_names.update_names(
        read_table(spark, data_dir, "disclosure_updates"), path
    )


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema, apply the deliveries, and return the denormalized fact rows."""
    path = output or scratch_folder(spark, "star")
    lookup_paths = LookupPaths.in_folder(data_dir)
    star_refresh.start_star(_read_raw_disclosures(spark, data_dir), lookup_paths, path)
    updates = read_table(spark, data_dir, "disclosure_updates")
    return star_refresh.denormalize_facts(
        star_refresh.refresh_star(updates, lookup_paths, path)
    )


def restate_after_map_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add suggested variants to the map, republish the CSVs, and return per-supplier changes."""
    disclosures_path = table_path(data_dir, "disclosures")
    lookup_paths = LookupPaths.in_folder(data_dir)
    return restate(
        spark,
        disclosures_path,
        lookup_paths,
        output or scratch_folder(spark, "restated"),
    )
