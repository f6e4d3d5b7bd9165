"""The four stages from raw disclosures to the star schema. Each reads and writes a stored table.

A stage replaces its output atomically, and commits a report and its input signatures with it.
With `resume`, a stage is skipped if its output was built from the same inputs and package version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import astuple
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from fluidledger import __version__
from fluidledger.operators.grouping import plan_shuffle
from fluidledger.operators.joins import joining_in_place
from fluidledger.operators.tallies import count_by_grouping_sets
from fluidledger.preparation import enrichment, quality
from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.census import NAME_VOTE_COLUMNS, RawValueCounts
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.ingest import compute_votes, build_ingested_rows
from fluidledger.preparation.lookups import LookupPaths, Lookups, load_supplier_entries
from fluidledger.schema import (
    CAS,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    INGESTED_COLUMNS,
    NORMALIZED_COLUMNS,
    PURPOSE,
    SUPPLIER,
    WELL,
    build_schema_ddl,
)
from fluidledger.session import run_concurrently
from fluidledger.sources import filesystem
from fluidledger.sources.buckets import BucketSpec
from fluidledger.sources.exports import Source, open_source
from fluidledger.sources.scratch import observe
from fluidledger.sources.store import TableStore
from fluidledger.star import model

log = logging.getLogger(__name__)

Report = dict[str, Any]


def ingest(
    spark: SparkSession,
    source_path: str,
    supplier_map_path: str | None,
    output: str,
    resume: bool = False,
) -> DataFrame:
    """Stage one: clean the disclosures, standardize names and infer carrier suppliers.

    `source_path` is a Parquet table of raw rows or one export file. A missing map is treated as
    empty. Unexpected columns are reported, and their values are kept in the `extra_columns` table.
    """

    def build(store: TableStore) -> Report:
        def write_clean(raw_df: DataFrame, value_counts: RawValueCounts) -> Report:
            supplier_entries = load_supplier_entries(spark, supplier_map_path)
            rows = build_ingested_rows(
                raw_df,
                supplier_entries,
                votes=compute_votes(raw_df, supplier_entries, value_counts),
            )
            return _write_with_metrics(
                store, "clean", rows, INGESTED_COLUMNS, quality.ingest_counters()
            )

        return _ingest_source(store, open_source(spark, source_path), write_clean)

    input_signatures = [
        filesystem.path_signature(spark, path)
        for path in (source_path, supplier_map_path)
    ]
    return _run_stage(
        "ingest", TableStore(spark, output), input_signatures, build, resume
    ).read("clean")


def normalize(
    spark: SparkSession, source_path: str, output: str, resume: bool = False
) -> DataFrame:
    """Stage two: add pumped amounts and normalized concentrations to the output of stage one.

    A large table with no skewed well key is bucketed by well to avoid a shuffle in stage three.
    """
    clean_store = TableStore(spark, source_path)

    def build(store: TableStore) -> Report:
        ingested_df = clean_store.read("clean", build_schema_ddl(INGESTED_COLUMNS))
        hot_keys, num_partitions = plan_shuffle(ingested_df, WELL)
        rows = with_amounts(ingested_df, hot=hot_keys, tasks=num_partitions)
        counters = quality.normalize_counters()
        bucket_spec = BucketSpec(WELL, num_partitions) if num_partitions else None
        return _write_with_metrics(
            store, "normalized", rows, NORMALIZED_COLUMNS, counters, bucket_spec
        )

    input_signatures = [clean_store.commit_id]
    return _run_stage(
        "normalize", TableStore(spark, output), input_signatures, build, resume
    ).read("normalized")


def enrich(
    spark: SparkSession,
    source_path: str,
    lookup_paths: LookupPaths,
    output: str,
    resume: bool = False,
) -> DataFrame:
    """Stage three: add field, pool, formation and operator to the output of stage two."""
    normalized_store = TableStore(spark, source_path)

    def build(store: TableStore) -> Report:
        rows = normalized_store.read_in_buckets(
            "normalized", build_schema_ddl(NORMALIZED_COLUMNS)
        )
        is_bucketed = normalized_store.buckets("normalized") is not None
        enriched_df = enrichment.enrich(
            rows, Lookups(spark, lookup_paths), by_well=is_bucketed
        )
        with joining_in_place(spark) if is_bucketed else nullcontext():
            return _write_with_metrics(
                store,
                "enriched",
                enriched_df,
                ENRICHED_COLUMNS,
                quality.enrich_counters(),
            )

    input_signatures = [
        normalized_store.commit_id,
        *lookup_signatures(spark, lookup_paths),
    ]
    return _run_stage(
        "enrich", TableStore(spark, output), input_signatures, build, resume
    ).read("enriched")


def prepare(
    spark: SparkSession,
    source_path: str,
    lookup_paths: LookupPaths,
    output: str,
    enriched: bool = True,
) -> DataFrame:
    """Run stages one to three in a single pass, or only one and two if `enriched` is false.

    The output matches that of the last stage run. This avoids writing intermediate tables, but a
    failed run must restart from the beginning.
    """
    table_name = "enriched" if enriched else "normalized"
    columns = ENRICHED_COLUMNS if enriched else NORMALIZED_COLUMNS

    def build(store: TableStore) -> Report:
        def write_prepared(raw_df: DataFrame, value_counts: RawValueCounts) -> Report:
            lookups = Lookups(spark, lookup_paths)
            votes = compute_votes(raw_df, lookups.suppliers, value_counts)
            rows = build_ingested_rows(
                raw_df, lookups.suppliers, amounts=True, votes=votes
            )
            # A name lookup too large to broadcast forces a shuffle, losing the partitioning by well.
            num_partitions = (
                votes.carriers.tasks
                if votes.names.small and lookups.suppliers.small
                else None
            )
            counters = quality.ingest_counters() | quality.normalize_counters()
            if not enriched:
                bucket_spec = (
                    BucketSpec(WELL, num_partitions) if num_partitions else None
                )
                return _write_with_metrics(
                    store, table_name, rows, columns, counters, bucket_spec
                )
            rows = enrichment.enrich(
                rows,
                lookups,
                same_rows=clean_rows(raw_df),
                by_well=bool(num_partitions),
            )
            with joining_in_place(spark) if num_partitions else nullcontext():
                return _write_with_metrics(
                    store,
                    table_name,
                    rows,
                    columns,
                    counters | quality.enrich_counters(),
                )

        return _ingest_source(store, open_source(spark, source_path), write_prepared)

    input_signatures = [
        filesystem.path_signature(spark, source_path),
        *lookup_signatures(spark, lookup_paths),
    ]
    return _run_stage(
        "prepare", TableStore(spark, output), input_signatures, build, resume=False
    ).read(table_name)


def publish(
    spark: SparkSession, source_path: str, output: str, resume: bool = False
) -> model.StoredStar:
    """Stage four: split stage three's output into the five star schema tables in one commit."""
    enriched_store = TableStore(spark, source_path)

    def build(store: TableStore) -> Report:
        rows = enriched_store.read("enriched", build_schema_ddl(ENRICHED_COLUMNS))
        ingredients, suppliers, purposes = count_by_grouping_sets(
            rows,
            [CAS, "ingredient_name_clean", "ingredient_name"],
            [SUPPLIER],
            [PURPOSE],
        )
        builders = {
            "fact_ingredients": lambda: rows.select(*FACT_COLUMNS),
            "dim_well": lambda: model.well_dimension(rows),
            "dim_ingredient": lambda: model.ingredient_dimension(ingredients),
            "dim_supplier": lambda: model.supplier_dimension(suppliers),
            "dim_additive_purpose": lambda: model.purpose_dimension(purposes),
        }

        def write_table(table_name: str) -> Report:
            table = builders[table_name]()
            metrics = _write_with_metrics(
                store, table_name, table, table.columns, {"rows": count("*")}
            )
            return {**metrics, "bytes": store.size_in_bytes(table_name)}

        reports = run_concurrently(
            spark, *(partial(write_table, table_name) for table_name in builders)
        )
        return dict(zip(builders, reports))

    _run_stage(
        "publish", TableStore(spark, output), [enriched_store.commit_id], build, resume
    )
    return model.StoredStar.load(spark, output)


def lookup_signatures(spark: SparkSession, lookup_paths: LookupPaths) -> list[str]:
    """Return a signature for each lookup file, for change detection."""
    return [filesystem.path_signature(spark, path) for path in astuple(lookup_paths)]


def _run_stage(
    stage: str,
    store: TableStore,
    input_signatures: list[str | None],
    build: Callable[[TableStore], Report],
    resume: bool,
) -> TableStore:
    input_signatures = [__version__, *input_signatures]
    if resume and store.notes.get("inputs") == input_signatures:
        log.info("%s: %s is up to date", stage, store.path)
        return store
    store.start_over()
    report = build(store)
    store.commit(inputs=input_signatures, report=report)
    log.info("%s: wrote %s: %s", stage, store.path, report)
    return store


def _ingest_source(
    store: TableStore,
    source: Source,
    write_rows: Callable[[DataFrame, RawValueCounts], Report],
) -> Report:
    """Write a source's rows, reusing the name vote scan for metrics that need the raw input."""
    if source.extra_columns is not None:
        store.write("extra_columns", source.extra_columns)
        log.warning(
            "unexpected columns, kept in extra_columns: %s", source.unexpected_titles
        )
    value_counts = RawValueCounts(
        source.rows, NAME_VOTE_COLUMNS, **quality.parse_failure_flags()
    )
    source_metrics, write_metrics = run_concurrently(
        store.spark,
        partial(quality.source_counts, value_counts.raw(NAME_VOTE_COLUMNS)),
        partial(write_rows, source.rows, value_counts),
    )
    dropped_count = source_metrics["raw_rows"] - write_metrics["clean_rows"]
    return (
        source_metrics
        | {
            "unexpected_columns": source.unexpected_titles,
            "dropped_rows": dropped_count,
        }
        | write_metrics
    )


def _write_with_metrics(
    store: TableStore,
    table_name: str,
    rows: DataFrame,
    columns: Sequence[str],
    counters: Mapping[str, Column],
    bucket_spec: BucketSpec | None = None,
) -> Report:
    observed_df, observation = observe(rows, **counters)
    store.write(table_name, observed_df.select(*columns), bucket_spec)
    return observation.get
