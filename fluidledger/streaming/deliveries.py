"""Streaming jobs over deliveries: Parquet files of raw update rows in a landing directory.

Filings can arrive months or years late and must not be dropped, so watermarks cannot expire state.
Running aggregates are therefore kept in the output tables instead of the executors' state stores.
The amount written per batch scales with the size of the batch, not with the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    size,
    struct,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from fluidledger.functions.arithmetic import exact, exact_sum, to_double
from fluidledger.operators.grouping import first_per_key
from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.plans.submissions import VERSION_COLUMNS
from fluidledger.preparation.amounts import pumped_amount
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.preparation.enrichment import enrich
from fluidledger.preparation.ingredients import is_undisclosed
from fluidledger.preparation.lookups import (
    POOL_CODES,
    LookupPaths,
    Lookups,
    load_supplier_entries,
)
from fluidledger.preparation.suppliers import with_clean_supplier
from fluidledger.schema import (
    CAS,
    CENTRE,
    RAW_SUPPLIER,
    JOB_KEYS,
    RAW_TABLE_SCHEMAS,
    WATER,
)
from fluidledger.session import BATCH_BYTES, get_setting
from fluidledger.sources.scratch import materialize
from fluidledger.sources.store import TableStore
from fluidledger.streaming.sink import create_file_stream_reader, start_stream_to_store


def clean_deliveries(
    spark: SparkSession, landing: str, whole: bool = False
) -> DataFrame:
    """Read deliveries as a stream and apply the batch pipeline's cleaning rules.

    Micro-batch size is capped unless `whole` is set, which avoids splitting a delivery.
    """
    reader = create_file_stream_reader(spark).schema(
        RAW_TABLE_SCHEMAS["disclosure_updates"]
    )
    if not whole:
        reader = reader.option("maxBytesPerTrigger", get_setting(spark, BATCH_BYTES))
    return clean_rows(reader.parquet(landing, recursiveFileLookup=True))


def start_enriched_rows(
    spark: SparkSession,
    landing: str,
    lookups: LookupPaths,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows to `rows`, enriched with supplier, pumped amount, formation and operator.

    Lookup tables must not change while the stream is running; restart it to pick up new ones.
    """
    static_lookups = Lookups(spark, lookups).open_all()

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        with_supplier = with_clean_supplier(batch_df, static_lookups.suppliers)
        rows = with_supplier.withColumn("pumped_amount", pumped_amount())
        store.append("rows", enrich(rows, static_lookups).drop(*POOL_CODES))

    return start_stream_to_store(
        clean_deliveries(spark, landing), output, write_batch, interval
    )


def start_latest_submissions(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a summary of each job's latest version into `latest`; see `read_latest_submissions`.

    Merging a job's rows is order-independent, so each batch only appends rows for its own jobs.
    These are merged with earlier rows during compaction or on read.
    """
    rows = clean_deliveries(spark, landing).select(
        *JOB_KEYS,
        struct(*VERSION_COLUMNS).alias("version"),
        array(struct(*VERSION_COLUMNS)).alias("versions"),
        col("row_no").alias("first_row_no"),
        lit(1).alias("row_count"),
        col(WATER).alias("water_m3"),
        exact(pumped_amount()).alias("pumped_total"),
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.append("latest", _merge_job_versions(batch_df), fold=_merge_job_versions)

    return start_stream_to_store(rows, output, write_batch, interval)


def read_latest_submissions(store: TableStore) -> DataFrame:
    """Return the current row for each job from the output of `start_latest_submissions`."""
    return _merge_job_versions(store.read("latest")).select(
        "first_row_no",
        *JOB_KEYS,
        "version.*",
        size("versions").cast("long").alias("versions"),
        "row_count",
        "water_m3",
        to_double(col("pumped_total")).alias("pumped_total"),
    )


def _merge_job_versions(rows: DataFrame) -> DataFrame:
    """Return one row per job with its latest `version`'s aggregates and all distinct `versions`."""
    versions = array_distinct(flatten(collect_set("versions"))).alias("versions")
    by_version = rows.groupBy(*JOB_KEYS, "version").agg(
        versions,
        F.min("first_row_no").alias("first_row_no"),
        F.sum("row_count").alias("row_count"),
        F.max("water_m3").alias("water_m3"),
        exact_sum(col("pumped_total")).alias("pumped_total"),
    )
    latest = F.max(
        struct("version", "first_row_no", "row_count", "water_m3", "pumped_total")
    )
    jobs = by_version.groupBy(*JOB_KEYS).agg(versions, latest.alias("newest"))
    return jobs.select(*JOB_KEYS, "versions", "newest.*")


def start_monthly_activity(
    spark: SparkSession, landing: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain job and ingredient row counts in `activity`, by field centre and job start month.

    Each batch adds its counts to this small table. To deduplicate jobs across batches, each batch
    looks up its job keys in `jobs` and appends the new ones.
    """
    keys = [CENTRE, *JOB_KEYS]
    updates = project_with_barrier(clean_deliveries(spark, landing), *keys, CAS)
    key_hash_expr = f"xxhash64({', '.join(keys)})"

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        batch_counts = build_lookup(
            batch_df.groupBy(*keys).agg(
                count("*").alias("ingredient_rows"),
                count_if(is_undisclosed()).alias("undisclosed_rows"),
            )
        )
        new_jobs = batch_counts.table.select(*keys)
        if store.has("jobs"):
            seen = join_lookup(
                store.read("jobs"), batch_counts, keys, "left_semi", key_hash_expr
            )
            new_jobs = materialize(new_jobs.join(seen, keys, "left_anti"))
        store.append("jobs", new_jobs)
        new_job_counts = new_jobs.withColumn("jobs", lit(1))
        counts = batch_counts.table.unionByName(
            new_job_counts, allowMissingColumns=True
        )
        counts = counts.withColumn("month_start", trunc("start_date", "month")).drop(
            *JOB_KEYS
        )
        if store.has("activity"):
            counts = counts.unionByName(store.read("activity"))
        sums = (
            F.sum(name).alias(name)
            for name in ("jobs", "ingredient_rows", "undisclosed_rows")
        )
        store.write("activity", counts.groupBy("month_start", CENTRE).agg(*sums))

    return start_stream_to_store(
        updates.dropna(subset=keys), output, write_batch, interval
    )


def start_supplier_alerts(
    spark: SparkSession,
    landing: str,
    supplier_map: str | None,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each unmapped supplier spelling to `alerts` the first time it appears.

    Deliveries must land atomically and in date order. Stored alerts are the deduplication state.
    """
    supplier_entries = load_supplier_entries(spark, supplier_map)

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        unmatched = with_clean_supplier(batch_df, supplier_entries).filter(
            isnotnull("supplier_flag")
        )
        daily_counts = unmatched.groupBy(RAW_SUPPLIER, "delivered_on").count()
        alerts = first_per_key(daily_counts, [RAW_SUPPLIER], ["delivered_on"]).toDF(
            "supplier_name", "first_delivered_on", "first_delivery_rows"
        )
        if store.has("alerts"):
            alerts = alerts.join(store.read("alerts"), "supplier_name", "left_anti")
        store.append("alerts", alerts)

    rows = clean_deliveries(spark, landing, whole=True)
    supplier_names = rows.select("row_no", "delivered_on", RAW_SUPPLIER)
    return start_stream_to_store(supplier_names, output, write_batch, interval)
