"""Backfills that replay a data directory's archived deliveries or downloads through each stream.

The archive is replayed unchanged and in order, in two runs. The stream stops after the first half
and resumes from its checkpoint for the second, as it would when run periodically by a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from fluidledger.preparation.lookups import LookupPaths
from fluidledger.sources import filesystem
from fluidledger.sources.lines import land_lines
from fluidledger.sources.scratch import scratch_folder
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_table, table_path
from fluidledger.streaming import deliveries, downloads

# Starts a stream, given its landing and output directories.
StreamStarter = Callable[[str, str], StreamingQuery]


def _replay_archive(
    spark: SparkSession, archive: str, start_stream: StreamStarter
) -> TableStore:
    """Move `name=number` partitions to a landing directory, running the stream after each half."""
    landing = scratch_folder(spark, "landing")
    output = scratch_folder(spark, "stream")
    partitions = [
        name for name in filesystem.list_folder(spark, archive) if "=" in name
    ]
    partitions.sort(key=lambda name: int(name.partition("=")[2]))
    if not partitions:
        # An empty file still triggers a micro-batch, which creates the empty output tables.
        filesystem.write_text_atomically(spark, f"{landing}/empty", "")
    midpoint = (len(partitions) + 1) // 2
    for chunk in (partitions[:midpoint], partitions[midpoint:]):
        for name in chunk:
            filesystem.publish(spark, f"{archive}/{name}", f"{landing}/{name}")
        start_stream(landing, output).awaitTermination()
    return TableStore(spark, output)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, start_stream: StreamStarter
) -> TableStore:
    archive = f"{scratch_folder(spark, 'archive')}/deliveries"
    updates = read_table(spark, data_dir, "disclosure_updates")
    updates.withColumn("day", unix_date("delivered_on")).write.partitionBy(
        "day"
    ).parquet(archive)
    return _replay_archive(spark, archive, start_stream)


def stream_clean_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich delivered rows as they arrive, writing each exactly once."""

    def start_stream(landing: str, output: str) -> StreamingQuery:
        return deliveries.start_enriched_rows(
            spark, landing, LookupPaths.in_folder(data_dir), output
        )

    return _replay_deliveries(spark, data_dir, start_stream).read("rows")


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's latest submission, handling resubmitted, duplicate and late rows."""
    start_stream = partial(deliveries.start_latest_submissions, spark)
    return deliveries.read_latest_submissions(
        _replay_deliveries(spark, data_dir, start_stream)
    )


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of jobs and ingredient rows by field centre and job start month."""
    start_stream = partial(deliveries.start_monthly_activity, spark)
    return _replay_deliveries(spark, data_dir, start_stream).read("activity")


def stream_unmatched_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per unmapped supplier spelling, raised on its first occurrence."""

    def start_stream(landing: str, output: str) -> StreamingQuery:
        supplier_map = table_path(data_dir, "supplier_map")
        return deliveries.start_supplier_alerts(spark, landing, supplier_map, output)

    return _replay_deliveries(spark, data_dir, start_stream).read("alerts")


def stream_source_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download against the previous download's profile and return the findings."""

    def start_stream(landing: str, output: str) -> StreamingQuery:
        input_paths = (
            table_path(data_dir, name) for name in ("monitor_baselines", "supplier_map")
        )
        return downloads.start_source_monitor(spark, landing, *input_paths, output)

    archive = f"{scratch_folder(spark, 'archive')}/downloads"
    land_lines(read_table(spark, data_dir, "export_lines"), archive)
    if not filesystem.list_folder(spark, archive):
        return downloads.empty_findings(spark)
    return _replay_archive(spark, archive, start_stream).read("findings")
