"""Streaming source monitor that validates each download against the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, last, max_by
from pyspark.sql.streaming import StreamingQuery

from fluidledger.monitor.baselines import (
    profile_to_baseline,
    get_latest_baseline,
    load_baselines,
)
from fluidledger.monitor.checks import findings
from fluidledger.monitor.profile import profiles
from fluidledger.sources.lines import (
    empty_files,
    list_landed_files,
    number_lines,
    scan_text,
)
from fluidledger.sources.scratch import materialize
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import empty_table, read_supplier_map
from fluidledger.streaming.sink import create_file_stream_reader, start_stream_to_store

_FINDINGS_SCHEMA = (
    "file_id bigint, check_name string, subject string, baseline_file_id bigint, expected double,"
    " actual double, message string"
)


def empty_findings(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the schema of the stream's `findings` table."""
    return empty_table(spark, _FINDINGS_SCHEMA)


def start_source_monitor(
    spark: SparkSession,
    landing: str,
    baselines: str | None,
    supplier_map: str | None,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each new export, append the results to `findings` and update `baseline`.

    Downloads must land atomically and in order. Any download with a header becomes the baseline for
    the next, even if it failed validation; `baselines` is used until the first one arrives. The
    stream fails if a download is incomplete or receives more lines after it has been validated.
    """

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        seen_empty = store.notes.get("empty_files", [])
        new_empty = sorted(
            set(empty_files(spark, list_landed_files(spark, landing))) - set(seen_empty)
        )
        store.notes["empty_files"] = seen_empty + new_empty
        file_profiles = profiles(
            number_lines(batch_df, new_empty), read_supplier_map(spark, supplier_map)
        )
        prior_baseline = get_latest_baseline(load_baselines(spark, baselines))
        if store.has("findings"):
            prior_baseline = coalesce(store.read("baseline").scalar(), prior_baseline)
        # An unpartitioned window is safe here: there is only one small row per new download.
        window = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
        with_baseline = materialize(
            file_profiles.withColumn("own", profile_to_baseline())
            .withColumn(
                "baseline",
                coalesce(last("own", ignorenulls=True).over(window), prior_baseline),
            )
            .withColumn("baseline_file_id", col("baseline.file_id"))
        )
        candidates = with_baseline.select(col("own").alias("profile"))
        if store.has("baseline"):
            if late_file := with_baseline.join(
                store.read("findings"), "file_id", "left_semi"
            ).first():
                raise ValueError(
                    f"more of download {late_file.file_id} landed after it was judged"
                )
            candidates = candidates.unionByName(store.read("baseline"))
        store.append("findings", findings(with_baseline, "baseline_file_id"))
        store.write(
            "baseline",
            candidates.agg(max_by("profile", "profile.file_id").alias("profile")),
        )

    return start_stream_to_store(
        scan_text(create_file_stream_reader(spark), landing),
        output,
        write_batch,
        interval,
    )
