"""Full pipeline runs: a resumable rebuild, and a refresh from the latest valid download."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from fluidledger.monitor.checks import PASSED
from fluidledger.monitor.run import check_downloads
from fluidledger.plans import stages
from fluidledger.preparation.lookups import LookupPaths
from fluidledger.sources import filesystem
from fluidledger.sources.exports import Exports
from fluidledger.sources.store import TableStore
from fluidledger.star.model import StoredStar

log = logging.getLogger(__name__)

STAGES = ("ingest", "normalize", "enrich", "publish")


def star_folder(workspace: str) -> str:
    """Return the path of a workspace's published star schema."""
    return f"{workspace}/star"


def rebuild(
    spark: SparkSession,
    disclosures_path: str,
    lookup_paths: LookupPaths,
    workspace: str,
    stop_after: str = "publish",
) -> None:
    """Run the stages in order, writing to `clean/`, `normalized/`, `enriched/` and `star/`.

    Stages already completed with the same inputs are skipped, so repeating the call resumes a
    stopped or failed run. A changed input reruns its stage and all downstream stages.
    """
    if stop_after not in STAGES:
        raise ValueError(f"unknown stage '{stop_after}'; the stages are {STAGES}")
    clean_path, normalized_path, enriched_path = (
        f"{workspace}/{name}" for name in ("clean", "normalized", "enriched")
    )
    steps = (
        lambda: stages.ingest(
            spark, disclosures_path, lookup_paths.supplier_map, clean_path, resume=True
        ),
        lambda: stages.normalize(spark, clean_path, normalized_path, resume=True),
        lambda: stages.enrich(
            spark, normalized_path, lookup_paths, enriched_path, resume=True
        ),
        lambda: stages.publish(
            spark, enriched_path, star_folder(workspace), resume=True
        ),
    )
    for step in steps[: STAGES.index(stop_after) + 1]:
        step()


@dataclass(frozen=True)
class RefreshResult:
    """The published download's ID and star schema (both None if none passed), and all findings."""

    file_id: int | None
    star: StoredStar | None
    findings: DataFrame


def refresh(
    spark: SparkSession,
    downloads_path: str,
    baselines_path: str | None,
    lookup_paths: LookupPaths,
    workspace: str,
) -> RefreshResult:
    """Validate all downloads, and rebuild the workspace from the latest one that passes.

    Findings are written to `findings/`. If no download passes, any existing star schema is kept.
    """
    check_results = check_downloads(
        spark, downloads_path, baselines_path, lookup_paths.supplier_map
    )
    store = TableStore(spark, f"{workspace}/findings")
    findings = store.write("findings", check_results.findings)
    passed = col("check_name") == PASSED
    summary = (
        findings.join(check_results.profiles.select("file_id", "file_hash"), "file_id")
        .agg(
            F.max(when(passed, struct("file_id", "file_hash"))).alias("newest"),
            count_if(~passed).alias("problems"),
        )
        .first()
    )
    store.commit(report={"problems": summary.problems})
    if summary.problems:
        log.warning(
            "refresh: %d finding(s) held files back; see %s",
            summary.problems,
            store.path,
        )
    if summary.newest is None:
        log.warning("refresh: no download passed, so nothing was published")
        return RefreshResult(None, None, findings)

    # Use a content-addressed path so that another refresh from the same download skips every stage.
    file_id, file_hash = summary.newest
    disclosures_path = f"{workspace}/downloads/{file_hash[:32]}.parquet"
    if not filesystem.exists(spark, disclosures_path):
        rows = Exports(
            check_results.lines.filter(col("file_id") == file_id)
        ).disclosures()
        staging_path = f"{disclosures_path}.{uuid.uuid4().hex}.draft"
        rows.drop("file_id").write.parquet(staging_path)
        filesystem.publish(spark, staging_path, disclosures_path)
    rebuild(spark, disclosures_path, lookup_paths, workspace)
    return RefreshResult(
        file_id, StoredStar.load(spark, star_folder(workspace)), findings
    )
