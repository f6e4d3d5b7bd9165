"""Monitoring job that validates landed downloads and reports whether they are safe to ingest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fluidledger.monitor import checks
from fluidledger.monitor.baselines import (
    get_latest_baseline,
    load_baselines,
    save_baselines,
)
from fluidledger.monitor.profile import profiles, unknown_suppliers
from fluidledger.sources.exports import Exports
from fluidledger.sources.lines import read_lines
from fluidledger.sources.scratch import materialize
from fluidledger.sources.tables import read_supplier_map


class SourceDriftError(RuntimeError):
    """A download failed the monitor's checks."""


@dataclass(frozen=True)
class MonitorResult:
    """The input lines, file profiles, findings and supplier map of a monitoring run."""

    lines: DataFrame
    profiles: DataFrame
    findings: DataFrame
    supplier_map: DataFrame

    def unmatched_suppliers(self) -> DataFrame:
        """Return the supplier names missing from the map, with row counts per file.

        The lines are scanned only if a profile reports unknown suppliers.
        """
        has_unknown = not self.profiles.filter("unknown_suppliers > 0").isEmpty()
        lines_df = self.lines.filter(lit(has_unknown))
        return unknown_suppliers(Exports(lines_df, header_line=None), self.supplier_map)

    def problems(self) -> DataFrame:
        """Return the findings for files that failed a check."""
        return self.findings.filter(col("check_name") != checks.PASSED)

    def unchanged_files(self) -> DataFrame:
        """Return the files identical to the baseline file. This does not count as a finding."""
        return self.profiles.filter("file_hash = baseline.file_hash").select("file_id")

    def passed(self) -> bool:
        """Return whether at least one file was checked and all files passed."""
        return not self.profiles.isEmpty() and self.problems().isEmpty()

    def raise_unless_passed(self) -> None:
        """Raise SourceDriftError if any check failed or no files were checked."""
        if not self.passed():
            raise SourceDriftError(
                f"{self.problems().count()} finding(s) in {self.profiles.count()} file(s)"
            )


def check_downloads(
    spark: SparkSession,
    downloads_path: str,
    baselines_path: str | None = None,
    supplier_map_path: str | None = None,
    save: bool = False,
) -> MonitorResult:
    """Check every download under `downloads_path` against the latest baseline.

    Without a baseline, the row count and null rate checks are skipped. Without a supplier map,
    every supplier is unknown. Baselines are written only if `save` is set. Raises
    FileNotFoundError if the downloads are missing.
    """
    if save and baselines_path is None:
        raise ValueError("saving a baseline needs a baseline folder")
    lines_df = read_lines(spark, downloads_path)
    baseline = get_latest_baseline(load_baselines(spark, baselines_path))
    supplier_map_df = read_supplier_map(spark, supplier_map_path)
    profiles_df = materialize(
        profiles(lines_df, supplier_map_df).withColumn("baseline", baseline)
    )
    if save:
        save_baselines(profiles_df, baselines_path, downloads_path)
    return MonitorResult(
        lines_df, profiles_df, checks.findings(profiles_df), supplier_map_df
    )
