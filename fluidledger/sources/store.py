"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes the old table before the new one exists, so an interrupted job leaves
nothing to read. Here every write goes to a new Parquet folder, and a small versioned JSON manifest
in `_commits/` lists the current folders. Output from an interrupted run is never committed, so it
is never read. Nothing is deleted; `unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fluidledger.sources import filesystem
from fluidledger.sources.buckets import BucketSpec, read_bucketed, write_bucketed

# Compaction threshold: this many folders in a tier are merged into one folder in the next tier.
FOLD_EVERY = 8


class TableStore:
    """A snapshot of an output folder's latest commit, plus this instance's uncommitted writes.

    A folder supports one writer at a time; committing from a stale snapshot fails.
    `notes` holds the writer's commit metadata, such as its report.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._latest_version()
        commit_path = self._commit_file(self.version)
        manifest = (
            json.loads(filesystem.read_text(spark, commit_path)) if self.version else {}
        )
        self.commit_id: str | None = manifest.get("id")
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store."""
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """List the plain Parquet folders that make up a table, for use by external tools."""
        return [f"{self.path}/{folder}" for folder in self._table(name)["tiers"]]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a full table with the given schema, defaulting to the one it was written with."""
        metadata = self._table(name)
        return self._read(metadata["tiers"], schema or metadata["schema"])

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is unbucketed or has been appended to."""
        spec = self._table(name).get("buckets")
        return BucketSpec(*spec) if spec else None

    def read_in_buckets(self, name: str, schema: str) -> DataFrame:
        """Read a table, preserving its bucket partitioning if it has any."""
        if buckets := self.buckets(name):
            [folder] = self.folders(name)
            return read_bucketed(self.spark, folder, schema, buckets)
        return self.read(name, schema)

    def write(
        self, name: str, rows: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        self._add_folder(name, rows, tier=0, beside={}, buckets=buckets)
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to the table, with tiered compaction.

        When a tier reaches `FOLD_EVERY` folders, they are compacted into one folder in the next
        tier, applying `fold` if given. Both the folder count and the number of times a row is
        rewritten grow logarithmically with the number of appends.
        """
        self._add_folder(name, rows, tier=0, beside=self._tiers(name))
        for tier in itertools.count():
            tiers = self._tiers(name)
            tier_folders = [folder for folder in tiers if tiers[folder] == tier]
            if len(tier_folders) < FOLD_EVERY:
                return
            merged_df = self._read(tier_folders, self._table(name)["schema"])
            other_tiers = {
                folder: tiers[folder] for folder in tiers if folder not in tier_folders
            }
            self._add_folder(
                name, fold(merged_df) if fold else merged_df, tier + 1, other_tiers
            )

    def leave_out(self, name: str) -> None:
        """Drop a table from the next commit."""
        del self._tables[name]

    def start_over(self) -> None:
        """Drop all existing tables and notes from the next commit."""
        self._tables, self.notes = {}, {}

    def commit(self, **notes: Any) -> None:
        """Atomically commit all changes made through this instance."""
        self.version += 1
        self.commit_id = uuid.uuid4().hex
        self.notes.update(notes)
        manifest = {"id": self.commit_id, "tables": self._tables, "notes": self.notes}
        text = json.dumps(manifest, indent=1)
        filesystem.write_text_atomically(
            self.spark, self._commit_file(self.version), text
        )

    def size_in_bytes(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return sum(
            filesystem.size_in_bytes(self.spark, folder)
            for folder in self.folders(name)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by earlier commits and interrupted runs."""
        unused = []
        for name in filesystem.list_folder(self.spark, self.path):
            used = {folder.split("/")[1] for folder in self._tiers(name)}
            existing = filesystem.list_folder(self.spark, f"{self.path}/{name}")
            managed = [
                folder
                for folder in existing
                if re.fullmatch(r"v\d+-[0-9a-f]{12}", folder)
            ]
            unused += [
                f"{self.path}/{name}/{folder}"
                for folder in managed
                if folder not in used
            ]
        return unused

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; gapless versions need no listing."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise FileNotFoundError(f"no finished table '{name}' in {self.path}")
        return self._tables[name]

    def _tiers(self, name: str) -> dict[str, int]:
        return self._tables[name]["tiers"] if self.has(name) else {}

    def _add_folder(
        self,
        name: str,
        rows: DataFrame,
        tier: int,
        beside: dict[str, int],
        buckets: BucketSpec | None = None,
    ) -> None:
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if buckets:
            write_bucketed(rows, f"{self.path}/{folder}", buckets)
        else:
            rows.write.parquet(f"{self.path}/{folder}")
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        layout = {"buckets": buckets} if buckets else {}
        self._tables[name] = {
            "schema": schema,
            "tiers": {**beside, folder: tier},
            **layout,
        }

    def _read(self, folders: Iterable[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
