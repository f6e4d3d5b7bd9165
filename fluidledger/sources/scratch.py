"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates its lineage, protects it from executor loss, and gives downstream steps
accurate size statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fluidledger.sources import filesystem

_scoped_folders: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar(
    "made_in_scope"
)


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse folder in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the application or `scratch_scope` exits."""
    folder = filesystem.TemporaryFolder(
        spark, _scratch_root(spark), f"fluidledger-{label}"
    )
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit, for long-running applications.

    DataFrames built in the block must be written or collected before it exits.
    """
    created_folders: list[filesystem.TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to shared storage and read it back, so that it is computed only once."""
    spark = table.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_measured(
    table: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a table and return it with aggregate metrics collected in the same pass."""
    observed_df, observation = observe(table, **measures)
    return materialize(observed_df), observation.get


def observe(table: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to a table; the observation is populated by the first action."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return table.observe(observation, *metric_exprs), observation
