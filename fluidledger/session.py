"""Spark session setup, library settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.fluidledger.broadcastBytes"
SINGLE_TASK_ROWS = "spark.fluidledger.singleTaskRows"
TASK_ROWS = "spark.fluidledger.taskRows"
BATCH_BYTES = "spark.fluidledger.batchBytes"

_DEFAULTS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    SINGLE_TASK_ROWS: 1_000_000,
    TASK_ROWS: 250_000,
    BATCH_BYTES: 64 * 1024**3,
}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library size limit from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def session_builder(app_name: str = "fluidledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings, which affect performance but not results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Shuffle data compresses so well that a default 1 MB partition takes seconds to process.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
