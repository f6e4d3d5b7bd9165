"""Shared fixtures for the local Spark session and the sample data under TEST_DATA_DIR."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fluidledger.session import BROADCAST_BYTES, SINGLE_TASK_ROWS, session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once, to mimic retries on a cluster."""
    session = (
        session_builder("fluidledger-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with small-table optimizations disabled, to test large-table code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set(SINGLE_TASK_ROWS, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
