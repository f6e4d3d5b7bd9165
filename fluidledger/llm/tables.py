"""Helpers for reading corpus tables and materializing operators' intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from fluidledger.sources.scratch import materialize, scratch_scope
from fluidledger.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `benchmark`, `labels` or `conversations` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def select_text_columns(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return documents.select(
        col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )


def to_valid_utf8(column: str) -> Column:
    """Cast a column to a string Python can decode, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write in the block completes.

    A job with several heavy steps then needs disk space only for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(table: DataFrame) -> DataFrame:
    """Materialize a table in the shared scratch directory and delete its upstream shuffle files."""
    with freeing_shuffles(table.sparkSession):
        return materialize(table)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` with `settle`, then delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(settle, build())
