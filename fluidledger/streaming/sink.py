"""Exactly-once sink that writes micro-batches to a `TableStore`.

A batch's tables and its batch ID are committed atomically. On restart, Spark replays the last
batch. If it was already committed it is skipped; otherwise its uncommitted files are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fluidledger.sources import filesystem
from fluidledger.sources.scratch import scratch_scope
from fluidledger.sources.store import TableStore


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that includes files the default one-week `maxFileAge` would skip."""
    return spark.readStream.option("maxFileAge", "36500d")


def start_stream_to_store(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[TableStore, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store at `output` using `write_batch`.

    With a trigger `interval` such as '10 minutes', the query runs indefinitely; otherwise it stops
    after processing all available data. The checkpoint is stored under `output` so that it is
    moved and restored together with the tables.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{output}/_checkpoint"
    if TableStore(spark, output).version and not filesystem.exists(spark, checkpoint):
        raise FileNotFoundError(
            f"{output} has tables but no checkpoint to say what they hold"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, output)
        if batch_id > store.notes.get("batch", -1):
            with scratch_scope():
                write_batch(store, batch_df)
            store.commit(batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)
