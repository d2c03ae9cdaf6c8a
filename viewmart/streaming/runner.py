"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from viewmart.sinks.streams import StreamSink, folder_sink
from viewmart.sinks.versions import BatchId
from viewmart.workspace import (
    SHUFFLE_PARTITIONS,
    new_output_path,
    parallelism,
    session_defaults,
)

logger = logging.getLogger(__name__)

TRIGGER_SECONDS = 30

_POLL_SECONDS = 5
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Unbounded state would outgrow the heap, so default to the disk-backed RocksDB state store.
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    If `every_seconds` is None, the query processes all available data and then stops. Reusing an
    earlier query's `checkpoint` resumes from where that query left off.
    """

    checkpoint: str
    every_seconds: int | None = TRIGGER_SECONDS


def create_run_once_config(spark: SparkSession) -> Schedule:
    """Create a config that processes all available data once, using a new checkpoint."""
    return Schedule(new_output_path(spark, "checkpoint"), every_seconds=None)


def start_query(
    writer: DataStreamWriter, spark: SparkSession, config: Schedule
) -> StreamingQuery:
    """Start a query with the configured trigger and checkpoint location."""
    if config.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.every_seconds} seconds")
    with session_defaults(
        spark,
        {**_ROCKSDB_STATE_STORE_CONF, SHUFFLE_PARTITIONS: str(parallelism(spark))},
    ):
        return writer.option("checkpointLocation", config.checkpoint).start()


def start_append_query(
    stream: DataFrame, sink: StreamSink, config: Schedule
) -> StreamingQuery:
    """Start a query that appends every row of the stream to a built-in Spark sink."""
    return start_query(sink.writer(stream), stream.sparkSession, config)


def start_foreach_batch_query(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], object],
    config: Schedule,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch's new or updated rows.

    After a failure, the batch is replayed with the same rows and `BatchId`. The `BatchId` includes
    the query ID because batch numbers restart at 0 with every new checkpoint. For stateful streams,
    `batch_handler` must consume all rows, even on replay, or the state will not be committed.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, BatchId(query_id, batch_number))

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    return start_query(writer, stream.sparkSession, config)


def await_query(query: StreamingQuery) -> Counter[str]:
    """Wait for the query to terminate, logging each batch's metrics, and return their totals."""
    totals: Counter[str] = Counter()
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_batch_id and (
                counts := _counts(progress)
            ):
                logger.info("batch %d: %s", progress.batchId, counts)
                totals.update(counts)
                last_logged_batch_id = progress.batchId
    return totals


def materialize_stream(stream: DataFrame, prefix: str) -> DataFrame:
    """Write all available stream data to a new directory and read it back as a batch DataFrame."""
    spark = stream.sparkSession
    path = new_output_path(spark, prefix)
    await_query(
        start_append_query(stream, folder_sink(path), create_run_once_config(spark))
    )
    return spark.read.schema(stream.schema).parquet(path)


def _counts(progress: StreamingQueryProgress) -> dict[str, int]:
    """Return a batch's observed metrics as a flat dict."""
    observed = progress.observedMetrics.values()
    return {
        name: count for metrics in observed for name, count in metrics.asDict().items()
    }
