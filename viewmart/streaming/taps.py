"""Jobs for inspecting the topic and archiving it so the warehouse can be rebuilt later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
)
from pyspark.sql.streaming import StreamingQuery

from viewmart.catalog import job
from viewmart.functions.payloads import decode_payload
from viewmart.functions.times import timestamp_to_utc_date
from viewmart.operators.events import LOG_ORDER, decode_events
from viewmart.schemas import EVENT_FIELDS, to_ddl
from viewmart.sinks.streams import folder_sink
from viewmart.sources.datasets import stream_messages
from viewmart.streaming.runner import (
    Schedule,
    await_query,
    materialize_stream,
    create_run_once_config,
    start_query,
)
from viewmart.workspace import new_output_path

_ARCHIVED_FIELDS = {
    "partition": "bigint",
    "offset": "bigint",
    "received_at": "timestamp",
    **EVENT_FIELDS,
    "date": "date",
}


def extract_raw_payloads(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and full payload as text."""
    return messages.select(*LOG_ORDER, decode_payload().alias("value"))


def start_archiver(messages: DataFrame, path: str, config: Schedule) -> StreamingQuery:
    """Start a query that archives all decoded events exactly once, partitioned by UTC arrival date.

    Messages whose event fields are all null are dropped and counted in the `not_archived` metric.
    """
    events = decode_events(
        messages, keep=[*LOG_ORDER, col("timestamp").alias("received_at")]
    )
    has_content = greatest(*(col(name).isNotNull() for name in EVENT_FIELDS))
    events_to_archive = (
        events.observe("archiver", count_if(~has_content).alias("not_archived"))
        .filter(has_content)
        .withColumn("date", timestamp_to_utc_date("received_at"))
    )
    writer = folder_sink(path).writer(events_to_archive).partitionBy("date")
    return start_query(writer, messages.sparkSession, config)


def read_archived(spark: SparkSession, path: str) -> DataFrame:
    """Read the events written by the archiver."""
    return spark.read.schema(to_ddl(_ARCHIVED_FIELDS)).parquet(path)


@job
def raw_stream_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw payloads as text to inspect what producers send."""
    return materialize_stream(
        extract_raw_payloads(stream_messages(spark, data_dir)), "raw-tap"
    )


@job
def parsed_stream_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message decoded with the event schema, without filtering or deduplication."""
    return materialize_stream(
        decode_events(stream_messages(spark, data_dir)), "parsed-tap"
    )


@job
def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream and count the archived events by date and event type."""
    path = new_output_path(spark, "archive")
    await_query(
        start_archiver(
            stream_messages(spark, data_dir), path, create_run_once_config(spark)
        )
    )
    return (
        read_archived(spark, path)
        .groupBy("date", "collection")
        .agg(
            count("*").alias("events"),
            count_distinct("_id").alias("ids"),
            count_if(array_size("option") > 0).alias("with_options"),
        )
    )
