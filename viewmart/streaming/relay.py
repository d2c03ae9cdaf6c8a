"""Relay JSON messages from one topic to another.

Values are forwarded byte for byte, without their keys. Payloads that are not exactly one JSON value
are counted and skipped. Delivery is at-least-once: offsets are committed only after the write to
the sink, so a crash may duplicate messages but cannot lose them.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    expr,
    greatest,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from viewmart.catalog import job
from viewmart.functions.payloads import decode_payload, is_json
from viewmart.operators.events import flatten_event
from viewmart.operators.offsets import (
    PARTITION_KEYS,
    get_offset_ranges,
    get_committed_offsets,
    start_offset,
)
from viewmart.operators.skew import broadcast_if_small
from viewmart.schemas import COMMIT_FIELDS
from viewmart.sinks.streams import StreamSink, folder_sink
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_table, stream_messages, table_path
from viewmart.streaming.runner import (
    Schedule,
    await_query,
    create_run_once_config,
    start_append_query,
)
from viewmart.workspace import cached, materialize, new_output_path

# The consumer group that the relay's existing offsets are committed under.
RELAY_GROUP_ID = "bridge-consumer-group"

_MAX_PUSHDOWN_START_OFFSETS = 128


def start_relay(
    messages: DataFrame, sink: StreamSink, config: Schedule
) -> StreamingQuery:
    """Start a query that forwards JSON messages and reports `forwarded` and `skipped` metrics."""
    flagged = _with_valid_flag(messages, ["value"]).observe(
        "relay", *_build_relay_metrics()
    )
    return start_append_query(flagged.filter("valid").select("value"), sink, config)


def resume_relay(
    messages: DataFrame,
    commits: Table,
    sink: StreamSink,
    group_id: str = RELAY_GROUP_ID,
) -> DataFrame:
    """Forward messages from the consumer group's committed offsets, then commit the new offsets.

    Partitions without a valid committed offset start at the latest offset. Returns the start
    offset, next offset, and forwarded and skipped message counts for each partition.
    """
    group_commits = commits.read().filter(col("group_id") == group_id)
    offset_ranges = broadcast_if_small(
        get_offset_ranges(messages)
        .join(get_committed_offsets(group_commits), PARTITION_KEYS, "left")
        .select(
            *PARTITION_KEYS,
            start_offset("latest").alias("start_offset"),
            col("end").alias("next_offset"),
        )
    )
    with cached(
        _with_valid_flag(
            _filter_by_offset_ranges(messages, offset_ranges),
            [*PARTITION_KEYS, "value"],
        )
    ) as flagged:
        sink.write(flagged.filter("valid").select("value"))
        partition_counts = materialize(
            flagged.groupBy(*PARTITION_KEYS).agg(*_build_relay_metrics())
        )
    commits.append(_build_offset_commits(offset_ranges, group_commits, group_id))
    return offset_ranges.join(partition_counts, PARTITION_KEYS, "left").select(
        *PARTITION_KEYS,
        "start_offset",
        zeroifnull("forwarded").alias("forwarded"),
        zeroifnull("skipped").alias("skipped"),
        "next_offset",
    )


def _filter_by_offset_ranges(
    messages: DataFrame, offset_ranges: DataFrame
) -> DataFrame:
    """Return the messages that fall within their partition's offset range."""
    start_offsets = offset_ranges.select("partition", "start_offset").take(
        _MAX_PUSHDOWN_START_OFFSETS + 1
    )
    if len(start_offsets) <= _MAX_PUSHDOWN_START_OFFSETS:
        # Optimization only: pushing down literal predicates lets the scan skip consumed offsets.
        # The join below enforces the ranges.
        predicates = (
            (col("partition") == partition) & (col("offset") >= start)
            for partition, start in start_offsets
        )
        messages = messages.filter(reduce(or_, predicates, lit(False)))
    return messages.join(offset_ranges, PARTITION_KEYS).filter(
        col("offset").between(col("start_offset"), col("next_offset") - 1)
    )


def _with_valid_flag(messages: DataFrame, keep_columns: list[str]) -> DataFrame:
    return flatten_event(messages, struct(is_json().alias("valid")), keep_columns)


def _build_relay_metrics() -> list[Column]:
    is_valid = col("valid")
    return [count_if(is_valid).alias("forwarded"), count_if(~is_valid).alias("skipped")]


def _build_offset_commits(
    offset_ranges: DataFrame, group_commits: DataFrame, group_id: str
) -> DataFrame:
    # New commits must be the latest even if clock skew gave an earlier commit a future timestamp.
    min_commit_time = group_commits.agg(F.max("committed_at")).scalar() + expr(
        "INTERVAL 1 MICROSECOND"
    )
    return offset_ranges.select(
        lit(group_id).alias("group_id"),
        *PARTITION_KEYS,
        "next_offset",
        greatest(current_timestamp(), min_commit_time).alias("committed_at"),
    )


@job
def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the whole topic to a directory that simulates the target topic and return its values."""
    path = new_output_path(spark, "relay-target")
    await_query(
        start_relay(
            stream_messages(spark, data_dir),
            folder_sink(path),
            create_run_once_config(spark),
        )
    )
    return (
        spark.read.schema("value binary")
        .parquet(path)
        .select(decode_payload().alias("value"))
    )


@job
def topic_relay_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the relay from its consumer group's committed offsets."""
    commits = Table(spark, new_output_path(spark, "commits"), COMMIT_FIELDS)
    commits.adopt(table_path(data_dir, "consumer_commits"))
    sink = folder_sink(new_output_path(spark, "relay-target"))
    return resume_relay(read_table(spark, data_dir, "topic_messages"), commits, sink)
