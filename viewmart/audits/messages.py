"""Audits of topic messages: volume, schema drift, partition skew and rejected records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.payloads import (
    decode_payload,
    is_json,
    json_field_types,
    object_signature,
    parse_events,
)
from viewmart.functions.times import epoch_to_timestamp, floor_to_interval
from viewmart.operators.events import LOG_ORDER, decode_events
from viewmart.operators.offsets import PARTITION_KEYS
from viewmart.operators.ranking import dedup_by_key
from viewmart.schemas import EVENT_FIELDS, PRODUCT_VIEW
from viewmart.sinks.streams import StreamSink, folder_sink
from viewmart.sources.datasets import read_messages, read_table
from viewmart.streaming.runner import TRIGGER_SECONDS
from viewmart.workspace import materialize, new_output_path

logger = logging.getLogger(__name__)

# Rejection reasons that indicate a faulty producer, unlike duplicates or other event types.
QUARANTINED_REASONS = ("empty", "malformed", "not_object", "no_collection")

_VALIDATION_FIELDS = ("_id", "collection")

# Exclude PII fields from previews.
_PREVIEW_FIELDS = ("_id", "time_stamp", "collection", "product_id", "current_url")


def count_messages_per_interval(
    messages: DataFrame, seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Count messages and payload bytes in each non-empty, epoch-aligned interval."""
    interval_start = epoch_to_timestamp(
        floor_to_interval(unix_seconds("timestamp"), seconds)
    )
    return messages.groupBy(interval_start.alias("interval_start")).agg(
        F.count("*").alias("messages"),
        F.sum(zeroifnull(length("value"))).alias("payload_bytes"),
    )


def preview(messages: DataFrame, num_rows: int = 5) -> DataFrame:
    """Decode and number the earliest messages, valid or not, and log the decoded schema."""
    sort_keys = ["timestamp", *LOG_ORDER]
    sorted_messages = sort_array(collect_list(struct(*sort_keys, "value")))
    # Find the cutoff timestamp first to avoid reading the payloads of later messages.
    cutoff = (
        messages.orderBy("timestamp").limit(num_rows).agg(F.max("timestamp")).scalar()
    )
    earliest_messages = (
        messages.filter(col("timestamp") <= cutoff)
        .orderBy(*sort_keys)
        .limit(num_rows)
        .select(posexplode(sorted_messages).alias("index", "message"))
        .select((col("index") + 1).alias("position"), "message.*")
    )
    events = decode_events(earliest_messages, keep=["position", *LOG_ORDER])
    logger.info("Decoded schema:\n%s", events.select(*EVENT_FIELDS).schema.treeString())
    return events.select("position", *LOG_ORDER, *_PREVIEW_FIELDS)


def find_rejected(messages: DataFrame, quarantine: StreamSink) -> DataFrame:
    """Return each message in a batch that yields no fact row, with its first rejection reason.

    Unreadable messages are also written to `quarantine` with their raw payloads.
    """
    classified = materialize(_with_rejection_reason(messages))
    quarantine.write(_select_unreadable(classified))

    views = classified.filter(col("reason").isNull())
    deduplicated_views = dedup_by_key(views, ["_id"], LOG_ORDER)
    duplicates = views.join(deduplicated_views, list(LOG_ORDER), "left_anti")
    return (
        classified.filter(col("reason").isNotNull())
        .unionByName(duplicates.withColumn("reason", lit("duplicate_id")))
        .select(*LOG_ORDER, "reason", "payload_bytes")
    )


def is_unreadable() -> Column:
    """Return a predicate matching the same messages as `find_unreadable_messages`.

    This is cheaper than computing the rejection reason.
    """
    return parse_events(names=_VALIDATION_FIELDS)["collection"].isNull()


def find_unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return the log position, reason and raw payload of messages indicating a faulty producer."""
    return _select_unreadable(_with_rejection_reason(messages))


def _select_unreadable(classified: DataFrame) -> DataFrame:
    unreadable = classified.filter(col("reason").isin(*QUARANTINED_REASONS))
    return unreadable.select("topic", *LOG_ORDER, "reason", "value")


def _with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add a row-level rejection reason, null for product views. Does not check for duplicates."""
    event = col("event")
    payload_bytes = zeroifnull(length("value")).cast("bigint")
    reason = (
        when(payload_bytes == 0, "empty")
        .when(event.isNull(), when(is_json(), "not_object").otherwise("malformed"))
        .when(event["collection"].isNull(), "no_collection")
        .when(event["collection"] != PRODUCT_VIEW, "other_collection")
    )
    return (
        messages.withColumn("event", parse_events(names=_VALIDATION_FIELDS))
        .withColumn("reason", reason)
        .select(
            "topic",
            *LOG_ORDER,
            "event._id",
            "reason",
            payload_bytes.alias("payload_bytes"),
            when(col("reason").isin(*QUARANTINED_REASONS), col("value")).alias("value"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level payload field and JSON type.

    Also reports when each was first and last seen, and whether the field is in the event schema.
    """
    signature_stats = messages.groupBy(object_signature().alias("outline")).agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return (
        signature_stats.select("*", inline(json_field_types("outline")))
        .groupBy("field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("field").isin(*EVENT_FIELDS))
    )


def summarize_partition_loads(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, share of the topic and most frequent message key."""
    count = col("count")
    top_key = F.min(
        when(col("key").isNotNull(), struct((-count).alias("fewer"), "key"))
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return (
        messages.groupBy(*PARTITION_KEYS, "key")
        .count()
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum(count).alias("messages"),
            decode_payload(top_key["key"]).alias("top_key"),
            zeroifnull(-top_key["fewer"]).alias("top_key_messages"),
        )
        .withColumn("share", col("messages") / topic_total)
    )


@job
def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages per 30-second trigger interval."""
    return count_messages_per_interval(read_table(spark, data_dir, "topic_messages"))


@job
def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five messages, decoded and unfiltered."""
    return preview(read_table(spark, data_dir, "topic_messages"))


@job
def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every message the loader drops and quarantine the unreadable ones."""
    quarantine = folder_sink(new_output_path(spark, "quarantine"))
    return find_rejected(read_messages(spark, data_dir), quarantine)


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types for comparison with the event schema."""
    return detect_schema_drift(read_messages(spark, data_dir))


@job
def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the most frequent message key in each partition."""
    return summarize_partition_loads(read_table(spark, data_dir, "topic_messages"))
