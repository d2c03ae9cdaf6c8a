"""Data quality audits of decoded events: field profiles, duplicates and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    explode,
    length,
    lit,
    sha2,
    shiftright,
    stack,
    struct,
    to_json,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import (
    DAY,
    HOUR,
    floor_to_interval,
    timestamp_to_utc_date,
    usable_time,
)
from viewmart.operators.events import drop_null_keys, filter_collection
from viewmart.operators.ordered import BLOCK_COLUMN, with_preceding_sums
from viewmart.operators.skew import with_group_aggregates
from viewmart.schemas import EVENT_FIELDS
from viewmart.sources.datasets import read_table
from viewmart.streaming.runner import TRIGGER_SECONDS
from viewmart.workspace import materialize

LATENESS_THRESHOLDS = (30, 300, HOUR, 6 * HOUR, DAY, 2 * DAY, 3 * DAY, 5 * DAY, 7 * DAY)

_DELAY_BLOCK_BITS = 16


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and the maximum length per event field."""
    names = list(EVENT_FIELDS)
    stack_args = [
        expr
        for i, name in enumerate(names)
        for expr in (lit(i), *_text_and_length(name))
    ]
    value_counts = (
        events.select(
            stack(lit(len(names)), *stack_args).alias("field_no", "text", "length")
        )
        .groupBy("field_no", "text", "length")
        .count()
    )
    profile = value_counts.groupBy("field_no").agg(
        F.sum(when(col("text").isNull(), col("count"))).alias("nulls"),
        F.sum(when(col("length") == 0, col("count"))).alias("empties"),
        F.count("text").alias("distinct_values"),
        F.max("length").alias("max_length"),
    )
    fields = events.sparkSession.tvf.posexplode(lit(names)).toDF("field_no", "field")
    counts = (
        zeroifnull(name).alias(name) for name in ("nulls", "empties", "distinct_values")
    )
    return fields.join(profile, "field_no", "left").select(
        "field", *counts, "max_length"
    )


def _text_and_length(name: str) -> tuple[Column, Column]:
    if EVENT_FIELDS[name] == "string":
        return col(name), length(name)
    if EVENT_FIELDS[name].startswith("array"):
        return to_json(name), array_size(name)
    return col(name).cast("string"), lit(None).cast("int")


def find_redelivered_views(archive: DataFrame) -> DataFrame:
    """Return redelivered product views with their delivery, version and batch counts.

    Events are compared by SHA-256 hash to avoid shuffling full records.
    """
    content_hash = unhex(sha2(to_json(struct(*EVENT_FIELDS)), 256))
    batch_start = floor_to_interval(unix_seconds("received_at"), TRIGGER_SECONDS)
    return (
        drop_null_keys(filter_collection(archive), ["_id"])
        .groupBy("_id")
        .agg(
            F.count("*").alias("deliveries"),
            count_distinct(content_hash).alias("versions"),
            count_distinct(batch_start).alias("batches"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("deliveries") > 1)
    )


def count_duplicates_by_lateness(
    archive: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the duplicate views caught and missed at each lateness threshold.

    Thresholds are inclusive and measured in seconds since the first delivery.
    """
    deliveries = (
        drop_null_keys(filter_collection(archive), ["_id"])
        .groupBy("_id", unix_seconds("received_at").alias("second"))
        .count()
    )
    lateness = col("second") - col("first_second")
    duplicate_count = col("count") - (lateness == 0).cast("int")
    caught = F.sum(
        when(lateness <= col("lateness_seconds"), duplicate_count).otherwise(0)
    )
    return (
        with_group_aggregates(
            deliveries, ["_id"], F.min("second").alias("first_second")
        )
        .filter(duplicate_count > 0)
        .withColumn("lateness_seconds", explode(lit(list(thresholds))))
        .groupBy("lateness_seconds")
        .agg(caught.alias("caught"), (F.sum(duplicate_count) - caught).alias("missed"))
    )


def summarize_arrival_delays(archive: DataFrame) -> DataFrame:
    """Compute event counts and exact delay percentiles per UTC arrival date.

    An event is `untimed` if it has no valid timestamp, `early` if its delay is negative, and
    `late` if its delay exceeds one trigger interval.
    """
    delay, count = col("delay"), col("count")
    histogram = materialize(
        archive.groupBy(
            timestamp_to_utc_date("received_at").alias("date"),
            (unix_seconds("received_at") - usable_time()).alias("delay"),
        ).count()
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    daily_counts = histogram.groupBy("date").agg(
        F.sum(count).alias("events"),
        count_events_where(delay.isNull()).alias("untimed"),
        count_events_where(delay < 0).alias("early"),
        count_events_where(delay > TRIGGER_SECONDS).alias("late"),
    )
    block_id = shiftright(delay, _DELAY_BLOCK_BITS)
    blocks = histogram.filter(delay.isNotNull()).withColumn(BLOCK_COLUMN, block_id)
    cumulative_counts = with_preceding_sums(blocks, ["date"], ["delay"], shorter=count)

    def delay_percentile(percent: int) -> Column:
        valid_event_count = col("events") - col("untimed")
        return F.max(when(col("shorter") * 100 < valid_event_count * percent, delay))

    return (
        daily_counts.join(cumulative_counts, "date", "left")
        .groupBy(*daily_counts.columns)
        .agg(
            delay_percentile(50).alias("p50_delay"),
            delay_percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


@job
def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 21 event fields to assess data quality and size warehouse columns."""
    return profile_fields(read_table(spark, data_dir, "event_archive"))


@job
def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product views that were delivered more than once."""
    return find_redelivered_views(read_table(spark, data_dir, "event_archive"))


@job
def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and counts of events with invalid or future timestamps."""
    return summarize_arrival_delays(read_table(spark, data_dir, "event_archive"))


@job
def redelivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates each lateness threshold would catch, to tune bounded deduplication."""
    return count_duplicates_by_lateness(read_table(spark, data_dir, "event_archive"))
