"""Data loss audits: offset gaps, out-of-range consumer offsets and consumer lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from viewmart.catalog import job
from viewmart.functions.times import timestamp_to_utc_date
from viewmart.operators.counts import union_all
from viewmart.operators.offsets import (
    PARTITION_KEYS,
    DataLossError,
    get_offset_ranges,
    offset_status,
    get_committed_offsets,
    start_offset,
)
from viewmart.operators.ordered import (
    find_gaps,
    with_preceding_maxima,
    with_range_blocks,
)
from viewmart.operators.skew import broadcast_if_small
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize_with_metrics, parallelism


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offset = col("offset")
    timestamp = col("timestamp")
    gaps = find_gaps(
        messages, ["partition"], offset, timestamp, wider_than=1, block_bits=(10, 20)
    )
    return gaps.select(
        "partition",
        (col("before") + 1).alias("first_missing"),
        (col("after") - 1).alias("last_missing"),
        (col("after") - col("before") - 1).alias("missing"),
        col("detail").alias("resumed_at"),
    )


def get_consumer_positions(
    messages: DataFrame, commits: DataFrame, fail_on_data_loss: bool = False
) -> DataFrame:
    """Return the start offsets, backlog and lost offset count per consumer group and partition.

    With `fail_on_data_loss`, a committed offset outside the retained log raises DataLossError.
    """
    status = col("status")
    lost_offsets = when(
        status == "lost", col("beginning") - col("committed")
    ).otherwise(0)
    consumers, metrics = materialize_with_metrics(
        _build_subscriptions(messages, commits)
        .join(get_committed_offsets(commits), ["group_id", *PARTITION_KEYS], "left")
        .withColumn("status", offset_status())
        .withColumn("start_if_earliest", start_offset("earliest"))
        .withColumn("start_if_latest", start_offset("latest")),
        outside=count_if(status.isin("lost", "ahead")),
    )
    if fail_on_data_loss and metrics["outside"]:
        raise DataLossError(
            f"{metrics['outside']} saved positions lie outside the retained log."
        )
    backlogs = _count_backlogs(messages, consumers)
    return consumers.join(backlogs, [*PARTITION_KEYS, "start_if_earliest"]).select(
        "group_id",
        *PARTITION_KEYS,
        "committed",
        "status",
        "start_if_earliest",
        "start_if_latest",
        "backlog",
        lost_offsets.alias("lost_offsets"),
    )


def _build_subscriptions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Cross join consumer groups with offset ranges, since each group should read every partition.

    The result has one row per report row, so its size depends on the number of groups and
    partitions, not on message volume. The join is sharded to distribute partitions across tasks.
    """
    num_shards = parallelism(messages.sparkSession)
    ranges = get_offset_ranges(messages).withColumn(
        "shard", pmod(F.hash(*PARTITION_KEYS), num_shards)
    )
    shard_id = explode(sequence(lit(0), lit(num_shards - 1)))
    groups = commits.select("group_id").distinct().withColumn("shard", shard_id)
    return groups.join(ranges, "shard").drop("shard")


def _count_backlogs(messages: DataFrame, consumers: DataFrame) -> DataFrame:
    """Count the messages at or after each start offset.

    Each message is counted once, under the nearest start offset at or before it, regardless of
    the number of consumer groups. A reverse cumulative sum then gives the backlogs.
    """
    start_col = "start_if_earliest"
    starts = consumers.groupBy(*PARTITION_KEYS).agg(
        collect_set(start_col).alias("starts")
    )
    nearest_start = array_max(F.filter("starts", lambda start: start <= col("offset")))
    message_counts = messages.join(
        broadcast_if_small(starts, max_rows=10_000), PARTITION_KEYS
    ).select(*PARTITION_KEYS, nearest_start.alias(start_col), lit(1).alias("messages"))
    desc_window = Window.partitionBy(*PARTITION_KEYS).orderBy(desc(start_col))
    return (
        message_counts.unionByName(
            consumers.select(*PARTITION_KEYS, start_col, lit(0).alias("messages"))
        )
        .groupBy(*PARTITION_KEYS, start_col)
        .agg(F.sum("messages").alias("messages"))
        .select(
            *PARTITION_KEYS,
            start_col,
            F.sum("messages").over(desc_window).alias("backlog"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the distinct commit count and maximum lag per group, partition and UTC date.

    Lag is the log end offset at commit time minus the committed offset. Commits that predate a
    partition's first retained message are excluded because the log end offset is unknown.
    """
    arrivals = messages.groupBy(*PARTITION_KEYS, col("timestamp").alias("at")).agg(
        (F.max("offset") + 1).alias("end")
    )
    timeline = union_all(
        [arrivals, commits.distinct().withColumnRenamed("committed_at", "at")]
    )
    arrivals_first = ["at", asc_nulls_first("group_id")]
    blocks = with_range_blocks(timeline, [*PARTITION_KEYS, *arrivals_first])
    lag = greatest(col("log_end") - col("next_offset"), lit(0))
    return (
        with_preceding_maxima(
            blocks, PARTITION_KEYS, arrivals_first, log_end=col("end")
        )
        .dropna(subset=["group_id", "log_end"])
        .groupBy("group_id", *PARTITION_KEYS, timestamp_to_utc_date("at").alias("date"))
        .agg(count("*").alias("commits"), F.max(lag).alias("max_lag"))
    )


@job
def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return find_missing_offsets(read_table(spark, data_dir, "topic_messages"))


@job
def offset_policy(
    spark: SparkSession, data_dir: str, fail_on_data_loss: bool = False
) -> DataFrame:
    """Report each consumer's backlog, lost offsets and start offset under each reset policy."""
    messages = read_table(spark, data_dir, "topic_messages")
    commits = read_table(spark, data_dir, "consumer_commits")
    return get_consumer_positions(messages, commits, fail_on_data_loss)


@job
def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's maximum daily lag as an early warning of data loss."""
    messages = read_table(spark, data_dir, "topic_messages")
    return compute_consumer_lag(
        messages, read_table(spark, data_dir, "consumer_commits")
    )
