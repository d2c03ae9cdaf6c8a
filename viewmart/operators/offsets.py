"""Retained offset ranges and committed consumer offsets for the message log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

PARTITION_KEYS = ["topic", "partition"]


class DataLossError(RuntimeError):
    """Raised when a consumer's committed offset is outside the retained offset range."""


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return `beginning` (min offset) and `end` (max offset + 1) for each topic partition."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.min("offset").alias("beginning"), (F.max("offset") + 1).alias("end")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest `committed` offset per consumer group and partition (highest on ties)."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    committed = latest_commit["next_offset"].alias("committed")
    return commits.groupBy("group_id", *PARTITION_KEYS).agg(committed)


def offset_status() -> Column:
    """Classify `committed` as 'new' (null), 'lost' (below range), 'ahead' (above range) or 'ok'."""
    committed = col("committed")
    return (
        when(committed.isNull(), "new")
        .when(committed < col("beginning"), "lost")
        .when(committed > col("end"), "ahead")
        .otherwise("ok")
    )


def start_offset(reset_policy: str) -> Column:
    """Return the committed offset if valid, otherwise reset to the 'earliest' or 'latest' offset."""
    fallback_column = {"earliest": "beginning", "latest": "end"}[reset_policy]
    return when(offset_status() == "ok", col("committed")).otherwise(
        col(fallback_column)
    )
