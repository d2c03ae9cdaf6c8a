"""Clickstream reports: sessions, entries and exits, co-views and view bursts."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    try_divide,
)

from viewmart.catalog import job
from viewmart.operators.events import filter_valid_timestamps
from viewmart.operators.ranking import top_per_key
from viewmart.operators.timeline import (
    assign_sessions,
    count_co_views,
    device_views,
    with_lookahead_window,
    with_neighbouring_views_window,
    within_session,
)
from viewmart.sources.datasets import read_table


def sessions(facts: DataFrame) -> DataFrame:
    """Summarise each session's time range, view and product counts, and first and last product."""
    sort_key = struct("time_stamp", "product_id")
    return (
        assign_sessions(device_views(facts))
        .groupBy("device_id", "session_start")
        .agg(
            F.max("time_stamp").alias("session_end"),
            count("*").alias("views"),
            count_distinct("product_id").alias("products"),
            F.min(sort_key)["product_id"].alias("first_product"),
            F.max(sort_key)["product_id"].alias("last_product"),
        )
    )


def entries_and_exits(facts: DataFrame) -> DataFrame:
    """Count session entries, exits and bounces (single-view sessions) per product."""

    def flag_boundaries(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_entry": ~within_session(window, -1),
            "is_exit": ~within_session(window, 1),
        }

    views = with_neighbouring_views_window(
        device_views(facts), flag_boundaries, behind=1, ahead=1
    )
    return (
        views.groupBy("product_id")
        .agg(
            count("*").alias("views"),
            count_if("is_entry").alias("entries"),
            count_if("is_exit").alias("exits"),
            count_if(col("is_entry") & col("is_exit")).alias("bounces"),
        )
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
    )


def also_viewed(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's `top_n` co-viewed products, ranked by device count.

    Products are co-viewed when a device views them within three views and 30 minutes of each other.
    """
    co_views = count_co_views(device_views(facts))
    ranked = top_per_key(
        co_views, ["product_id"], [desc("devices"), "other_product_id"], top_n
    )
    return ranked.select("product_id", "rank", "other_product_id", "devices")


def view_bursts(
    facts: DataFrame, window_seconds: int = 60, min_views: int = 10
) -> DataFrame:
    """Find devices with at least `min_views` views within `window_seconds`.

    Returns each device's largest burst, breaking ties by earliest start time.
    """
    per_second = (
        filter_valid_timestamps(facts, "device_id")
        .select("device_id", "time_stamp", "_id")
        .distinct()
        .groupBy("device_id", "time_stamp")
        .count()
    )

    def count_views(window: WindowSpec) -> dict[str, Column]:
        return {
            "burst": F.sum("count").over(window.rangeBetween(0, window_seconds - 1))
        }

    largest_then_earliest = struct((-col("burst")).alias("size"), "time_stamp")
    return (
        with_lookahead_window(
            per_second, ["device_id"], count_views, ahead=window_seconds - 1
        )
        .groupBy("device_id")
        .agg(
            F.max("burst").alias("peak_views"),
            F.min(largest_then_earliest)["time_stamp"].alias("peak_start"),
            F.sum("count").alias("views"),
        )
        .filter(col("peak_views") >= min_views)
    )


@job
def view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's product views into sessions with a 30-minute inactivity timeout."""
    return sessions(read_table(spark, data_dir, "stored_views"))


@job
def product_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often sessions start or end at each product."""
    return entries_and_exits(read_table(spark, data_dir, "stored_views"))


@job
def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten co-viewed products for each product."""
    return also_viewed(read_table(spark, data_dir, "stored_views"))


@job
def burst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely bot devices by their view rate so that reports can exclude them."""
    return view_bursts(read_table(spark, data_dir, "stored_views"))
