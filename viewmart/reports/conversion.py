"""Conversion reports: purchase funnel, cart abandonment and order attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from viewmart.catalog import job
from viewmart.functions.times import DAY, WEEK, utc_date
from viewmart.functions.urls import null_if_empty, referrer_domain
from viewmart.operators.events import filter_collection, filter_valid_timestamps
from viewmart.operators.ordered import BLOCK_COLUMN, with_preceding_maxima
from viewmart.operators.timeline import with_follow_up_flag
from viewmart.schemas import CART, CHECKOUT, ORDER, PRODUCT_VIEW
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize_with_metrics

# Funnel stages in order, mapped to their event types.
FUNNEL_STAGES = {
    "viewed": PRODUCT_VIEW,
    "carted": CART,
    "checked_out": CHECKOUT,
    "ordered": ORDER,
}


def funnel(events: DataFrame) -> DataFrame:
    """Count devices per store and UTC date that reach each stage at or after the previous stage.

    Events are deduplicated first, limiting a device to one row per store, stage and second.
    """
    keys = ["store_id", "date", "device_id"]
    steps = (
        filter_valid_timestamps(events, "device_id")
        .filter(col("collection").isin(*FUNNEL_STAGES.values()))
        .withColumn("date", utc_date())
        .select(*keys, "collection", "time_stamp")
        .distinct()
    )
    event_time = col("time_stamp")
    is_in_order = lit(True)
    for stage, collection in FUNNEL_STAGES.items():
        reached_at = F.min(
            when((col("collection") == collection) & is_in_order, event_time)
        )
        steps = steps.withColumn(stage, reached_at.over(Window.partitionBy(*keys)))
        is_in_order = event_time >= col(stage)
    return (
        steps.filter(col("viewed").isNotNull())
        .select(*keys, *FUNNEL_STAGES)
        .distinct()
        .groupBy("store_id", "date")
        .agg(*(count(stage).alias(stage) for stage in FUNNEL_STAGES))
    )


def cart_abandonment(events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Count cart additions per product with no order from the device within `window_seconds`."""
    events = filter_valid_timestamps(events, "device_id")
    carts = filter_collection(filter_valid_timestamps(events, "product_id"), CART)
    flagged_carts = with_follow_up_flag(
        carts.select("device_id", "product_id", "time_stamp").distinct(),
        filter_collection(events, ORDER),
        ["device_id"],
        window_seconds,
        "ordered",
    )
    return (
        flagged_carts.groupBy("product_id")
        .agg(count("*").alias("carts"), count_if(~col("ordered")).alias("abandoned"))
        .withColumn("abandon_rate", col("abandoned") / col("carts"))
    )


def last_touch_attribution(events: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Count orders by the device's last external referrer domain.

    The domain is null if there was no external referral within `lookback` seconds.
    """
    source = _domain("referrer_url")
    target = _domain("current_url")
    touch = when(
        source != target, struct("time_stamp", "archive_id", source.alias("domain"))
    )
    flagged_events = filter_valid_timestamps(events, "device_id").select(
        "device_id",
        "time_stamp",
        touch.alias("touch"),
        col("collection").eqNullSafe(ORDER).alias("is_order"),
    )
    per_second, metrics = materialize_with_metrics(
        flagged_events.filter(col("is_order") | col("touch").isNotNull())
        .groupBy("device_id", "time_stamp")
        .agg(F.max("touch").alias("touch"), bool_or("is_order").alias("is_order"))
        .withColumn(BLOCK_COLUMN, floor(col("time_stamp") / DAY)),
        orders=count_if("is_order"),
    )
    last_touch = coalesce("touch", "earlier_touch")
    domain = when(
        last_touch["time_stamp"] >= col("time_stamp") - lookback, last_touch["domain"]
    )
    return (
        with_preceding_maxima(
            per_second, ["device_id"], ["time_stamp"], earlier_touch=col("touch")
        )
        .filter("is_order")
        .groupBy(domain.alias("domain_name"))
        .agg(count("*").alias("orders"))
        .withColumn("share", try_divide("orders", lit(metrics["orders"])))
    )


def _domain(url_column: str) -> Column:
    return null_if_empty(referrer_domain(url_column))


@job
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices reaching the view, cart, checkout and order stages per store and day."""
    return funnel(read_table(spark, data_dir, "event_archive"))


@job
def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each product is added to a cart with no order in the next 24 hours."""
    return cart_abandonment(read_table(spark, data_dir, "event_archive"))


@job
def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the device's last external referrer within seven days."""
    return last_touch_attribution(read_table(spark, data_dir, "event_archive"))
