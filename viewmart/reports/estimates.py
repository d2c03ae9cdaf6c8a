"""Approximate reports built on fixed-size, mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    percentile_approx,
    when,
    xxhash64,
)

from viewmart.catalog import job
from viewmart.functions.times import utc_date, week_start
from viewmart.operators.counts import aggregate_grouping_sets
from viewmart.operators.events import drop_null_keys, filter_valid_timestamps
from viewmart.operators.skew import estimate_frequent_values
from viewmart.operators.timeline import SESSION_TIMEOUT_SECONDS, with_lookahead_window
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_table
from viewmart.workspace import new_output_path

AUDIENCE_FIELDS = {"store_id": "string", "date": "date", "audience": "binary"}

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_AUDIENCE_PRECISION = 14

# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 2_000
_DWELL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking n items has a per-item count error below 3.5/n of all rows.
_ITEMS_PER_ERROR = 3.5


def audience_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of non-null device IDs."""
    # Hash the IDs because the sketch ignores empty strings, and '' is a valid device ID.
    device_hash = when(col("device_id").isNotNull(), xxhash64("device_id"))
    return hll_sketch_agg(device_hash, _AUDIENCE_PRECISION)


def product_reach(facts: DataFrame) -> DataFrame:
    """Compute the exact view count and approximate distinct device count per product."""
    return (
        drop_null_keys(facts, ["product_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("views"),
            hll_sketch_estimate(audience_sketch()).alias("approx_devices"),
        )
    )


def daily_audiences(facts: DataFrame) -> DataFrame:
    """Build one audience sketch per store and UTC date."""
    grouped = filter_valid_timestamps(facts, "device_id").groupBy(
        "store_id", utc_date().alias("date")
    )
    return grouped.agg(audience_sketch().alias("audience"))


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate daily, weekly and total devices per store, and a grand total."""
    levels = {
        "day": ["store_id", "date"],
        "week": ["store_id", "week"],
        "store": ["store_id"],
        "all": [],
    }
    reach = hll_sketch_estimate(hll_union_agg("audience"))
    periods = sketches.withColumn("week", week_start("date"))
    return aggregate_grouping_sets(periods, levels, approx_devices=reach).select(
        "level",
        "store_id",
        coalesce("date", "week").alias("period_start"),
        "approx_devices",
    )


def dwell_quantiles(facts: DataFrame) -> DataFrame:
    """Count the intervals between views in a session and estimate their quantiles per store."""
    keys = ["store_id", "device_id"]

    def compute_dwell_time(window: WindowSpec) -> dict[str, Column]:
        return {"dwell": lead("time_stamp").over(window) - col("time_stamp")}

    view_times = (
        filter_valid_timestamps(facts, "device_id")
        .select(*keys, "time_stamp")
        .distinct()
    )
    quantiles = percentile_approx(
        "dwell", list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_lookahead_window(
            view_times, keys, compute_dwell_time, ahead=SESSION_TIMEOUT_SECONDS
        )
        .filter(col("dwell") <= SESSION_TIMEOUT_SECONDS)
        .groupBy("store_id")
        .agg(
            count("*").alias("dwells"),
            *(quantiles[i].alias(name) for i, name in enumerate(_DWELL_QUANTILES)),
        )
    )


def frequent_referrers(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all referrers that account for at least `min_share` of events with a referrer.

    Runs in one pass without shuffling the long tail of rare referrers. The count error is at most
    `min_share / 4` of those events, so false positives are possible, but not below `min_share / 2`.
    """
    max_error = min_share / 4
    top_k = ceil(2 / min_share)
    max_tracked = ceil(_ITEMS_PER_ERROR / max_error)
    referrer = col("referrer_url")
    return (
        estimate_frequent_values(
            events.filter(referrer != ""), [referrer], top_k, max_tracked
        )
        .toDF("events", "leaders")
        .select("events", inline("leaders").alias("referrer_url", "approx_events"))
        .filter(col("approx_events") >= col("events") * (min_share - max_error))
        .drop("events")
    )


@job
def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct devices viewed each product."""
    return product_reach(read_table(spark, data_dir, "stored_views"))


@job
def approx_store_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily audience sketches and merge them to estimate reach without rereading facts."""
    sketch_table = Table(
        spark, new_output_path(spark, "daily-audiences"), AUDIENCE_FIELDS
    )
    sketch_table.replace(daily_audiences(read_table(spark, data_dir, "stored_views")))
    return reach_rollup(sketch_table.read())


@job
def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-store quantiles of dwell time between consecutive product views."""
    return dwell_quantiles(read_table(spark, data_dir, "stored_views"))


@job
def approx_heavy_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent referrer URLs with approximate event counts."""
    return frequent_referrers(read_table(spark, data_dir, "event_archive"))
