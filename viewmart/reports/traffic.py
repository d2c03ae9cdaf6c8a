"""Traffic reports: views by time, store, referrer and campaign."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    dayname,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import HOUR, WEEK, time_parts, utc_date, parse_local_hour
from viewmart.functions.urls import (
    ascii_lower,
    null_if_empty,
    query_parameter,
    referrer_domain,
)
from viewmart.operators.counts import aggregate_grouping_sets
from viewmart.operators.events import filter_valid_timestamps, extract_message_views
from viewmart.operators.star import with_time_key
from viewmart.sources.datasets import read_messages, read_table

HISTORY_DAYS = 7
ANOMALY_MAD_THRESHOLD = 5


def referrer_domains(views: DataFrame) -> DataFrame:
    """Count views per referrer domain: null if the referrer is missing, '' if it has no domain."""
    domain = referrer_domain("referrer_url").alias("domain_name")
    return views.groupBy(domain).agg(F.count("*").alias("views"))


def campaigns(facts: DataFrame) -> DataFrame:
    """Count views and distinct devices by the page URL's `utm_source` and `utm_medium`."""
    tagged_views = facts.filter(col("current_url").contains("utm_")).select(
        ascii_lower(query_parameter("current_url", "utm_source")).alias("source"),
        ascii_lower(query_parameter("current_url", "utm_medium")).alias("medium"),
        "device_id",
    )
    return (
        tagged_views.dropna(how="all", subset=["source", "medium"])
        .groupBy("source", "medium")
        .agg(F.count("*").alias("views"), count_distinct("device_id").alias("devices"))
    )


def hour_of_week_profile(facts: DataFrame) -> DataFrame:
    """Compute total views, active dates and peak views for each of the week's 168 UTC hours."""
    week = facts.sparkSession.range(0, WEEK, HOUR, numPartitions=1)
    zero_counts = (
        week.select(time_parts("id")).drop("day_of_week").withColumn("count", lit(0))
    )
    return (
        _hourly_counts(facts)
        .unionByName(zero_counts)
        .groupBy(dayname("date").alias("day_of_week"), "hour")
        .agg(
            F.sum("count").alias("views"),
            count_if(col("count") > 0).alias("active_dates"),
            F.max("count").alias("peak_views"),
        )
    )


def local_hour_profile(facts: DataFrame) -> DataFrame:
    """Compute the count and share of each store's views by the visitor's local hour."""
    hourly = facts.groupBy(
        "store_id", parse_local_hour("local_time").alias("local_hour")
    ).agg(F.count("*").alias("views"))
    store_views = F.sum("views").over(Window.partitionBy("store_id"))
    return hourly.withColumn("share", col("views") / store_views)


def store_rollup(facts: DataFrame) -> DataFrame:
    """Count views and exact distinct devices and products by store and day or month, with totals."""
    unpivoted = stack(lit(2), lit(True), "device_id", lit(False), "product_id")
    is_device = col("is_device")
    member = col("member")
    # Pre-aggregate so only each day's distinct devices and products expand into the grouping sets.
    daily_counts = (
        filter_valid_timestamps(facts)
        .select(
            "store_id",
            "email_address",
            "time_stamp",
            unpivoted.alias("is_device", "member"),
        )
        .groupBy("store_id", utc_date().alias("day"), is_device, member)
        .agg(
            F.count("*").alias("all"),
            F.count(null_if_empty("email_address")).alias("signed_in"),
        )
        .withColumn("month", trunc("day", "month"))
    )
    levels = {
        "day": ["store_id", "day"],
        "month": ["store_id", "month"],
        "store": ["store_id"],
        "all": [],
    }
    measures = {
        "views": F.sum(when(is_device, col("all"))),
        "devices": F.count(when(is_device, member)),
        "products": F.count(when(~is_device, member)),
        "signed_in_views": F.sum(when(is_device, col("signed_in"))),
    }
    member_levels = {
        name: [*keys, "is_device", "member"] for name, keys in levels.items()
    }
    return (
        aggregate_grouping_sets(
            daily_counts, member_levels, all=F.sum("all"), signed_in=F.sum("signed_in")
        )
        .groupBy("level", "store_id", coalesce("day", "month").alias("period_start"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def traffic_anomalies(facts: DataFrame) -> DataFrame:
    """Flag hourly spikes and drops against the same hour's median over the previous seven days.

    The spread is the median absolute deviation (MAD), so one outlier does not mask the next. A
    date is evaluated only if it and all seven preceding days have data.
    """
    daily = (
        _hourly_counts(facts)
        .groupBy("date")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"))
    )
    age = col("age")
    count = zeroifnull(try_element_at("by_hour", "hour"))
    hourly = (
        daily.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("age", explode(sequence(lit(0), lit(HISTORY_DAYS))))
        .groupBy(date_add("date", age).alias("date"), "hour")
        .agg(
            F.max(when(age == 0, count)).alias("views"),
            collect_list(when(age > 0, count)).alias("history"),
        )
        .filter(col("views").isNotNull() & (size("history") == HISTORY_DAYS))
    )
    abs_deviations = transform("history", lambda views: F.abs(views - col("expected")))
    residual = col("views") - col("expected")
    limit = col("spread") * ANOMALY_MAD_THRESHOLD
    label = (
        when(residual > limit, "spike")
        .when(-residual > limit, "drop")
        .otherwise("normal")
    )
    return (
        hourly.withColumn("expected", _median(col("history")))
        .withColumn("spread", greatest(_median(abs_deviations), lit(1)))
        .select("date", "hour", "views", "expected", "spread", label.alias("verdict"))
    )


def _hourly_counts(facts: DataFrame) -> DataFrame:
    return with_time_key(filter_valid_timestamps(facts)).groupBy("date", "hour").count()


def _median(history: Column) -> Column:
    return get(sort_array(history), HISTORY_DAYS // 2)


@job
def views_by_referrer_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product views per referrer domain directly from raw messages."""
    return referrer_domains(
        extract_message_views(read_messages(spark, data_dir), ["referrer_url"])
    )


@job
def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views by campaign source and medium, which the event schema reduces to booleans."""
    return campaigns(read_table(spark, data_dir, "stored_views"))


@job
def views_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views by weekday and hour to identify peak traffic periods."""
    return hour_of_week_profile(read_table(spark, data_dir, "stored_views"))


@job
def store_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's views by the visitor's local hour."""
    return local_hour_profile(read_table(spark, data_dir, "stored_views"))


@job
def store_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per store and day, with month, store and grand totals."""
    return store_rollup(read_table(spark, data_dir, "stored_views"))


@job
def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous hourly view counts, using the previous seven days as the baseline."""
    return traffic_anomalies(read_table(spark, data_dir, "stored_views"))
