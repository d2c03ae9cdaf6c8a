"""Audience reports: platform share, active devices and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewmart.catalog import job
from viewmart.functions.times import utc_date, week_start
from viewmart.operators.counts import aggregate_grouping_sets
from viewmart.operators.events import select_distinct_non_null
from viewmart.operators.skew import find_hot_keys, salted_join
from viewmart.sources.datasets import read_table

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def platform_shares(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Count views and distinct devices by browser and OS, with subtotals and a grand total."""
    (hot_keys,) = find_hot_keys(facts, ["user_agent"])
    device_counts = facts.groupBy("user_agent", "device_id").count()
    enriched = salted_join(device_counts, agents, ["user_agent"], "left", hot_keys)
    levels = {
        "browser_os": ["browser", "os"],
        "browser": ["browser"],
        "os": ["os"],
        "all": [],
    }
    measures = {"views": F.sum("count"), "devices": count_distinct("device_id")}
    aggregated = aggregate_grouping_sets(enriched, levels, **measures)
    return aggregated.withColumn("share", col("views") / facts.agg(count("*")).scalar())


def active_devices(facts: DataFrame) -> DataFrame:
    """Count exact 1-, 7- and 28-day active devices and new devices per UTC date with activity.

    Each active date covers a device until its next active date. These intervals never overlap, so
    distinct counts become sums, and devices can be aggregated before exploding the date range.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    device_window = Window.partitionBy("device_id").orderBy("date")
    days_to_next = datediff(lead("date").over(device_window), "date")
    intervals = (
        select_distinct_non_null(facts, ["device_id", utc_date().alias("date")])
        .withColumn("stands_for", least(days_to_next, lit(max_window_days)))
        .withColumn("is_first", lag("date").over(device_window).isNull())
        .groupBy("date", "stands_for")
        .agg(count("*").alias("devices"), count_if("is_first").alias("new_devices"))
    )
    age = col("age")
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            *(
                F.sum(when(age < days, col("devices"))).alias(f"devices_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            F.sum(when(age == 0, col("new_devices"))).alias("new_devices"),
        )
        .filter(col("new_devices").isNotNull())
    )


def weekly_cohorts(facts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of devices grouped by their first active week."""
    weeks = select_distinct_non_null(
        facts, ["device_id", week_start(utc_date()).alias("week")]
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_week"))
    return (
        weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("device_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_devices"))
        .withColumn("cohort_devices", cohort_size)
        .withColumn("retention", col("active_devices") / col("cohort_devices"))
    )


@job
def browser_os_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views and devices by the stored browser and operating system labels."""
    facts = read_table(spark, data_dir, "stored_views")
    return platform_shares(facts, read_table(spark, data_dir, "stored_agents"))


@job
def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, 7-day and 28-day active devices, and new devices per day."""
    return active_devices(read_table(spark, data_dir, "stored_views"))


@job
def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention rates for weekly device cohorts."""
    return weekly_cohorts(read_table(spark, data_dir, "stored_views"))
