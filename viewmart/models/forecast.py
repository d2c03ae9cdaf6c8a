"""Forecast each store's hourly views as a base level times daily and weekly seasonal indices.

A seasonal index is the ratio of a slot's views to those of the average slot. Indices are shrunk
towards 1 for low-traffic stores to avoid fitting noise.

All views are counted, but crawler spikes have no predictive value. If one week is an outlier for a
slot, that slot's count is estimated by the median across weeks instead of the mean.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import HOUR, WEEK
from viewmart.operators.events import drop_null_keys
from viewmart.sources.datasets import read_table

DEFAULT_FORECAST_FROM = datetime(2024, 2, 5, tzinfo=UTC)

_WEEK_HOURS = WEEK // HOUR

# A weekly count more than this many Poisson standard deviations above the median is an outlier.
_OUTLIER_DEVIATIONS = 6

# Pseudo-counts, in views per week, that shrink each hour-of-day and weekday index towards 1.
_HOUR_PRIOR = 2
_WEEKDAY_PRIOR = 20

# Smoothing kernel over adjacent hours of the day: offset -> weight.
_HOUR_SMOOTHING = {-1: 0.2, 0: 0.6, 1: 0.2}


def forecast_week(facts: DataFrame, start: int, training_weeks: int = 5) -> DataFrame:
    """Predict views per store for the 168 hours from `start`, using only the preceding weeks."""
    hour = col("hour")
    hour_of_day = hour % 24
    weekday = floor(hour / 24) % 7
    counts = struct(
        _histogram(hour_of_day, 24).alias("hours"), _histogram(weekday, 7).alias("days")
    )
    empty_weeks = array_repeat(lit(None), training_weeks - count("*").cast("int"))
    profiles = (
        _count_hourly_views(facts, start - training_weeks * WEEK, training_weeks)
        .groupBy("store_id", floor(hour / _WEEK_HOURS))
        .agg(counts.alias("week"))
        .groupBy("store_id")
        .agg(concat(collect_list("week"), empty_weeks).alias("weeks"))
        .withColumns(
            {
                "by_hour": _robust_slot_means("hours", 24),
                "by_weekday": _robust_slot_means("days", 7),
            }
        )
        .withColumn("views", _array_sum(col("by_hour")))
    )
    smoothed_views = sum(
        weight * get("by_hour", pmod(hour + offset, 24))
        for offset, weight in _HOUR_SMOOTHING.items()
    )
    level = col("views") / _WEEK_HOURS
    daily_index = _seasonal_index(smoothed_views, slots=24, prior=_HOUR_PRIOR)
    weekly_index = _seasonal_index(
        get("by_weekday", weekday.cast("int")), slots=7, prior=_WEEKDAY_PRIOR
    )
    forecast_hours = explode(sequence(lit(0), lit(_WEEK_HOURS - 1)))
    return profiles.withColumn("hour", forecast_hours).select(
        "store_id",
        (hour.cast("bigint") * HOUR + start).alias("hour_start"),
        (level * daily_index * weekly_index).alias("predicted_views"),
    )


def with_actual_views(forecast: DataFrame, facts: DataFrame, start: int) -> DataFrame:
    """Join the actual view count to each store and hour of the forecast."""
    hour_start = col("hour") * HOUR + start
    actuals = _count_hourly_views(facts, start, weeks=1).withColumn(
        "hour_start", hour_start
    )
    return forecast.join(actuals, ["store_id", "hour_start"], "left").select(
        "store_id",
        "hour_start",
        zeroifnull("views").alias("actual_views"),
        "predicted_views",
    )


def _count_hourly_views(facts: DataFrame, start: int, weeks: int) -> DataFrame:
    """Return (store_id, hour, views) for `weeks` weeks, with `hour` as an offset from `start`."""
    event_time = col("time_stamp")
    last_second = start + weeks * WEEK - 1
    views_in_range = drop_null_keys(facts, ["store_id"]).filter(
        event_time.between(start, last_second)
    )
    grouped = views_in_range.groupBy(
        "store_id", floor((event_time - start) / HOUR).alias("hour")
    )
    return grouped.agg(count("*").alias("views"))


def _robust_slot_means(counts_field: str, slots: int) -> Column:
    """Return each slot's mean across weeks, or its median if any week is a high outlier."""

    def robust_mean(counts: Column) -> Column:
        num_weeks = size(counts)
        sorted_counts = sort_array(counts)
        lower, upper = (
            get(sorted_counts, shiftright(n, 1)) for n in (num_weeks - 1, num_weeks)
        )
        median = (lower + upper) / 2
        has_outlier = array_max(counts) > median + _OUTLIER_DEVIATIONS * sqrt(
            median + 1
        )
        return when(has_outlier, median).otherwise(_array_sum(counts) / num_weeks)

    def get_weekly_counts(slot: Column) -> Column:
        return transform(
            "weeks", lambda week: zeroifnull(get(week[counts_field], slot))
        )

    return transform(
        transform(sequence(lit(0), lit(slots - 1)), get_weekly_counts), robust_mean
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _histogram(slot: Column, slots: int) -> Column:
    views = (when(slot == i, col("views")).otherwise(0) for i in range(slots))
    return array(*map(F.sum, views))


def _seasonal_index(views_in_slot: Column, slots: int, prior: int) -> Column:
    return (views_in_slot + prior) / (col("views") / slots + prior)


@job
def hourly_views_forecast(
    spark: SparkSession, data_dir: str, forecast_from: datetime = DEFAULT_FORECAST_FROM
) -> DataFrame:
    """Forecast one week of hourly views per store, with actuals for comparison."""
    facts = read_table(spark, data_dir, "stored_views")
    start = int(forecast_from.timestamp())
    return with_actual_views(forecast_week(facts, start), facts, start)
