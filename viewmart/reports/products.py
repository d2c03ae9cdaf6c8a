"""Product reports: popularity, trends, options and recommendations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    inline,
    lit,
    stack,
    try_divide,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.payloads import options_from_json
from viewmart.functions.times import utc_date, week_start
from viewmart.functions.urls import ascii_lower
from viewmart.operators.counts import total
from viewmart.operators.events import (
    ARCHIVE_ORDER,
    drop_null_keys,
    deduplicate_views,
    filter_valid_timestamps,
)
from viewmart.operators.ordered import (
    preceding_rows_window,
    with_preceding_sums,
    with_range_blocks,
)
from viewmart.operators.ranking import top_per_key
from viewmart.operators.skew import (
    materialize_with_hot_keys,
    salted_join,
    with_group_aggregates,
)
from viewmart.sources.datasets import read_table


def daily_top_products(
    facts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most viewed products per UTC date, with device counts and stored URLs."""
    counts = (
        filter_valid_timestamps(facts, "product_id")
        .groupBy(utc_date().alias("date"), "product_id")
        .agg(count("*").alias("views"), count_distinct("device_id").alias("devices"))
    )
    return (
        top_per_key(counts, ["date"], [desc("views"), "product_id"], top_n)
        .join(products, "product_id", "left")
        .select("date", "rank", "product_id", "url", "views", "devices")
    )


def weekly_trend(facts: DataFrame) -> DataFrame:
    """Rank products by week-over-week gain in views; ties share a rank.

    Ranks are derived from product counts per gain. A week with n views has only O(sqrt(n))
    distinct gains, so no single task has to sort all of a week's products.
    """
    counts = (
        filter_valid_timestamps(facts, "product_id")
        .groupBy(week_start(utc_date()).alias("week"), "product_id")
        .count()
    )
    zero = lit(0).cast("bigint")
    stacked_weeks = stack(
        lit(2), "week", "count", zero, date_add("week", 7), zero, "count"
    ).alias("week_start", "views", "previous_views")
    join_keys = ["week_start", "gain"]
    changes, hot_keys, _ = materialize_with_hot_keys(
        counts.select("product_id", stacked_weeks)
        .groupBy("week_start", "product_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("previous_views").alias("previous_views"),
        )
        .withColumn("gain", col("views") - col("previous_views")),
        join_keys,
    )
    rank_offset = zeroifnull(
        F.sum("products").over(preceding_rows_window(["week_start"], [desc("gain")]))
    )
    ranks = (
        changes.groupBy(*join_keys)
        .agg(count("*").alias("products"), F.sum("views").alias("views"))
        .withColumn("gain_rank", (rank_offset + 1).cast("int"))
        .withColumn("week_views", F.sum("views").over(Window.partitionBy("week_start")))
        .filter(col("week_views") > 0)
        .select(*join_keys, "gain_rank")
    )
    growth = try_divide("gain", "previous_views").alias("growth")
    return salted_join(changes, ranks, join_keys, hot=hot_keys).select(
        "week_start", "product_id", "views", "previous_views", growth, "gain_rank"
    )


def view_concentration(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all viewed or stored products by views and compute the cumulative share of views."""
    product_ids = (
        drop_null_keys(facts, ["product_id"])
        .select("product_id", lit(False).alias("stored"))
        .unionByName(products.select("product_id", lit(True).alias("stored")))
    )
    counts = product_ids.groupBy("product_id").agg(
        count_if(~col("stored")).alias("views"), bool_or("stored").alias("in_dimension")
    )
    order_by = [desc("views"), "product_id"]
    catalogue = with_range_blocks(counts, order_by)
    cumulative_views = col("views_ahead") + col("views")
    return with_preceding_sums(
        catalogue, [], order_by, ahead=lit(1), views_ahead=col("views")
    ).select(
        *counts.columns,
        (col("ahead") + 1).alias("rank"),
        try_divide(cumulative_views, total(catalogue, "views")).alias("running_share"),
    )


def option_shares(facts: DataFrame) -> DataFrame:
    """Count views per product, option and value, with each value's share of the option's views.

    Rows are pre-aggregated so that each distinct option JSON string is parsed once per product.
    """
    label_columns = ["option_label", "value_label"]
    json_counts = (
        drop_null_keys(facts, ["product_id", "option"])
        .groupBy("product_id", "option")
        .count()
    )
    exploded = json_counts.select(
        "product_id", "count", inline(array_distinct(options_from_json()))
    )
    value_counts = (
        drop_null_keys(exploded, label_columns)
        .groupBy("product_id", *label_columns)
        .agg(F.sum("count").alias("views"))
    )
    return with_group_aggregates(
        value_counts,
        ["product_id", "option_label"],
        F.sum("views").alias("option_views"),
    ).select(*value_counts.columns, (col("views") / col("option_views")).alias("share"))


def recommendation_effect(views: DataFrame) -> DataFrame:
    """Count, per store, views that showed recommendations and views that came from one."""
    recommended_views = count_if("recommendation")
    return views.groupBy("store_id").agg(
        count("*").alias("views"),
        count_if(ascii_lower("show_recommendation") == "true").alias("shown_views"),
        recommended_views.alias("recommended_views"),
        try_divide(recommended_views, count("recommendation")).alias(
            "recommended_share"
        ),
    )


@job
def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed products of each day."""
    facts = read_table(spark, data_dir, "stored_views")
    return daily_top_products(facts, read_table(spark, data_dir, "stored_products"))


@job
def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the week-over-week change in views for each product."""
    return weekly_trend(read_table(spark, data_dir, "stored_views"))


@job
def product_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full product catalogue by views, including products with no views."""
    facts = read_table(spark, data_dir, "stored_views")
    return view_concentration(facts, read_table(spark, data_dir, "stored_products"))


@job
def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views by option value for each product."""
    return option_shares(read_table(spark, data_dir, "stored_views"))


@job
def recommendation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each store's views that come from recommendations.

    Reads the event archive because the fact table has no recommendation columns.
    """
    archive = read_table(spark, data_dir, "event_archive")
    return recommendation_effect(deduplicate_views(archive, ARCHIVE_ORDER))
