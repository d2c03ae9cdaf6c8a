"""Derived tables alongside the star schema: a wide export, a daily summary and URL history."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import utc_date
from viewmart.functions.urls import strip_query_and_fragment
from viewmart.operators.events import drop_null_keys, filter_collection
from viewmart.operators.ordered import (
    BLOCK_COLUMN,
    preceding_rows_window,
    with_range_blocks,
)
from viewmart.operators.star import join_dimensions
from viewmart.schemas import FACT_TABLE
from viewmart.sinks.tables import Table, write_by_date
from viewmart.sources.datasets import read_stored_star, read_table
from viewmart.workspace import new_output_path

WIDE_COLUMNS = (
    "_id",
    "time_stamp",
    "store_id",
    "device_id",
    "product_id",
    "date",
    "hour",
    "day_of_week",
    "url",
    "domain_name",
    "browser",
    "os",
)

SUMMARY_FIELDS = {
    "date": "date",
    "product_id": "string",
    "views": "bigint",
    "devices": "bigint",
    "refreshed": "boolean",
}

DEFAULT_REFRESH_FROM = datetime(2024, 2, 5, tzinfo=UTC)

_PAGE_KEYS = ["product_id", "store_id"]


def denormalize_facts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Join the facts to their four stored dimensions, returning exactly one row per fact.

    The facts must be read directly from files so that their scan position is deterministic. The
    position lets the salted joins distribute even facts that are exact duplicates.
    """
    facts = star[FACT_TABLE].select(
        "_id",
        "time_stamp",
        "store_id",
        "device_id",
        "product_id",
        "referrer_url",
        "user_agent",
        monotonically_increasing_id().alias("position"),
    )
    return join_dimensions(facts, star).select(*WIDE_COLUMNS)


def export_wide_table(star: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the wide table to a new directory as plain date-partitioned Parquet and read it back."""
    wide_df = denormalize_facts(star)
    write_by_date(wide_df, path)
    return (
        wide_df.sparkSession.read.schema(wide_df.schema)
        .parquet(path)
        .select(*WIDE_COLUMNS)
    )


def build_summary(summary: Table, facts: DataFrame) -> None:
    """Overwrite the summary of views and devices per product and day. `facts` must have `date`."""
    summary.replace(_summarise(facts, refreshed=False), by_date=True)


def refresh_summary(summary: Table, facts: DataFrame, since: datetime) -> None:
    """Recompute only the dates that have a fact loaded at or after `since`.

    Distinct device counts are not additive, so each affected date is recomputed from all its facts.
    If `facts` is partitioned by date, the other partitions are pruned from that scan.
    """
    new_facts = drop_null_keys(facts, ["date", "product_id"]).filter(
        col("inserted_at") >= lit(since)
    )
    # Safe to broadcast: years 1-9999 contain fewer than four million dates.
    affected_dates = broadcast(new_facts.select("date").distinct())
    summary.replace_dates(
        _summarise(facts.join(affected_dates, "date", "left_semi"), refreshed=True)
    )


def _summarise(facts: DataFrame, refreshed: bool) -> DataFrame:
    return (
        drop_null_keys(facts, ["date", "product_id"])
        .groupBy("date", "product_id")
        .agg(count("*").alias("views"), count_distinct("device_id").alias("devices"))
        .withColumn("refreshed", lit(refreshed))
    )


def build_url_history(archive: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of page URLs per product and store, in arrival order.

    A version is a maximal run of consecutive views with the same URL. `valid_to` is null for the
    current version.
    """
    views = drop_null_keys(
        filter_collection(archive), [*_PAGE_KEYS, "current_url"]
    ).select(
        *_PAGE_KEYS,
        "received_at",
        "archive_id",
        strip_query_and_fragment("current_url").alias("url")
    )
    runs = _find_runs_in_blocks(
        with_range_blocks(views, [*_PAGE_KEYS, "received_at", "archive_id"])
    )
    versioned = runs.join(
        _count_preceding_versions(runs), [*_PAGE_KEYS, BLOCK_COLUMN]
    ).withColumn("own_version", (col("versions_before") + col("run")).cast("int"))
    # Each run contributes to its own version, and its start time closes the previous version.
    run_version = col("own_version")
    is_run_version = col("version") == run_version
    return (
        versioned.withColumn(
            "version", explode(sequence(greatest(run_version - 1, lit(1)), run_version))
        )
        .groupBy(*_PAGE_KEYS, "version")
        .agg(
            F.max(when(is_run_version, col("url"))).alias("url"),
            F.min(when(is_run_version, col("began"))).alias("valid_from"),
            F.min(when(~is_run_version, col("began"))).alias("valid_to"),
            F.sum(when(is_run_version, col("views"))).alias("views"),
        )
    )


def _find_runs_in_blocks(views: DataFrame) -> DataFrame:
    """Find the runs of consecutive identical URLs within each block, numbered from 1."""
    window = Window.partitionBy(*_PAGE_KEYS, BLOCK_COLUMN).orderBy(
        "received_at", "archive_id"
    )
    return (
        views.withColumn("moved", ~col("url").eqNullSafe(lag("url").over(window)))
        .withColumn("run", count_if("moved").over(window))
        .groupBy(*_PAGE_KEYS, BLOCK_COLUMN, "run", "url")
        .agg(F.min("received_at").alias("began"), count("*").alias("views"))
    )


def _count_preceding_versions(runs: DataFrame) -> DataFrame:
    """Count the versions that ended before each block's first run."""
    blocks = runs.groupBy(*_PAGE_KEYS, BLOCK_COLUMN).agg(
        F.max("run").alias("runs"),
        min_by("url", "run").alias("first_url"),
        max_by("url", "run").alias("last_url"),
    )
    next_url = lead("first_url").over(
        Window.partitionBy(*_PAGE_KEYS).orderBy(BLOCK_COLUMN)
    )
    ended_count = col("runs") - col("last_url").eqNullSafe(next_url).cast("int")
    preceding_count = zeroifnull(
        F.sum("ended").over(preceding_rows_window(_PAGE_KEYS, [BLOCK_COLUMN]))
    )
    return blocks.withColumn("ended", ended_count).select(
        *_PAGE_KEYS, BLOCK_COLUMN, preceding_count.alias("versions_before")
    )


@job
def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored facts with their dimension attributes as one denormalized table."""
    return export_wide_table(
        read_stored_star(spark, data_dir), new_output_path(spark, "wide-export")
    )


@job
def daily_summary_refresh(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_REFRESH_FROM
) -> DataFrame:
    """Build the daily product summary from facts loaded before `since`, then refresh incrementally."""
    facts = read_table(spark, data_dir, "stored_views").withColumn("date", utc_date())
    summary = Table(spark, new_output_path(spark, "daily-summary"), SUMMARY_FIELDS)
    build_summary(summary, facts.filter(col("inserted_at") < lit(since)))
    refresh_summary(summary, facts, since)
    return summary.read()


@job
def product_url_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product URL history, which the SCD Type 1 product dimension does not retain."""
    history = build_url_history(read_table(spark, data_dir, "event_archive"))
    table = Table(spark, new_output_path(spark, "url-history"), dict(history.dtypes))
    table.replace(history)
    return table.read()
