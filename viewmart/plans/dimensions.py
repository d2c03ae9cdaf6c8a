"""Upsert the stored dimensions from archived views, one dimension at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from viewmart.catalog import job
from viewmart.functions.agent_families import BUILT_IN_RULES
from viewmart.functions.times import timestamp_to_utc_date, week_start
from viewmart.operators import star
from viewmart.operators.events import (
    ARCHIVE_ORDER,
    filter_collection,
    extract_archive_views,
)
from viewmart.operators.ranking import dedup_by_key
from viewmart.plans.copies import clone_stored_warehouse
from viewmart.schemas import DIMENSION_KEYS
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.sources.datasets import read_agent_rules, read_table
from viewmart.workspace import materialize


def upsert_and_compare(
    warehouse: FolderWarehouse, dim_name: str, updates: DataFrame
) -> DataFrame:
    """Upsert a dimension and return the full table, with each row's change type in `change`.

    A row is 'inserted' if its key is new, 'updated' if the key already existed and is in `updates`
    (even if no value changed), and 'kept' otherwise.
    """
    keys = DIMENSION_KEYS[dim_name]
    before = warehouse.read(dim_name)
    updates = materialize(updates)
    warehouse.route_table_write(dim_name, updates)
    after = warehouse.read(dim_name)
    change_type = (
        when(col("was_stored").isNull(), "inserted")
        .when(col("was_sent"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(_flag_keys(before, keys, "was_stored"), keys, "left")
        .join(_flag_keys(updates, keys, "was_sent"), keys, "left")
        .select(*after.columns, change_type.alias("change"))
    )


def build_weekly_product_updates(archive: DataFrame) -> DataFrame:
    """Return the product rows that result from loading the archive in batches by arrival week.

    Later batches overwrite earlier ones, so they need not be merged sequentially: ranking by week
    first selects the same row for every product, in a single pass over any number of weeks.
    """
    views = filter_collection(archive).withColumn(
        "week", week_start(timestamp_to_utc_date("received_at"))
    )
    deduplicated = dedup_by_key(views, ["week", "_id"], ARCHIVE_ORDER)
    return star.dim_product(deduplicated, ["week", "time_stamp", *ARCHIVE_ORDER])


def _flag_keys(df: DataFrame, keys: Sequence[str], flag_column: str) -> DataFrame:
    return df.select(*keys, lit(True).alias(flag_column))


def _read_archived_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_archive_views(read_table(spark, data_dir, "event_archive"))


def _upsert_stored(data_dir: str, dim_name: str, updates: DataFrame) -> DataFrame:
    return upsert_and_compare(
        clone_stored_warehouse(updates.sparkSession, data_dir, dim_name),
        dim_name,
        updates,
    )


@job
def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's weekly batches into the stored product dimension."""
    updates = build_weekly_product_updates(read_table(spark, data_dir, "event_archive"))
    return _upsert_stored(data_dir, "dim_product", updates)


@job
def upsert_dim_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's referrers and their domains into the stored referrer dimension."""
    updates = star.dim_referrer(_read_archived_views(spark, data_dir))
    return _upsert_stored(data_dir, "dim_referrer", updates)


@job
def upsert_dim_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the archive's user agents and upsert them into the stored user agent dimension."""
    rules = read_agent_rules(spark, data_dir)
    updates = star.dim_user_agent(_read_archived_views(spark, data_dir), rules)
    return _upsert_stored(data_dir, "dim_user_agent", updates)


@job
def upsert_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hours that have archived views into the stored time dimension."""
    return _upsert_stored(
        data_dir, "dim_time", star.dim_time(_read_archived_views(spark, data_dir))
    )


@job
def user_agent_full_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every archived user agent using the built-in rules, and count its events."""
    archive = read_table(spark, data_dir, "event_archive").filter(
        col("user_agent").isNotNull()
    )
    agents = archive.groupBy("user_agent").agg(count("*").alias("events"))
    return star.label_agents(agents, BUILT_IN_RULES).select(
        "user_agent", "browser", "os", "events"
    )
