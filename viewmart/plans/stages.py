"""Loader stages exposed as jobs, to preview their output for a topic without loading it."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.catalog import job
from viewmart.operators import events, star
from viewmart.operators.counts import count_rows_by_table
from viewmart.sources.datasets import read_agent_rules, read_messages
from viewmart.workspace import materialize

_DIMENSION_SOURCE_COLUMNS = ("time_stamp", "product_id", "referrer_url", "user_agent")


def _read_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return events.extract_message_views(read_messages(spark, data_dir), columns)


@job
def flatten_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into the 21 event fields."""
    return events.decode_events(read_messages(spark, data_dir))


@job
def filter_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded product views, including duplicates."""
    return events.filter_collection(flatten_event(spark, data_dir))


@job
def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded product views, deduplicated by `_id`."""
    return events.deduplicate_views(flatten_event(spark, data_dir), events.LOG_ORDER)


@job
def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated views with a valid time and a non-null product, referrer and user agent."""
    return events.filter_valid_timestamps(
        dedup_by_key(spark, data_dir), *_DIMENSION_SOURCE_COLUMNS
    )


@job
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs viewed for each product; the product dimension keeps only one."""
    columns = ["product_id", "current_url"]
    return events.select_distinct_non_null(
        _read_views(spark, data_dir, *columns), columns
    )


@job
def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the topic's views."""
    return star.dim_time(_read_views(spark, data_dir, "time_stamp"))


@job
def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the topic's views."""
    views = _read_views(spark, data_dir, "time_stamp", "product_id", "current_url")
    return star.dim_product(views, ["time_stamp", *events.LOG_ORDER])


@job
def dim_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the referrer dimension from the topic's views."""
    return star.dim_referrer(_read_views(spark, data_dir, "referrer_url"))


@job
def dim_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user agent dimension from the topic's views."""
    rules = read_agent_rules(spark, data_dir)
    return star.dim_user_agent(_read_views(spark, data_dir, "user_agent"), rules)


@job
def fact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts from the topic's views, without the ingestion timestamp."""
    views = events.extract_message_views(read_messages(spark, data_dir))
    return star.fact_views(views).drop("inserted_at")


@job
def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the incoming row count for each of the five tables."""
    views = materialize(events.extract_message_views(read_messages(spark, data_dir)))
    tables = star.build_star(views, read_agent_rules(spark, data_dir), events.LOG_ORDER)
    return count_rows_by_table(batch_rows=tables)
