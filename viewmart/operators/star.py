"""Build the five star schema tables from a batch of product views."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, desc_nulls_last, lit

from viewmart.functions.agents import AgentRules, browser_family, os_family
from viewmart.functions.payloads import options_to_json
from viewmart.functions.times import (
    HOUR,
    floor_to_interval,
    time_parts,
    usable_time,
    utc_date,
    utc_hour,
)
from viewmart.functions.urls import referrer_domain
from viewmart.operators.events import select_distinct_non_null, drop_null_keys
from viewmart.operators.ranking import dedup_by_key
from viewmart.operators.skew import HotKeys, find_hot_keys, merge_hot_keys, salted_join
from viewmart.schemas import DIMENSION_KEYS, FACT_TABLE, LINEAGE_FIELDS, VIEW_COLUMNS


def dim_time(views: DataFrame) -> DataFrame:
    """Return one row per UTC hour that has a view. Hours without views are not filled in."""
    hours = select_distinct_non_null(
        views, [floor_to_interval(usable_time(), HOUR).alias("hour_start")]
    )
    return hours.select(time_parts("hour_start"))


def dim_product(views: DataFrame, recency_columns: Sequence[str]) -> DataFrame:
    """Return one row per product, with the URL of its latest view by `recency_columns`."""
    newest_first = [desc_nulls_last(column) for column in recency_columns]
    latest = dedup_by_key(
        drop_null_keys(views, ["product_id"]), ["product_id"], newest_first
    )
    return latest.select("product_id", col("current_url").alias("url"))


def dim_referrer(views: DataFrame) -> DataFrame:
    """Return one row per referrer URL, with its domain."""
    referrers = select_distinct_non_null(views, ["referrer_url"])
    return referrers.withColumn("domain_name", referrer_domain("referrer_url"))


def dim_user_agent(views: DataFrame, rules: AgentRules) -> DataFrame:
    """Return one labelled row per user agent. The rules run once per agent, not per view."""
    return label_agents(select_distinct_non_null(views, ["user_agent"]), rules)


def label_agents(agents: DataFrame, rules: AgentRules) -> DataFrame:
    """Derive the `browser` and `os` columns from `user_agent`."""
    return agents.withColumns(
        {
            "browser": browser_family("user_agent", rules),
            "os": os_family("user_agent", rules),
        }
    )


def stamp_ingest_time(loaded_at: datetime | None = None) -> Column:
    """Return the `inserted_at` column: `loaded_at` if given, otherwise the write's start time."""
    return (current_timestamp() if loaded_at is None else lit(loaded_at)).alias(
        "inserted_at"
    )


def fact_views(
    views: DataFrame, loaded_at: datetime | None = None, added: Sequence[str] = ()
) -> DataFrame:
    """Return one fact per view, with lineage and `added` columns. Rows with null keys are kept."""
    fields = [
        options_to_json().alias(name) if name == "option" else name
        for name in VIEW_COLUMNS
    ]
    lineage = [
        col(name).cast(dtype)
        for name, dtype in LINEAGE_FIELDS.items()
        if name in views.columns
    ]
    return views.select(*fields, stamp_ingest_time(loaded_at), *lineage, *added)


def build_dimensions(
    views: DataFrame, rules: AgentRules, recency_columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the four dimensions from views or facts, keyed by table name.

    See `dim_product` for `recency_columns`.
    """
    return {
        "dim_time": dim_time(views),
        "dim_product": dim_product(views, recency_columns),
        "dim_referrer": dim_referrer(views),
        "dim_user_agent": dim_user_agent(views, rules),
    }


def build_star(
    views: DataFrame,
    rules: AgentRules,
    arrival_order: Sequence[str],
    added: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build all five tables, keyed by table name.

    `arrival_order` breaks ties between views of the same product in the same second. Facts also
    include the `added` columns. Every table reads `views`, so cache it while they are written.
    """
    dimensions = build_dimensions(views, rules, ["time_stamp", *arrival_order])
    return {**dimensions, FACT_TABLE: fact_views(views, added=added)}


def with_time_key(facts: DataFrame) -> DataFrame:
    """Add `date` and `hour`, the time dimension's join key, which facts do not store."""
    return facts.withColumns({"date": utc_date(), "hour": utc_hour()})


def find_hot_dimension_keys(
    facts: DataFrame, dim_names: Collection[str] = DIMENSION_KEYS
) -> dict[str, HotKeys]:
    """Find the hot join keys of each named dimension in a single pass over facts or views."""
    hot_keys = find_hot_keys(
        with_time_key(facts), *(DIMENSION_KEYS[name] for name in dim_names)
    )
    return dict(zip(dim_names, hot_keys, strict=True))


def join_dimensions(
    facts: DataFrame,
    star: Mapping[str, DataFrame],
    hot_keys_by_batch: Sequence[Mapping[str, HotKeys]] = (),
) -> DataFrame:
    """Left join the facts to the dimensions in `star`. Unmatched facts get null attributes.

    `hot_keys_by_batch` holds the `find_hot_dimension_keys` result for each batch of loaded facts.
    If it is omitted, the hot keys are detected in one extra pass over `facts`.
    """
    join_keys = {name: key for name, key in DIMENSION_KEYS.items() if name in star}
    hot_keys_by_batch = hot_keys_by_batch or [find_hot_dimension_keys(facts, join_keys)]
    facts = with_time_key(facts)
    for name, key in join_keys.items():
        hot_keys = merge_hot_keys([batch[name] for batch in hot_keys_by_batch])
        facts = salted_join(facts, star[name], key, "left", hot_keys)
    return facts
