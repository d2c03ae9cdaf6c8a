"""Referrer-based navigation analysis: page click depth and session origin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when, zeroifnull

from viewmart.catalog import job
from viewmart.functions.urls import null_if_empty, strip_query_and_fragment
from viewmart.operators.events import (
    select_distinct_non_null,
    filter_collection,
    filter_valid_timestamps,
)
from viewmart.operators.graph import find_roots, compute_hop_distances
from viewmart.operators.ordered import with_preceding_maxima, with_range_blocks
from viewmart.operators.skew import materialize_with_hot_keys, salted_join
from viewmart.operators.timeline import SESSION_TIMEOUT_SECONDS
from viewmart.schemas import HOME_VIEW
from viewmart.sources.datasets import read_table


def compute_click_depths(events: DataFrame) -> DataFrame:
    """Compute each page's minimum observed click depth from any home page; null if unreachable."""
    page = _normalize_url("current_url").alias("node")
    edges = select_distinct_non_null(
        events,
        [
            _normalize_url("referrer_url").alias("source"),
            _normalize_url("current_url").alias("target"),
        ],
    )
    depths = compute_hop_distances(
        edges, select_distinct_non_null(filter_collection(events, HOME_VIEW), [page])
    )
    return (
        select_distinct_non_null(events, [page])
        .join(depths, "node", "left")
        .toDF("page", "depth")
    )


def _normalize_url(url: str) -> Column:
    return strip_query_and_fragment(null_if_empty(url))


def find_referrer_chain_roots(archive: DataFrame) -> DataFrame:
    """Find the root event of each product view's referrer chain and the number of hops to it."""
    events = filter_valid_timestamps(archive, "device_id")
    roots = find_roots(_find_parent_events(events)).withColumnRenamed(
        "node", "archive_id"
    )
    views, hot_keys, _ = materialize_with_hot_keys(
        filter_collection(events)
        .join(roots, "archive_id", "left")
        .select(
            "archive_id",
            coalesce("root", "archive_id").alias("origin_id"),
            zeroifnull("hops").alias("hops"),
        ),
        ["origin_id"],
    )
    referrers = events.select("archive_id", "referrer_url").toDF(
        "origin_id", "origin_referrer"
    )
    return salted_join(views, referrers, ["origin_id"], hot=hot_keys).select(
        *views.columns, "origin_referrer"
    )


def _find_parent_events(events: DataFrame) -> DataFrame:
    """Return (node, parent) edges to the device's latest prior event on the referring page.

    The parent must fall within the session timeout. Each event is unpivoted into rows for its
    referrer URL and current URL, so in time order a referrer row follows its candidate parents.
    """
    stacked_urls = stack(lit(2), "referrer_url", lit(False), "current_url", lit(True))
    url_events = events.select(
        "device_id", "time_stamp", "archive_id", stacked_urls.alias("url", "is_on_page")
    ).filter(col("url") != "")
    partition_keys = ["device_id", "url"]
    sort_keys = ["time_stamp", "archive_id", "is_on_page"]
    candidate_parent = when(col("is_on_page"), struct("time_stamp", "archive_id"))
    return (
        with_preceding_maxima(
            with_range_blocks(url_events, partition_keys + sort_keys),
            partition_keys,
            sort_keys,
            parent=candidate_parent,
        )
        .filter(~col("is_on_page"))
        .filter(col("time_stamp") - col("parent.time_stamp") <= SESSION_TIMEOUT_SECONDS)
        .select(
            col("archive_id").alias("node"), col("parent.archive_id").alias("parent")
        )
    )


@job
def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from a home page, to find products that are hard to reach."""
    return compute_click_depths(read_table(spark, data_dir, "event_archive"))


@job
def referrer_chain_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each product view's referrer chain back to the session's traffic source."""
    return find_referrer_chain_roots(read_table(spark, data_dir, "event_archive"))
