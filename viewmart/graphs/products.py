"""Product centrality, communities and frequent itemsets derived from browsing behaviour."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, sqrt, stack, struct, try_divide

from viewmart.catalog import job
from viewmart.functions.times import utc_date
from viewmart.operators.events import filter_valid_timestamps
from viewmart.operators.graph import pagerank, propagate_labels
from viewmart.operators.itemsets import find_frequent_itemsets
from viewmart.operators.skew import (
    materialize_with_hot_keys,
    salted_join,
    with_group_aggregates,
)
from viewmart.operators.timeline import (
    count_co_views,
    device_views,
    find_product_transitions,
)
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize

# Affinities are stored as integer multiples of this unit, so sums do not depend on row order.
_AFFINITY_UNIT = 1e-9


def compute_product_pagerank(facts: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank over transitions between consecutive views."""
    views = device_views(facts)
    transition_counts = (
        find_product_transitions(views).groupBy("product_id", "next_product_id").count()
    )
    edges = materialize(transition_counts.toDF("source", "target", "weight"))
    return pagerank(_build_nodes(views), edges).toDF("product_id", "score")


def detect_product_communities(facts: DataFrame) -> DataFrame:
    """Assign each viewed product to a co-view community using label propagation.

    `community_id` is the community's smallest product id, and `products` is its product count.
    """
    views = device_views(facts)
    labels = propagate_labels(_build_nodes(views), _compute_affinities(views))
    communities = with_group_aggregates(
        labels,
        ["label"],
        F.min("node").alias("community_id"),
        count("*").alias("products"),
    )
    return communities.select(
        col("node").alias("product_id"), "community_id", "products"
    )


def find_frequent_product_sets(
    facts: DataFrame,
    min_baskets: int = 3,
    support_denominator: int = 5_000,
    max_size: int = 4,
) -> DataFrame:
    """Find product sets in at least `min_baskets` baskets with support >= 1/`support_denominator`.

    A basket is the set of products that one device viewed on one UTC date.
    """
    basket = struct("device_id", utc_date().alias("date")).alias("basket")
    views = filter_valid_timestamps(facts, "device_id", "product_id")
    basket_items = materialize(
        views.select(basket, col("product_id").alias("item")).distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_baskets, ceil(num_baskets / support_denominator)),
        max_size,
    )
    return itemsets.select(
        *(
            get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        "baskets",
        try_divide("baskets", lit(num_baskets)).alias("support"),
    )


def _build_nodes(views: DataFrame) -> DataFrame:
    return views.select(col("product_id").alias("node")).distinct()


def _compute_affinities(views: DataFrame) -> DataFrame:
    """Normalize co-view counts by weighted degree, so popular products do not merge communities."""
    edges, hot_keys, _ = materialize_with_hot_keys(
        count_co_views(views).toDF("source", "target", "devices"), ["source"]
    )
    sqrt_degrees = edges.groupBy("source").agg(sqrt(F.sum("devices")))
    pairs = edges.filter(col("source") < col("target"))
    for endpoint in ("source", "target"):
        pairs = salted_join(
            pairs,
            sqrt_degrees.toDF(endpoint, f"{endpoint}_strength"),
            [endpoint],
            hot=hot_keys,
        )
    affinity = col("devices") / (col("source_strength") * col("target_strength"))
    both_directions = stack(lit(2), "source", "target", "target", "source")
    weighted_edges = pairs.select(both_directions, F.ceil(affinity / _AFFINITY_UNIT))
    return weighted_edges.toDF("source", "target", "weight")


@job
def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over visitors' transitions between product pages."""
    return compute_product_pagerank(read_table(spark, data_dir, "stored_views"))


@job
def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-viewed products into communities, since no categories are stored."""
    return detect_product_communities(read_table(spark, data_dir, "stored_views"))


@job
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are often viewed on the same day, as candidates for bundles."""
    return find_frequent_product_sets(read_table(spark, data_dir, "stored_views"))
