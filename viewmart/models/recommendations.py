"""Item-to-item recommendations with a popularity fallback.

The transition probability from one product to another is estimated from device co-view counts, and
smoothed towards the target's popularity when the source has few viewers. A product's score for a
device is the maximum transition probability from any product that the device viewed.

Because the score is a maximum, a device that viewed n products needs only the top n + 10 links of
each and the n + 10 most popular products as candidates: anything lower is outranked by ten unseen
products. The result is the same as scoring the whole catalogue, but avoids the fan-out of joining
every viewer of a popular product to all of its links.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    try_divide,
)

from viewmart.catalog import job
from viewmart.operators.counts import union_all
from viewmart.operators.ordered import with_preceding_sums, with_range_blocks
from viewmart.operators.ranking import top_per_key
from viewmart.operators.skew import materialize_with_hot_keys, salted_join
from viewmart.operators.timeline import count_co_views, device_views
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize

DEFAULT_TRAIN_UNTIL = datetime(2024, 1, 29, tzinfo=UTC)

# Prior strength: pseudo-count of extra viewers per product who transition by popularity alone.
PRIOR_DEVICES = 5

_RANKS_PER_ROW = 1_024
_FIRST_TIER_BITS = 4


def recommend(views: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` unseen products for each device in the deduplicated `views`."""
    interactions, hot_products, _ = materialize_with_hot_keys(
        views.select("device_id", "product_id").distinct(), ["product_id"]
    )
    products = _rank_by_popularity(
        interactions, interactions.select("device_id").distinct().count()
    )
    devices = materialize(
        salted_join(interactions, products, ["product_id"], hot=hot_products)
        .groupBy("device_id")
        .agg(count("*").alias("count"), F.min("audience").alias("audience"))
    )
    tiers = explode(sequence(lit(0), _rank_tier(col("count") + top_k - 1))).alias(
        "tier"
    )
    lookups = salted_join(interactions, devices, ["device_id"]).select(
        "device_id", "product_id", tiers
    )
    lookups, hot_keys, _ = materialize_with_hot_keys(lookups, ["product_id", "tier"])
    link_candidates = salted_join(
        lookups, _links(views, products), ["product_id", "tier"], hot=hot_keys
    ).select("device_id", col("other_product_id").alias("product_id"), "score")
    popular_candidates = salted_join(
        _generate_candidate_ranks(devices, top_k), products.drop("audience"), ["place"]
    )
    scores = (
        union_all(
            [
                link_candidates,
                popular_candidates.select("device_id", "product_id", _chance(lit(0))),
                interactions,
            ]
        )
        .groupBy("device_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("viewed"))
        .filter(~col("viewed"))
    )
    top_products = top_per_key(
        scores, ["device_id"], [desc("score"), "product_id"], top_k
    )
    return top_products.select("device_id", "rank", "product_id", "score")


def _chance(transition_count: Column) -> Column:
    """Return the smoothed transition probability, given how many devices made the transition.

    Uses the source product's `audience` and the target product's `popularity`.
    """
    smoothed_count = transition_count + PRIOR_DEVICES * col("popularity")
    return (smoothed_count / (col("audience") + PRIOR_DEVICES)).alias("score")


def _rank_tier(rank: Column) -> Column:
    """Bucket a rank into a tier: 0 for the first 16 ranks, plus one for each doubling."""
    return greatest(length(F.bin(rank)) - _FIRST_TIER_BITS, lit(0))


def _rank_by_popularity(interactions: DataFrame, total_devices: int) -> DataFrame:
    """Return each product's `audience`, its share of all devices and zero-based rank (`place`)."""
    order = [desc("audience"), "product_id"]
    audiences = interactions.groupBy("product_id").agg(count("*").alias("audience"))
    ranked = with_preceding_sums(
        with_range_blocks(audiences, order), [], order, place=lit(1)
    )
    popularity = try_divide("audience", lit(total_devices)).alias("popularity")
    return materialize(ranked.select("product_id", "audience", popularity, "place"))


def _links(views: DataFrame, products: DataFrame) -> DataFrame:
    """Build the item-to-item model: every co-view link with its score and rank tier."""
    links, hot_products, _ = materialize_with_hot_keys(
        count_co_views(views), ["product_id"]
    )
    targets = products.select(col("product_id").alias("other_product_id"), "popularity")
    links = salted_join(links, targets, ["other_product_id"], hot=hot_products)
    links = salted_join(
        links,
        products.select("product_id", "audience"),
        ["product_id"],
        hot=hot_products,
    )
    scored = links.select("product_id", "other_product_id", _chance(col("devices")))
    order = [desc("score"), "other_product_id"]
    blocks = with_range_blocks(scored, ["product_id", *order])
    ranked = with_preceding_sums(blocks, ["product_id"], order, place=lit(1))
    return ranked.select(*scored.columns, _rank_tier(col("place")).alias("tier"))


def _generate_candidate_ranks(devices: DataFrame, top_k: int) -> DataFrame:
    """Generate enough popularity ranks per device to leave `top_k` after excluding viewed products.

    Ranks are generated in chunks, since a crawler may have viewed the whole catalogue.
    """
    max_rank = col("count") + top_k - 1
    chunk = sequence("first", least(col("first") + _RANKS_PER_ROW - 1, max_rank))
    return devices.withColumn(
        "first", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW)))
    ).select("device_id", "audience", explode(chunk).alias("place"))


@job
def product_recommendations(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Recommend ten unseen products to each device, based on views before `train_until`."""
    views = device_views(read_table(spark, data_dir, "stored_views"))
    return recommend(views.filter(col("time_stamp") < int(train_until.timestamp())))
