"""Exact frequent itemset mining with a maximum itemset size.

Spark's FPGrowth has no size limit, so a few crawler baskets sharing thirty products would produce a
billion itemsets. Here, itemsets grow one item at a time, and each basket extends a prefix only with
items already known to be frequent together with that prefix.

No row or task ever holds an entire large basket: its items are split into chunks, and each pair of
chunks is processed separately. In addition, if fewer baskets than the minimum support are excluded,
every frequent itemset still occurs in a remaining basket. The largest baskets are therefore
excluded from candidate generation and used only for support counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    zeroifnull,
)

from viewmart.operators.counts import union_all
from viewmart.operators.skew import materialize_with_hot_keys, salted_join
from viewmart.workspace import materialize, parallelism, release

LARGE_BASKET_THRESHOLD = 200

_MAX_LARGE_BASKETS = 4_096
_PREFIX_KEYS = ["basket", "items"]


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (items, baskets) for each sorted frequent itemset of 2 to `max_size` items.

    An itemset is frequent if it occurs in at least `min_support` baskets. `basket_items` has one
    row per distinct (basket, item) and is scanned several times. Baskets with more than
    `large_basket_threshold` frequent items are chunked or excluded from candidate generation,
    which never changes the result.
    """
    item_codes = _encode_frequent_items(basket_items, min_support)
    encoded = salted_join(basket_items, item_codes, ["item"]).select(
        "basket", col("code").alias("item")
    )
    exploded_itemsets = _grow_itemsets(
        materialize(encoded), min_support, max_size, large_basket_threshold
    ).select(col("items").alias("set"), "baskets", explode("items").alias("code"))
    return (
        salted_join(exploded_itemsets, item_codes, ["code"])
        .groupBy("set", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _encode_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Encode frequent items by ascending support. Itemsets grow in this order, limiting skew."""
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    code = monotonically_increasing_id().alias("code")
    return materialize(frequent_items.orderBy("count", "item").select("item", code))


def _grow_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    large_basket_threshold: int,
) -> DataFrame:
    remaining_items, inverted_index, num_excluded = _split_large_baskets(
        basket_items, min_support, large_basket_threshold
    )
    # A candidate row means the basket contains the prefix `items` and an `item` that sorts after it.
    candidates = remaining_items.withColumn("items", array().cast("array<long>"))
    frequent_itemsets, chunks = [], candidates
    for size in range(2, max_size + 1):
        previous_chunks = chunks
        chunks = _chunk_candidates(candidates, large_basket_threshold)
        release(previous_chunks)
        extended = _extend_prefixes(chunks)
        itemsets = extended.groupBy(
            array_append("items", col("item")).alias("items")
        ).count()
        itemsets = itemsets.toDF("items", "baskets").filter(
            col("baskets") + num_excluded >= min_support
        )
        if num_excluded:
            itemsets = _add_large_basket_counts(itemsets, size, inverted_index)
        frequent_itemsets.append(
            materialize(itemsets.filter(col("baskets") >= min_support))
        )
        if size < max_size:
            frequent_extensions = frequent_itemsets[-1].select(
                F.slice("items", 1, size - 1), element_at("items", size)
            )
            candidates = salted_join(
                extended,
                frequent_extensions.toDF("items", "item"),
                ["items", "item"],
                "semi",
            )
    release(chunks)
    return union_all(frequent_itemsets)


def _split_large_baskets(
    basket_items: DataFrame, min_support: int, large_basket_threshold: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the remaining rows, an inverted index of the excluded baskets, and their count."""
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .filter(col("count") > large_basket_threshold)
    )
    largest_baskets = large_baskets.orderBy(desc("count"), "basket").limit(
        min(min_support - 1, _MAX_LARGE_BASKETS)
    )
    numbered_baskets = largest_baskets.select(
        "basket", monotonically_increasing_id().alias("number")
    )
    excluded = broadcast(materialize(numbered_baskets))
    inverted_index = (
        basket_items.join(excluded, "basket")
        .groupBy("item")
        .agg(collect_list("number").alias("holders"))
    )
    return (
        basket_items.join(excluded, "basket", "left_anti"),
        inverted_index,
        excluded.count(),
    )


def _chunk_candidates(candidates: DataFrame, chunk_size: int) -> DataFrame:
    """Split the candidate items for each basket and prefix into chunks of about `chunk_size`."""
    candidates, hot_keys, _ = materialize_with_hot_keys(candidates, _PREFIX_KEYS)
    large_groups = (
        candidates.groupBy(_PREFIX_KEYS).count().filter(col("count") > chunk_size)
    )
    chunk_counts = large_groups.select(
        *_PREFIX_KEYS, ceil(col("count") / chunk_size).alias("chunks")
    )
    chunks = materialize(
        salted_join(candidates, chunk_counts, _PREFIX_KEYS, "left", hot_keys)
        .fillna({"chunks": 1})
        .groupBy(*_PREFIX_KEYS, "chunks", pmod(F.hash("item"), "chunks").alias("chunk"))
        .agg(collect_list("item").alias("members"))
        .filter((col("chunks") > 1) | (F.size("members") > 1))
    )
    release(candidates)
    return chunks


def _extend_prefixes(chunks: DataFrame) -> DataFrame:
    """Generate next-size candidates by appending the smaller item of each pair to the prefix."""
    chunk_columns = ("chunk", "other_chunk")
    item_columns = ("one", "other")
    chunk_pairs = (
        chunks.withColumn("other_chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns({"low": least(*chunk_columns), "high": greatest(*chunk_columns)})
        .repartition(parallelism(chunks.sparkSession), *_PREFIX_KEYS, "low", "high")
        .groupBy(*_PREFIX_KEYS, "low", "high")
        .agg(collect_list("members").alias("sides"))
        .filter("low = high OR size(sides) = 2")
    )
    return (
        chunk_pairs.withColumn("one", explode(element_at("sides", 1)))
        .withColumn("other", explode(element_at("sides", -1)))
        .filter("low < high OR one < other")
        .select(
            "basket",
            array_append("items", least(*item_columns)),
            greatest(*item_columns),
        )
        .toDF(*_PREFIX_KEYS, "item")
    )


def _add_large_basket_counts(
    itemsets: DataFrame, size: int, inverted_index: DataFrame
) -> DataFrame:
    """Add the number of excluded baskets containing each itemset to its support count."""
    for position in range(1, size + 1):
        common_baskets = (
            array_intersect("shared", "holders") if position > 1 else col("holders")
        )
        itemsets = itemsets.join(
            inverted_index, element_at("items", position) == col("item"), "left"
        ).select("items", "baskets", common_baskets.alias("shared"))
    return itemsets.select(
        "items", (col("baskets") + zeroifnull(array_size("shared"))).alias("baskets")
    )
