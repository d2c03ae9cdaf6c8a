"""Streaming tables of product metrics.

Counts are kept in Spark's state store without a watermark, so late events always update them. Each
micro-batch merges only the updated rows into the table. When those rows hold totals rather than
increments, the merge is idempotent and batches are safe to replay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewmart.catalog import job
from viewmart.functions.times import HOUR, floor_to_interval
from viewmart.operators.events import (
    LOG_ORDER,
    decode_collection,
    drop_null_keys,
    filter_valid_timestamps,
)
from viewmart.operators.ranking import top_per_key
from viewmart.sinks.tables import KeyedTable
from viewmart.sinks.versions import BatchId
from viewmart.sources.datasets import read_table, stream_messages
from viewmart.streaming.dedup import drop_repeats
from viewmart.streaming.runner import (
    Schedule,
    await_query,
    create_run_once_config,
    start_foreach_batch_query,
)
from viewmart.workspace import new_output_path, session_defaults

TREND_SLIDE_SECONDS = 900
TREND_TOP_N = 3

_HOURLY_KEYS = ["hour_start", "product_id"]

# Row tracking adds a key lookup before every state write, just to report the total row count.
_DISABLE_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def hourly_views_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of delivery and distinct view counts per event-time hour and product."""
    fields = {
        "hour_start": "bigint",
        "product_id": "string",
        "deliveries": "bigint",
        "views": "bigint",
    }
    aggregates = F.max("deliveries").alias("deliveries"), F.sum("views").alias("views")
    return KeyedTable(
        spark,
        path,
        fields,
        _HOURLY_KEYS,
        lambda df: df.groupBy(_HOURLY_KEYS).agg(*aggregates),
    )


def start_hourly_views(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates an `hourly_views_table` with one topic read and one aggregation.

    Each delivery is counted at two levels: per `_id` and per product-hour. The product-hour count
    gives total deliveries, and each ID not seen in an earlier batch adds one distinct view.
    """
    views = filter_valid_timestamps(
        decode_collection(messages, ["_id", "time_stamp", "product_id"]), "product_id"
    )
    counts = (
        views.select(
            floor_to_interval("time_stamp", HOUR).alias("hour_start"),
            "product_id",
            explode(array(struct("_id"), lit(None))).alias("view"),
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_HOURLY_KEYS, "view")
        .agg(
            count("*").alias("count"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .select(
            *_HOURLY_KEYS,
            when(isnull("view"), col("count")).alias("deliveries"),
            (isnotnull("view") & col("is_new")).cast("bigint").alias("views"),
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.version().holds(batch_id):
            # State is only committed when the rows are consumed, so evaluate replayed batches too.
            batch_df.count()
        else:
            table.merge(batch_df, batch_id)

    return start_foreach_batch_query(counts, merge_batch, schedule)


def trending_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of top products by distinct devices per one-hour sliding window.

    Counts never decrease, so the new top N always comes from the previous top N and the updated
    rows. Other products do not need to be stored.
    """

    def rank_top_products(df: DataFrame) -> DataFrame:
        counts = df.groupBy("window_start", "product_id").agg(
            F.max("devices").alias("devices")
        )
        order_by = [desc("devices"), "product_id"]
        return top_per_key(counts, ["window_start"], order_by, TREND_TOP_N)

    fields = {
        "window_start": "bigint",
        "rank": "int",
        "product_id": "string",
        "devices": "bigint",
    }
    return KeyedTable(spark, path, fields, ["window_start"], rank_top_products)


def start_trending(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates a `trending_table`.

    Each view writes up to eight state rows, so state row tracking is disabled unless the session
    explicitly enables it. While disabled, query progress reports `numRowsTotal` as 0.
    """
    id_columns = ["device_id", "product_id"]
    views = filter_valid_timestamps(
        decode_collection(messages, ["time_stamp", *id_columns]), *id_columns
    )
    last_window_start = floor_to_interval("time_stamp", TREND_SLIDE_SECONDS)
    window_starts = sequence(
        last_window_start - HOUR + TREND_SLIDE_SECONDS,
        last_window_start,
        lit(TREND_SLIDE_SECONDS),
    )
    windowed_views = views.select(
        explode(window_starts).alias("window_start"), "product_id", "device_id"
    )
    counts = (
        drop_repeats(windowed_views, windowed_views.columns)
        .groupBy("window_start", "product_id")
        .agg(count("*").alias("devices"))
    )
    with session_defaults(messages.sparkSession, _DISABLE_STATE_ROW_TRACKING_CONF):
        return start_foreach_batch_query(
            counts, lambda batch_df, _: table.merge(batch_df), schedule
        )


def unknown_products_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of viewed products that are missing from the product dimension.

    Each row holds a product's message count and its first-seen timestamp and URL.
    """
    fields = {
        "product_id": "string",
        "messages": "bigint",
        "first_seen": "timestamp",
        "first_url": "string",
    }
    return KeyedTable(spark, path, fields, ["product_id"])


def start_unknown_products_query(
    messages: DataFrame, products: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates an `unknown_products_table` using the `products` dimension.

    Views are aggregated before the anti join, so a popular product is looked up once per batch
    rather than once per view.
    """
    arrival_order = ["timestamp", *LOG_ORDER]
    views = decode_collection(
        messages, ["current_url", "product_id"], keep=arrival_order
    )
    first_view = F.min(struct(*arrival_order, "current_url"))
    product_stats = (
        drop_null_keys(views, ["product_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("messages"),
            first_view["timestamp"].alias("first_seen"),
            first_view["current_url"].alias("first_url"),
        )
    )

    def merge_unknown_products(batch_df: DataFrame, _: BatchId) -> None:
        table.merge(batch_df.join(products, "product_id", "left_anti"))

    return start_foreach_batch_query(product_stats, merge_unknown_products, schedule)


@job
def stream_hourly_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per product and event-time hour, updating the counts as late events arrive."""
    table = hourly_views_table(spark, new_output_path(spark, "hourly-views"))
    await_query(
        start_hourly_views(
            stream_messages(spark, data_dir), table, create_run_once_config(spark)
        )
    )
    return table.read()


@job
def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by device count per one-hour window, sliding by 15 minutes."""
    table = trending_table(spark, new_output_path(spark, "trending"))
    await_query(
        start_trending(
            stream_messages(spark, data_dir), table, create_run_once_config(spark)
        )
    )
    return table.read()


@job
def stream_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewed products that are not yet in the stored product dimension."""
    table = unknown_products_table(spark, new_output_path(spark, "unknown-products"))
    products = read_table(spark, data_dir, "stored_products")
    messages = stream_messages(spark, data_dir)
    await_query(
        start_unknown_products_query(
            messages, products, table, create_run_once_config(spark)
        )
    )
    return table.read()
