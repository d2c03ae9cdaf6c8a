"""Streaming tables of device activity. Late events are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, explode, floor, lit
from pyspark.sql.streaming import StreamingQuery

from viewmart.catalog import job
from viewmart.functions.payloads import might_contain
from viewmart.functions.times import utc_date
from viewmart.operators.events import (
    decode_collection,
    decode_events,
    filter_valid_timestamps,
)
from viewmart.operators.ranking import top_per_key
from viewmart.operators.skew import make_batch_key_filter
from viewmart.operators.timeline import merge_sessions
from viewmart.schemas import CART, ORDER, PRODUCT_VIEW
from viewmart.sinks.tables import KeyedTable, Table
from viewmart.sinks.versions import BatchId
from viewmart.sources.datasets import stream_messages
from viewmart.streaming.runner import (
    Schedule,
    await_query,
    create_run_once_config,
    start_foreach_batch_query,
)
from viewmart.workspace import cached, new_output_path

MAX_RECENT_PRODUCTS = 5
CART_WINDOW_SECONDS = 1_800

_ID_FIELDS = {"device_id": "string", "product_id": "string"}


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the device sessions table. New events extend or merge adjacent sessions."""
    fields = {
        "device_id": "string",
        "session_start": "bigint",
        "session_end": "bigint",
        "messages": "bigint",
        "ordered": "boolean",
    }
    merge_fn = partial(merge_sessions, messages=F.sum, ordered=bool_or)
    return KeyedTable(spark, path, fields, ["device_id"], merge_fn)


def start_sessions(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates a `sessions_table` from all event types."""
    events = decode_events(messages, ["time_stamp", "device_id", "collection"])
    single_event_sessions = filter_valid_timestamps(events, "device_id").select(
        "device_id",
        col("time_stamp").alias("session_start"),
        col("time_stamp").alias("session_end"),
        lit(1).cast("bigint").alias("messages"),
        col("collection").eqNullSafe(ORDER).alias("ordered"),
    )
    return start_foreach_batch_query(single_event_sessions, table.merge, schedule)


def recently_viewed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each device's most recently viewed products, ranked by event time.

    An evicted product can only re-enter the top N through a newer view, so evicted products do not
    need to be stored.
    """

    def rank_recent_products(df: DataFrame) -> DataFrame:
        last_viewed = F.max("last_viewed").alias("last_viewed")
        latest_views = df.groupBy("device_id", "product_id").agg(last_viewed)
        order_by = [desc("last_viewed"), "product_id"]
        return top_per_key(latest_views, ["device_id"], order_by, MAX_RECENT_PRODUCTS)

    fields = {
        "device_id": "string",
        "rank": "int",
        "product_id": "string",
        "last_viewed": "bigint",
    }
    return KeyedTable(spark, path, fields, ["device_id"], rank_recent_products)


def start_recently_viewed(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates a `recently_viewed_table`."""
    views = filter_valid_timestamps(
        decode_collection(messages, ["time_stamp", *_ID_FIELDS]), *_ID_FIELDS
    )
    updates = views.select(*_ID_FIELDS, col("time_stamp").alias("last_viewed"))
    return start_foreach_batch_query(updates, table.merge, schedule)


class CartMatches(Table):
    """Distinct view and add-to-cart pairs for the same device and product within 30 minutes.

    Either event may arrive first, so deduplicated events are stored by date in the `events`
    subdirectory. Each batch reads only the dates that overlap its events' join windows.
    """

    def __init__(self, spark: SparkSession, path: str):
        time_fields = dict.fromkeys(
            ("view_time", "cart_time", "seconds_to_cart"), "bigint"
        )
        super().__init__(spark, path, {**_ID_FIELDS, **time_fields})
        event_fields = {**_ID_FIELDS, "time_stamp": "bigint", "is_cart": "boolean"}
        self._events = Table(spark, f"{path}/events", event_fields)

    def match(self, events: DataFrame, batch_id: BatchId) -> None:
        """Append the batch's new matches, and only then store its new events."""
        time_offsets = (-CART_WINDOW_SECONDS, CART_WINDOW_SECONDS, 0)
        window_date = explode(
            array(*(utc_date(col("time_stamp") + offset) for offset in time_offsets))
        )
        with cached(events.distinct()) as incoming:
            dates = incoming.select(window_date).distinct().collect()
            stored = self._events.read_dates(date for (date,) in dates)
            existing = make_batch_key_filter(incoming, list(_ID_FIELDS))(stored)
            combined = incoming.withColumn("is_new", lit(True)).union(
                existing.select("*", lit(False))
            )
            deduplicated = combined.groupBy(events.columns).agg(
                F.min("is_new").alias("is_new")
            )
            with cached(deduplicated):
                self.append(_match_new_events(deduplicated), batch_id)
                new_events = deduplicated.filter("is_new").select(
                    *events.columns, utc_date().alias("date")
                )
                self._events.append_by_date(new_events, batch_id)


def _match_new_events(events: DataFrame) -> DataFrame:
    """Return view-to-cart matches that include at least one new event.

    Joining on 30-minute time buckets limits the number of candidate pairs.
    """
    event_time = col("time_stamp")
    bucket = floor(col("time_stamp") / CART_WINDOW_SECONDS)
    views = events.filter("NOT is_cart").select(
        *_ID_FIELDS,
        bucket.alias("slot"),
        event_time.alias("view_time"),
        col("is_new").alias("is_new_view"),
    )
    carts = events.filter("is_cart").select(
        *_ID_FIELDS,
        explode(array(bucket - 1, bucket)).alias("slot"),
        event_time.alias("cart_time"),
        "is_new",
    )
    seconds_to_cart = col("cart_time") - col("view_time")
    return (
        views.join(carts, [*_ID_FIELDS, "slot"])
        .filter(
            seconds_to_cart.between(0, CART_WINDOW_SECONDS)
            & (col("is_new_view") | col("is_new"))
        )
        .select(
            *_ID_FIELDS,
            "view_time",
            "cart_time",
            seconds_to_cart.alias("seconds_to_cart"),
        )
    )


def start_cart_matches(
    messages: DataFrame, table: CartMatches, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates a `CartMatches` table, reading and decoding each message once."""
    candidates = messages.filter(might_contain(PRODUCT_VIEW) | might_contain(CART))
    decoded = filter_valid_timestamps(
        decode_events(candidates, [*_ID_FIELDS, "time_stamp", "collection"]),
        *_ID_FIELDS,
    )
    events = decoded.filter(col("collection").isin(PRODUCT_VIEW, CART)).select(
        *_ID_FIELDS, "time_stamp", (col("collection") == CART).alias("is_cart")
    )
    return start_foreach_batch_query(events, table.match, schedule)


@job
def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by device, merging sessions when a late event bridges them."""
    table = sessions_table(spark, new_output_path(spark, "sessions"))
    await_query(
        start_sessions(
            stream_messages(spark, data_dir), table, create_run_once_config(spark)
        )
    )
    return table.read()


@job
def stream_recently_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's five most recently viewed products, for display in the shop."""
    table = recently_viewed_table(spark, new_output_path(spark, "recently-viewed"))
    await_query(
        start_recently_viewed(
            stream_messages(spark, data_dir), table, create_run_once_config(spark)
        )
    )
    return table.read()


@job
def stream_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed product views to subsequent add-to-cart events."""
    table = CartMatches(spark, new_output_path(spark, "view-to-cart"))
    await_query(
        start_cart_matches(
            stream_messages(spark, data_dir), table, create_run_once_config(spark)
        )
    )
    return table.read()
