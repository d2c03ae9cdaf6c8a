"""Quarantine unreadable messages and replay them once they can be repaired."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from viewmart.audits.messages import is_unreadable, find_unreadable_messages
from viewmart.catalog import job
from viewmart.functions.agents import AgentRules
from viewmart.functions.payloads import listed_objects
from viewmart.operators.events import (
    LOG_ORDER,
    QUARANTINE_COLUMN,
    decode_collection,
    drop_null_keys,
    filter_collection,
    extract_message_views,
)
from viewmart.operators.ranking import dedup_by_key
from viewmart.operators.star import build_star
from viewmart.plans.copies import create_empty_warehouse
from viewmart.schemas import FACT_TABLE, VIEW_COLUMNS
from viewmart.sinks.tables import Table
from viewmart.sinks.warehouse import Warehouse
from viewmart.sources.datasets import read_agent_rules, read_messages
from viewmart.workspace import cached, materialize, new_output_path

# Maps a message payload to an array of recovered event payloads; null or empty on failure.
RepairFn = Callable[[Column], Column]


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of `find_unreadable_messages` rows that are pending replay."""
    position_fields = {"topic": "string", "partition": "bigint", "offset": "bigint"}
    return Table(
        spark, path, {**position_fields, "reason": "string", "value": "binary"}
    )


def replay_quarantine(
    quarantine: Table,
    warehouse: Warehouse,
    rules: AgentRules,
    repair_fn: RepairFn = listed_objects,
) -> DataFrame:
    """Load the views recovered by `repair_fn`, and release every message that yielded an event.

    The default repair unpacks arrays of events. Only IDs missing from the fact table are loaded, so
    a replay that fails before the release is safe to retry. Returns one row per previously pending
    message, with its `events` count, its ordered `added_ids`, and whether it was `released`.
    """
    payloads = repair_fn(col("value"))
    arrival_order = [*LOG_ORDER, "place"]
    repaired = materialize(
        quarantine.read().select(*LOG_ORDER, "reason", payloads.alias("payloads"))
    )
    events = repaired.select(*LOG_ORDER, posexplode("payloads").alias("place", "value"))
    views = dedup_by_key(
        decode_collection(events, VIEW_COLUMNS, keep=arrival_order),
        ["_id"],
        arrival_order,
    )
    stored_ids = (
        warehouse.read(FACT_TABLE).select(col("_id").alias("stored_id")).distinct()
    )
    new_views = materialize(
        views.join(stored_ids, col("_id").eqNullSafe(col("stored_id")), "left_anti")
    )
    warehouse.load(build_star(new_views, rules, arrival_order))
    quarantine.delete_where(array_size(payloads) > 0)

    ordered_ids = sort_array(collect_list(struct("place", "_id")))["_id"]
    added_ids = new_views.groupBy(*LOG_ORDER).agg(ordered_ids.alias("ids"))
    event_count = zeroifnull(array_size("payloads"))
    return repaired.join(added_ids, list(LOG_ORDER), "left").select(
        *LOG_ORDER,
        "reason",
        event_count.cast("bigint").alias("events"),
        coalesce("ids", array()).alias("added_ids"),
        (event_count > 0).alias("released"),
    )


@job
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, quarantine unreadable messages, then recover events from array payloads."""
    warehouse = create_empty_warehouse(spark)
    rules = read_agent_rules(spark, data_dir)
    messages = read_messages(spark, data_dir)
    quarantine = quarantine_table(spark, new_output_path(spark, "quarantine"))
    quarantine_record = when(is_unreadable(), struct("topic", *LOG_ORDER, "value"))
    with cached(extract_message_views(messages, set_aside=quarantine_record)) as batch:
        # This write populates the cache before the load starts its five concurrent writes.
        unreadable = drop_null_keys(batch, [QUARANTINE_COLUMN]).select(
            f"{QUARANTINE_COLUMN}.*"
        )
        quarantine.append(find_unreadable_messages(unreadable))
        warehouse.load(build_star(filter_collection(batch), rules, LOG_ORDER))
    return replay_quarantine(quarantine, warehouse, rules)
