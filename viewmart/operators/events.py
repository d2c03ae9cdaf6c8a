"""Parse raw messages into clean events. Everything except deduplication also supports streaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, inline, lit, when

from viewmart.functions import ColumnOrName
from viewmart.functions.payloads import might_contain, parse_events
from viewmart.functions.times import is_valid_epoch
from viewmart.operators.ranking import dedup_by_key
from viewmart.schemas import (
    EVENT_FIELDS,
    PRODUCT_VIEW,
    VIEW_COLUMNS,
    Fields,
    resolve_fields,
)

# Sort keys that define arrival order in the topic and in the archive.
LOG_ORDER = ("partition", "offset")
ARCHIVE_ORDER = ("archive_id",)

# Output column of `extract_message_views` that holds the `set_aside` value of quarantined messages.
QUARANTINE_COLUMN = "_set_aside"


def flatten_event(
    df: DataFrame, event: Column, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by one column per field of the `event` struct."""
    # Unlike `event.*`, a generator prevents each downstream filter from re-parsing the payload.
    return df.select(*keep, inline(array(event)))


def decode_events(
    messages: DataFrame,
    fields: Fields | Iterable[str] = EVENT_FIELDS,
    keep: Sequence[ColumnOrName] = LOG_ORDER,
) -> DataFrame:
    """Return each message's `keep` columns and decoded `fields` (all null if it is malformed)."""
    return flatten_event(messages, parse_events("value", fields), keep)


def filter_collection(
    events: DataFrame, collection: str = PRODUCT_VIEW, spared: Column | None = None
) -> DataFrame:
    """Keep the events in `collection`, plus any that match the `spared` condition.

    The collection name must match exactly, including case and whitespace.
    """
    return events.filter(_or_exempt(col("collection") == collection, spared))


def decode_collection(
    messages: DataFrame,
    fields: Fields | Iterable[str],
    collection: str = PRODUCT_VIEW,
    keep: Sequence[ColumnOrName] = LOG_ORDER,
    spared: Column | None = None,
) -> DataFrame:
    """Decode the events of one collection, filtering out most other messages before parsing.

    Messages that match `spared`, a condition on the `keep` columns, are kept regardless of payload.
    """
    candidates = messages.filter(_or_exempt(might_contain(collection), spared))
    events = decode_events(
        candidates, {**resolve_fields(fields), "collection": "string"}, keep
    )
    return filter_collection(events, collection, spared)


def _or_exempt(condition: Column, spared: Column | None) -> Column:
    return condition if spared is None else spared | condition


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `keys`. Empty strings are kept."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def select_distinct_non_null(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the distinct combinations of `columns` that contain no nulls."""
    projected = df.select(*columns)
    return drop_null_keys(projected, projected.columns).distinct()


def filter_valid_timestamps(events: DataFrame, *required: str) -> DataFrame:
    """Keep events with a valid `time_stamp` and no nulls in the `required` columns."""
    return drop_null_keys(events, required).filter(is_valid_epoch())


def deduplicate_views(
    events: DataFrame, arrival_order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate a batch's product views by `_id`, keeping the first in `arrival_order`.

    Filters before deduplicating, so that an event of another type never displaces a view.
    """
    return dedup_by_key(filter_collection(events), ["_id"], arrival_order)


def extract_message_views(
    messages: DataFrame,
    fields: Fields | Iterable[str] = VIEW_COLUMNS,
    set_aside: Column | None = None,
) -> DataFrame:
    """Return the deduplicated views in a message batch, with their partition, offset and `fields`.

    `set_aside` quarantines messages without a second scan of the batch: each message for which it
    is not null produces an extra row with that value in `QUARANTINE_COLUMN` and null in all event
    fields. `QUARANTINE_COLUMN` is null for views.
    """
    field_types = {"_id": "string", **resolve_fields(fields)}
    if set_aside is None:
        return dedup_by_key(
            decode_collection(messages, field_types), ["_id"], LOG_ORDER
        )

    # Every message is decoded as usual. Quarantined messages get an extra row with a null payload.
    quarantine_values = explode(array_distinct(array(lit(None), set_aside)))
    is_quarantined = col(QUARANTINE_COLUMN).isNotNull()
    exploded = messages.withColumn(QUARANTINE_COLUMN, quarantine_values).withColumn(
        "value", when(~is_quarantined, col("value"))
    )
    views = decode_collection(
        exploded,
        field_types,
        keep=[*LOG_ORDER, QUARANTINE_COLUMN],
        spared=is_quarantined,
    )
    deduplicated = dedup_by_key(views, ["_id"], LOG_ORDER, spared=is_quarantined)
    # All views share one collection, so use a literal to keep it out of the sort and shuffle.
    return deduplicated.withColumn("collection", when(~is_quarantined, PRODUCT_VIEW))


def extract_archive_views(
    archive: DataFrame, arrival_order: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return the archive's deduplicated views, with the `arrival_order` columns and fact fields."""
    return deduplicate_views(
        archive.select(*arrival_order, *VIEW_COLUMNS), arrival_order
    )
