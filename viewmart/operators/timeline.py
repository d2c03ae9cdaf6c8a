"""Operators on each device's event sequence: neighbouring views, sessionization and follow-ups.

A crawler can heavily skew the data, so no operator here sorts all of a device's events in a single
task. They work on blocks of bounded size, or on one aggregate row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from viewmart.functions.times import HOUR
from viewmart.operators.counts import union_all
from viewmart.operators.events import filter_valid_timestamps
from viewmart.operators.ordered import (
    BLOCK_COLUMN,
    preceding_rows_window,
    with_range_blocks,
)
from viewmart.operators.ranking import top_per_key
from viewmart.operators.skew import materialize_with_hot_keys, salted_join

# An inactivity gap longer than this ends a session.
SESSION_TIMEOUT_SECONDS = 1_800

_BLOCK_SECONDS = 3 * HOUR

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def device_views(facts: DataFrame) -> DataFrame:
    """Return distinct (device_id, time_stamp, product_id) rows with no nulls and a valid time."""
    columns = ["device_id", "time_stamp", "product_id"]
    return (
        filter_valid_timestamps(facts, "device_id", "product_id")
        .select(columns)
        .distinct()
    )


def with_lookahead_window(
    events: DataFrame, keys: Sequence[str], columns_fn: WindowColumns, ahead: int
) -> DataFrame:
    """Add the window columns from `columns_fn`, partitioned by `keys` and ordered by time.

    Each key must have at most one row per second. The window is guaranteed to include rows up to
    `ahead` seconds after the current row; the columns must ignore any others. Rows near the start
    of a time block are replicated into the previous block.
    """
    time = col("time_stamp")
    blocks = sequence(
        _block(time - ahead, _BLOCK_SECONDS), _block(time, _BLOCK_SECONDS)
    )
    return (
        events.withColumn(BLOCK_COLUMN, explode(blocks))
        .withColumns(
            dict(columns_fn(Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(time)))
        )
        .filter(col(BLOCK_COLUMN) == _block(time, _BLOCK_SECONDS))
        .drop(BLOCK_COLUMN)
    )


def with_neighbouring_views_window(
    views: DataFrame, columns_fn: WindowColumns, *, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Add the window columns from `columns_fn` per device, ordered by time and product.

    Expects `device_views` rows. The window is guaranteed to include `behind` preceding and `ahead`
    following views. Views are split into equal-sized blocks regardless of skew, and rows at a block
    boundary are replicated into the neighbouring blocks.
    """
    order = ["device_id", "time_stamp", "product_id"]
    blocks = with_range_blocks(views, order)
    parts = [blocks]
    for overlap, step, direction in ((ahead, -1, asc), (behind, 1, desc)):
        if overlap:
            boundary_rows = top_per_key(
                blocks, [BLOCK_COLUMN], list(map(direction, order)), overlap, "_guest"
            )
            target_blocks = sequence(
                col(BLOCK_COLUMN) + step, col(BLOCK_COLUMN) + step * overlap
            )
            parts.append(boundary_rows.withColumn(BLOCK_COLUMN, explode(target_blocks)))
    window = Window.partitionBy(order[0], BLOCK_COLUMN).orderBy(order[1:])
    windowed = union_all(parts).withColumns(dict(columns_fn(window)))
    return windowed.filter(isnull("_guest")).drop(BLOCK_COLUMN, "_guest")


def within_session(window: WindowSpec, places: int) -> Column:
    """Check if the event `places` rows ahead (behind, if negative) is within the session timeout."""
    gap = F.abs(lead("time_stamp", places).over(window) - col("time_stamp"))
    return coalesce(gap <= SESSION_TIMEOUT_SECONDS, lit(False))


def find_product_transitions(views: DataFrame, places: int = 1) -> DataFrame:
    """Return (device_id, product_id, next_product_id) for pairs of views of different products.

    The second view must follow the first within `places` rows and within the session timeout, so
    each view produces at most `places` rows.
    """

    def next_products(window: WindowSpec) -> dict[str, Column]:
        products = (
            when(
                within_session(window, offset), lead("product_id", offset).over(window)
            )
            for offset in range(1, places + 1)
        )
        return {"followers": array(*products)}

    return (
        with_neighbouring_views_window(views, next_products, ahead=places)
        .select(
            "device_id", "product_id", explode("followers").alias("next_product_id")
        )
        .filter(col("next_product_id") != col("product_id"))
    )


def count_co_views(views: DataFrame, places: int = 3) -> DataFrame:
    """Count the distinct devices that moved between each pair of products, in either direction.

    Returns (product_id, other_product_id, devices), with every pair listed in both orders.
    """
    product_ids = col("product_id"), col("next_product_id")
    pairs = (
        find_product_transitions(views, places)
        .groupBy(least(*product_ids).alias("low"), greatest(*product_ids).alias("high"))
        .agg(count_distinct("device_id").alias("devices"))
    )
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low")
    return pairs.select(
        symmetric_pairs.alias("product_id", "other_product_id"), "devices"
    )


def assign_sessions(events: DataFrame) -> DataFrame:
    """Sessionize events by device, adding the start time of each session as `session_start`."""
    bucketed = events.withColumn(
        BLOCK_COLUMN, _block(col("time_stamp"), SESSION_TIMEOUT_SECONDS)
    )
    bucketed, hot_keys, _ = materialize_with_hot_keys(
        bucketed, ["device_id", BLOCK_COLUMN]
    )
    slots = bucketed.groupBy("device_id", BLOCK_COLUMN).agg(
        F.min("time_stamp").alias("session_start"),
        F.max("time_stamp").alias("session_end"),
    )
    session_starts = _merge_session_slots(slots).drop("session_end")
    return salted_join(
        bucketed, session_starts, ["device_id", BLOCK_COLUMN], hot=hot_keys
    ).drop(BLOCK_COLUMN)


def merge_sessions(pieces: DataFrame, **totals: Callable[[str], Column]) -> DataFrame:
    """Merge each device's partial sessions that are at most the session timeout apart.

    Each row of `pieces` has device_id, session_start and session_end, and may represent a single
    event. `totals` maps each additional column to its aggregate function.
    """
    agg_fns = {"session_end": F.max, **totals}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    slots = pieces.groupBy(
        "device_id", _block(col("session_start"), SESSION_TIMEOUT_SECONDS)
    ).agg(F.min("session_start").alias("session_start"), *agg_exprs)
    return (
        _merge_session_slots(slots)
        .groupBy("device_id", "session_start")
        .agg(*agg_exprs)
    )


def with_follow_up_flag(
    events: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    max_delay: int,
    flag_column: str,
) -> DataFrame:
    """Flag events that have a row in `follow_ups` with the same keys 0 to `max_delay` seconds later.

    Time is split into blocks of `max_delay` seconds, so each block needs only two timestamps: its
    last follow-up and the first follow-up in the next block. This avoids a pairwise event join.
    """
    time = col("time_stamp")
    event_block = _block(time, max_delay)
    bounds = (
        follow_ups.withColumn(
            BLOCK_COLUMN, explode(array(event_block, event_block - 1))
        )
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.max(when(col(BLOCK_COLUMN) == event_block, time)).alias("_last_here"),
            F.min(when(col(BLOCK_COLUMN) < event_block, time)).alias("_first_beyond"),
        )
    )
    has_follow_up = (col("_last_here") >= time) | (
        col("_first_beyond") <= time + max_delay
    )
    return (
        salted_join(
            events.withColumn(BLOCK_COLUMN, event_block),
            bounds,
            [*keys, BLOCK_COLUMN],
            "left",
        )
        .withColumn(flag_column, coalesce(has_follow_up, lit(False)))
        .drop(BLOCK_COLUMN, "_last_here", "_first_beyond")
    )


def _block(time: Column, block_seconds: int) -> Column:
    return floor(time / block_seconds)


def _merge_session_slots(slots: DataFrame) -> DataFrame:
    """Set each slot's `session_start` to the start of the session it belongs to.

    A slot aggregates all rows that start in one time bucket the length of the session timeout, so
    a device has at most 48 slots per day regardless of its event volume.
    """
    preceding = preceding_rows_window(["device_id"], ["session_start"])
    gap = col("session_start") - F.max("session_end").over(preceding)
    new_start = when(gap <= SESSION_TIMEOUT_SECONDS, None).otherwise(
        col("session_start")
    )
    start = coalesce("_opened", F.max("_opened").over(preceding))
    return (
        slots.withColumn("_opened", new_start)
        .withColumn("session_start", start)
        .drop("_opened")
    )
