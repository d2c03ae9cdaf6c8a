"""Running aggregates over ordered rows, without shuffling all of a key's rows to one task.

Each key's rows are split into ordered blocks. One window runs within each block, and a second, over
one summary row per block, computes the contribution of the preceding blocks.

The caller supplies the block ID in `BLOCK_COLUMN`. Any value that is non-decreasing within a key
works, such as a timestamp truncated to the hour; `with_range_blocks` adds one for any sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    min_by,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from viewmart.functions import ColumnOrName
from viewmart.operators.counts import union_all
from viewmart.workspace import materialize, parallelism

BLOCK_COLUMN = "_block"

_BLOCKS_PER_TASK = 2


def with_range_blocks(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a block ID by range partitioning on `order` into blocks of roughly equal size.

    This works for any data distribution. Range boundaries are sampled, so the result is
    materialized to keep them stable.
    """
    partitioned = rows.repartitionByRange(
        parallelism(rows.sparkSession) * _BLOCKS_PER_TASK, *order
    )
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over all preceding rows with the same `keys`, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: Column
) -> DataFrame:
    """Add the sum of each value over the key's preceding rows, or 0 if there are none.

    `rows` must include `BLOCK_COLUMN`, and its keys must not be null.
    """
    return _scan(rows, values, keys, order, F.sum, _null_safe_add)


def with_preceding_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: Column
) -> DataFrame:
    """Add the maximum of each value over the key's preceding rows, or null if there are none.

    For a struct that starts with the sort columns, this is an as-of lookup of the latest preceding
    row. `rows` must include `BLOCK_COLUMN`, and its keys must not be null.
    """
    return _scan(rows, values, keys, order, F.max, greatest)


def find_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    detail: Column,
    wider_than: int,
    block_bits: Sequence[int],
) -> DataFrame:
    """Find consecutive positions within each key that are more than `wider_than` apart.

    Positions must be integers, unique within a key. Returns the keys, `before`, `after` and the
    `detail` of the row at `after`. Positions are compared within blocks of size 2**bits for each
    value in the ascending `block_bits`; only a block's first and last positions go to the next level.
    """
    spans = rows.select(*keys, position, position, detail).toDF(
        *keys, "first", "last", "detail"
    )
    gaps = []
    for bits in block_bits:
        spans = spans.withColumn(BLOCK_COLUMN, shiftright("last", bits))
        gaps.append(
            _find_gaps_between_spans(spans, [*keys, BLOCK_COLUMN], wider_than).drop(
                BLOCK_COLUMN
            )
        )
        spans = spans.groupBy(*keys, BLOCK_COLUMN).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            min_by("detail", "first").alias("detail"),
        )
    return union_all([*gaps, _find_gaps_between_spans(spans, keys, wider_than)])


def _find_gaps_between_spans(
    spans: DataFrame, keys: Sequence[str], wider_than: int
) -> DataFrame:
    previous_end = lag("last").over(Window.partitionBy(*keys).orderBy("last"))
    return spans.select(
        *keys, previous_end.alias("before"), col("first").alias("after"), "detail"
    ).filter(col("after") - col("before") > wider_than)


def _null_safe_add(within: Column, carried: Column) -> Column:
    return zeroifnull(within) + zeroifnull(carried)


def _scan(
    rows: DataFrame,
    values: dict[str, Column],
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_fn: Callable[[ColumnOrName], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, BLOCK_COLUMN]
    prefix_aggregates = (
        rows.groupBy(*block_keys)
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_rows_window(keys, [BLOCK_COLUMN]))
                for name in values
            }
        )
        .filter(coalesce(*(when(col(name).isNotNull(), True) for name in values)))
    )
    block_window = preceding_rows_window(block_keys, order)
    return rows.join(prefix_aggregates, block_keys, "left").withColumns(
        {
            name: combine_fn(agg_fn(value).over(block_window), col(name))
            for name, value in values.items()
        }
    )
