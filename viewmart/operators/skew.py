"""Joins for skewed data, where a few hot keys may account for most rows.

Hot keys are detected with a fixed-size frequent-items sketch. An inaccurate estimate affects only
performance, never the join result. Null is treated as a key.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from viewmart.workspace import materialize_with_metrics, parallelism

SALT_COLUMN = "_salt"
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEY_BYTES = 64 << 20

# Session config key for the minimum row count that justifies a separate salt bucket.
MIN_PART_ROWS = "spark.viewmart.skew.minPartRows"
DEFAULT_MIN_PART_ROWS = 2_000

_PARTS_PER_TASK = 4
_FEWEST_TRACKED_KEYS = 2_048
_MOST_TRACKED_KEYS = 1_000_000
_SKETCH_GROUPS = 64
_KEY_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """Maps each hot key's hash to its number of salt buckets."""

    parts: Mapping[int, int]
    key_types: Sequence[DataType]

    def split(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        The salt is a hash of the row, so partitioning is deterministic across task retries.
        """
        salt = pmod(F.hash(*rows.columns), self._parts_of(keys))
        return rows.withColumn(SALT_COLUMN, salt)

    def each_salt(self, keys: Sequence[str]) -> Column:
        """Return a generator column that replicates a row for each salt `split` gives its key."""
        return explode(sequence(lit(0), self._parts_of(keys) - 1))

    def _parts_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key.

        Counts are powers of two, so a row needs only a few set lookups however many keys are hot.
        """
        typed_keys = [
            col(key).cast(dtype)
            for key, dtype in zip(keys, self.key_types, strict=True)
        ]
        num_buckets = lit(1)
        for count in sorted(set(self.parts.values())):
            key_hashes = [
                key_hash
                for key_hash, bucket_count in self.parts.items()
                if bucket_count == count
            ]
            num_buckets = when(xxhash64(*typed_keys).isin(key_hashes), count).otherwise(
                num_buckets
            )
        return num_buckets


def estimate_frequent_values(
    rows: DataFrame, values: Sequence[Column], k: int, max_tracked: int
) -> DataFrame:
    """Return the row count and approximate top `k` for each of `values`; no row for empty input.

    Per-task sketches of `max_tracked` items are merged in two stages, so no task receives them all.
    Both stages use a grouped aggregation because Spark cannot merge sketches in an empty task.
    """
    sketch_columns = [f"sketch{i}" for i in range(len(values))]
    sketch_size = lit(max_tracked)
    partial_sketches = (
        call_function("approx_top_k_accumulate", value, sketch_size) for value in values
    )
    merged_sketches = (
        call_function("approx_top_k_combine", col(name), sketch_size)
        for name in sketch_columns
    )
    estimates = (
        call_function("approx_top_k_estimate", sketch, lit(k))
        for sketch in merged_sketches
    )
    return (
        rows.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(F.count("*"), *partial_sketches)
        .toDF("_group", "rows", *sketch_columns)
        .groupBy(lit(True).alias("_all"))
        .agg(F.sum("rows"), *estimates)
        .drop("_all")
    )


def find_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Find keys frequent enough to cause straggler tasks, for each key column list, in one pass."""
    hashes = [xxhash64(*keys) for keys in key_sets]
    results = estimate_frequent_values(rows, hashes, *_sketch_sizes(rows)).collect()
    total, *estimates = results[0] if results else (0, *([] for _ in key_sets))
    return [
        _build_hot_keys(rows, keys, total, top_keys)
        for keys, top_keys in zip(key_sets, estimates, strict=True)
    ]


def merge_hot_keys(batches: Sequence[HotKeys]) -> HotKeys:
    """Merge the hot keys of one or more batches of roughly equal size."""
    bucket_totals: Counter[int] = Counter()
    for batch in batches:
        bucket_totals.update(batch.parts)
    means = {
        key_hash: total / len(batches) for key_hash, total in bucket_totals.items()
    }
    bucket_counts = {
        key_hash: 1 << ceil(log2(mean)) for key_hash, mean in means.items() if mean > 1
    }
    return HotKeys(bucket_counts, batches[0].key_types)


def materialize_with_hot_keys(
    rows: DataFrame, keys: Sequence[str], **metrics: Column
) -> tuple[DataFrame, HotKeys, dict[str, Any]]:
    """Materialize `rows`, collecting hot keys, a "rows" count and `metrics` in the same pass."""
    top_keys = call_function(
        "approx_top_k", xxhash64(*keys), *map(lit, _sketch_sizes(rows))
    )
    table, observed = materialize_with_metrics(
        rows, rows=F.count("*"), leaders=top_keys, **metrics
    )
    return (
        table,
        _build_hot_keys(rows, keys, observed["rows"], observed["leaders"]),
        observed,
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed `rows` with a `table` that has few rows per join key.

    Each hot key's rows are salted across several tasks, and its rows in `table` are replicated for
    each salt. All other keys join as usual. `how` must be inner or one of the left join types.
    If `hot` is omitted, hot keys are detected with one extra pass over `rows`.
    """
    if hot is None:
        (hot,) = find_hot_keys(rows, keys)
    if not hot.parts:
        return rows.join(table, list(keys), how)
    replicated = table.withColumn(SALT_COLUMN, hot.each_salt(keys))
    return (
        hot.split(rows, keys)
        .join(replicated, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, salting to handle large groups. Keys must not be null."""
    rows, hot_keys, _ = materialize_with_hot_keys(rows, keys)
    return salted_join(rows, rows.groupBy(*keys).agg(*aggregates), keys, hot=hot_keys)


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most `max_rows` rows."""
    table, metrics = materialize_with_metrics(table, rows=F.count("*"))
    return broadcast(table) if metrics["rows"] <= max_rows else table


def make_batch_key_filter(
    batch: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_KEY_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a null-safe semi-join filter that restricts a large table to a cached batch's keys.

    If their estimated size is at most `max_bytes`, the keys are broadcast to avoid shuffling the
    table. Otherwise, both sides are shuffled.
    """
    batch_keys = batch.select(struct(*keys).alias("_wanted")).distinct()
    key_bytes = octet_length(col("_wanted").cast("string")) + _KEY_OVERHEAD_BYTES
    if (batch_keys.agg(F.sum(key_bytes)).first()[0] or 0) <= max_bytes:
        batch_keys = broadcast(batch_keys)
    return lambda table: table.join(
        batch_keys, struct(*keys) == col("_wanted"), "left_semi"
    )


def _sketch_sizes(rows: DataFrame) -> tuple[int, int]:
    """Return the maximum hot key count at this parallelism and the sketch size to detect them."""
    max_hot_keys = min(
        parallelism(rows.sparkSession) * _PARTS_PER_TASK, _MOST_TRACKED_KEYS // 8
    )
    return max_hot_keys, max(8 * max_hot_keys, _FEWEST_TRACKED_KEYS)


def _build_hot_keys(
    rows: DataFrame, keys: Sequence[str], total: int, leaders: list[Row]
) -> HotKeys:
    spark = rows.sparkSession
    min_bucket_size = int(spark.conf.get(MIN_PART_ROWS, str(DEFAULT_MIN_PART_ROWS)))
    bucket_size = max(total / (parallelism(spark) * _PARTS_PER_TASK), min_bucket_size)
    bucket_counts = {
        key_hash: 1 << ceil(log2(count / bucket_size))
        for key_hash, count in leaders
        if count > bucket_size
    }
    return HotKeys(bucket_counts, [rows.schema[key].dataType for key in keys])
