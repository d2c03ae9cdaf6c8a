"""Assign whole groups of rows to size-bounded shards using best-fit-decreasing bin packing.

Spark computes each group's size and builds a histogram of the sizes. The packing is planned from
that histogram alone, and Spark then looks up each group's shard by its rank among groups of the
same size. Sizes are rounded up to 14 significant bits (by less than 0.013%), which keeps the number
of distinct sizes below 420,000 regardless of data volume.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from viewmart.llm.best_fit import (
    ShardAssignment,
    best_fit_decreasing,
    find_balanced_capacity,
)
from viewmart.llm.corpus import quoted, read_corpus, text_or_empty
from viewmart.operators.ordered import BLOCK_COLUMN, with_preceding_sums
from viewmart.operators.skew import materialize_with_hot_keys, salted_join
from viewmart.workspace import materialize, parallelism

DEFAULT_NUM_SHARDS = 24
ID_BYTES = 8

_SIGNIFICANT_BITS = 14
_RANK_CELL_BITS = 8


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Rows with the same `group_key` share a shard.

    Pass either `capacity`, to pack the rows into few full shards, or `shards`, to use at most that
    many with the smallest feasible capacity found. A group larger than the capacity gets its own
    shard. Slots are contiguous and ordered by a hash of `doc_id`, which shuffles each shard's rows.

    Null keys form a regular group. Null sizes count as 0, and the minimum group size is 1. Groups
    of equal size are assigned in hash order. Duplicate rows each get a slot. Existing `shard` and
    `slot` columns are replaced and all others are preserved. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    packed = df.select(struct("*"), struct(group_key.alias("value")), size.cast("long"))
    items, hot_keys, _ = materialize_with_hot_keys(
        packed.toDF("row", "group", "size"), ["group"]
    )
    groups = materialize(
        items.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    size_counts = dict(groups.groupBy("size").count().collect())
    assignments = best_fit_decreasing(
        size_counts, capacity or find_balanced_capacity(size_counts, shards)
    )

    sharded = salted_join(
        items,
        materialize(_assign_groups_to_shards(groups, assignments)),
        ["group"],
        hot=hot_keys,
    )
    numbered = _add_row_numbers(sharded, "shard", ["row.doc_id", "group"], "slot")
    other_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return numbered.select(
        *(f"row.{quoted(name)}" for name in other_cols), "shard", "slot"
    )


def _round_up_size(size: Column) -> Column:
    size = greatest(size, lit(1))
    excess_bits = greatest(length(F.bin(size)) - _SIGNIFICANT_BITS, lit(0))
    return size + pmod(-size, F.pow(2, excess_bits).cast("long"))


def _add_row_numbers(
    df: DataFrame, key_col: str, id_cols: list[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers per key, using hash blocks to spread a hot key over all tasks."""
    row_hash = xxhash64(*id_cols)
    with_blocks = df.withColumn(
        BLOCK_COLUMN, pmod(row_hash, parallelism(df.sparkSession))
    )
    return with_preceding_sums(
        with_blocks, [key_col], [row_hash, *id_cols], **{output_col: lit(1)}
    )


def _assign_groups_to_shards(
    groups: DataFrame, assignments: list[ShardAssignment]
) -> DataFrame:
    """Return (group, shard) by matching each group's rank to an assignment's rank range.

    The range join is binned by `cell` so that it stays small when many groups have the same size.
    """
    columns = {
        name: pa.array(
            [getattr(assignment, name) for assignment in assignments], "int64"
        )
        for name in ShardAssignment._fields
    }
    rank_bins = sequence(
        *(shiftright(bound, _RANK_CELL_BITS) for bound in ("first", "last"))
    )
    plan = groups.sparkSession.createDataFrame(pa.table(columns))
    return (
        _add_row_numbers(groups, "size", ["group"], "rank")
        .withColumn("cell", shiftright("rank", _RANK_CELL_BITS))
        .join(plan.withColumn("cell", explode(rank_bins)), ["size", "cell"])
        .filter(col("rank").between(col("first"), col("last")))
        .select("group", col("shard").cast("int"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keeping identical texts in one shard.

    A document's size is the byte length of its UTF-8 text plus its id. Null text counts as empty.
    """
    text_bytes = text_or_empty().cast("binary")
    doc_stats = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    return assign_shards(
        doc_stats, col("digest"), col("size"), shards=DEFAULT_NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
