"""SimHash near-duplicate detection, with a candidate search that has no false negatives.

The search uses covering locality-sensitive hashing (Pagh, "Locality-sensitive hashing without false
negatives", 2016). For a Hamming radius r, each bit position is assigned a non-zero vector of r + 1
bits, and each non-zero vector v defines a mask: the positions whose vector has an odd dot product
with v. For any r vectors, some v has an even dot product with all of them, so two fingerprints
within the radius match under at least one mask.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
)
from xxhash import xxh64_digest

from viewmart.llm.corpus import hint_hash_join, read_corpus, row_key, unique_column_name
from viewmart.operators.counts import union_all
from viewmart.operators.graph import connected_components
from viewmart.operators.skew import (
    materialize_with_hot_keys,
    salted_join,
    with_group_aggregates,
)
from viewmart.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 2_048

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle. Null
    text and text without words get a fingerprint of zero.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), signed=True
    )


@cache
def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return bit masks such that any two values within `radius` match under at least one of them.

    `fixed` holds the bits on which the values are known to agree. Every mask includes those and
    about half of the rest. Odd-weight vectors are assigned first because they split the free bits
    evenly, even when only a few remain.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [
        bit for bit in (*(1 << pos for pos in range(63)), -1 << 63) if not fixed & bit
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        fixed | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def build_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build (source, target) edges between distinct `fingerprint` values.

    The edges give the same connected components as linking every pair within `radius`. Each bucket
    is compared in a single task and emits only a spanning forest. Buckets larger than
    `max_bucket_size` are split again on the bits where their members may still differ. Each level
    halves those bits, so splitting ends after a few levels without losing connectivity.
    """
    if max_bucket_size < 1 << radius:
        raise ValueError(
            f"Buckets of up to {1 << radius} fingerprints cannot be split."
        )

    @arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        refined = [covering_masks(radius, mask) for mask in masks.to_pylist()]
        return pa.array(refined, pa.list_(pa.int64()))

    bucket_cols = ["mask", "kept_bits"]
    is_oversized = col("count") > max_bucket_size
    masks, levels = lit(covering_masks(radius)).cast("array<long>"), []
    while True:
        entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        entries = entries.withColumn(
            "kept_bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        candidate_buckets, metrics = materialize_with_metrics(
            entries.groupBy(*bucket_cols).count().filter("count > 1"),
            crowded=count_if(is_oversized),
        )
        entries = salted_join(entries, candidate_buckets, bucket_cols)
        members = sort_array(collect_set("fingerprint")).alias("members")
        levels.append(
            entries.filter(~is_oversized)
            .groupBy(*bucket_cols)
            .agg(members)
            .select("members")
        )
        if not metrics["crowded"]:
            build_forests = partial(_build_spanning_forests, radius=radius)
            return union_all(levels).mapInArrow(
                build_forests, "source long, target long"
            )
        fingerprints = materialize(
            entries.filter(is_oversized).select("fingerprint", "mask").distinct()
        )
        masks = refine_masks_udf("mask")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for each batch of buckets.

    Each member is compared with those at offsets 1, 2, ..., vectorized across the batch's buckets.
    """
    for batch in batches:
        members = batch[0].flatten().to_numpy()
        sizes = batch[0].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        parent = np.arange(len(fingerprints))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= radius]
            _union_sets(parent, node_ids[matches], node_ids[matches + offset])
        roots = fingerprints[_find_roots(parent, np.arange(len(fingerprints)))]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"source": fingerprints[is_non_root], "target": roots[is_non_root]}
        )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return (fingerprint, leader), where `leader` is the group's smallest key, null ids last."""
    min_key = F.min(struct(isnull("key.doc_id").alias("nameless"), "key")).alias(
        "first"
    )
    vertices = materialize(fingerprints.groupBy("fingerprint").agg(min_key))
    components = connected_components(
        build_spanning_edges(vertices, max_distance, max_bucket_size)
    )
    members = vertices.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    representative = F.min("first")["key"].alias("leader")
    return with_group_aggregates(members, ["component"], representative).select(
        "fingerprint", "leader"
    )


def _compute_doc_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words)
    return docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and empty texts are linked like any other.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and
    empty input returns no rows. `max_bucket_size` only affects performance.
    """
    fingerprints, hot_keys, _ = materialize_with_hot_keys(
        _compute_doc_fingerprints(docs, shingle_words), ["fingerprint"]
    )
    representatives = _find_group_representatives(
        fingerprints, max_distance, max_bucket_size
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"], hot=hot_keys
    ).select("key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash, and then arbitrarily among
    rows that have the same id and hash.
    """
    fingerprints = materialize(_compute_doc_fingerprints(docs, shingle_words))
    representatives = _find_group_representatives(
        fingerprints, max_distance, MAX_BUCKET_SIZE
    ).select(col("leader").alias("key"))
    has_duplicates = col("count") > 1
    key_counts = (
        fingerprints.groupBy("key").count().join(representatives.distinct(), "key")
    )
    retained_keys, metrics = materialize_with_metrics(
        key_counts, repeated=count_if(has_duplicates)
    )
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")

    def select_retained_docs(condition: Column) -> DataFrame:
        keys = retained_keys.filter(condition).select(col("key").alias(key_col))
        return docs.withColumn(key_col, row_key()).join(
            hint_hash_join(keys), key_col, "left_semi"
        )

    deduplicated = select_retained_docs(~has_duplicates)
    if metrics["repeated"]:
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        numbered = select_retained_docs(has_duplicates).withColumn(
            row_number_col, row_number
        )
        deduplicated = deduplicated.union(
            numbered.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.drop(key_col)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
