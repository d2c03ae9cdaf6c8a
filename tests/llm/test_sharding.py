"""Tests for sharding against naive best-fit-decreasing bin packing."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, octet_length

from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import assert_rows_equal, collect_records, collect_tuples
from tests.support.tables import make_df
from viewmart.llm.best_fit import best_fit_decreasing, find_balanced_capacity
from viewmart.llm.sharding import assign_shards, document_shards, write_shards


def naive_best_fit(sizes, capacity) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidates := [items for items in bins if sum(items) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def assert_contiguous_positions(sharded_df) -> None:
    positions = collect_tuples(sharded_df.select("shard", "slot"))
    row_counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in range(len(row_counts)) for n in range(row_counts[shard])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 60), st.integers(1, 9))
def test_batched_best_fit_matches_naive_implementation(sizes, capacity, num_bins):
    sizes_by_shard = defaultdict(list)
    for size, first, last, shard in best_fit_decreasing(Counter(sizes), capacity):
        sizes_by_shard[shard] += [size] * (last - first + 1)
    assert [
        sizes_by_shard[shard] for shard in range(len(sizes_by_shard))
    ] == naive_best_fit(sizes, capacity)
    assert (
        len(naive_best_fit(sizes, find_balanced_capacity(Counter(sizes), num_bins)))
        <= num_bins
    )


def test_packs_groups_into_fixed_capacity_shards(spark, tmp_path):
    rng = Random(2)
    rows = [
        (n, -1 if n % 3 == 0 else n // 2, rng.choice((1, 1, 1, 7, 30)))
        for n in range(2_400)
    ]
    df = make_df(spark, "doc_id bigint, family bigint, bytes bigint", rows)
    sharded_df = assign_shards(df, col("family"), col("bytes"), capacity=700)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))

    groups = collect_tuples(written_df.groupBy("shard", "family").sum("bytes"))
    assert len(groups) == len({family for _, family, _ in rows})
    expected = naive_best_fit([size for *_, size in groups], 700)
    assert sorted((shard, size) for shard, _, size in groups) == sorted(
        (shard, size) for shard, sizes in enumerate(expected) for size in sizes
    )
    assert_contiguous_positions(written_df)


def test_sample_corpus_shards_are_balanced(spark, corpus_dir, sample_rows):
    rows = collect_records(document_shards(spark, corpus_dir))
    shard_sizes = Counter()
    texts_by_shard = defaultdict(set)
    texts = {doc_id: text.encode() for doc_id, text in sample_rows}
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, crc32(text))
        shard_sizes[row["shard"]] += row["size"]
        texts_by_shard[row["shard"]].add(text)
    assert sorted(shard_sizes) == list(range(24))
    assert sum(map(len, texts_by_shard.values())) == len(set(texts.values()))
    multi_group_sizes = [
        size for shard, size in shard_sizes.items() if len(texts_by_shard[shard]) > 1
    ]
    assert max(multi_group_sizes) < 1.1 * min(multi_group_sizes)


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    sharded_df = assign_shards(odd_docs, col("text"), octet_length("text"), shards=3)
    assert sharded_df.columns[:-2] == [
        c for c in odd_docs.columns if c not in ("shard", "Slot")
    ]
    assert_rows_equal(sharded_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert len(set(collect_tuples(sharded_df.select("text", "shard")))) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert_contiguous_positions(sharded_df)


def test_accepts_empty_input_and_requires_capacity_or_shard_count(no_docs):
    assert assign_shards(no_docs, col("text"), lit(1), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_docs, col("text"), lit(1))
