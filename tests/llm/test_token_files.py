"""Token files round-trip losslessly, and corrupt blocks are detected."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import assert_rows_equal, collect_tuples
from viewmart.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from viewmart.llm.token_files import (
    read_token_files,
    token_file_index,
    write_token_files,
)
from viewmart.llm.tokens import Vocabulary, tokenizer_path
from viewmart.workspace import session_defaults


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path("byte_bpe_50k.json"), end_id=2)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: np.array(tokenizer.encode(text or "").ids + [2], "<u4")


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 4), max_size=200))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, int), 5)).tolist() == ids


@pytest.mark.parametrize("size", [1, 256, 65_536, MAX_VOCABULARY])
def test_random_ids_round_trip_across_multiple_lanes(size):
    ids = np.random.default_rng(size).integers(0, size, 200_003)
    assert (decode_block(encode_block(ids, size)) == ids).all()


def test_each_context_order_improves_compression():
    def bits_per_id(ids) -> float:
        return 8 * len(encode_block(np.ravel(ids), 1_024)) / np.size(ids)

    first, second = np.random.default_rng(0).integers(0, 16, (2, 100_000))
    assert bits_per_id(first) < 4.3
    assert bits_per_id(np.column_stack([first, first + 16])) < 3
    assert (
        bits_per_id(np.column_stack([first, second + 16, (first + second) % 16 + 32]))
        < 4.2
    )


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(40) % 7, 7)
    # Deliberately corrupt the block by flipping one bit at each byte position.
    flipped = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([7]), 7)


def test_sample_corpus_index_matches_reference(spark, corpus_dir, sample_rows, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        expected.append((doc_id, start, len(ids := ids_of(text)), crc32(ids)))
        start += len(ids)
    assert_rows_equal(token_file_index(spark, corpus_dir), expected)


def test_edge_cases_round_trip_across_files_and_blocks(
    spark, tmp_path, odd_docs, vocabulary, ids_of
):
    path = str(tmp_path / "tokens")
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(odd_docs, path, vocabulary, block_tokens=100)
    parts = collect_tuples(spark.read.parquet(path).select("part"))
    assert len(parts) > len(set(parts)) > 1

    tokens_df = read_token_files(spark, path)
    assert_rows_equal(
        tokens_df.select("doc_id", "ids"),
        [(i, ids_of(t).tobytes()) for i, t in EDGE_CASE_ROWS],
    )
    starts, lengths, doc_ids = zip(
        *sorted(collect_tuples(tokens_df.select("start", "n_tokens", "doc_id")))
    )
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert list(doc_ids) == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]


def test_empty_input(spark, tmp_path, no_docs, vocabulary):
    write_token_files(no_docs, str(tmp_path / "tokens"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
