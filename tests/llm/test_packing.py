"""Tests that packing preserves every token, wastes little capacity and balances attention cost."""

from collections import Counter, defaultdict
from math import ceil
from random import Random
from statistics import pstdev
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_rows_equal, collect_records, collect_tuples
from viewmart.llm import packing
from viewmart.llm.packing import (
    assemble_sequences,
    balance_sequences,
    pack_documents,
    load_word_vocabulary,
)


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def cost(lengths, attention_tokens=16) -> float:
    return sum(length + length**2 / attention_tokens for length in lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_heap_based_balancing_matches_linear_scan(lengths):
    sequences = [[] for _ in range(ceil(sum(lengths) / 16))]
    expected = []
    pending = [(length, piece, 0) for piece, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda item: (-item[0], item[1]))
        length, piece, start = pending.pop(0)
        candidates = [
            (max(sum(s) + length - 16, 0), cost(s), n) for n, s in enumerate(sequences)
        ]
        overflow, _, sequence_id = min(candidates)
        expected.append(
            (piece, start, length - overflow, sequence_id, sum(sequences[sequence_id]))
        )
        sequences[sequence_id].append(length - overflow)
        pending += [(overflow, piece, start + length - overflow)] * bool(overflow)
    assert balance_sequences(lengths, 16, 16) == sorted(expected)


def test_cost_stddev_is_less_than_half_of_first_fit():
    rng = Random(3)
    lengths = [min(1 + int(rng.expovariate(1 / 150)), 900) for _ in range(3_000)]
    balanced = defaultdict(list)
    first_fit = [[] for _ in lengths]
    for _, _, length, sequence_id, _ in balance_sequences(lengths, 2_048, 16):
        balanced[sequence_id].append(length)
    for length in sorted(lengths, reverse=True):
        next(s for s in first_fit if sum(s) + length <= 2_048).append(length)
    assert (
        pstdev(map(cost, balanced.values()))
        < pstdev(cost(s) for s in first_fit if s) / 2
    )


def test_packs_sample_corpus_losslessly_into_fewest_sequences(
    spark, corpus_dir, sample_rows
):
    pieces = collect_records(packing.packed_pieces(spark, corpus_dir))
    token_counts = Counter()
    tokens_by_doc = dict(
        zip(dict(sample_rows), reference_token_ids(text for _, text in sample_rows))
    )
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens, start = tokens_by_doc[piece["doc_id"]], token_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(tokens))
        assert piece["ids_crc32"] == crc32(
            np.array(tokens[start:][: piece["length"]], "<u4")
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2_048 and len(lengths) == ceil(sum(lengths) / 2_048)


def test_packs_edge_cases_across_pools_regardless_of_partitioning(spark, odd_docs):
    options = {"capacity": 64, "pool_bytes": 20_000}
    packed_df = pack_documents(odd_docs, load_word_vocabulary(), **options)
    pieces = collect_records(packed_df)
    actual = Counter(
        (piece["doc_id"], pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected = zip(
        EDGE_CASE_ROWS, reference_token_ids(text for _, text in EDGE_CASE_ROWS)
    )
    assert actual == Counter(
        (row[0], *entry) for row, ids in expected for entry in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 64 and sum(lengths) > 0.99 * 64 * len(lengths)
    assert_rows_equal(
        pack_documents(
            documents(spark, EDGE_CASE_ROWS, 1), load_word_vocabulary(), **options
        ),
        packed_df,
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    for text, padding in (("a b c", []), ("a b", [7] * 5)):
        packed_df = pack_documents(
            documents(spark, [(1, text)]), load_word_vocabulary(), capacity=8
        )
        ((ids,),) = collect_tuples(
            assemble_sequences(packed_df, capacity=8, pad_id=7).select("ids")
        )
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == reference_token_ids([text])[0] + padding
        )


def test_empty_input(no_docs):
    assert pack_documents(no_docs, load_word_vocabulary()).isEmpty()
