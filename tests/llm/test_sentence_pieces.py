"""Tests for the streaming tokenizer against the SentencePiece library."""

from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows_equal
from viewmart.llm.piece_model import SentencePieceModel
from viewmart.llm.sentence_pieces import (
    decode_pieces,
    encode_documents,
    encode_pieces,
    piece_round_trip,
)
from viewmart.llm.tokens import tokenizer_path

# Append this and a one-byte enum value to a serialized model to override its model type.
MODEL_TYPE_PREFIX = b"\x12\x02\x18"
# Synthetic fragments that trigger competing merges or are out of vocabulary.
TEXT_FRAGMENTS = [*"aaeinrst .-=\n0é梦🦩", "  ", "     ", "the", "ing", "----", "aaa"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def texts():
    rng = Random(6)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(1_500)
    ]


def test_bpe_token_ids_match_sentencepiece(path, library, texts):
    model = SentencePieceModel(path)
    assert [
        list(model.stream(model.normalize(text))) for text in texts
    ] == library.encode(texts)


def test_unigram_model_finds_highest_scoring_segmentation(tmp_path, library):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        library.serialized_model_proto() + MODEL_TYPE_PREFIX + b"\x01"
    )
    model = SentencePieceModel(str(model_path))
    scores = {
        library.id_to_piece(n): library.get_score(n) for n in range(259, len(library))
    }
    for seed in range(100):
        text, best_scores = model.normalize(random_text(12, seed)), [0.0]
        for end in range(1, len(text) + 1):
            starts = (start for start in range(end) if text[start:end] in scores)
            best_scores.append(
                max(best_scores[start] + scores[text[start:end]] for start in starts)
            )
        ids = list(model.stream(text))
        assert (
            "".join(library.id_to_piece(ids)) == text
            and sum(library.get_score(ids)) == best_scores[-1]
        )


def test_rejects_unsupported_model_type(tmp_path, library):
    (tmp_path / "word.model").write_bytes(
        library.serialized_model_proto() + MODEL_TYPE_PREFIX + b"\x03"
    )
    with pytest.raises(ValueError, match="unigram and BPE"):
        SentencePieceModel(str(tmp_path / "word.model"))


def test_streams_text_without_spaces_with_bounded_lookahead(path, library):
    text = random_text(2_000).replace(" ", "") + "a" * 500
    chars, emitted_length = iter(text), 0
    for piece_id in SentencePieceModel(path).stream(chars):
        assert len(text) - chars.__length_hint__() - emitted_length <= 32
        emitted_length += len(library.id_to_piece(piece_id))
    assert emitted_length == len(text)


def test_sample_corpus_round_trips(spark, corpus_dir, sample_rows, library):
    encoded = [(doc_id, tuple(library.encode(text))) for doc_id, text in sample_rows]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_rows_equal(piece_round_trip(spark, corpus_dir), expected)


def test_edge_cases_round_trip(odd_docs, no_docs, path, library):
    encoded_df = encode_documents(odd_docs, path)
    assert set(encoded_df.columns) == {*odd_docs.columns, "n_tokens", "round_trip"}
    expected = [
        (i, tuple(library.encode(text or "")), text or "") for i, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", decode_pieces(col("ids"), path)), expected
    )
    assert encode_documents(no_docs, path).isEmpty()


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, path):
    encoded_df = encode_documents(documents(spark, [(1, "a▁b"), (2, "a b")]), path)
    decoded = decode_pieces(encode_pieces(col("text"), path), path)
    assert_rows_equal(
        encoded_df.select("round_trip", decoded), [(False, "a b"), (True, "a b")]
    )


def test_decodes_null_special_and_invalid_ids(spark, path, library):
    word_id, byte_id = library.piece_to_id(["▁the", "<0xFF>"])
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [word_id, byte_id],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    expected = ["", "", "the", "the" + " ⁇ " * 3, "the�"]
    assert_rows_equal(
        df.select(decode_pieces(col("ids"), path)), [(text,) for text in expected]
    )
