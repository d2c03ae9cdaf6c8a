"""SentencePiece encoding and decoding of text columns. See `piece_model` for the search algorithm.

Both run row by row without a shuffle. Every executor must have the model file at the given path.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from viewmart.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from viewmart.llm.corpus import read_corpus
from viewmart.llm.piece_model import SentencePieceModel
from viewmart.llm.segments import ID_LIST_TYPE, SegmentEncoder
from viewmart.llm.tokens import tokenizer_path

_CHUNK_BYTES = 4 << 20
_CHUNK_TOKENS = 1 << 18


@cache
def _load_model(path: str) -> tuple[SentencePieceModel, SegmentEncoder]:
    """Load the model and build an encoder that splits between byte pairs that no piece spans.

    All search paths converge at those boundaries, so each segment can be encoded independently.
    """
    model = SentencePieceModel(path)
    is_boundary = ~model.spanned_pairs().ravel()
    return model, SegmentEncoder(
        cuts=lambda data: is_boundary[data[:-1].astype(np.uint16) << 8 | data[1:]],
        encode=lambda segments: [list(model.stream(segment)) for segment in segments],
    )


def _encode(texts: pa.Array, model_path: str) -> pa.ListArray:
    (model, encoder), encoded_chunks = _load_model(model_path), [
        pa.array([], ID_LIST_TYPE)
    ]
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        normalized = [model.normalize(text or b"") for text in texts[chunk].to_pylist()]
        ids = encoder(pa.array(normalized, pa.binary()))
        encoded_chunks.append(_collapse_unknown_runs(ids, model.unknown_id))
    return pa.concat_arrays(encoded_chunks)


def _collapse_unknown_runs(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids into one, as SentencePiece does without byte fallback."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    repeats = np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1
    repeats = np.setdiff1d(repeats, offsets)
    new_offsets = (offsets - np.searchsorted(repeats, offsets)).astype(np.int32)
    return (
        pa.ListArray.from_arrays(new_offsets, np.delete(ids, repeats))
        if len(repeats)
        else id_lists
    )


def _decode(id_lists: pa.ListArray, model_path: str) -> pa.Array:
    model, _ = _load_model(model_path)
    surfaces = pa.array(model.surfaces, pa.binary())
    texts = [pa.array([], pa.string())]
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    prefix = b" " if model.adds_space else b""
    for chunk in chunk_by_size(lengths, _CHUNK_TOKENS):
        flat_ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, model.unknown_id
        )
        data, offsets = to_byte_buffers(surfaces.take(valid_ids))
        joined = to_binary_array(
            data, offsets[lengths_to_offsets(lengths[chunk])]
        ).to_pylist()
        texts.append(
            pa.array([t.removeprefix(prefix).decode(errors="replace") for t in joined])
        )
    return pa.concat_arrays(texts)


def encode_pieces(text: Column, model_path: str) -> Column:
    """Encode text of any length as an array of token ids, which is empty for null or empty text."""

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _encode(texts, model_path)

    return encode_udf(text.cast("binary"))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids are skipped. Null and out-of-vocabulary ids are treated as unknown, and invalid
    UTF-8 bytes become U+FFFD. The model's whitespace marker, U+2581, decodes to a space.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, model_path)

    return decode_udf(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `ids`, `n_tokens` and `round_trip` (whether decoding the ids reproduces the text).

    Rows are encoded independently, regardless of id, and null text is treated as empty. Existing
    columns with these names are replaced and all others are preserved. Empty input returns no rows.
    """

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_verify_udf(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model_path)
        is_lossless = pc.equal(
            _decode(ids, model_path).cast(texts.type), texts.fill_null(b"")
        )
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

    result = encode_and_verify_udf(col("text").cast("binary"))
    token_count = size(result["ids"]).cast("long")
    return docs.withColumns(
        {
            "ids": result["ids"],
            "n_tokens": token_count,
            "round_trip": result["round_trip"],
        }
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir), tokenizer_path("piece_bpe_32k.model")
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")
