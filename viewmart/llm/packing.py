"""Pack documents into training sequences with balanced compute cost.

Attention is masked per document, so a piece of n tokens costs n + n^2 / `attention_tokens`. Equally
full sequences can therefore differ widely in cost, and the slowest one delays each training step.

Documents are split into pieces of at most one sequence and hash-partitioned into pools of a few
megabytes, each a random sample of the corpus. Within a pool, pieces are assigned longest first to
the lowest-cost sequence with enough space. Token ids are shuffled once, and the result does not
depend on the input partitioning.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewmart.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    rebatch,
)
from viewmart.llm.corpus import read_corpus, text_or_empty
from viewmart.llm.tokens import Vocabulary, token_counts, tokenizer_path

CAPACITY = 2_048
# The length at which attention costs as much as the other layers: six times the hidden size.
ATTENTION_TOKENS = 6 * 1_024
POOL_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ROW_BYTES = 8
_MAX_BATCH_TOKENS = 1 << 24


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    attention_tokens: float = ATTENTION_TOKENS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return a row per packed piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    `ids` holds little-endian uint32 token ids; `start` is their position in the document and
    `offset` their position in the sequence. Each pool uses the minimum number of sequences, so its
    padding totals less than one sequence. Sequence ids are unique but not consecutive.

    A null or empty text yields only the end token, and a long text is spread across pools. Rows
    with null or duplicate ids are all packed. Length ties are broken by id and start, and cost ties
    by lowest sequence id. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0]
    pool = pmod(
        xxhash64("doc_id", "start", "ids"), ceil((total_bytes or 1) / pool_bytes)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.tokenized(batches):
            yield _split_documents(batch, capacity, vocabulary.id_type)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_sequence_id = key[0].as_py() << 32
        for pieces in rebatch(batches, token_counts, _MAX_BATCH_TOKENS):
            pieces = pieces.sort_by(
                [(name, "ascending") for name in ("doc_id", "start", "ids")]
            )
            assignments = np.array(
                balance_sequences(
                    token_counts(pieces).tolist(), capacity, attention_tokens
                )
            )
            yield _build_packed_batch(
                pieces, assignments, first_sequence_id, vocabulary.id_type
            )
            first_sequence_id += ceil(token_counts(pieces).sum() / capacity)

    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("pool", pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def _split_documents(
    docs: pa.RecordBatch, capacity: int, id_type: np.dtype
) -> pa.RecordBatch:
    doc_tokens = token_counts(docs)
    piece_counts = -(-doc_tokens // capacity)
    row = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    starts = (np.arange(len(row)) - lengths_to_offsets(piece_counts)[row]) * capacity
    lengths = np.minimum(doc_tokens[row] - starts, capacity)
    ids = to_binary_array(
        to_byte_buffers(docs["ids"])[0].view(id_type), lengths_to_offsets(lengths)
    )
    columns = [docs["doc_id"].take(row), starts, lengths, doc_tokens[row], ids]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def balance_sequences(
    lengths: list[int], capacity: int, attention_tokens: float
) -> list[tuple[int, ...]]:
    """Return sorted (piece, start within piece, length, sequence, offset) assignments.

    Sequences without space for the current piece are held in a second heap until a shorter piece
    fits. A piece that fits nowhere fills the emptiest sequence, and its remainder is requeued.
    """
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapify(pending)
    cost_heap = [
        (0.0, sequence, capacity) for sequence in range(ceil(sum(lengths) / capacity))
    ]
    deferred, assignments = [], []
    while pending:
        neg_length, piece, start = heappop(pending)
        length = -neg_length
        while deferred and -deferred[0][0] >= length:
            heappush(cost_heap, heappop(deferred)[1])
        while cost_heap and cost_heap[0][2] < length:
            heappush(deferred, (-cost_heap[0][2], heappop(cost_heap)))
        cost, sequence, space = (
            heappop(cost_heap) if cost_heap else heappop(deferred)[1]
        )
        if space < length:
            heappush(pending, (space - length, piece, start + space))
            length = space
        assignments.append((piece, start, length, sequence, capacity - space))
        heappush(
            cost_heap,
            (cost + length + length**2 / attention_tokens, sequence, space - length),
        )
    return sorted(assignments)


def _build_packed_batch(
    pieces: pa.RecordBatch,
    assignments: np.ndarray,
    first_sequence_id: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    row, relative_starts, lengths, sequences, offsets = assignments.T
    ids = to_byte_buffers(pieces["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(row),
            "start": pieces["start"].to_numpy()[row] + relative_starts,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(row),
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            "sequence_id": first_sequence_id + sequences,
            "offset": offsets,
        }
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return a row per sequence: sequence_id, doc_ids, lengths and the concatenated `ids`.

    Each sequence is padded to `capacity`, unless its length is already a power of two.
    """
    ordered = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate(ordered["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        ordered["doc_id"].alias("doc_ids"),
        ordered["length"].alias("lengths"),
        when(bit_count(F.sum("length")) == 1, token_ids).otherwise(padded).alias("ids"),
    )


def load_word_vocabulary() -> Vocabulary:
    """Load the uncased word-level vocabulary, with id 1 as the end-of-document token."""
    return Vocabulary(tokenizer_path("word_bpe_49k.json"), end_id=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and report each piece's position and checksum."""
    pieces = pack_documents(read_corpus(spark, data_dir), load_word_vocabulary())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
