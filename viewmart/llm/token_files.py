"""Read and write a corpus as compressed token ids, sorted by document id.

The files are Parquet with one row per block, so Spark can commit them on any file system and split
them for reading. Documents never span blocks. Each row holds the `block` (see `range_coder`), its
`doc_ids` and `lengths`, and its position: the partition that wrote it (`part`), the token offset
within that partition (`start`) and `n_tokens`.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from viewmart.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    rebatch,
)
from viewmart.llm.corpus import read_corpus, text_or_empty
from viewmart.llm.range_coder import CorruptBlockError, decode_block, encode_block
from viewmart.llm.tokens import Vocabulary, token_counts, tokenizer_path
from viewmart.workspace import new_output_path

BLOCK_TOKENS = 1 << 22

_BLOCK_FIELDS = "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
# Each row is megabytes of compressed data, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenize all documents and write their token ids to a new directory, sorted by `doc_id`.

    Null or empty text is written as just the end-of-document id. A block ends with the document
    that brings it to `block_tokens`, regardless of that document's length. Null document ids sort
    first, ties are broken by text hash, and duplicate rows are all written. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for block_docs in rebatch(
            vocabulary.tokenized(batches), token_counts, block_tokens
        ):
            ids = to_byte_buffers(block_docs["ids"])[0].view(vocabulary.id_type)
            list_offsets = [0, block_docs.num_rows]
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, block_docs["doc_id"]
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, block_docs["length"]
                    ),
                    "block": [encode_block(ids, vocabulary.size)],
                }
            )
            start += len(ids)

    sort_keys = "doc_id", xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.mapInArrow(encode_blocks, _BLOCK_FIELDS).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for each document. A corrupt block fails the read.

    `start` is the document's global token offset, and `ids` holds little-endian uint32 values.
    Blocks are never shuffled; read tasks only need one starting offset per written partition.
    """
    blocks = spark.read.schema(_BLOCK_FIELDS).parquet(path)
    partition_totals = dict(sorted(blocks.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode_block(row["block"].as_py())
            lengths = row["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The documents' lengths do not add up to their block's."
                )
            starts = (
                partition_offsets[row["part"].as_py()]
                + row["start"].as_py()
                + offsets[:-1]
            )
            columns = [
                row["doc_ids"].values,
                starts,
                lengths,
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = new_output_path(spark, "tokens")
    vocabulary = Vocabulary(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(read_corpus(spark, data_dir), path, vocabulary)
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
