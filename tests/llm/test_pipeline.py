"""End-to-end tests for the corpus pipeline. The email address in the test data is fake."""

import pyarrow.parquet as pq
from pyspark.sql.functions import crc32, lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewmart.llm.__main__ import main
from viewmart.llm.packing import pack_documents, load_word_vocabulary
from viewmart.sources.datasets import table_path
from viewmart.workspace import materialize

LONG_TEXT = random_text(3_000, 20)
INPUT_ROWS = [
    *((n, f"{random_text(90, n)}\nFollow us", "chatty") for n in range(10, 16)),
    (20, LONG_TEXT),
    (21, LONG_TEXT.replace(" ", "  ") + " indeed"),
    (22, f"{random_text(60, 22)} ann@mail.example.org"),
    (23, "buy it now " * 40),
]
EXPECTED_ROWS = [
    *((n, random_text(90, n)) for n in range(10, 16)),
    (20, LONG_TEXT),
    (22, f"{random_text(60, 22)} [EMAIL]"),
]


def test_applies_every_stage(spark, tmp_path):
    pq.write_table(
        documents(spark, INPUT_ROWS).toArrow(), table_path(str(tmp_path), "documents")
    )
    expected_df = pack_documents(
        documents(spark, EXPECTED_ROWS), load_word_vocabulary()
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)), expected_df.select("*", crc32("ids"))
    )


def test_stages_preserve_schema_for_edge_cases(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *INPUT_ROWS]).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs = input_df = with_conflicting_columns(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
    expected_edge_cases = {
        (i, text)
        for i, text in EDGE_CASE_ROWS
        if i != 5 and len((text or "").split()) >= 50
    }
    expected = [
        (i, text, len(text)) for i, text in [*expected_edge_cases, *EXPECTED_ROWS]
    ]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark, tmp_path, no_docs):
    pq.write_table(no_docs.toArrow(), table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_all_rows(spark, tmp_path, corpus_dir, sample_rows):
    main(["piece_round_trip", corpus_dir, str(tmp_path / "ids")])
    assert spark.read.parquet(str(tmp_path / "ids")).count() == len(sample_rows)
