"""Tests for the quality rules against the reference SQL and at their thresholds."""

import duckdb
import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows_equal, collect_records
from viewmart.catalog import load_reference_sql
from viewmart.llm.line_frequency import (
    METRICS,
    QualityRules,
    document_quality,
    assess_quality,
    filter_by_quality,
)
from viewmart.sources.datasets import table_path


def run_reference_sql(table):
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return conn.sql(load_reference_sql(document_quality)).to_arrow_table()


def test_sample_corpus_matches_reference_sql(spark, shop_dir):
    expected = run_reference_sql(pq.read_table(table_path(shop_dir, "documents")))
    assert any(expected["n_removed_lines"].to_pylist())
    assert_rows_equal(document_quality(spark, shop_dir), expected)


def test_edge_cases_match_reference_sql(spark, odd_docs):
    expected = run_reference_sql(documents(spark, EDGE_CASE_ROWS).toArrow())
    assert_rows_equal(assess_quality(odd_docs).select(expected.column_names), expected)


def test_metrics_and_thresholds_match_hand_computed_values(spark):
    def make_distinct_words(count, prefix):
        return " ".join(prefix + "x" * n for n in range(count))

    texts = [
        "a b c #é\n\n \na b c #é\n \na  b",
        make_distinct_words(49, "a"),
        make_distinct_words(50, "b"),
        "z " * 25 + make_distinct_words(25, "c"),
        "z " * 26 + make_distinct_words(25, "d"),
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)))
    rows = sorted(collect_records(quality_df), key=lambda row: row["doc_id"])
    assert [rows[0][name] for name in METRICS] == [10, 12, 2, 1, 10]
    assert [row["kept"] for row in rows] == [False, False, True, True, False]


def test_removes_boilerplate_by_distinct_document_frequency_per_host(spark):
    boilerplate = random_text(39, 99)
    rules = QualityRules(max_line_documents=2, max_line_share=0.3)
    bodies = [
        random_text(num_words, num_words) for num_words in (39, 40, 41, *range(60, 74))
    ]
    variants = [
        f"{boilerplate} 1",
        f" {boilerplate.capitalize()}\t 2024\r",
        f"{boilerplate}  33",
    ]
    frequent = [(n, f"{variants[n]}\n\n{bodies[n]}", None) for n in range(3)]
    rare = [(n, f"{bodies[n]}\n{variants[0]}", "two documents") for n in (3, 4)]
    duplicates = [(n, f"{bodies[5]}\n{variants[0]}", "copies") for n in range(20, 25)]
    low_share = [
        (n, bodies[n] + f"\n{variants[0]}" * (n < 9), "large") for n in range(6, 17)
    ]
    filtered_df = filter_by_quality(
        documents(spark, frequent + rare + duplicates + low_share), rules
    )
    assert_rows_equal(
        filtered_df,
        [(n, f"\n{bodies[n]}", None) for n in (1, 2)] + rare + duplicates + low_share,
    )


def test_empty_input(no_docs):
    assert assess_quality(no_docs).isEmpty()
