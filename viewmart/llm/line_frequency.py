"""Quality filtering: remove per-host boilerplate lines and documents with too little content.

Menus, notices and licence lines recur across a host's documents. Lines are normalised and hashed,
so detection shuffles hashes rather than text. Exact duplicates count as one document, which
prevents a widely copied article from being classified as boilerplate.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from viewmart.llm.corpus import (
    WHITESPACE_CHARS,
    quoted,
    read_corpus,
    row_key,
    unique_column_name,
    join_findings,
    with_text,
)
from viewmart.operators.skew import materialize_with_hot_keys, salted_join
from viewmart.workspace import materialize

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks with fewer than `min_words`, or with over `max_repeat_percent`
    of its words in repeated trigrams. A line is boilerplate if its document frequency within a host
    exceeds both the count `max_line_documents` and the fraction `max_line_share`. A document is
    also rejected if boilerplate accounts for more than `max_removed_percent` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50
    host_column: str = "source"


def text_metrics(text: Column) -> Column:
    """Compute a struct of `METRICS` for a text column. All metrics are 0 for null text.

    They count words, code points in words, symbols, non-blank lines that duplicate an earlier line,
    and words in repeated trigrams.
    """

    @arrow_udf(", ".join(f"{name} long" for name in METRICS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([(name, pa.int64()) for name in METRICS])
        return pa.array(
            [_compute_metrics(text.as_py() or b"") for text in texts], result_type
        )

    # Mark the UDF nondeterministic so filter pushdown does not evaluate it again for each text.
    return metrics_udf.asNondeterministic()(text.cast("binary"))


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = (
        [i for i, gram in enumerate(trigrams) if counts[gram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )


def normalised(line: Column) -> Column:
    """Lowercase and trim a line, collapse whitespace and replace each run of digits with 0."""
    collapsed = regexp_replace(line, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    return regexp_replace(lower(trim(collapsed)), "[0-9]+", "0")


def _boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return (key, lines, words): each affected row's boilerplate line numbers and word count."""
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    exploded = docs.select(
        row_key(rules.host_column).alias("key"),
        xxhash64(rules.host_column).alias("host"),
        xxhash64("text").alias("content"),
        split("text", "\n").alias("lines"),
    ).select("key", "host", "content", posexplode(transform("lines", normalised)))
    hashed = (
        exploded.toDF("key", "host", "content", "number", "line")
        .filter(col("line") != "")
        .withColumns({"words": n_spaces + 1, "line": xxhash64("line")})
    )
    lines, hot_keys, _ = materialize_with_hot_keys(hashed, ["host", "line"])

    doc_count = count_distinct("content")
    recurring = lines.groupBy("host", "line").agg(doc_count.alias("with_line"))
    recurring = materialize(
        recurring.filter(col("with_line") > rules.max_line_documents)
    )
    frequent = (
        salted_join(
            recurring, lines.groupBy("host").agg(doc_count.alias("in_host")), ["host"]
        )
        .filter(col("with_line") > rules.max_line_share * col("in_host"))
        .select("host", "line")
    )
    boilerplate = salted_join(lines, frequent, ["host", "line"], "left_semi", hot_keys)
    entries = collect_set(struct("number", "words"))
    n_words = aggregate(
        entries, lit(0).cast("long"), lambda total, line: total + line["words"]
    )
    return boilerplate.groupBy("key").agg(
        entries["number"].alias("lines"), n_words.alias("words")
    )


def _build_quality_columns(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    """Build the output columns of `assess_quality` from a row's metrics and boilerplate."""
    n_words = metrics["n_words"]
    n_removed = zeroifnull("found.words")
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    has_excess_boilerplate = 100 * n_removed > rules.max_removed_percent * n_words

    def remove_boilerplate(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), "found.lines")
        return array_join(transform(indices, lambda index: get(lines, index)), "\n")

    cleaned = transform(array(split("doc.text", "\n")), remove_boilerplate)[0]
    return {
        **{name: metrics[name] for name in METRICS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~has_excess_boilerplate,
        "n_removed_lines": zeroifnull(array_size("found.lines")).cast("long"),
        "n_removed_words": n_removed,
        "clean_text": when(n_removed > 0, cleaned).otherwise(col("doc.text")),
    }


def _with_quality_columns(
    docs: DataFrame, rules: QualityRules, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Add all quality columns, or only those in `aliases` under their mapped names."""
    metrics_col = unique_column_name(docs, "measures")
    columns = _build_quality_columns(col(f"doc.{metrics_col}"), rules)
    if aliases:
        columns = {new: columns[old] for old, new in aliases.items()}
    with_metrics = docs.withColumn(metrics_col, text_metrics(col("text")))
    key = row_key(rules.host_column)
    return join_findings(with_metrics, key, _boilerplate(docs, rules), **columns).drop(
        metrics_col
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the `METRICS`, base_failed, kept, n_removed_lines, n_removed_words and clean_text.

    Null and empty texts have no words and fail; long texts are not truncated. Blank lines are never
    removed. Null hosts form their own group. A value equal to its threshold passes. Each input row
    is returned once, even with a null or duplicate id. New columns replace existing ones of the
    same name and all others are preserved. Empty input produces empty output.
    """
    return _with_quality_columns(docs, rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `assess_quality`, with the input columns and boilerplate removed."""
    aliases = {name: unique_column_name(docs, name) for name in ("kept", "clean_text")}
    valid_docs = _with_quality_columns(docs, rules, aliases).filter(
        col(aliases["kept"])
    )
    return with_text(valid_docs, col(aliases["clean_text"])).select(
        *map(quoted, docs.columns)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, boilerplate counts and quality filter result."""
    assessed = assess_quality(read_corpus(spark, data_dir))
    return assessed.select(
        "doc_id", *METRICS, "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )
