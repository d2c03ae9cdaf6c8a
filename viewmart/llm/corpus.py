"""Shared helpers for corpus operators: table loading, word delimiters and row keys.

A document table requires `doc_id` and `text` columns. Both may contain nulls and duplicates.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

import viewmart
from viewmart.sources.datasets import table_path

# Word delimiters for use in a regex character class. These match the ones `bytes.split` uses.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a dataset's `documents` or `pages` table."""
    configure_local_worker_path(spark)
    return spark.read.parquet(table_path(data_dir, name))


def configure_local_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH in local mode, so it need not be installed.

    On a cluster, install it or ship it with `--py-files`.
    """
    sc = spark.sparkContext
    import_root = str(Path(viewmart.__file__).resolve().parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, import_root])
        )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids.

    Including the id spreads duplicate texts across tasks. Any `extra_columns` are included in
    the hash.
    """
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text", *extra_columns).alias("digest")
    )


def join_findings(
    docs: DataFrame, key: Column, findings: DataFrame, **columns: Column
) -> DataFrame:
    """Left-join `findings` to the documents on `key` and add the derived `columns`.

    Expressions refer to the two sides as `doc.<name>` and `found.<name>`, so document columns may
    have any name. New columns replace existing ones of the same name. `found.<name>` is null for
    unmatched documents. Columns that the caller later drops are pruned before the shuffle.
    """
    key_name = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_name, key).alias("doc")
    join_condition = col(f"doc.{key_name}") == col("found.key")
    joined = keyed.join(hint_hash_join(findings).alias("found"), join_condition, "left")
    passthrough = (
        col(f"doc.{quoted(name)}")
        for name in docs.columns
        if name.lower() not in columns
    )
    return joined.select(
        *passthrough, *(column.alias(name) for name, column in columns.items())
    )


def hint_hash_join(findings: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting text. Use on narrow tables, max one row per doc."""
    return findings.hint("shuffle_hash")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
