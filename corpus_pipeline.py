"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are materialized to shared storage, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from viewmart.llm.corpus import configure_local_worker_path, read_corpus
from viewmart.llm.line_frequency import filter_by_quality
from viewmart.llm.packing import pack_documents, load_word_vocabulary
from viewmart.llm.personal_data import mask_personal_data
from viewmart.llm.simhash import drop_near_duplicates
from viewmart.workspace import materialize, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines per source; drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts are dropped. Duplicate rows get the same result; other columns pass through.
    """
    configure_local_worker_path(spark)
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Identical rows are deduplicated, and a null id is kept only if its group has no non-null id.
    """
    configure_local_worker_path(spark)
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII), preserving all rows and columns. Text without PII is unchanged."""
    configure_local_worker_path(spark)
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack it into 2048-token sequences."""
    configure_local_worker_path(spark)
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed pieces of `<sf_dir>/documents.parquet`. Empty input gives empty output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
