"""Append to, deduplicate and compact the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, struct, when

from viewmart.catalog import job
from viewmart.functions.times import utc_date
from viewmart.operators.events import drop_null_keys, extract_archive_views
from viewmart.operators.ranking import dedup_by_key
from viewmart.operators.star import fact_views
from viewmart.plans.copies import clone_stored_warehouse
from viewmart.schemas import FACT_FIELDS, FACT_TABLE
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_table


def append_new_facts(views: DataFrame, facts: Table) -> DataFrame:
    """Append views whose `_id` is not in the table, regardless of age, and return the new facts.

    Views with a null `_id` are skipped, because a rerun could not detect them as already loaded.
    """
    stored_ids = facts.read().select("_id").distinct()
    new_views = drop_null_keys(views, ["_id"]).join(stored_ids, "_id", "left_anti")
    return facts.append(fact_views(new_views))


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the earliest loaded fact per `_id`. Where `_id` is null, drop only exact duplicates."""
    fallback_key = when(col("_id").isNull(), struct(*FACT_FIELDS))
    tiebreakers = [name for name in facts.columns if name not in ("_id", "inserted_at")]
    order = [asc_nulls_last(name) for name in ("inserted_at", *tiebreakers)]
    return dedup_by_key(facts, ["_id", fallback_key], order)


def compact(facts: Table) -> None:
    """Rewrite the fact table, deduplicated and partitioned by UTC event date."""
    facts.rewrite(
        lambda df: deduplicate_facts(df).withColumn("date", utc_date()), by_date=True
    )


@job
def fact_views_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's views to the stored facts, and return the full table."""
    facts = clone_stored_warehouse(spark, data_dir, FACT_TABLE).facts
    facts.append(
        fact_views(extract_archive_views(read_table(spark, data_dir, "event_archive")))
    )
    return facts.read().select(*FACT_FIELDS)


@job
def fact_append_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing facts from the archive, and return the appended rows."""
    facts = clone_stored_warehouse(spark, data_dir, FACT_TABLE).facts
    views = extract_archive_views(read_table(spark, data_dir, "event_archive"))
    return append_new_facts(views, facts).select(*FACT_FIELDS)


@job
def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored facts into date partitions, removing duplicates caused by replays."""
    facts = clone_stored_warehouse(spark, data_dir, FACT_TABLE).facts
    compact(facts)
    return facts.read_with_date(utc_date()).select(*FACT_FIELDS, "date")
