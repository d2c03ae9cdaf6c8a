"""Consistency and completeness audits of the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import HOUR, timestamp_to_utc_date
from viewmart.operators.counts import union_all
from viewmart.operators.events import drop_null_keys, filter_collection
from viewmart.operators.ordered import find_gaps
from viewmart.operators.star import with_time_key
from viewmart.schemas import DIMENSION_KEYS, FACT_TABLE
from viewmart.sources.datasets import read_stored_star, read_table

_MICROS_PER_SECOND = 1_000_000


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count facts with null, matched or orphaned keys, and unreferenced rows, per dimension."""
    facts = with_time_key(tables[FACT_TABLE])
    return union_all(
        _check_dimension_integrity(name, facts, tables[name], keys)
        for name, keys in DIMENSION_KEYS.items()
    )


def _check_dimension_integrity(
    name: str, facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_usage = (
        facts.select(*keys, lit(False).alias("stored"))
        .unionByName(dimension.select(*keys, lit(True).alias("stored")))
        .groupBy(*keys)
        .agg(count_if(~col("stored")).alias("facts"), bool_or("stored").alias("stored"))
    )
    is_null = col(keys[0]).isNull()
    in_dimension = col("stored")
    is_orphan = ~is_null & ~in_dimension

    def count_facts_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("facts"))))

    return key_usage.agg(
        lit(name).alias("dimension"),
        count_facts_where(is_null).alias("null_facts"),
        count_facts_where(in_dimension).alias("matched_facts"),
        count_facts_where(is_orphan).alias("orphan_facts"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(col("facts") == 0).alias("unused_rows"),
    )


def reconcile(archive: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile archived views with stored facts by `_id`, returning counts per date and status.

    An ID is 'missing' if absent from the facts, 'unsourced' if absent from the archive, 'repeated'
    if stored more than once, and 'ok' otherwise. Its date is that of its first arrival, falling
    back to its first load.
    """
    source_views = filter_collection(archive).select("_id", "received_at")
    source_and_target = source_views, facts.select("_id", "inserted_at")
    counts_by_id = (
        drop_null_keys(union_all(source_and_target), ["_id"])
        .groupBy("_id")
        .agg(
            count("received_at").alias("source_rows"),
            count("inserted_at").alias("stored_rows"),
            coalesce(F.min("received_at"), F.min("inserted_at")).alias("first_seen"),
        )
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("source_rows") == 0, "unsourced")
        .when(col("stored_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return counts_by_id.groupBy(
        timestamp_to_utc_date("first_seen").alias("date"), status.alias("status")
    ).agg(
        count("*").alias("ids"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("stored_rows").alias("stored_rows"),
    )


def find_outages(facts: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Return the gaps between consecutive load times that exceed `threshold_seconds`."""
    loads = facts.groupBy(unix_micros("inserted_at").alias("at")).count()
    threshold_micros = threshold_seconds * _MICROS_PER_SECOND
    return find_gaps(
        loads, [], col("at"), col("count"), threshold_micros, block_bits=(30, 40)
    ).select(
        timestamp_micros("before").alias("last_load"),
        timestamp_micros("after").alias("next_load"),
        expr(f"(after - before) div {_MICROS_PER_SECOND}").alias("gap_seconds"),
        col("detail").alias("resumed_rows"),
    )


@job
def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned facts and unreferenced dimension rows."""
    return check_referential_integrity(read_stored_star(spark, data_dir))


@job
def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views that are missing from the warehouse, duplicated or absent from the source."""
    archive = read_table(spark, data_dir, "event_archive")
    return reconcile(archive, read_table(spark, data_dir, "stored_views"))


@job
def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no loaded facts, which may need a backfill."""
    return find_outages(read_table(spark, data_dir, "stored_views"))
