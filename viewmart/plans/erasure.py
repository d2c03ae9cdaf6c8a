"""Delete the facts that match visitor erasure requests."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    struct,
    translate,
    trim,
    zeroifnull,
)

from viewmart.catalog import job
from viewmart.functions.times import utc_date
from viewmart.operators.skew import broadcast_if_small
from viewmart.schemas import FACT_FIELDS
from viewmart.sinks.tables import DELETE_FLAG_COLUMN, Table
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize, new_output_path


def _identity_columns() -> dict[str, Column]:
    """Return the normalized visitor identifiers of a fact or request, null if missing or empty."""
    email = translate(trim("email_address"), ascii_uppercase, ascii_lowercase)
    return {"_device": nullif("device_id", lit("")), "_address": nullif(email, lit(""))}


def erase_visitors(facts: Table, requests: DataFrame, report_path: str) -> DataFrame:
    """Delete every fact matching a request's device ID or email, and return the affected dates.

    Device IDs must match exactly; emails are compared after trimming spaces and lowercasing A-Z.
    Only directories containing a matching fact are rewritten. The fact count per request is written
    to `report_path` first, so every deletion has an audit record.

    Replaced files are removed immediately if this run wrote them. Files from earlier runs remain in
    the table's `unused_folders`, and the erasure is not complete until an operator deletes them.
    """
    identifiers = _identity_columns()
    normalized_requests = requests.withColumns(identifiers)
    lookups = {
        name: broadcast_if_small(
            normalized_requests.select(name, lit(True).alias(f"{name}_asks")).distinct()
        )
        for name in identifiers
    }

    def mark_for_deletion(df: DataFrame) -> DataFrame:
        df = df.withColumns(identifiers)
        for name, lookup in lookups.items():
            df = df.join(lookup, name, "left")
        return df.withColumn(
            DELETE_FLAG_COLUMN, coalesce(*(f"{name}_asks" for name in identifiers))
        )

    facts_to_delete = mark_for_deletion(facts.read_with_date(utc_date())).filter(
        DELETE_FLAG_COLUMN
    )
    match_counts = materialize(facts_to_delete.groupBy(*identifiers, "date").count())
    _count_facts_per_request(normalized_requests, match_counts).write.parquet(
        report_path
    )
    facts.delete_marked(mark_for_deletion)
    facts.purge()
    return match_counts.select("date").distinct()


def _count_facts_per_request(requests: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Count facts per request as device matches plus email matches, minus matches on both."""
    join_keys = {
        "by_device": ["_device"],
        "by_address": ["_address"],
        "by_both": ["_device", "_address"],
    }
    for name, keys in join_keys.items():
        requests = requests.join(
            match_counts.groupBy(keys).agg(F.sum("count").alias(name)), keys, "left"
        )
    by_device, by_address, by_both = map(zeroifnull, join_keys)
    total = (by_device + by_address - by_both).alias("matched_facts")
    return requests.select("request_id", "requested_at", total)


@job
def visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored facts by date, apply erasure requests, and return the remaining facts."""
    facts = Table(spark, new_output_path(spark, "facts"), FACT_FIELDS)
    stored_facts = read_table(spark, data_dir, "stored_views")
    facts.replace(stored_facts.withColumn("date", utc_date()), by_date=True)
    requests = read_table(spark, data_dir, "erasure_requests")
    dates = erase_visitors(facts, requests, new_output_path(spark, "erasure-report"))
    affected_dates = broadcast_if_small(dates.select(struct("date").alias("touched")))
    return (
        facts.read_with_date(utc_date())
        .join(affected_dates, struct("date") == col("touched"), "left")
        .select(*FACT_FIELDS, "date", isnotnull("touched").alias("rewritten"))
    )
