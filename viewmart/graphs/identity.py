"""Cross-device identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, trim

from viewmart.catalog import job
from viewmart.functions.urls import ascii_lower
from viewmart.operators.graph import connected_components
from viewmart.operators.skew import with_group_aggregates
from viewmart.sources.datasets import read_table


def resolve_visitors(events: DataFrame) -> DataFrame:
    """Map each device to a visitor: all devices connected by shared email addresses or accounts.

    Addresses are trimmed and compared ignoring ASCII case. `visitor_id` is the smallest device id
    in the connected component, and `devices` is its device count.
    """
    events = events.filter(col("device_id") != "")
    normalized_email = ascii_lower(trim("email_address"))
    identifiers = stack(
        lit(2), lit("address"), normalized_email, lit("account"), "user_id_db"
    )
    device_identifiers = events.select(
        "device_id", identifiers.alias("kind", "mark")
    ).filter(col("mark") != "")
    # Link devices that share an identifier to their smallest id to avoid generating all pairs.
    edges = with_group_aggregates(
        device_identifiers.distinct(),
        ["kind", "mark"],
        F.min("device_id").alias("target"),
    ).withColumnRenamed("device_id", "source")
    linked_devices = with_group_aggregates(
        connected_components(edges),
        ["component"],
        F.min("node").alias("visitor_id"),
        count("*").alias("devices"),
    ).withColumnRenamed("node", "device_id")
    return (
        events.select("device_id")
        .distinct()
        .join(linked_devices, "device_id", "left")
        .select(
            "device_id",
            coalesce("visitor_id", "device_id").alias("visitor_id"),
            coalesce("devices", lit(1)).alias("devices"),
        )
    )


@job
def visitor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into visitors by shared email addresses and accounts."""
    return resolve_visitors(read_table(spark, data_dir, "event_archive"))
