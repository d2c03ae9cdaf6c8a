"""Input datasets for the named jobs: folders of Parquet tables, each stored as `<name>.parquet`.

A warehouse folder maintained by the loader can be used in place of the `stored_*` tables, so that
reports and audits run on it directly.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmart.files import HadoopDirectory
from viewmart.functions.agents import AgentRules
from viewmart.schemas import (
    AGENT_RULE_FIELDS,
    ARCHIVE_FIELDS,
    COMMIT_FIELDS,
    DIMENSION_FIELDS,
    ERASURE_FIELDS,
    FACT_FIELDS,
    FACT_TABLE,
    MESSAGE_FIELDS,
    to_ddl,
)
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.sources.topic import read_saved_log, stream_saved_log
from viewmart.workspace import parallelism

# Maps each warehouse table to its name in a dataset.
STORED_NAMES = {
    "dim_time": "stored_hours",
    "dim_product": "stored_products",
    "dim_referrer": "stored_referrers",
    "dim_user_agent": "stored_agents",
    FACT_TABLE: "stored_views",
}
_STAR_NAMES = {stored_name: name for name, stored_name in STORED_NAMES.items()}

TABLE_FIELDS = {
    "topic_messages": MESSAGE_FIELDS,
    "consumer_commits": COMMIT_FIELDS,
    "event_archive": ARCHIVE_FIELDS,
    "agent_rules": AGENT_RULE_FIELDS,
    "erasure_requests": ERASURE_FIELDS,
    "stored_views": FACT_FIELDS,
    **{STORED_NAMES[name]: fields for name, fields in DIMENSION_FIELDS.items()},
}

# Spark config key for the maximum bytes of saved messages per micro-batch.
BATCH_BYTES_CONF = "spark.viewmart.batchBytes"

_BATCH_BYTES_PER_TASK = 64 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name in _STAR_NAMES and HadoopDirectory(spark, data_dir).has(FACT_TABLE):
        return (
            FolderWarehouse(spark, data_dir)
            .read(_STAR_NAMES[name])
            .select(*TABLE_FIELDS[name])
        )
    return spark.read.schema(to_ddl(TABLE_FIELDS[name])).parquet(
        table_path(data_dir, name)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved topic messages as one batch, for jobs that parse their payloads."""
    return read_saved_log(spark, table_path(data_dir, "topic_messages"))


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved topic messages. The default micro-batch size scales with parallelism."""
    default_max_bytes = str(parallelism(spark) * _BATCH_BYTES_PER_TASK)
    options = {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_CONF, default_max_bytes)
    }
    return stream_saved_log(spark, table_path(data_dir, "topic_messages"), options)


def read_agent_rules(spark: SparkSession, data_dir: str) -> AgentRules:
    """Load the dataset's user agent classification rules."""
    return AgentRules.from_table(read_table(spark, data_dir, "agent_rules"))


def read_stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the existing warehouse tables, keyed by star schema table name."""
    return {
        name: read_table(spark, data_dir, stored_name)
        for name, stored_name in STORED_NAMES.items()
    }
