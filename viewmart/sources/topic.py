"""Readers for topic messages: Kafka, Parquet files with the same schema, and JSON Lines dumps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmart.files import HadoopDirectory
from viewmart.schemas import MESSAGE_FIELDS, to_ddl
from viewmart.workspace import parallelism

_SUBSCRIPTION_OPTIONS = ("subscribe", "subscribePattern", "assign")

# Spark's minimum file split size, which applies regardless of the processing cost per row.
_MIN_SPLIT_BYTES = 4 << 20


def kafka_source(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a Kafka topic as a streaming DataFrame.

    `options` are passed through to Spark's Kafka source. They must specify the brokers and topic,
    and may set `startingOffsets`, `failOnDataLoss`, `kafka.sasl.*` credentials, and
    `maxOffsetsPerTrigger` to limit batch size. `minPartitions` defaults to the session's
    parallelism, so high-volume partitions are split across multiple tasks.
    """
    if "kafka.bootstrap.servers" not in options:
        raise ValueError("The Kafka source lacks the setting kafka.bootstrap.servers.")
    if sum(key in options for key in _SUBSCRIPTION_OPTIONS) != 1:
        raise ValueError(
            f"The Kafka source needs exactly one of {', '.join(_SUBSCRIPTION_OPTIONS)}."
        )
    reader = spark.readStream.format("kafka").option(
        "minPartitions", parallelism(spark)
    )
    stream = reader.options(**options).load()
    columns = [
        col(name).cast(data_type).alias(name)
        for name, data_type in MESSAGE_FIELDS.items()
    ]
    return stream.select(columns)


def stream_saved_log(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from a Parquet file or a directory that receives new Parquet files.

    `options`, such as `maxBytesPerTrigger`, are passed through to Spark's file source.
    """
    reader = spark.readStream.schema(to_ddl(MESSAGE_FIELDS)).options(**(options or {}))
    location = HadoopDirectory(spark, path)
    if not location.is_file():
        return reader.parquet(path)
    # The streaming file source only accepts a single file when given as a glob pattern.
    parent, _, name = location.path.rpartition("/")
    return _repartition_if_small(reader.parquet(f"{parent}/{{{name}}}"), path)


def read_saved_log(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from Parquet as a batch DataFrame."""
    return _repartition_if_small(
        spark.read.schema(to_ddl(MESSAGE_FIELDS)).parquet(path), path
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines files as one `value` per line."""
    return _repartition_if_small(spark.read.text(path), path)


def _repartition_if_small(messages: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to split.

    For small inputs, parsing costs far more than the shuffle. Larger inputs are not shuffled.
    """
    spark = messages.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = HadoopDirectory(spark, path).is_smaller_than(
        num_cores // 2 * _MIN_SPLIT_BYTES
    )
    return messages.repartition(num_cores) if is_small else messages
