"""Configuration for Spark's built-in streaming sinks: console, files and Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# The console sink shows only 20 rows per batch by default.
_MAX_CONSOLE_ROWS = str(2**31 - 1)


@dataclass(frozen=True)
class StreamSink:
    """A sink format and its options. Options may contain credentials, so the repr omits them."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends `stream_df` to this sink."""
        return (
            stream_df.writeStream.outputMode("append")
            .format(self.format)
            .options(**self.options)
        )

    def write(self, df: DataFrame) -> None:
        """Append one batch of rows to this sink."""
        df.write.mode("append").format(self.format).options(**self.options).save()


def console_sink() -> StreamSink:
    """Return a sink that prints all rows untruncated. Use a file sink for high-volume topics."""
    return StreamSink("console", {"truncate": "false", "numRows": _MAX_CONSOLE_ROWS})


def folder_sink(path: str) -> StreamSink:
    """Return a sink that appends Parquet files to `path` with exactly-once semantics."""
    return StreamSink("parquet", {"path": path})


def kafka_sink(options: Mapping[str, str]) -> StreamSink:
    """Produces to a topic, at least once. Needs `kafka.bootstrap.servers` and `topic`."""
    missing = [
        key for key in ("kafka.bootstrap.servers", "topic") if key not in options
    ]
    if missing:
        raise ValueError(f"The Kafka target lacks the settings {missing}.")
    return StreamSink("kafka", options)
