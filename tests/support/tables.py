"""Builders for small tables and message logs. All people, addresses and sites are fictional."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from viewmart.schemas import EVENT_FIELDS, MESSAGE_FIELDS, PRODUCT_VIEW, Fields, to_ddl
from viewmart.sources.datasets import TABLE_FIELDS, table_path
from viewmart.sources.topic import stream_saved_log

START_TIME = datetime(2024, 3, 25, tzinfo=UTC)

_OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    EVENT_FIELDS["option"]: pa.list_(
        pa.struct([(name, pa.string()) for name in _OPTION_FIELDS])
    ),
}


def make_arrow_table(fields: Fields, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing fields default to null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str | Fields, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples and a "name type, ..." schema, or from dicts and `Fields`."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
        rows = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table of a dataset as Parquet. Omitted tables are written empty."""
    for name, fields in TABLE_FIELDS.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def view(_id: str | None, **fields) -> dict:
    return {"_id": _id, "collection": PRODUCT_VIEW, **fields}


def message(offset: int, payload: Mapping | bytes | None, **overrides) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, Mapping) else payload
    return {
        "value": value,
        "topic": "clicks",
        "partition": 0,
        "offset": offset,
        "timestamp": START_TIME + timedelta(seconds=offset % 100_000),
        "timestamptype": 0,
        **overrides,
    }


def messages(spark: SparkSession, payloads: Iterable) -> DataFrame:
    return make_df(
        spark, MESSAGE_FIELDS, [message(*entry) for entry in enumerate(payloads)]
    )


class FileMessageLog:
    """An append-only directory of message files, streamed one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark, self._folder = spark, folder
        self._files = self._offset = 0
        folder.mkdir()

    def add(self, *payloads, **overrides) -> None:
        entries = enumerate(payloads, self._offset)
        self.add_messages(
            [message(offset, payload, **overrides) for offset, payload in entries]
        )

    def add_messages(self, rows: list[Mapping]) -> None:
        path = self._folder / f"{self._files}.parquet"
        pq.write_table(make_arrow_table(MESSAGE_FIELDS, rows), path)
        # Spark processes files in order of modification time.
        os.utime(path, (START_TIME.timestamp() + self._files,) * 2)
        self._files += 1
        self._offset += len(rows)

    def stream(self) -> DataFrame:
        return stream_saved_log(
            self._spark, str(self._folder), {"maxFilesPerTrigger": "1"}
        )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Add or replace a string column that raises an error when evaluated on the executors."""
    return df.repartition(1).withColumn(
        column, raise_error("planned failure").cast("string")
    )
