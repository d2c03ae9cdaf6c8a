"""Comparing results with DuckDB and with plain Python values."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmart.sources.datasets import TABLE_FIELDS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the dataset's tables as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_FIELDS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [_to_hashable(record) for record in collect_records(result)]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """The same rows, as often each, in any order. Floats may differ in their last digits."""
    if isinstance(expected, DataFrame | pa.Table):
        expected = collect_tuples(expected)
    got = Counter(collect_tuples(actual))
    wanted = Counter(expected)
    extra = sorted((got - wanted).elements(), key=_sort_key)
    lacking = sorted((wanted - got).elements(), key=_sort_key)
    same = len(extra) == len(lacking) and all(map(_rows_close, extra, lacking))
    assert (
        same
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(lacking)} missing: {lacking[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _rows_close(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
        for a, b in zip(one, other)
    )
