"""Helpers for computing multiple counts and aggregates in one query."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_by_table(**groups: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `table_name`, with a row count column for each named group."""
    counts = union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias(group))
        for group, tables in groups.items()
        for name, df in tables.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.sum(group).alias(group) for group in groups)
    )


def total(rows: DataFrame, column: str) -> Column:
    """Return the sum of `column` over all `rows` as a scalar subquery."""
    return rows.agg(F.sum(column)).scalar()


def aggregate_grouping_sets(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one pass, with each set's name in `level`.

    Grouping columns that are not part of a level are null in that level's rows.
    """
    columns = list(dict.fromkeys(column for keys in levels.values() for column in keys))

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    level = coalesce(
        *(
            when(F.grouping_id() == grouping_id(keys), name)
            for name, keys in levels.items()
        )
    )
    return (
        rows.groupingSets([list(keys) for keys in levels.values()], *columns)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("level", *columns, *measures)
    )
