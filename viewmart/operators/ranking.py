"""Top-N selection and deduplication by key.

Spark applies a row number limit within each input partition before the shuffle, so each partition
shuffles at most that many rows per key, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, struct, when

from viewmart.functions import ColumnOrName


def top_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def dedup_by_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    spared: Column | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Null keys are treated as equal.

    Rows matching `spared` are exempt: all are kept, even exact duplicates, and they never displace
    another row. When `spared` is set, `order` must be plain columns without a sort direction.
    """
    if spared is None:
        return top_per_key(rows, keys, order, 1, "_place").drop("_place")
    # Exempt rows share a window partition only with their ties, so all pass the rank filter.
    window = Window.partitionBy(*keys, when(spared, struct(*order))).orderBy(*order)
    rank_columns = {"_rank": rank().over(window), "_place": F.row_number().over(window)}
    top_ranked = rows.withColumns(rank_columns).filter(col("_rank") == 1)
    return top_ranked.filter(spared | (col("_place") == 1)).drop(*rank_columns)
