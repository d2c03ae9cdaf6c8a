"""The star schema warehouse interface and its Parquet implementation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.events import drop_null_keys
from viewmart.schemas import (
    DIMENSION_FIELDS,
    DIMENSION_KEYS,
    FACT_FIELDS,
    FACT_TABLE,
    LINEAGE_FIELDS,
    Fields,
)
from viewmart.sinks.tables import KeyedTable, Table
from viewmart.sinks.versions import BatchId, StagedChange
from viewmart.workspace import run_concurrently


class Warehouse(ABC):
    """A warehouse of four dimension tables, upserted by key, plus append-only tables.

    Each table write is atomic and raises on failure. Writes with a `batch` are idempotent: a table
    skips any batch it has already committed.
    """

    @abstractmethod
    def load(
        self, tables: Mapping[str, DataFrame], batch: BatchId | None = None
    ) -> None:
        """Write the tables of one batch, dimensions first to preserve referential integrity."""

    def route_table_write(
        self, name: str, df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Upsert `df` if `name` is a dimension table, otherwise append it."""
        write_fn = self.upsert if name in DIMENSION_KEYS else self.append
        write_fn(name, df, batch)

    @abstractmethod
    def upsert(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        """Insert new rows and overwrite existing ones, even with nulls. Null keys are skipped."""

    @abstractmethod
    def append(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append `df` to a table."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""

    @abstractmethod
    def last_batch(self, name: str, writer: str) -> int | None:
        """Return the last batch number that `writer` committed to the table, if any."""

    def read_star(self) -> dict[str, DataFrame]:
        """Read the four dimension tables and the fact table, keyed by table name."""
        return {name: self.read(name) for name in (*DIMENSION_KEYS, FACT_TABLE)}


class FolderWarehouse(Warehouse):
    """A warehouse with one Parquet table per subfolder of `path`.

    `extra_fields` extends the fact schema. These fields are null in rows written without them.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra_fields: Fields | None = None
    ):
        self._spark = spark
        self._path = path
        self.dimensions = {
            name: KeyedTable(spark, f"{path}/{name}", fields, DIMENSION_KEYS[name])
            for name, fields in DIMENSION_FIELDS.items()
        }
        fact_fields = {**FACT_FIELDS, **LINEAGE_FIELDS, **(extra_fields or {})}
        self.facts = Table(spark, f"{path}/{FACT_TABLE}", fact_fields)
        self.tables: dict[str, Table] = {**self.dimensions, FACT_TABLE: self.facts}

    def load(
        self, tables: Mapping[str, DataFrame], batch: BatchId | None = None
    ) -> None:
        def stage_table(name: str) -> StagedChange:
            stage_fn = (
                self._prepare_upsert if name in DIMENSION_KEYS else self._prepare_append
            )
            return stage_fn(name, tables[name], batch)

        self._change(tables, stage_table)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, dimensions first."""
        self._change(
            tables,
            lambda name: self.tables[name].prepare_rewrite(lambda _: tables[name]),
        )

    def upsert(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        self.publish(name, self._prepare_upsert(name, df, batch))

    def append(self, name: str, df: DataFrame, batch: BatchId | None = None) -> None:
        self.publish(name, self._prepare_append(name, df, batch))

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def last_batch(self, name: str, writer: str) -> int | None:
        return self.tables[name].version().batches.get(writer)

    def publish(self, name: str, change: StagedChange) -> None:
        """Commit a staged change to a table."""
        self.tables[name].publish(change)

    def _change(
        self, names: Collection[str], stage_fn: Callable[[str], StagedChange]
    ) -> None:
        """Stage all tables concurrently, then commit them sequentially in load order."""
        for name, change in run_concurrently(
            self._spark, stage_fn, load_order(names)
        ).items():
            self.publish(name, change)

    def _prepare_upsert(
        self, name: str, df: DataFrame, batch: BatchId | None
    ) -> StagedChange:
        valid_df = drop_null_keys(df, DIMENSION_KEYS[name]).select(
            *DIMENSION_FIELDS[name]
        )
        return self.dimensions[name].prepare_merge(valid_df, batch)

    def _prepare_append(
        self, name: str, df: DataFrame, batch: BatchId | None
    ) -> StagedChange:
        if name not in self.tables:
            self.tables[name] = Table(
                self._spark, f"{self._path}/{name}", dict(df.dtypes)
            )
        return self.tables[name].prepare_append(df, batch)


def load_order(names: Collection[str]) -> list[str]:
    """Order table names for loading: dimensions in their fixed order, then the other tables."""
    dimensions = [name for name in DIMENSION_KEYS if name in names]
    return dimensions + [name for name in names if name not in DIMENSION_KEYS]
