"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and a job must not overwrite its input. Each write goes to
a new folder and is committed by a small, numbered version file that lists the table's folders:

    <table>/write=<id>/part-*.parquet
    <table>/write=<id>/date=2024-01-01/part-*.parquet
    <table>/_versions/000000000007.json

Readers see the previous snapshot until the version file appears, and a failed write has no effect.
Each version also records the last batch per writer, which makes batch replays idempotent.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, rank, regexp_extract

from viewmart.files import HadoopDirectory
from viewmart.operators.counts import union_all
from viewmart.operators.ranking import dedup_by_key
from viewmart.operators.skew import make_batch_key_filter
from viewmart.schemas import Fields, to_ddl
from viewmart.sinks.versions import BatchId, StagedChange, Version, commit
from viewmart.workspace import cached

# Retention period for replaced folders, so that in-flight queries can finish.
GRACE_SECONDS = 3_600

# Boolean column that flags the rows for `delete_marked` to delete.
DELETE_FLAG_COLUMN = "_doomed"

_WRITE_FOLDER_PREFIX = "write="
_DATE_PARTITION_PREFIX = "/date="
_FILE_FOLDER_PATTERN = (
    f"/({_WRITE_FOLDER_PREFIX}[^/]+(?:{_DATE_PARTITION_PREFIX}[^/]+)?)/[^/]+$"
)

Transform = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned table that supports appends and full or partial overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        grace_seconds: float = GRACE_SECONDS,
    ):
        self.spark = spark
        self.fields = fields
        self._root = HadoopDirectory(spark, path)
        self._grace_seconds = grace_seconds
        self._retired: deque[tuple[float, str]] = deque()

    def version(self) -> Version:
        """Return the latest committed version."""
        return Version.latest(self._root)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.version().folders)

    def read_with_date(self, date: Column) -> DataFrame:
        """Read the table with a `date` column that supports partition pruning.

        The `date` expression computes the column for unpartitioned rows.
        """
        return self._scan(self.version().folders, date)

    def adopt(self, path: str) -> None:
        """Register external Parquet files as part of the table without copying them.

        The files must stay in place. The table never modifies or deletes them.
        """
        self.publish(StagedChange(added=[HadoopDirectory(self.spark, path).path]))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append `df` unless `batch` is already committed. Return the added rows, as read back."""
        change = self.prepare_append(df, batch)
        self.publish(change)
        return self.read_prepared(change)

    def prepare_append(
        self, df: DataFrame, batch: BatchId | None = None
    ) -> StagedChange:
        """Stage the files for an `append`. They are not visible to readers until published."""
        return (
            StagedChange()
            if self.version().holds(batch)
            else StagedChange(self._write(df), batch=batch)
        )

    def append_by_date(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append `df` partitioned by `date`, unless `batch` is already committed."""
        if not self.version().holds(batch):
            self.publish(StagedChange(self._write_by_date(df), batch=batch))

    def read_dates(self, dates: Iterable[object]) -> DataFrame:
        """Read the given date partitions without listing any other folder."""
        target_dates = set(map(str, dates))
        return self._scan(
            [
                name
                for name in self.version().folders
                if _parse_partition_date(name) in target_dates
            ]
        )

    def sort_into_dates(self, date: Column) -> None:
        """Rewrite unpartitioned rows into date partitions. Existing partitions are untouched."""
        if unpartitioned := [
            folder
            for folder in self.version().folders
            if not _parse_partition_date(folder)
        ]:
            self.publish(
                StagedChange(
                    self._write_by_date(self._scan(unpartitioned, date)), unpartitioned
                )
            )

    def replace(self, df: DataFrame, by_date: bool = False) -> None:
        """Overwrite the table with `df`, partitioned by `date` if `by_date` is set."""
        self.rewrite(lambda _: df, by_date)

    def rewrite(self, transform: Transform, by_date: bool = False) -> None:
        """Rewrite the table by applying `transform`. Concurrent appends are preserved."""
        self.publish(self.prepare_rewrite(transform, by_date))

    def prepare_rewrite(
        self, transform: Transform, by_date: bool = False
    ) -> StagedChange:
        """Stage the files for a `rewrite`. They are not visible to readers until published."""
        folders = self.version().folders
        df = transform(self._read(folders))
        return StagedChange(
            self._write_by_date(df) if by_date else self._write(df), folders
        )

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df` (dynamic partition overwrite)."""
        folders = self.version().folders
        added = self._write_by_date(df)
        dates = {_parse_partition_date(folder) for folder in added}
        self.publish(
            StagedChange(
                added,
                [
                    folder
                    for folder in folders
                    if _parse_partition_date(folder) in dates
                ],
            )
        )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows that match `condition`, rewriting only the affected folders."""
        self.delete_marked(lambda df: df.withColumn(DELETE_FLAG_COLUMN, condition))

    def delete_marked(self, add_delete_flag: Transform) -> None:
        """Like `delete_where`, but `add_delete_flag` adds the condition as `DELETE_FLAG_COLUMN`."""
        folders = self.version().folders
        matched_folders_df = (
            add_delete_flag(self._scan(folders, located=True))
            .filter(DELETE_FLAG_COLUMN)
            .select("folder")
            .distinct()
        )
        matched_folders = {row.folder for row in matched_folders_df.collect()}
        has_external_match = not matched_folders <= set(folders)
        affected = [
            name
            for name in folders
            if name in matched_folders
            or has_external_match
            and _is_external_folder(name)
        ]
        unpartitioned = [
            folder for folder in affected if not _parse_partition_date(folder)
        ]
        partitioned = [folder for folder in affected if _parse_partition_date(folder)]
        added = []
        if partitioned:
            added += self._write_by_date(
                _drop_marked_rows(
                    self._scan(partitioned, date=lit(None)), add_delete_flag
                )
            )
        if unpartitioned:
            added += self._write(
                _drop_marked_rows(self._scan(unpartitioned), add_delete_flag)
            )
        self.publish(StagedChange(added, affected))

    def read_prepared(self, change: StagedChange) -> DataFrame:
        """Read the rows that a change adds, whether or not it has been published."""
        return self._scan(change.added)

    def publish(self, change: StagedChange) -> None:
        """Commit a staged change, making it visible to readers."""
        if change.added or change.replaced:
            previous_version = commit(self._root, change)
            self._retire([*change.replaced, previous_version.file])

    def purge(self) -> None:
        """Delete the obsolete files written by this instance, ignoring the grace period.

        Queries that still read an earlier version will fail.
        """
        while self._retired:
            self._root.remove_if_own(self._retired.popleft()[1])

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced data folders, whether replaced or not yet committed.

        Folders orphaned by earlier runs are never removed automatically. An operator may delete
        them once no running job can still be reading or writing them.
        """
        referenced = set(self.version().folders)
        partition_parents = {
            folder.partition(_DATE_PARTITION_PREFIX)[0]
            for folder in referenced
            if _parse_partition_date(folder)
        }
        candidates = [
            name
            for name in self._root.names("")
            if name.startswith(_WRITE_FOLDER_PREFIX)
        ]
        candidates += [
            partition
            for folder in sorted(partition_parents)
            for partition in self._dates_in(folder)
        ]
        return [
            self._root.locate(name)
            for name in candidates
            if name not in referenced | partition_parents
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _scan(
        self, folders: Sequence[str], date: Column | None = None, located: bool = False
    ) -> DataFrame:
        """Scan `folders`, adding a `date` column if given and a `folder` column if `located`."""
        columns = [*self.fields, "date"] if date is not None else list(self.fields)
        if located:
            folder_col = regexp_extract("_metadata.file_path", _FILE_FOLDER_PATTERN, 1)
            columns.append(folder_col.alias("folder"))
        # Spark can read several folders in one scan only if they share a partition layout.
        partitioned = [folder for folder in folders if _parse_partition_date(folder)]
        unpartitioned = [
            folder
            for folder in folders
            if not _parse_partition_date(folder) and not _is_external_folder(folder)
        ]
        external_groups = [
            [folder] for folder in folders if _is_external_folder(folder)
        ]
        scan_groups = [
            group for group in (partitioned, unpartitioned, *external_groups) if group
        ] or [[]]
        return union_all(
            self._scan_alike(group, date).select(*columns) for group in scan_groups
        )

    def _scan_alike(self, folders: Sequence[str], date: Column | None) -> DataFrame:
        paths = map(self._root.locate, folders)
        if folders and _parse_partition_date(folders[0]):
            reader = self.spark.read.schema(to_ddl({**self.fields, "date": "date"}))
            return reader.option("basePath", self._root.path).parquet(*paths)
        df = self.spark.read.schema(to_ddl(self.fields)).parquet(*paths)
        return df if date is None else df.withColumn("date", date)

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new folder and return its name in a list, or [] if `df` is empty."""
        folder = self._new_folder()
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self._root.locate(folder)
        )
        if _has_rows(df, observation):
            return [folder]
        self._root.remove_if_own(folder)
        return []

    def _write_by_date(self, df: DataFrame) -> list[str]:
        folder = self._new_folder()
        write_by_date(df, self._root.locate(folder))
        if not (partitions := self._dates_in(folder)):
            self._root.remove_if_own(folder)
        return partitions

    def _new_folder(self) -> str:
        """Generate a folder name that sorts after all of the table's current folders."""
        return self._root.new_name(
            f"{_WRITE_FOLDER_PREFIX}v{self.version().number:012d}-"
        )

    def _dates_in(self, folder: str) -> list[str]:
        return sorted(
            filter(
                _parse_partition_date,
                (f"{folder}/{name}" for name in self._root.names(folder)),
            )
        )

    def _retire(self, names: Sequence[str]) -> None:
        """Queue `names` for cleanup, and delete this instance's files past their grace period."""
        now = time.monotonic()
        self._retired.extend((now + self._grace_seconds, name) for name in names)
        while self._retired and self._retired[0][0] <= now:
            self._root.remove_if_own(self._retired.popleft()[1])


class KeyedTable(Table):
    """A merge-on-read table in which a batch replaces all rows for its keys. Keys must be non-null.

    A merge of any size writes the final rows for those keys to a new folder and rewrites nothing.
    Reads resolve each key to the latest folder that contains it. `compact` drops superseded rows.

    Without `combine`, each key has one row, and a batch is deduplicated by keeping the row that
    sorts highest on the non-key columns. With `combine`, the existing rows for the batch's keys are
    unioned with the batch and passed to it to produce the new rows; such merges must run serially.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        keys: Sequence[str],
        combine: Transform | None = None,
        grace_seconds: float = GRACE_SECONDS,
    ):
        super().__init__(spark, path, fields, grace_seconds)
        self._keys = list(keys)
        self._combine = combine

    def merge(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert `df` by key, unless `batch` is already committed."""
        self.publish(self.prepare_merge(df, batch))

    def prepare_merge(
        self, df: DataFrame, batch: BatchId | None = None
    ) -> StagedChange:
        """Stage the files for a `merge`. They are not visible to readers until published."""
        if self._combine is None:
            order_by = [desc(name) for name in self.fields if name not in self._keys]
            return self._prepare_finished(dedup_by_key(df, self._keys, order_by), batch)
        with cached(df):
            folders = self.version().folders
            existing_df = self._read(
                folders, make_batch_key_filter(df, self._keys) if folders else None
            )
            return self._prepare_finished(
                self._combine(union_all([df, existing_df])), batch
            )

    def compact(self) -> None:
        """Compact the current rows into a single folder. Safe to run concurrently with merges."""
        if len(self.version().folders) > 1:
            self.rewrite(lambda df: df)

    def delete_marked(self, add_delete_flag: Transform) -> None:
        """Delete flagged rows. All folders are rewritten so superseded rows cannot reappear."""
        self.rewrite(lambda df: _drop_marked_rows(df, add_delete_flag))

    def _prepare_finished(self, df: DataFrame, batch: BatchId | None) -> StagedChange:
        return self.prepare_append(df.select(*self.fields), batch)

    def _read(
        self, folders: Sequence[str], key_filter: Transform | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by key. The large base folder is never ranked."""
        base_df = self._scan(folders[:1])
        delta_df = self._scan(folders[1:], located=True)
        if key_filter:
            base_df = key_filter(base_df)
            delta_df = key_filter(delta_df)
        if len(folders) <= 1:
            return base_df
        unchanged_df = base_df.join(delta_df, self._keys, "left_anti")
        if len(folders) > 2:
            recency_rank = rank().over(
                Window.partitionBy(self._keys).orderBy(desc("folder"))
            )
            delta_df = delta_df.withColumn("_age", recency_rank).filter(
                col("_age") == 1
            )
        return union_all([unchanged_df, delta_df]).select(*self.fields)


def write_by_date(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder partitioned by `date`, splitting large partitions across tasks."""
    df.hint("rebalance", "date").write.partitionBy("date").parquet(path)


def _drop_marked_rows(df: DataFrame, add_delete_flag: Transform) -> DataFrame:
    return (
        add_delete_flag(df)
        .filter(~col(DELETE_FLAG_COLUMN).eqNullSafe(True))
        .select(df.columns)
    )


def _has_rows(df: DataFrame, observation: Observation) -> bool:
    try:
        return observation.get["rows"] > 0
    except (KeyError, Py4JJavaError):
        # Spark may prune an empty input from the plan, along with its observation.
        return not df.isEmpty()


def _is_external_folder(folder: str) -> bool:
    return not folder.startswith(_WRITE_FOLDER_PREFIX)


def _parse_partition_date(folder: str) -> str:
    """Return the folder's partition date, or '' if it is unpartitioned or external."""
    return (
        ""
        if _is_external_folder(folder)
        else folder.partition(_DATE_PARTITION_PREFIX)[2]
    )
