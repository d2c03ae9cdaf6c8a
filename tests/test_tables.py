"""Test Parquet tables: atomic commits, idempotent replays, merges and file cleanup."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.compare import assert_rows_equal
from tests.support.tables import with_failing_column, make_df
from viewmart.sinks.tables import KeyedTable, Table
from viewmart.sinks.versions import (
    BatchId,
    StagedChange,
    ConcurrentModificationError,
    Version,
)

FIELDS = {"key": "string", "value": "string"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value string", rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), FIELDS)


def make_keyed_table(spark, tmp_path, **options) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), FIELDS, ["key"], **options)


def list_write_dirs(tmp_path: Path) -> set[str]:
    return {folder.name for folder in tmp_path.glob("table/write=*")}


def test_batch_append_is_idempotent_per_writer(table, pairs):
    table.append(pairs(("a", "1")), BatchId("first", 0))
    assert table.append(pairs(("a", "again")), BatchId("first", 0)).isEmpty()
    table.append(pairs(("a", "2")), BatchId("second", 0))
    assert_rows_equal(table.read(), [("a", "1"), ("a", "2")])


def test_current_version_is_highest_committed_version(tmp_path, table):
    for write_id in range(120):
        table.publish(StagedChange([f"write={write_id}"]))
    (tmp_path / "table" / "_versions" / "999999999999.json.draft-1").write_text(
        "half a fi"
    )
    assert table.version().number == len(table.version().folders) == 120


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.append(pairs(("a", "1")))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="planned failure"):
            write(with_failing_column(pairs(("b", "2")), "value"))
    assert_rows_equal(table.read(), [("a", "1")])


def test_rewrite_preserves_reader_snapshots_and_concurrent_appends(
    spark, tmp_path, table, pairs
):
    table.append(pairs(("a", "old")))
    snapshot_df = table.read()
    concurrent_writer = Table(spark, str(tmp_path / "table"), FIELDS)

    def update_with_concurrent_append(df):
        concurrent_writer.append(pairs(("b", "meanwhile")))
        return df.withColumn("value", lit("new"))

    table.rewrite(update_with_concurrent_append)
    assert_rows_equal(snapshot_df, [("a", "old")])
    assert_rows_equal(concurrent_writer.read(), [("a", "new"), ("b", "meanwhile")])


def test_concurrent_rewrites_fail_on_second_commit(table, pairs):
    table.append(pairs(("a", "old")))

    def replace_concurrently(df):
        table.replace(pairs(("a", "winner")))
        return df

    with pytest.raises(ConcurrentModificationError):
        table.rewrite(replace_concurrently)
    assert_rows_equal(table.read(), [("a", "winner")])


def test_append_retries_with_next_version_on_conflict(table, pairs, monkeypatch):
    staged_append = table.prepare_append(pairs(("a", "late")))
    version_lookups = [Version.latest, lambda _: Version()]
    table.append(pairs(("b", "early")))
    with monkeypatch.context() as patch:
        patch.setattr(Version, "latest", lambda folder: version_lookups.pop()(folder))
        table.publish(staged_append)
    assert_rows_equal(table.read(), [("a", "late"), ("b", "early")])


def test_replace_dates_overwrites_only_matching_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), {"date": "date", "value": "int"})
    min_date, leap_day = date.min, date(2024, 2, 29)
    df = make_df(
        spark, "date date, value int", [(min_date, 1), (leap_day, 1), (None, 1)]
    )
    table.replace(df, by_date=True)
    unchanged_dir = table.version().folders[0]
    table.replace_dates(
        make_df(spark, "date date, value int", [(leap_day, 2), (None, 2)])
    )
    assert unchanged_dir in table.version().folders
    assert_rows_equal(table.read(), [(min_date, 1), (leap_day, 2), (None, 2)])


def test_delete_rewrites_only_dirs_with_matching_rows(table, pairs):
    date_col = (
        when(col("value") == "early", "0001-01-01").otherwise("9999-12-31").cast("date")
    )
    df = pairs(("old", "early"), ("a", "early"), ("b", "late"))
    table.replace(df.withColumn("date", date_col), by_date=True)
    table.append(pairs(("old", "appended"), (None, "appended")))
    table.append(pairs(("c", "appended")))
    _, max_date_dir, _, last_append_dir = table.version().folders

    table.delete_where(col("key") == "old")
    assert table.version().folders[0].endswith("date=0001-01-01")
    assert table.version().folders[2:] == [max_date_dir, last_append_dir]
    assert_rows_equal(table.read().select("key"), [("a",), ("b",), (None,), ("c",)])


def test_upserts_overwrite_insert_and_never_delete(spark, tmp_path, pairs):
    table = make_keyed_table(spark, tmp_path)
    table.merge(pairs(("1", "a"), ("2", "b")))
    for _ in range(2):
        table.merge(pairs(("2", "c"), ("3", "d"), ("3", "d")))
        assert_rows_equal(table.read(), [("1", "a"), ("2", "c"), ("3", "d")])
    table.merge(pairs(("1", None)))
    assert_rows_equal(table.read(), [("1", None), ("2", "c"), ("3", "d")])
    table.compact()
    assert_rows_equal(table.read(), [("1", None), ("2", "c"), ("3", "d")])
    assert len(table.version().folders) == 1


def test_empty_batch_creates_no_new_version(spark, tmp_path, pairs):
    table = make_keyed_table(spark, tmp_path)
    table.merge(pairs(("1", "a")))
    version = table.version()
    table.merge(pairs())
    table.merge(pairs(("1", "b")).repartition(2).filter("key = '2'").distinct())
    assert table.version() == version


def test_merge_writes_only_upserted_keys(spark, tmp_path, pairs):
    rng = random.Random(5)
    table = make_keyed_table(spark, tmp_path)
    expected = {str(key): rng.randbytes(16).hex() for key in range(3_000)}
    table.merge(pairs(*expected.items()))
    (base_dir,) = table.version().folders
    for batch_id in range(7):
        batch = {
            str(rng.randrange(2_990, 3_010)): f"batch {batch_id}" for _ in range(8)
        }
        table.merge(pairs(*batch.items()))
        expected.update(batch)
        written_df = spark.read.parquet(
            str(tmp_path / "table" / table.version().folders[-1])
        )
        assert_rows_equal(written_df, batch.items())
    assert table.version().folders[0] == base_dir
    assert_rows_equal(table.read(), expected.items())


def test_compaction_preserves_concurrent_merge(spark, tmp_path, pairs):
    table = make_keyed_table(spark, tmp_path)
    table.merge(pairs(("a", "old"), ("b", "old")))
    compaction = table.prepare_rewrite(lambda df: df)
    table.merge(pairs(("a", "new")))
    table.publish(compaction)
    assert_rows_equal(table.read(), [("a", "new"), ("b", "old")])


def test_date_partitioning_rewrites_only_new_dirs(table, pairs):
    date_col = col("value").cast("date")
    table.append(pairs(("a", "2024-01-01")))
    table.sort_into_dates(date_col)
    (partitioned_dir,) = table.version().folders
    table.append(pairs(("b", "2024-01-01")))
    table.append(pairs(("c", "2024-01-01"), ("d", None)))
    table.sort_into_dates(date_col)
    assert (
        len(table.version().folders) == 3 and partitioned_dir in table.version().folders
    )
    assert_rows_equal(table.read_dates([date(2024, 1, 1)]).select("key"), zip("abc"))
    assert table.read().count() == 4


def test_cleanup_removes_only_dirs_written_by_same_instance(spark, tmp_path, pairs):
    external_dir = tmp_path / "adopted"
    pairs(("a", "adopted")).write.parquet(str(external_dir))
    previous_writer = make_keyed_table(spark, tmp_path, grace_seconds=0)
    previous_writer.adopt(str(external_dir))
    previous_writer.merge(pairs(("b", "0")))
    previous_dirs = list_write_dirs(tmp_path)

    table = make_keyed_table(spark, tmp_path, grace_seconds=0)
    table.merge(pairs(("b", "1")))
    table.merge(pairs(("b", "2")))
    table.compact()
    assert list_write_dirs(tmp_path) == previous_dirs | set(table.version().folders)
    assert {Path(folder).name for folder in table.unused_folders()} == previous_dirs
    assert_rows_equal(spark.read.parquet(str(external_dir)), [("a", "adopted")])
    assert_rows_equal(table.read(), [("a", "adopted"), ("b", "2")])
