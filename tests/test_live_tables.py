"""Test that streaming results are unaffected by batching, arrival order, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal, query, collect_tuples
from tests.support.tables import START_TIME, make_df, view
from viewmart.catalog import load_reference_sql
from viewmart.plans.stages import filter_collection
from viewmart.sinks.versions import BatchId
from viewmart.sources.datasets import read_table, table_path
from viewmart.streaming import devices, products, taps
from viewmart.streaming.runner import await_query
from viewmart.workspace import session_defaults

TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def delete_last_commit(schedule) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(schedule.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_mishaps(awkward_dir, log, schedule):
    """Return a runner that streams the out-of-order edge-case topic with a batch replay midway."""
    rows = pq.read_table(table_path(awkward_dir, "topic_messages")).to_pylist()

    def run(start_query) -> None:
        log.add_messages(rows[0::2])
        await_query(start_query(log.stream()))
        delete_last_commit(schedule)
        log.add(b"a batch without any event")
        log.add_messages(rows[1::2])
        await_query(start_query(log.stream()))

    return run


@pytest.mark.parametrize(
    ("job", "open_table", "start"),
    [
        (
            products.stream_hourly_product_views,
            products.hourly_views_table,
            products.start_hourly_views,
        ),
        (
            products.stream_trending_products,
            products.trending_table,
            products.start_trending,
        ),
        (devices.stream_view_to_cart, devices.CartMatches, devices.start_cart_matches),
        (
            devices.stream_device_sessions,
            devices.sessions_table,
            devices.start_sessions,
        ),
        (
            devices.stream_recently_viewed,
            devices.recently_viewed_table,
            devices.start_recently_viewed,
        ),
    ],
)
def test_live_table_matches_reference_sql(
    spark, tmp_path, awkward_dir, schedule, run_with_mishaps, job, open_table, start
):
    path = str(tmp_path / "table")
    run_with_mishaps(lambda stream: start(stream, open_table(spark, path), schedule))
    assert_rows_equal(
        open_table(spark, path).read(), query(awkward_dir, load_reference_sql(job))
    )


def test_trending_reads_each_state_key_once(spark, tmp_path, log, schedule):
    log.add(
        *(view(name, device_id=name, product_id=name, time_stamp=0) for name in "abc")
    )
    table = products.trending_table(spark, str(tmp_path / "table"))
    await_query(stream_query := products.start_trending(log.stream(), table, schedule))
    state_operators = stream_query.lastProgress.stateOperators
    assert [op.customMetrics["rocksdbGetCount"] for op in state_operators] == [12, 12]
    assert spark.conf.get(TRACK_STATE_ROWS_CONF, None) is None


def test_trending_resumes_from_row_tracked_state_with_edge_cases(
    spark, tmp_path, log, schedule
):
    def make_view(device, product, time_stamp=0):
        return view(None, device_id=device, product_id=product, time_stamp=time_stamp)

    table = products.trending_table(spark, str(tmp_path / "table"))
    log.add(
        *(make_view("d", product) for product in ("", "a", "b", "c", None)),
        make_view(None, "b"),
        None,
    )
    with session_defaults(spark, {TRACK_STATE_ROWS_CONF: "true"}):
        await_query(
            stream_query := products.start_trending(log.stream(), table, schedule)
        )
    assert [op.numRowsTotal for op in stream_query.lastProgress.stateOperators] == [
        16,
        16,
    ]

    log.add(
        make_view("d", "b"),
        make_view("", "c"),
        make_view("", "c"),
        make_view("e", "b", None),
    )
    await_query(products.start_trending(log.stream(), table, schedule))
    top_products = [(1, "c", 2), (2, "", 1), (3, "a", 1)]
    window_starts = [-2700, -1800, -900, 0]
    assert_rows_equal(
        table.read(), [(start, *row) for start in window_starts for row in top_products]
    )


def test_unknown_products(spark, tmp_path, awkward_dir, schedule, run_with_mishaps):
    table = products.unknown_products_table(spark, str(tmp_path / "table"))
    known_products = read_table(spark, awkward_dir, "stored_products")
    run_with_mishaps(
        lambda stream: products.start_unknown_products_query(
            stream, known_products, table, schedule
        )
    )
    assert_rows_equal(
        table.read(),
        query(awkward_dir, load_reference_sql(products.stream_unknown_products)),
    )


def assert_one_source_view_per_id(stored_df, data_dir) -> None:
    columns = ", ".join(f'"{name}"' for name in stored_df.columns)
    source_sql = f"SELECT {columns} FROM ({load_reference_sql(filter_collection)})"
    source_rows = set(collect_tuples(query(data_dir, source_sql)))
    stored_rows = collect_tuples(stored_df)
    assert set(stored_rows) <= source_rows
    assert (
        len(stored_rows)
        == len({row[0] for row in stored_rows})
        == len({row[0] for row in source_rows})
    )


def read_latest_batch(spark, table, table_dir):
    """Read the latest batch's Parquet files directly, bypassing the table's reader."""
    return spark.read.parquet(str(table_dir / table.version().folders[-1]))


def test_late_event_merges_sessions_and_rewrites_only_its_device(
    spark, tmp_path, log, schedule
):
    table = devices.sessions_table(spark, str(tmp_path / "sessions"))
    log.add(
        *(
            {"device_id": device, "time_stamp": time}
            for device in "de"
            for time in (0, 3600)
        )
    )
    log.add({"device_id": "d", "time_stamp": 9_000})
    log.add({"device_id": "d", "time_stamp": 1800, "collection": "place_order"})
    await_query(devices.start_sessions(log.stream(), table, schedule))
    updated = [("d", 0, 3600, 3, True), ("d", 9_000, 9_000, 1, False)]
    assert_rows_equal(read_latest_batch(spark, table, tmp_path / "sessions"), updated)
    assert_rows_equal(
        table.read(), [*updated, ("e", 0, 0, 1, False), ("e", 3600, 3600, 1, False)]
    )


def test_recently_viewed_writes_full_lists_and_ignores_stale_views(
    spark, tmp_path, log, schedule
):
    table = devices.recently_viewed_table(spark, str(tmp_path / "lists"))
    log.add(view(None, device_id="other", product_id="z", time_stamp=1))
    for times in (
        {"a": 10, "b": 20, "c": 30, "d": 40, "e": 50},
        {"old": 1, "e": 2, "a": 60},
    ):
        log.add(
            *(
                view(None, device_id="x", product_id=p, time_stamp=t)
                for p, t in times.items()
            )
        )
    await_query(devices.start_recently_viewed(log.stream(), table, schedule))
    latest_batch = read_latest_batch(spark, table, tmp_path / "lists")
    assert_rows_equal(latest_batch.select("rank", "product_id"), enumerate("aedcb", 1))
    assert_rows_equal(
        table.read().select("rank", "product_id"), [(1, "z"), *enumerate("aedcb", 1)]
    )


def test_cart_matches_span_midnight_and_recover_from_partial_write(
    spark, tmp_path, monkeypatch
):
    def make_events(is_cart, *times):
        schema = (
            "device_id string, product_id string, time_stamp bigint, is_cart boolean"
        )
        return make_df(spark, schema, [("d", "p", time, is_cart) for time in times])

    table = devices.CartMatches(spark, str(tmp_path))
    carts = make_events(True, -2, -1, 1799, 1800)
    table.match(make_events(False, -1), BatchId("query", 0))
    with monkeypatch.context() as patch:
        patch.setattr(table._events, "append_by_date", lambda *_: None)
        table.match(carts, BatchId("query", 1))
    table.match(carts, BatchId("query", 1))
    table.match(make_events(False, -1, 1800), BatchId("query", 2))
    assert_rows_equal(
        table.read().select("view_time", "cart_time"),
        [(-1, -1), (-1, 1799), (1800, 1800)],
    )


def test_archiver_partitions_by_date_and_counts_skipped_messages(
    spark, tmp_path, log, schedule
):
    path = tmp_path / "archive"
    log.add(view("a"), view("a"), {"unknown": 1}, None)
    assert (
        await_query(taps.start_archiver(log.stream(), str(path), schedule))[
            "not_archived"
        ]
        == 2
    )
    delete_last_commit(schedule)
    log.add({"utm_source": False}, timestamp=START_TIME - timedelta(microseconds=1))
    await_query(taps.start_archiver(log.stream(), str(path), schedule))
    assert {folder.name for folder in path.glob("date=*")} == {
        "date=2024-03-24",
        "date=2024-03-25",
    }
    assert_rows_equal(
        taps.read_archived(spark, str(path)).select("offset"), [(0,), (1,), (4,)]
    )


def test_raw_tap_returns_every_payload_untruncated(spark, data_dir):
    messages = collect_tuples(
        query(data_dir, 'SELECT partition, "offset", value FROM topic_messages')
    )
    expected = [
        (partition, offset, None if value is None else value.decode(errors="replace"))
        for partition, offset, value in messages
    ]
    assert_rows_equal(taps.raw_stream_tap(spark, data_dir), expected)
