"""Test streaming jobs on a topic delivered in three micro-batches, one per partition."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.support.compare import assert_rows_equal, query
from viewmart.sources.datasets import BATCH_BYTES_CONF, table_path
from viewmart.streaming import taps
from viewmart.workspace import session_defaults


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory, awkward_dir):
    dataset_dir = tmp_path_factory.mktemp("split") / "tables"
    shutil.copytree(
        awkward_dir, dataset_dir, ignore=shutil.ignore_patterns("topic_messages*")
    )
    topic = pq.read_table(table_path(awkward_dir, "topic_messages"))
    topic_dir = dataset_dir / "topic_messages.parquet"
    topic_dir.mkdir()
    for partition in (0, 1, 5):
        pq.write_table(
            topic.filter(pc.field("partition") == partition),
            topic_dir / f"{partition}.parquet",
        )
    with session_defaults(spark, {BATCH_BYTES_CONF: "1"}):
        yield str(dataset_dir)


def test_raw_stream_tap_returns_all_messages(spark, split_dir):
    expected = query(split_dir, 'SELECT partition, "offset" FROM topic_messages')
    assert_rows_equal(
        taps.raw_stream_tap(spark, split_dir).select("partition", "offset"), expected
    )
