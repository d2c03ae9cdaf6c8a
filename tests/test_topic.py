"""Test the relay, Kafka options and topic audits. All hosts and credentials are fake."""

import logging
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_rows_equal, query, collect_records
from tests.support.tables import START_TIME, make_df, message, messages, view
from viewmart.audits.messages import find_rejected, preview
from viewmart.audits.offsets import offset_policy
from viewmart.catalog import load_reference_sql
from viewmart.operators.offsets import DataLossError
from viewmart.schemas import COMMIT_FIELDS, EVENT_FIELDS, MESSAGE_FIELDS
from viewmart.sinks.streams import StreamSink, folder_sink, kafka_sink
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_table, table_path
from viewmart.sources.topic import kafka_source
from viewmart.streaming.relay import resume_relay, start_relay, topic_relay_resume
from viewmart.streaming.runner import await_query
from viewmart.workspace import parallelism

KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.example.com:9093",
    "subscribe": "clicks",
    "startingOffsets": "latest",
    "failOnDataLoss": "false",
    "kafka.sasl.jaas.config": "made-up login",
}


@pytest.fixture
def commits(spark, tmp_path, awkward_dir):
    table = Table(spark, str(tmp_path / "commits"), COMMIT_FIELDS)
    table.adopt(table_path(awkward_dir, "consumer_commits"))
    return table


def test_kafka_options_are_passed_to_connector_unchanged(spark, monkeypatch):
    reader = Mock()
    for builder_method in (reader.format, reader.option, reader.options):
        builder_method.return_value = reader
    reader.load.return_value = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp,"
        " timestampType int",
    )
    monkeypatch.setattr(type(spark), "readStream", reader)
    assert kafka_source(spark, KAFKA_OPTIONS).dtypes == list(MESSAGE_FIELDS.items())
    reader.format.assert_called_once_with("kafka")
    reader.option.assert_called_once_with("minPartitions", parallelism(spark))
    reader.options.assert_called_once_with(**KAFKA_OPTIONS)


def test_invalid_kafka_options_are_rejected(spark):
    with pytest.raises(ValueError, match="bootstrap"):
        kafka_source(spark, {"subscribe": "clicks"})
    with pytest.raises(ValueError, match="exactly one"):
        kafka_source(spark, {**KAFKA_OPTIONS, "assign": "{}"})
    with pytest.raises(ValueError, match="topic"):
        kafka_sink(KAFKA_OPTIONS)


def test_sink_repr_omits_credentials():
    assert "login" not in repr(kafka_sink({**KAFKA_OPTIONS, "topic": "copy"}))


def test_relay_forwards_bytes_unchanged_and_resumes(spark, tmp_path, log, schedule):
    path = str(tmp_path / "target")
    values = [b' {"a" : 1.50, "a": 2}\n', b"null", b"null"]
    log.add(*values, None, b"", b'{"cut', key=b"routing key")
    totals = await_query(start_relay(log.stream(), folder_sink(path), schedule))
    assert totals == {"forwarded": 3, "skipped": 3}
    log.add(b"7")
    await_query(start_relay(log.stream(), folder_sink(path), schedule))
    assert_rows_equal(spark.read.parquet(path), [(value,) for value in [*values, b"7"]])


def test_second_relay_restart_forwards_nothing(spark, tmp_path, awkward_dir, commits):
    path = str(tmp_path / "target")
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    first_report = collect_records(
        resume_relay(messages_df, commits, folder_sink(path))
    )
    second_report = collect_records(
        resume_relay(messages_df, commits, folder_sink(path))
    )
    assert (
        spark.read.parquet(path).count()
        == sum(row["forwarded"] for row in first_report)
        > 0
    )
    assert all(
        row["start_offset"] == row["next_offset"] and not row["forwarded"]
        for row in second_report
    )


@pytest.mark.parametrize("partitions", [128, 129])
def test_relay_resumes_regardless_of_partition_count(spark, tmp_path, partitions):
    message_rows = [
        message(offset, b"1", partition=partition)
        for partition in range(partitions)
        for offset in (0, 1)
    ]
    commit = {
        "group_id": "copy",
        "topic": "clicks",
        "next_offset": 1,
        "committed_at": START_TIME,
    }
    commit_rows = [
        {**commit, "partition": partition} for partition in range(partitions)
    ]
    commits = Table(spark, str(tmp_path / "commits"), COMMIT_FIELDS)
    commits.append(make_df(spark, COMMIT_FIELDS, commit_rows))
    sink = folder_sink(str(tmp_path / "target"))
    report_df = resume_relay(
        make_df(spark, MESSAGE_FIELDS, message_rows), commits, sink, "copy"
    )
    assert_rows_equal(report_df.select("forwarded"), [(1,)] * partitions)


def test_offsets_are_not_committed_if_sink_fails(spark, tmp_path, awkward_dir, commits):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    with pytest.raises(Exception, match="unreachable"):
        resume_relay(messages_df, commits, StreamSink("unreachable"))
    report_df = resume_relay(
        messages_df, commits, folder_sink(str(tmp_path / "target"))
    )
    assert_rows_equal(
        report_df, query(awkward_dir, load_reference_sql(topic_relay_resume))
    )


def test_out_of_range_offsets_raise_with_fail_on_data_loss(spark, awkward_dir):
    with pytest.raises(DataLossError, match="2 saved positions"):
        offset_policy(spark, awkward_dir, fail_on_data_loss=True)


def test_unreadable_messages_are_quarantined_with_raw_payload(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    payloads = [
        None,
        b"\xff",
        b"[]",
        b"{}",
        {"collection": "search"},
        view("a"),
        view("a"),
    ]
    assert find_rejected(messages(spark, payloads), folder_sink(path)).count() == 6
    assert_rows_equal(
        spark.read.parquet(path).select("offset", "reason", "value"),
        [
            (0, "empty", None),
            (1, "malformed", b"\xff"),
            (2, "not_object", b"[]"),
            (3, "no_collection", b"{}"),
        ],
    )


def test_preview_logs_full_schema(spark, caplog):
    with caplog.at_level(logging.INFO, "viewmart"):
        preview_df = preview(messages(spark, [b"cut", view("a")]))
    assert_rows_equal(preview_df.select("position", "_id"), [(1, None), (2, "a")])
    assert all(f"-- {name}:" in caplog.text for name in EVENT_FIELDS)
