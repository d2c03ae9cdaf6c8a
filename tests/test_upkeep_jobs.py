"""Test erasure, exports, surrogate keys and quarantine replay. All email addresses are fake."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, to_date

from tests.support.compare import assert_rows_equal, collect_records, collect_tuples
from tests.support.tables import make_df, message, messages, view, write_dataset
from viewmart.audits.messages import find_unreadable_messages
from viewmart.functions.agent_families import BUILT_IN_RULES
from viewmart.plans import quarantine, surrogates
from viewmart.plans.copies import create_empty_warehouse
from viewmart.plans.erasure import erase_visitors
from viewmart.schemas import ERASURE_FIELDS, FACT_FIELDS, FACT_TABLE
from viewmart.sinks.tables import Table
from viewmart.sources.datasets import read_stored_star


def stop(*_):
    raise RuntimeError("planned failure")


def test_erasure_hard_deletes_only_matching_rows_and_is_idempotent(spark, tmp_path):
    rows = [
        {
            "_id": "both",
            "device_id": "d",
            "email_address": " Ann@example.com",
            "ip": "2024-01-01",
        },
        {"_id": "by device", "device_id": "d", "ip": "2024-01-02"},
        {"_id": "by address", "email_address": "ann@example.com", "ip": None},
        {"_id": "stays", "device_id": "D", "email_address": "", "ip": "2024-01-02"},
        {
            "_id": "untouched",
            "device_id": "",
            "email_address": "é@example.com",
            "ip": "2024-01-03",
        },
    ]
    facts = Table(spark, str(tmp_path / "facts"), FACT_FIELDS)
    facts.replace(
        make_df(spark, FACT_FIELDS, rows).withColumn("date", to_date("ip")),
        by_date=True,
    )
    unchanged_files = set(tmp_path.glob("facts/*/date=2024-01-03/*"))
    identifiers = [
        ("d", "ANN@example.com "),
        ("d", None),
        ("", ""),
        (None, "É@example.com"),
    ]
    requests = [
        {"request_id": i, "device_id": device_id, "email_address": email}
        for i, (device_id, email) in enumerate(identifiers)
    ]

    def run_erasure(report_name: str) -> list[int]:
        erase_visitors(
            facts, make_df(spark, ERASURE_FIELDS, requests), str(tmp_path / report_name)
        )
        return [
            count
            for *_, count in sorted(
                collect_tuples(spark.read.parquet(str(tmp_path / report_name)))
            )
        ]

    assert run_erasure("first") == [3, 2, 0, 0]
    on_disk_df = spark.read.parquet(*map(str, tmp_path.glob("facts/**/*.parquet")))
    assert_rows_equal(on_disk_df.select("_id"), [("stays",), ("untouched",)])
    assert set(tmp_path.glob("facts/*/date=2024-01-03/*")) == unchanged_files
    version = facts.version()
    assert run_erasure("second") == [0] * 4 and facts.version() == version


def test_surrogate_keys_are_stable_and_facts_round_trip(
    spark, tmp_path, awkward_dir, monkeypatch
):
    source_tables = read_stored_star(spark, awkward_dir)
    star = surrogates.SurrogateKeyStar(spark, str(tmp_path))
    is_before_cutoff = col("inserted_at") < lit(datetime(2024, 1, 14, tzinfo=UTC))
    star.load(1, source_tables[FACT_TABLE].filter(is_before_cutoff), source_tables)
    initial_keys = star.usage().drop("facts").toArrow()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(star.facts, "append", stop)
        star.load(2, source_tables[FACT_TABLE].filter(~is_before_cutoff))
    for _ in range(2):
        star.load(2, source_tables[FACT_TABLE].filter(~is_before_cutoff))

    assert_rows_equal(star.usage().filter("load_no = 1").drop("facts"), initial_keys)
    usage = collect_records(star.usage())
    natural_keys = {
        (row["dimension"], row["surrogate"]): row["key_text"] for row in usage
    }
    assert (
        len(usage)
        == len(natural_keys)
        == len({(dimension, key) for (dimension, _), key in natural_keys.items()})
    )
    assert (
        len(usage) > len(initial_keys) and sum(row["was_stored"] for row in usage) == 10
    )
    restored_facts = collect_records(star.facts.read())
    for fact in restored_facts:
        for dimension, key_column in surrogates.NATURAL_KEYS.items():
            fact[key_column] = natural_keys.get(
                (dimension, fact[surrogates.SURROGATE_KEYS[dimension]])
            )
    assert_rows_equal(
        source_tables[FACT_TABLE],
        [tuple(fact[name] for name in FACT_FIELDS) for fact in restored_facts],
    )


def test_replay_loads_each_id_once_and_removes_recovered_messages_from_quarantine(
    spark, tmp_path
):
    # Synthetic test data, including the corrupted payload.
    event_lists = [
        [view("z", product_id="p"), 7, view("stored"), view(None), view("z")],
        [view("z"), {}],
        [1],
    ]
    payloads = [
        *(json.dumps(events).encode() for events in event_lists),
        b"\xff[",
        view("fine"),
    ]
    warehouse = create_empty_warehouse(spark)
    quarantine_table = quarantine.quarantine_table(spark, str(tmp_path))
    warehouse.append(FACT_TABLE, make_df(spark, FACT_FIELDS, [{"_id": "stored"}]))
    quarantine_table.append(find_unreadable_messages(messages(spark, payloads)))

    report_df = quarantine.replay_quarantine(
        quarantine_table, warehouse, BUILT_IN_RULES
    )
    expected = [
        (0, 4, ("z", None), True),
        (1, 2, (), True),
        (2, 0, (), False),
        (3, 0, (), False),
    ]
    assert_rows_equal(report_df.drop("partition", "reason"), expected)
    quarantine.replay_quarantine(quarantine_table, warehouse, BUILT_IN_RULES)
    assert_rows_equal(quarantine_table.read().select("value"), zip(payloads[2:4]))
    assert_rows_equal(
        warehouse.read(FACT_TABLE).select("_id"), zip(["stored", "z", None])
    )
    assert_rows_equal(warehouse.read("dim_product"), [("p", None)])


def test_load_and_quarantine_share_single_topic_scan(spark, empty_dir, monkeypatch):
    # Synthetic test data, including the corrupted payload.
    messages_df = messages(spark, [view("a"), b"{", {"collection": "search"}])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = messages_df.mapInArrow(count_rows, messages_df.schema)
    monkeypatch.setattr(quarantine, "read_messages", lambda *_: instrumented_df)
    assert_rows_equal(
        quarantine.quarantine_replay(spark, empty_dir),
        [(0, 1, "malformed", 0, (), False)],
    )
    assert rows_read.value == 3


def test_all_unreadable_messages_are_quarantined_without_dropping_valid_views(
    spark, tmp_path
):
    # Synthetic test data, including the corrupted payload.
    array_payload = json.dumps([view(None), view("a"), view("b"), view("")]).encode()
    payloads = [
        None,
        b"",
        b"\xff",
        {"_id": "a"},
        {"_id": "b"},
        view(None),
        view("a"),
        array_payload,
    ]
    message_rows = [
        message(*offset_and_payload) for offset_and_payload in enumerate(payloads)
    ]
    reasons = ["empty", "empty", "malformed", "no_collection", "no_collection"]
    expected = [
        (0, offset, reason, 0, (), False) for offset, reason in enumerate(reasons)
    ]
    expected.append((0, 7, "not_object", 4, ("b", ""), True))
    data_dir = write_dataset(tmp_path, topic_messages=message_rows * 2)
    assert_rows_equal(quarantine.quarantine_replay(spark, data_dir), expected * 2)
