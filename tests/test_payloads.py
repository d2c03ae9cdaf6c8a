"""Test payload decoding. All malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support.awkward import MALFORMED_PAYLOADS
from tests.support.compare import collect_records
from tests.support.tables import messages
from viewmart.functions.payloads import (
    decode_payload,
    is_json,
    listed_objects,
    json_field_types,
    object_signature,
    options_from_json,
    options_to_json,
)
from viewmart.operators.events import decode_collection, decode_events
from viewmart.schemas import EVENT_FIELDS

NULL_OPTION = dict.fromkeys(["option_label", "option_id", "value_label", "value_id"])

DECODING_CASES = [
    (
        b'{"_id": "a", "time_stamp": -1, "utm_source": false}',
        {"_id": "a", "time_stamp": -1, "utm_source": False},
    ),
    (b' \n{"_id": " a\\u00e9\\n"}\r\t', {"_id": " aé\n"}),
    (
        b'{"_id": 12, "ip": true, "id": {"a": [1]}}',
        {"_id": "12", "ip": "true", "id": '{"a":[1]}'},
    ),
    (b'{"_ID": "a", "unknown": {"_id": "b"}, "seal": "c", "id": "d"}', {"id": "d"}),
    (b'{"time_stamp": "17", "id": "a"}', {"id": "a"}),
    (b'{"time_stamp": 1.5, "id": "a"}', {"id": "a"}),
    (b'{"time_stamp": 1e3, "id": "a"}', {"id": "a"}),
    (b'{"time_stamp": 9223372036854775808, "id": "a"}', {"id": "a"}),
    (b'{"time_stamp": 9223372036854775807}', {"time_stamp": 2**63 - 1}),
    (b'{"time_stamp": {"id": "x", "id": "y"}, "id": "a"}', {"id": "a"}),
    (b'{"utm_source": "true", "utm_medium": 1, "id": "a"}', {"id": "a"}),
    (b'{"option": "", "id": "a"}', {"id": "a"}),
    (b'{"option": "[]", "id": "a"}', {"id": "a"}),
    (b'{"option": {"id": "x"}, "id": "a"}', {"id": "a"}),
    (b'{"option": [1, {"id": "x"}], "id": "a"}', {"id": "a"}),
    (b'{"option": [], "option": ""}', {}),
    (b'{"option": "", "id": "option", "option": []}', {"option": [], "id": "option"}),
    (b'{"option": []}', {"option": []}),
    (
        b'{"option": [null, {"value_id": 3}]}',
        {"option": [None, {**NULL_OPTION, "value_id": "3"}]},
    ),
    (b'{"_id": "a", "_id": "b", "ip": "c", "ip": null}', {"_id": "b"}),
    (b'{"time_stamp": 1, "time_stamp": "x"}', {}),
    (b'{"utm_source": 0, "utm_source": true}', {"utm_source": True}),
    (b'{"_id": 1.50, "ip": 1e3, "id": -0}', {"_id": "1.50", "ip": "1e3", "id": "-0"}),
    (b'{"_id": 12345678901234567890.123}', {"_id": "12345678901234567890.123"}),
    (
        b'{"option": [{"value_id": 1.50}]}',
        {"option": [{**NULL_OPTION, "value_id": "1.50"}]},
    ),
    (
        b'{"id": "a:1.50", "time_stamp": 7, "utm_source": true, "utm_medium": "true", "ip": false}',
        {"id": "a:1.50", "time_stamp": 7, "utm_source": True, "ip": "false"},
    ),
    (b'{"x": 0.5, "time_stamp": "7", "option": [], "option": "[]"}', {}),
    (
        b'{"_id":"a","time_stamp":{"k":{"z":1,"z":2},"ip":"inner"},"ip":"x"}',
        {"_id": "a", "ip": "x"},
    ),
    (b'{"_id": "a", 1.5: 2.5}', {}),
    (b'{"_id": "a"},{"seal": "1"}', {}),
    (b'{"_id": "a"},{"seal": "1"}]', {}),
    *((payload, {}) for payload in MALFORMED_PAYLOADS),
]


def collect_sorted_by_offset(df) -> list[dict]:
    return sorted(collect_records(df), key=lambda record: record["offset"])


def parse_strict_json(payload: bytes | None):
    """Return [value] if the payload is exactly one RFC 8259 JSON value, otherwise None."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads((payload or b"").decode(), parse_constant=reject_constant)]
    except ValueError:
        return None


@pytest.fixture(scope="module")
def mangled():
    """Return known malformed payloads plus valid ones fuzzed by replacing, adding or removing bytes."""
    rng = random.Random(3)
    nested = b'{"a": [1, -2.5e3, "x\\"y"], "b": {"c": null, "c": 1}, "a": "\xc3\xa9"}'
    seeds = [nested, b"[true]", b'"s"', b"10"]
    tokens = [
        b"",
        *(bytes([byte]) for byte in b"{}[]\",:\\ \t\n0-+.eu'/\x00\x0b\xff\xc3\xed\xa0"),
    ]
    payloads = list(MALFORMED_PAYLOADS)
    for _ in range(4_000):
        payload = rng.choice(seeds[:1] * 3 + seeds)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(payload))
            payload = (
                payload[:index]
                + rng.choice(tokens)
                + payload[index + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    return payloads


def test_decode_events_uses_declared_schema(spark):
    events_df = decode_events(
        messages(spark, [payload for payload, _ in DECODING_CASES])
    )
    assert events_df.dtypes[2:] == list(EVENT_FIELDS.items())
    for (payload, expected), event in zip(
        DECODING_CASES, collect_sorted_by_offset(events_df), strict=True
    ):
        non_null_fields = {
            name: event[name] for name in EVENT_FIELDS if event[name] is not None
        }
        assert non_null_fields == expected, payload


def test_is_json_matches_strict_parser(spark, mangled):
    records = collect_sorted_by_offset(
        messages(spark, mangled).select("offset", is_json().alias("valid"))
    )
    for payload, record in zip(mangled, records, strict=True):
        assert record["valid"] == (parse_strict_json(payload) is not None), payload


def test_json_field_types_match_strict_parser(spark, mangled):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    signatures_df = messages(spark, mangled).withColumn("outline", object_signature())
    records = collect_sorted_by_offset(
        signatures_df.select("offset", json_field_types("outline").alias("members"))
    )
    for payload, record in zip(mangled, records, strict=True):
        (value,) = parse_strict_json(payload) or [None]
        members = value.items() if isinstance(value, dict) else []
        expected = [
            (key, type_names.get(type(member), "number")) for key, member in members
        ]
        actual = [
            (member["field"], member["json_type"]) for member in record["members"] or []
        ]
        assert sorted(actual) == sorted(expected), payload


def test_invalid_bytes_become_replacement_characters(spark, mangled):
    records = collect_sorted_by_offset(
        messages(spark, mangled).select("offset", decode_payload().alias("text"))
    )
    expected = [
        None if value is None else value.decode(errors="replace") for value in mangled
    ]
    assert [record["text"] for record in records] == expected


def test_options_serialize_to_compact_json_without_null_fields(spark):
    options = [None, [], [None, {}], [{"value_id": "1", "option_label": 'größe "x"\n'}]]
    events_df = decode_events(
        messages(spark, [{"option": option} for option in options])
    )
    records = collect_sorted_by_offset(
        events_df.select("offset", options_to_json().alias("text"))
    )
    expected = [
        None,
        "[]",
        "[null,{}]",
        '[{"option_label":"größe \\"x\\"\\n","value_id":"1"}]',
    ]
    assert [record["text"] for record in records] == expected


def test_decode_collection_matches_escaped_collection_name(spark):
    payloads = [
        b'{"collection": "view\\u005fproduct_detail"}',
        b'{"id": "view_product_detail"}',
    ]
    views_df = decode_collection(messages(spark, payloads), [])
    assert [view["offset"] for view in collect_records(views_df)] == [0]


def test_filters_do_not_reparse_payload(spark, capsys):
    events_df = decode_events(messages(spark, [{}]).repartition(2))
    events_df.explain()
    parse_count = capsys.readouterr().out.count("from_json")
    events_df.filter((col("collection") == "a") & col("_id").isNotNull()).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json") == parse_count
    assert (
        plan.count("from_json(ArrayType") == 2
    ), "one quick parse, and one where that cannot do"


@pytest.mark.parametrize("unknown", [1, 0.5], ids=["quick parse", "by literals"])
def test_custom_schema_uses_same_decoding_rules(spark, unknown):
    fields = {
        "utm_source": "string",
        "n": "int",
        "x": "double",
        "consent": "struct<ads:boolean>",
    }
    cases = [
        (("mail", 7, 2, {"ads": True}), ["mail", 7, 2.0, {"ads": True}]),
        ((False, 2**31, "2", {"ads": "true"}), ["false", None, None, {"ads": None}]),
        ((None, "7", True, [{"ads": True}]), [None] * 4),
    ]
    messages_df = messages(
        spark,
        [{**dict(zip(fields, values)), "unknown": unknown} for values, _ in cases],
    )
    events = collect_sorted_by_offset(decode_events(messages_df, fields))
    assert [[event[name] for name in fields] for event in events] == [
        expected for _, expected in cases
    ]
    with pytest.raises(ValueError, match="cannot have the type date"):
        decode_events(messages_df, {"day": "date"})


def test_options_from_json_skips_non_objects_and_preserves_numeric_literals(spark):
    text = r'["{\"option_label\": \"a\"}", [{}], null, {"option_label": "s1", "value_label": 1.50}]'
    assert spark.range(1).select(options_from_json(lit(text))).first()[0] == [
        ("s1", "1.50")
    ]


def test_json_array_objects_are_extracted_verbatim(spark):
    first = r'{"a": [1.50, {"b": "}]\""}]}'
    second = "{ }"
    payloads = [
        f' [1, {first}, "{{}}", [{{}}],\n{second}]'.encode(),
        b"[]",
        b"{}",
        b"[{}",
        None,
    ]
    records = collect_sorted_by_offset(
        messages(spark, payloads).select("offset", listed_objects().alias("objects"))
    )
    assert [record["objects"] for record in records] == [
        [first, second],
        [],
        None,
        None,
        None,
    ]
