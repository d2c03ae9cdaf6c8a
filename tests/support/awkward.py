"""Generate a small dataset with a high density of edge cases.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values co-occur.
All data is synthetic, including the addresses and the deliberately corrupted payloads.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support.tables import message, write_dataset
from viewmart.functions.times import (
    DAY,
    MIN_EPOCH_SECONDS,
    HOUR,
    MAX_EPOCH_SECONDS,
    WEEK,
)
from viewmart.schemas import CART, CHECKOUT, HOME_VIEW, ORDER, PRODUCT_VIEW

EVENT_GAPS = [0, 0, 1, 1, 59, 60, 900, 1799, 1800, 1800, 1801, 3600]
LONG_EVENT_GAPS = [DAY - 1, DAY, DAY + 1, WEEK, WEEK + 1]
EDGE_CASE_TIMESTAMPS = [
    *(None, 0, -1, -1801, 1704067200000, 2**63 - 1, -(2**63)),
    *(
        MIN_EPOCH_SECONDS - 1,
        MIN_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS + 1,
    ),
]
EDGE_CASE_IDS = [None, "", "e", "E"]
DEVICES = ["crawler"] * 8 + [
    "",
    None,
    "D",
    "d",
    "d ",
    *(f"device-{n}" for n in range(14)),
]
PRODUCTS = ["7"] * 5 + [
    "",
    None,
    "07",
    "7 ",
    "10",
    "9",
    "é",
    "～",
    "\U0001f600",
    "A",
    "a",
]
STORES = ["1", "1", "2", "", None]
EVENT_TYPES = [PRODUCT_VIEW] * 9 + [CART] * 3 + [CHECKOUT, CHECKOUT, ORDER, ORDER, None]
EVENT_TYPES += [PRODUCT_VIEW.upper(), f"{PRODUCT_VIEW} "]
USER_AGENTS = [
    *(None, "", "x", "X", "x "),
    *("Chrome/1 Mobile Android", "Chrome/1\r Mobile", "Chrome/1\n Mobile"),
]
EMAILS = [
    *(None, "", " "),
    *("ann@example.com", " Ann@Example.com ", "É@example.com", "é@example.com", "5"),
]
QUERY_STRINGS = [
    *("", "", "", "", "#top", "#?utm_source=late"),
    *("?utm_source=", "?xutm_source=a", "?utm_source=É"),
    *(
        "?utm_source=Mail&utm_source=other",
        "?a=?utm_medium=no&utm_medium=CPC#&utm_source=no",
    ),
    *(
        "?utm_source=&utm_source=second&utm_medium=a%20b",
        "&utm_source=nope",
        "?&utm_medium=a\nb",
    ),
]
EXTERNAL_URLS = [
    *(
        None,
        "",
        "?only",
        "https://",
        "HTTP://A.example/x",
        "app://x/?to=https://b.example/y",
    ),
    *("https://Find.example:8443?q=1", "https://u@c.example/", "https://u@c.example/ "),
    "https://long.example/" + "ü" * 40_000,
]
LOCAL_TIMES = [
    *(None, "", "2024-02-29 23:59:59", "2023-02-29 10:00:00", "2024-03-31 02:30:00"),
    *(
        "2024-01-01T10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
        "2024-1-01 10:00:00",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 10:00:00",
        "0001-01-01 00:00:00",
    ),
    *("1582-10-10 05:00:00", "２０２４-01-01 10:00:00"),
]
SIZE_OPTION = {
    "option_label": "size",
    "option_id": "1",
    "value_label": "M",
    "value_id": "2",
}
OPTIONS = [
    *(
        None,
        [],
        [None],
        [{}],
        [SIZE_OPTION],
        [SIZE_OPTION, SIZE_OPTION],
        [{"option_label": "size"}],
    ),
    [SIZE_OPTION, {"option_label": "size", "value_label": 'größer "als"\n\\'}],
]
OPTION_JSON_STRINGS = [
    *(json.dumps(option) for option in OPTIONS[1:]),
    *(None, "", "null", "[", json.dumps(SIZE_OPTION), json.dumps([SIZE_OPTION]) + "x"),
    '[{"option_label": 5, "value_label": true}, 3, {"Option_Label": "a", "value_label": "b"}]',
    '[{"option_label": "", "value_label": ""}, {"option_label": "s\\u0069ze", "value_label": "M"}]',
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b' "text" ',
        b"[]",
        b"{}",
        b'{"unknown": [1]}',
        b"plain",
    ),
    *(
        b'{"_id": "cut',
        b'{"_id": "a",}',
        b"{'_id': 'a'}",
        b'{"id": NaN}',
        b"1,2",
        b"{}]",
        b"{}{}",
    ),
    b'{"collection": "view_product_detail", "_id": "tail"} tail',
    b'[{"collection": "view_product_detail", "_id": "listed"}]',
    b'{"collection": "view_product_detail", "_id": "\xff"}',
]
MISTYPED_FIELDS = [
    *({"time_stamp": value} for value in ("1711324800", 1711324800.5, 2**63, True)),
    *({"option": value} for value in ("", "[]", SIZE_OPTION)),
    *(
        {"product_id": 7},
        {"store_id": False},
        {"utm_source": "true"},
        {"recommendation": 1},
    ),
    {"Product_ID": "8", "consent": {"ads": False}},
]
AGENT_RULES = [
    {"rule_no": 30, "kind": "browser", "pattern": "Chrome/|x", "family": "Chrome"},
    {"rule_no": 20, "kind": "os", "pattern": "Android?", "family": "Android"},
    {
        "rule_no": 10,
        "kind": "browser",
        "pattern": "Chrome/.* Mobile",
        "family": "Chrome Mobile",
    },
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    return write_dataset(
        folder,
        topic_messages=messages,
        consumer_commits=_generate_commits(rng, messages),
        event_archive=_generate_archive(rng),
        stored_views=_generate_facts(rng),
        stored_products=[
            {"product_id": key, "url": None if key else "old"}
            for key in ("7", "", "unused")
        ],
        stored_referrers=[
            {"referrer_url": url, "domain_name": "old"}
            for url in ("", "https://", "gone")
        ],
        stored_agents=[
            {
                "user_agent": agent,
                "browser": rng.choice([None, "old"]),
                "os": agent[:1] or None,
            }
            for agent in ("", "x", "unused", USER_AGENTS[5])
        ],
        stored_hours=[
            {"date": date(2024, month, day), "hour": hour, "day_of_week": "old"}
            for month, day in [(1, 14), (1, 16), (3, 10), (3, 30)]
            for hour in range(20)
        ],
        agent_rules=AGENT_RULES,
        erasure_requests=[
            {"request_id": request_id, "device_id": device, "email_address": email}
            for request_id, (device, email) in enumerate(
                [("d", " "), ("", " ANN@example.com"), (None, "É@example.com")]
            )
        ],
    )


def _events(rng: random.Random, start_time: datetime, days: int, visits: int):
    """Yield (arrival time, event) pairs, including duplicate and late deliveries."""
    for _ in range(visits):
        device = rng.choice(DEVICES)
        store = rng.choice(STORES)
        event_time = int(start_time.timestamp()) + rng.randrange(days * 24) * HOUR
        url = rng.choice(EXTERNAL_URLS)
        gaps = rng.choice(
            [EVENT_GAPS, EVENT_GAPS, EVENT_GAPS + LONG_EVENT_GAPS, [0, 1, 1, 29]]
        )
        for _ in range(rng.randint(1, 16)):
            event_time += rng.choice(gaps)
            referrer = url if rng.random() < 0.85 else rng.choice(EXTERNAL_URLS)
            url = f"https://shop.example/{int(rng.paretovariate(0.4))}{rng.choice(QUERY_STRINGS)}"
            url = url if rng.random() < 0.93 else rng.choice(EXTERNAL_URLS[:5])
            event = _generate_event(rng, event_time, device, store, url, referrer)
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                delay = rng.choice([-5, 0, 0, 0.5, 30, 30.999999, 31, 4 * DAY])
                yield datetime.fromtimestamp(event_time, UTC) + timedelta(
                    seconds=delay
                ), event


def _generate_event(
    rng: random.Random, event_time: int, device, store, url, referrer
) -> dict:
    is_signed_in = rng.random() < 0.02
    return {
        "_id": (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.1
            else str(rng.randrange(3000))
        ),
        "time_stamp": (
            event_time if rng.random() < 0.93 else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
        "user_agent": rng.choice(USER_AGENTS),
        "user_id_db": rng.choice(
            ["5", "6", "6 ", "8", ""] if is_signed_in else [None, ""]
        ),
        "device_id": device,
        "api_version": "1.0",
        "store_id": store,
        "local_time": rng.choice(LOCAL_TIMES),
        "show_recommendation": rng.choice([None, "true", "TRUE", " true", "false"]),
        "current_url": url,
        "referrer_url": referrer,
        "email_address": rng.choice(EMAILS if is_signed_in else EMAILS[:3]),
        "recommendation": None if store == "2" else rng.choice([None, True, False]),
        "utm_source": rng.choice([None, True, False]),
        "collection": HOME_VIEW if rng.random() < 0.005 else rng.choice(EVENT_TYPES),
        "product_id": rng.choice(PRODUCTS),
        "option": rng.choice(OPTIONS),
    }


def _generate_archive(rng: random.Random) -> list[dict]:
    deliveries = list(
        _events(rng, datetime(2024, 3, 4, tzinfo=UTC), days=10, visits=110)
    )
    ids = rng.sample(range(-1000, 2**40), len(deliveries))
    return [
        {"archive_id": archive_id, "received_at": arrival_time, **event}
        for archive_id, (arrival_time, event) in zip(ids, deliveries)
    ]


def _generate_facts(rng: random.Random) -> list[dict]:
    facts = [
        dict(
            event,
            collection=PRODUCT_VIEW,
            option=rng.choice(OPTION_JSON_STRINGS),
            inserted_at=arrival_time,
        )
        for arrival_time, event in _events(
            rng, datetime(2024, 1, 12, tzinfo=UTC), days=28, visits=110
        )
    ]
    return facts + rng.sample(facts, 100)


def _generate_messages(rng: random.Random) -> list[dict]:
    deliveries = list(
        _events(rng, datetime(2024, 3, 30, tzinfo=UTC), days=4, visits=70)
    )
    payloads = [
        (rng.choice(deliveries)[0], payload) for payload in MALFORMED_PAYLOADS * 2
    ]
    for arrival_time, event in deliveries:
        record = {
            **event,
            **(rng.choice(MISTYPED_FIELDS) if rng.random() < 0.1 else {}),
        }
        text = json.dumps(
            record, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        payloads.append((arrival_time, text.encode()))
    rng.shuffle(payloads)

    offsets = {0: -1, 1: 2**33, 5: 2**20 - 30}
    rows = []
    for arrival_time, payload in payloads:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 30 + [2, 3, 1024, 2**21])
        rows.append(
            message(
                offsets[partition], payload, partition=partition, timestamp=arrival_time
            )
        )
    return rows


def _generate_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    def make_commit(
        group_id: str, partition: int, offset: int, day: int = 2, topic="clicks"
    ) -> dict:
        committed_at = datetime(2024, 4, day, tzinfo=UTC)
        commit_key = {"group_id": group_id, "topic": topic, "partition": partition}
        return {**commit_key, "next_offset": offset, "committed_at": committed_at}

    p0_offsets, p1_offsets, p5_offsets = (
        [row["offset"] for row in messages if row["partition"] == n] for n in (0, 1, 5)
    )
    relay_group = "bridge-consumer-group"
    return [
        *(
            make_commit(relay_group, 0, offset)
            for offset in rng.sample(p0_offsets, 2) * 2
        ),
        make_commit(relay_group, 0, p0_offsets[-1], day=1),
        make_commit(relay_group, 1, p1_offsets[0]),
        make_commit(relay_group, 5, p5_offsets[0] - 1),
        make_commit(relay_group.upper(), 0, p0_offsets[-1] + 1),
        make_commit(relay_group.upper(), 1, p1_offsets[-1] + 2),
        make_commit("", 0, 3, topic="other"),
    ]
