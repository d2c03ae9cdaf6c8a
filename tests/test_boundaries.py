"""Boundary-condition tests for reports and audits, checked against hand-computed results.

All sites and addresses are fictional. Epoch second 0 is Thursday, 1 January 1970.
"""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support.ahead import precompute_cases
from tests.support.compare import assert_rows_equal
from tests.support.tables import message, view, write_dataset
from viewmart.catalog import get_all_jobs
from viewmart.functions.times import DAY, MAX_EPOCH_SECONDS, WEEK
from viewmart.schemas import CART, CHECKOUT, ORDER, PRODUCT_VIEW

JOBS = get_all_jobs()
MONDAY = 4 * DAY
EPSILON = 1e-6


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def event(time, product="p", kind=PRODUCT_VIEW, device="d", **fields) -> dict:
    return {
        "time_stamp": time,
        "product_id": product,
        "collection": kind,
        "device_id": device,
        **fields,
    }


def facts(*rows: dict) -> dict:
    return {"stored_views": [{"inserted_at": at(0), **row} for row in rows]}


def archive(*rows: dict) -> dict:
    return {
        "event_archive": [
            {"archive_id": n, "received_at": at(0), **row} for n, row in enumerate(rows)
        ]
    }


def topic(*payloads) -> dict:
    return {"topic_messages": [message(*entry) for entry in enumerate(payloads)]}


def log(*offsets_and_times) -> dict:
    return {
        "topic_messages": [
            message(offset, b"{}", timestamp=at(time))
            for offset, time in offsets_and_times
        ]
    }


def commits(*rows) -> dict:
    topic_partition = {"topic": "clicks", "partition": 0}
    return {
        "consumer_commits": [
            {**topic_partition, "group_id": g, "next_offset": n, "committed_at": at(t)}
            for g, n, t in rows
        ]
    }


def touch(time, domain, **fields) -> dict:
    return event(
        time,
        referrer_url=f"https://{domain}/",
        current_url="https://shop.example/",
        **fields,
    )


SESSION_GAP_FACTS = facts(event(0, "a"), event(1800, "b"), event(3601, "c"))
EMPTY_KEYS = {"product_id": "", "referrer_url": "", "user_agent": ""}

# Job name -> (input tables, result columns with an optional WHERE clause, expected rows).
CASES = {
    "view_sessions": (
        SESSION_GAP_FACTS,
        "session_start, session_end, views",
        [(0, 1800, 2), (3601, 3601, 1)],
    ),
    "product_entry_exit": (
        SESSION_GAP_FACTS,
        "product_id, entries, exits, bounces",
        [("a", 1, 0, 0), ("b", 0, 1, 0), ("c", 1, 1, 1)],
    ),
    "approx_dwell_quantiles": (SESSION_GAP_FACTS, "dwells, p50", [(1, 1800)]),
    "also_viewed_products": (
        facts(event(0, "a"), *(event(1800, p) for p in "bcde"), event(-1801, "z")),
        "other_product_id WHERE product_id = 'a'",
        [("b",), ("c",), ("d",)],
    ),
    "burst_devices": (
        facts(
            *(
                event(time, device=str(last))
                for last in (59, 60)
                for time in (*range(9), last)
            )
        ),
        "device_id, peak_views, peak_start",
        [("59", 10, 0)],
    ),
    "abandoned_carts": (
        archive(
            *(event(time, str(time), CART) for time in (-1, 0, DAY, DAY + 1)),
            event(DAY, kind=ORDER),
        ),
        "product_id WHERE abandoned = 1",
        [("-1",), ("86401",)],
    ),
    "purchase_funnel": (
        archive(
            event(5),
            event(5, kind=CART),
            event(4, kind=CHECKOUT),
            event(6, kind=ORDER),
            event(DAY, kind=CHECKOUT),
        ),
        "viewed, carted, checked_out, ordered",
        [(1, 1, 0, 0)],
    ),
    "order_attribution": (
        archive(
            touch(0, "a.example"),
            touch(0, "b.example"),
            touch(9, "shop.example"),
            *(event(time, kind=ORDER) for time in (-1, 0, WEEK, WEEK + 1)),
        ),
        "domain_name, orders",
        [("b.example", 2), (None, 2)],
    ),
    "referrer_chain_origin": (
        archive(
            event(0, current_url="u"),
            *(event(time, referrer_url="u") for time in (1800, 1801)),
        ),
        "archive_id, origin_id, hops",
        [(0, 0, 0), (1, 0, 1), (2, 2, 0)],
    ),
    "retention_cohorts": (
        facts(
            event(MONDAY - 1),
            event(MONDAY),
            event(MONDAY + WEEK - 1),
            event(0, device="e"),
        ),
        "cohort_week, weeks_later, retention",
        [(date(1969, 12, 29), 0, 1.0), (date(1969, 12, 29), 1, 0.5)],
    ),
    "rolling_active_devices": (
        facts(*(event(-days * DAY, device=str(days)) for days in (0, 6, 7, 27, 28))),
        "devices_1d, devices_7d, devices_28d WHERE date = '1970-01-01'",
        [(1, 2, 4)],
    ),
    "browser_os_share": (
        facts(event(0, user_agent="x"), event(0, user_agent="X"))
        | {"stored_agents": [{"user_agent": "x", "browser": "B"}]},
        "browser, share WHERE level = 'browser'",
        [("B", 0.5), (None, 0.5)],
    ),
    "campaign_traffic": (
        facts(
            *(
                event(0, current_url=url)
                for url in (
                    "?utm_source=AÉ&utm_source=b",
                    "#?utm_source=c",
                    "?utm_source=",
                )
            )
        ),
        "source, medium, views",
        [("aÉ", None, 1)],
    ),
    "hourly_traffic_anomalies": (
        facts(
            *(event(-days * DAY) for days in range(1, 8)),
            *[event(3600)] * 5,
            *[event(7200)] * 6,
        ),
        "hour, verdict WHERE views > 0",
        [(1, "normal"), (2, "spike")],
    ),
    "store_local_hours": (
        facts(
            *(event(0, local_time=f"{year}-02-29 23:59:59") for year in (2023, 2024))
        ),
        "local_hour, share",
        [(23, 0.5), (None, 0.5)],
    ),
    "store_traffic_rollup": (
        facts(
            event(-1, email_address=" "),
            event(0, None),
            event(DAY, "q"),
            event(MAX_EPOCH_SECONDS + 1),
        ),
        "level, views, devices, products, signed_in_views WHERE level IN ('month', 'all')",
        [("month", 1, 1, 1, 1), ("month", 2, 1, 1, 0), ("all", 3, 1, 2, 1)],
    ),
    "views_by_hour_of_week": (
        facts(*map(event, (-1, 0, 3599, WEEK))),
        "* WHERE views > 0",
        [("Wed", 23, 1, 1, 1), ("Thu", 0, 3, 2, 2)],
    ),
    "views_by_referrer_domain": (
        topic(
            *(
                view(url, referrer_url=url)
                for url in (None, "HTTP://a", "x http://a:1?q/r")
            )
        ),
        "*",
        [(None, 1), ("", 1), ("a:1?q", 1)],
    ),
    "top_products_daily": (
        facts(*(event(0, str(n)) for n in range(11)), event(DAY, "9")),
        "product_id WHERE rank >= 10",
        [("8",)],
    ),
    "product_view_concentration": (
        facts(event(0, "9"), event(0, "10"))
        | {"stored_products": [{"product_id": ""}]},
        "product_id, rank, running_share",
        [("10", 1, 0.5), ("9", 2, 1.0), ("", 3, 1.0)],
    ),
    "product_weekly_trend": (
        facts(event(MONDAY - 1, "a"), event(MONDAY, "b"), event(MONDAY, "c")),
        "product_id, growth, gain_rank WHERE week_start >= '1970-01-05'",
        [("a", -1.0, 3), ("b", None, 1), ("c", None, 1)],
    ),
    "option_popularity": (
        facts(
            event(
                0,
                option='[{"option_label": "a", "value_label": 1.50},'
                ' {"option_label": "a", "value_label": "1.50"}]',
            )
        ),
        "value_label, views",
        [("1.50", 1)],
    ),
    "recommendation_share": (
        archive(
            event(0, _id="a", show_recommendation="TRUE", recommendation=True),
            event(0, show_recommendation=" true"),
            event(0),
        ),
        "views, shown_views, recommended_share",
        [(2, 1, 1.0)],
    ),
    "load_outages": (
        facts(
            *(
                {"inserted_at": at(time)}
                for time in (0, 3600, 7200 + EPSILON, 7200 + EPSILON)
            )
        ),
        "last_load, gap_seconds, resumed_rows",
        [(at(3600), 3600, 2)],
    ),
    "load_reconciliation": (
        archive(*(view(event_id) for event_id in ("a", "b", "c", None)))
        | facts(*map(view, "bccA")),
        "status, source_rows, stored_rows",
        [("missing", 1, 0), ("ok", 1, 1), ("repeated", 1, 2), ("unsourced", 0, 1)],
    ),
    "star_integrity_audit": (
        facts(*map(event, (3599, 3600, MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS + 1)))
        | {"stored_hours": [{"date": date(1970, 1, 1), "hour": 0}]},
        "null_facts, matched_facts, orphan_facts WHERE dimension = 'dim_time'",
        [(1, 1, 2)],
    ),
    "arrival_delay_report": (
        archive(
            *(
                event(9, received_at=at(9 + delay))
                for delay in (-EPSILON, 0, 31 - EPSILON, 31)
            ),
            event(None),
        ),
        "untimed, early, late, p50_delay, p99_delay",
        [(1, 1, 1, 0, 31)],
    ),
    "duplicate_id_audit": (
        archive(
            *(view("", received_at=at(time)) for time in (0, 30 - EPSILON, 30)),
            view("", ip=""),
        ),
        "deliveries, versions, batches",
        [(4, 2, 2)],
    ),
    "redelivery_lateness": (
        archive(*(view("a", received_at=at(time)) for time in (0, 30, 31))),
        "caught, missed WHERE lateness_seconds = 30",
        [(1, 1)],
    ),
    "event_field_profile": (
        archive(*({"ip": text} for text in (None, "", " ", "😀😀"))),
        "* WHERE field = 'ip'",
        [("ip", 1, 1, 3, 2)],
    ),
    "batch_row_count": (
        log((0, 0), (1, 30 - EPSILON), (2, 30)),
        "*",
        [(at(0), 2, 4), (at(30), 1, 2)],
    ),
    "offset_gaps": (log((5, 0), (6, 0), (8, 1)), "*", [(0, 7, 7, 1, at(1))]),
    "preview_batch": (
        log(*((n, -n // 2) for n in range(7))),
        "position, offset WHERE position >= 5",
        [(5, 1)],
    ),
    "partition_balance": (
        log((0, 0), (9, 0)),
        "messages, top_key, share",
        [(2, None, 1.0)],
    ),
    "offset_policy": (
        log((5, 0), (8, 0)) | commits(*((str(n), n, 0) for n in (4, 5, 9, 10))),
        "committed, status, backlog, lost_offsets",
        [(4, "lost", 2, 1), (5, "ok", 2, 0), (9, "ok", 0, 0), (10, "ahead", 2, 0)],
    ),
    "consumer_lag_history": (
        log((5, 1), (8, 2), (20, 2 + EPSILON)) | commits(("g", 6, 0), ("g", 6, 2)),
        "commits, max_lag",
        [(1, 3)],
    ),
    "rejected_messages": (
        topic(
            b"",
            b" ",
            b"null",
            {},
            {"collection": ""},
            view(None, time_stamp="x"),
            view(None),
        ),
        "reason",
        zip(
            [
                "empty",
                "malformed",
                "not_object",
                "no_collection",
                "other_collection",
                "duplicate_id",
            ]
        ),
    ),
    "payload_schema_drift": (
        topic(b'{"ip": "1", "\\u0069p": 1, "IP": null}', b'[{"x": 1}]'),
        "field, json_type, in_schema",
        [("ip", "number", True), ("IP", "null", False)],
    ),
    "drop_null_keys": (
        topic(
            *(
                view(str(n), time_stamp=MAX_EPOCH_SECONDS + n, **EMPTY_KEYS)
                for n in (0, 1)
            ),
            view("2", time_stamp=0),
        ),
        "_id",
        [("0",)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_case(session, name):
        tables, selection, _ = CASES[name]
        columns, _, condition = selection.partition(" WHERE ")
        result_df = JOBS[name](session, write_dataset(data_dirs[name], **tables))
        return (
            result_df.filter(condition or "true").select(columns.split(", ")).toArrow()
        )

    yield from precompute_cases(request, spark, run_case)


@pytest.mark.parametrize("name", CASES)
def test_boundary_conditions(results, name):
    assert_rows_equal(results[frozenset([name])].result(), CASES[name][2])
