"""Tests for the time, URL and user agent functions. All URLs and user agents are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests.support.compare import assert_rows_equal, query, collect_records
from tests.support.tables import make_df
from viewmart.functions import agents, times, urls
from viewmart.functions.agent_families import BUILT_IN_RULES
from viewmart.plans.dimensions import user_agent_full_families

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
WINDOWS = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT}"
MAC = f"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) {WEBKIT}"
IPHONE = f"Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) {WEBKIT}"
ANDROID = f"Mozilla/5.0 (Linux; Android 14; Cubot X) {WEBKIT}"
WEB_VIEW = f"Mozilla/5.0 (Linux; Android 14; Phone; wv) {WEBKIT} Version/4.0"

USER_AGENT_CASES = [
    (None, None, None),
    ("", "Other", "Other"),
    ("not-a-browser", "Other", "Other"),
    (f"{WINDOWS} Chrome/120.0 Safari/537.36", "Chrome", "Windows"),
    (f"{WINDOWS} Chrome/120.0 Safari/537.36 Edg/120.0", "Edge", "Windows"),
    (
        f"{WINDOWS} Chrome/120.0 YaBrowser/24.1 Safari/537.36",
        "Yandex Browser",
        "Windows",
    ),
    (f"{WINDOWS} Chrome/120.0 Safari/537.36 Vivaldi/6.5", "Vivaldi", "Windows"),
    (f"{MAC} Version/17.1 Safari/605.1.15", "Safari", "Mac OS X"),
    (f"{IPHONE} Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS"),
    (f"{IPHONE} CriOS/120.0 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS", "iOS"),
    (f"{IPHONE} FxiOS/121.0 Mobile/15E148 Safari/604.1", "Firefox iOS", "iOS"),
    (f"{IPHONE} Mobile/15E148 [SomeApp/4]", "Mobile Safari UI/WKWebView", "iOS"),
    (f"{IPHONE} Mobile/15E148 [FBAN/FBIOS;FBAV/440.0]", "Facebook", "iOS"),
    (f"{IPHONE} Mobile/15E148 Instagram 310.0", "Instagram", "iOS"),
    (f"{ANDROID} Chrome/120.0 Mobile Safari/537.36", "Chrome Mobile", "Android"),
    (
        f"{ANDROID} SamsungBrowser/23.0 Chrome/115.0 Mobile",
        "Samsung Internet",
        "Android",
    ),
    (
        f"{WEB_VIEW} Chrome/120.0 Mobile Safari/537.36",
        "Chrome Mobile WebView",
        "Android",
    ),
    (
        "Mozilla/5.0 (Android 14; Mobile; rv:121.0) Firefox/121.0",
        "Firefox Mobile",
        "Android",
    ),
    (
        "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
        "Firefox",
        "Linux",
    ),
    (
        "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:121.0) Firefox/121.0",
        "Firefox",
        "Ubuntu",
    ),
    (
        "Mozilla/5.0 (X11; CrOS x86_64 1.0) Chrome/120.0 Safari/537.36 OPR/106",
        "Opera",
        "Chrome OS",
    ),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1)", "Googlebot", "Other"),
    (
        "Mozilla/5.0 (compatible; NeverSeenBot/1.0; +https://a.example)",
        "NeverSeenBot",
        "Other",
    ),
    ("python-requests/2.31.0", "Python Requests", "Other"),
    ("curl/8.4.0", "curl", "Other"),
]


def classify_user_agents(spark, user_agents, rules):
    df = make_df(spark, "agent string", [(agent,) for agent in user_agents])
    families = agents.browser_family("agent", rules), agents.os_family("agent", rules)
    return df.select("agent", *families)


def test_time_parts_are_utc_and_null_when_out_of_range(spark):
    expected = [
        (0, date(1970, 1, 1), 0, "Thu"),
        (-1, date(1969, 12, 31), 23, "Wed"),
        (1_704_067_199, date(2023, 12, 31), 23, "Sun"),
        (1_709_164_800, date(2024, 2, 29), 0, "Thu"),
        (times.MIN_EPOCH_SECONDS, date.min, 0, "Mon"),
        (times.MAX_EPOCH_SECONDS, date.max, 23, "Fri"),
        *(
            (invalid, None, None, None)
            for invalid in (None, 1_704_067_200_000, 2**63 - 1)
        ),
        (times.MIN_EPOCH_SECONDS - 1, None, None, None),
    ]
    df = make_df(spark, "time_stamp bigint", [row[:1] for row in expected])
    assert_rows_equal(df.select("time_stamp", *times.time_parts()), expected)


def test_epoch_seconds_convert_to_timestamps(spark):
    df = make_df(spark, "time_stamp bigint", [(1_704_067_200,), (2**63 - 1,)])
    new_year = datetime(2024, 1, 1, tzinfo=UTC)
    assert_rows_equal(df.select(times.epoch_to_timestamp()), [(new_year,), (None,)])


def test_referrer_domain_extracts_text_between_scheme_and_slash(spark):
    expected = [
        ("https://www.example.com/a?b=1", "www.example.com"),
        ("https://Search.example.org:8443?q=ring", "Search.example.org:8443?q=ring"),
        ("https://u@a.example.com/x", "u@a.example.com"),
        ("app://x/?to=https://b.example.com/y", "b.example.com"),
        ("HTTP://A.example.com/x", ""),
        ("", ""),
        (None, None),
    ]
    df = make_df(spark, "url string", [row[:1] for row in expected])
    assert_rows_equal(df.select("url", urls.referrer_domain("url")), expected)


def test_built_in_rules_classify_common_and_unknown_user_agents(spark):
    user_agents = [agent for agent, _, _ in USER_AGENT_CASES]
    assert_rows_equal(
        classify_user_agents(spark, user_agents, BUILT_IN_RULES), USER_AGENT_CASES
    )


def test_lowest_numbered_matching_rule_takes_precedence(spark):
    rules_df = make_df(
        spark,
        "rule_no bigint, kind string, pattern string, family string",
        [
            (10, "browser", "a", "Later"),
            (9, "browser", "ab?c|z", "Earlier"),
            (1, "app", "a", "No"),
        ],
    )
    assert_rows_equal(
        classify_user_agents(
            spark, ["xac", "a", "A"], agents.AgentRules.from_table(rules_df)
        ),
        [("xac", "Earlier", "Other"), ("a", "Later", "Other"), ("A", "Other", "Other")],
    )


def test_oversized_rule_table_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        agents.AgentRules.from_table(spark.range(agents.MAX_RULES + 1).toDF("rule_no"))


def test_every_archived_user_agent_gets_browser_and_os_family(spark, shop_dir):
    labelled = user_agent_full_families(spark, shop_dir)
    counts_sql = "SELECT user_agent, count(*) FROM event_archive WHERE user_agent NOT NULL GROUP BY 1"
    assert_rows_equal(
        labelled.select("user_agent", "events"), query(shop_dir, counts_sql)
    )
    browsers = [
        row
        for row in collect_records(labelled)
        if row["user_agent"].startswith("Mozilla/")
    ]
    assert browsers and all(row["browser"] != "Other" and row["os"] for row in browsers)
