"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import query, collect_tuples
from viewmart.catalog import expand_sql
from viewmart.reports import estimates


@pytest.fixture(params=["large_shop", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def collect_by_key(rows) -> dict:
    return {row[:-1]: row[-1] for row in collect_tuples(rows)}


def assert_estimates_close(estimated, exact) -> None:
    estimated, exact = collect_by_key(estimated), collect_by_key(exact)
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 1)
        for key, count in exact.items()
    )


def test_product_reach(spark, data_dir):
    exact_sql = """
        SELECT product_id, count(*), count(DISTINCT device_id) FROM stored_views
        WHERE product_id IS NOT NULL GROUP BY ALL
    """
    assert_estimates_close(
        estimates.approx_product_reach(spark, data_dir), query(data_dir, exact_sql)
    )


def test_reach_counts_empty_device_id_but_not_null(spark):
    facts = spark.sql("VALUES ('a', ''), ('b', NULL)").toDF("product_id", "device_id")
    assert sorted(collect_tuples(estimates.product_reach(facts))) == [
        ("a", 1, 1),
        ("b", 1, 0),
    ]


def test_store_reach_at_every_rollup_level(spark, data_dir):
    exact_sql = """
        WITH facts AS (FROM ({{dated_facts}}) WHERE date IS NOT NULL AND device_id IS NOT NULL)
        SELECT level, store_id, start, count(DISTINCT device_id) FROM (
            SELECT 'day' AS level, store_id, date AS start, device_id FROM facts
            UNION SELECT 'week', store_id, date_trunc('week', date)::DATE, device_id FROM facts
            UNION SELECT 'store', store_id, NULL, device_id FROM facts
            UNION SELECT 'all', NULL, NULL, device_id FROM facts
        ) GROUP BY ALL
    """
    reach = estimates.approx_store_reach_rollup(spark, data_dir)
    assert_estimates_close(reach, query(data_dir, expand_sql(exact_sql)))


def test_dwell_quantiles(spark, data_dir):
    exact_sql = """
        SELECT store_id, list(dwell ORDER BY dwell) FROM (
            SELECT store_id, time_stamp - lag(time_stamp) OVER (
                PARTITION BY store_id, device_id ORDER BY time_stamp
            ) AS dwell
            FROM stored_views WHERE device_id IS NOT NULL AND {{usable_time}}
        ) WHERE dwell BETWEEN 1 AND 1800 GROUP BY ALL
    """
    dwell_times_by_store = dict(collect_tuples(query(data_dir, expand_sql(exact_sql))))
    estimated = collect_tuples(estimates.approx_dwell_quantiles(spark, data_dir))
    assert len(estimated) == len(dwell_times_by_store)
    for store, count, *quantiles in estimated:
        dwell_times = dwell_times_by_store[store]
        assert count == len(dwell_times)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in dwell_times
            assert bisect_left(dwell_times, value) <= (probability + 0.005) * count + 1
            assert bisect_right(dwell_times, value) >= (probability - 0.005) * count - 1


def test_heavy_referrers(spark, data_dir):
    exact_sql = "SELECT referrer_url, count(*) FROM event_archive WHERE referrer_url <> '' GROUP BY ALL"
    counts = dict(collect_tuples(query(data_dir, exact_sql)))
    threshold = sum(counts.values()) / 1_000
    estimated = dict(collect_tuples(estimates.approx_heavy_referrers(spark, data_dir)))
    assert estimated.keys() >= {
        url for url, count in counts.items() if count >= 2 * threshold
    }
    assert all(
        counts[url] >= threshold >= abs(counts[url] - estimated[url])
        for url in estimated
    )
