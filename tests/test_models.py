"""Evaluate models on holdout data against simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, query, collect_tuples
from tests.support.tables import make_df
from viewmart.catalog import expand_sql
from viewmart.functions.times import WEEK
from viewmart.graphs.products import detect_product_communities
from viewmart.models import forecast, propensity, recommendations, segments, vectors
from viewmart.schemas import ARCHIVE_FIELDS, CART, PRODUCT_VIEW
from viewmart.sources.datasets import read_table

TRAIN_UNTIL = int(recommendations.DEFAULT_TRAIN_UNTIL.timestamp())


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return query(data_dir, expand_sql(sql)).to_pandas()


def device_views(data_dir: str) -> pd.DataFrame:
    return table(data_dir, "FROM ({{device_views}}) ORDER BY device_id, place")


def get_holdout_transitions(
    views: pd.DataFrame, known_products
) -> list[tuple[str, str]]:
    holdout = views[views.time_stamp >= TRAIN_UNTIL]
    next_views = holdout.groupby("device_id").shift(-1)
    same_session = next_views.time_stamp - holdout.time_stamp <= 1800
    transitions = zip(
        holdout.product_id[same_session], next_views.product_id[same_session]
    )
    return [
        (a, b)
        for a, b in transitions
        if a != b and a in known_products and b in known_products
    ]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def load_labelled_views(data_dir: str) -> pd.DataFrame:
    sql = """
        WITH events AS MATERIALIZED (FROM ({{device_events}}) WHERE product_id IS NOT NULL)
        SELECT archive_id, time_stamp,
            if(email_address <> '', 2, 0) + if(len(option) > 0, 1, 0) AS kind,
            EXISTS (
                FROM events c WHERE c.collection = 'add_to_cart' AND c.device_id = v.device_id
                AND c.product_id = v.product_id AND c.time_stamp - v.time_stamp BETWEEN 0 AND 1800
            ) AS carted
        FROM events v WHERE collection = 'view_product_detail'
    """
    views = table(data_dir, sql).set_index("archive_id")
    return views.assign(
        held_out=views.time_stamp >= propensity.DEFAULT_TRAIN_UNTIL.timestamp()
    )


def test_cart_propensity_beats_group_rate_baseline(spark, large_shop_dir):
    views = load_labelled_views(large_shop_dir)
    holdout = views[views.held_out]
    scored = (
        propensity.cart_propensity(spark, large_shop_dir)
        .toPandas()
        .set_index("archive_id")
    )
    assert scored.carted.sort_index().equals(holdout.carted.sort_index())
    group_rates = holdout.kind.map(views[~views.held_out].groupby("kind").carted.mean())
    baseline_auc = roc_auc(holdout.carted, group_rates)
    assert roc_auc(scored.carted, scored.probability) > baseline_auc
    assert scored.probability.mean() == pytest.approx(holdout.carted.mean(), rel=0.1)


def test_cart_labels_match_reference_on_edge_cases(spark, awkward_dir):
    views = load_labelled_views(awkward_dir)
    scored = propensity.cart_propensity(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(scored.drop("probability"), views[views.held_out].carted.items())


def test_cart_propensity_fits_without_positive_labels(spark):
    event = {
        "collection": PRODUCT_VIEW,
        "device_id": "d",
        "product_id": "p",
        "time_stamp": 0,
    }
    views = propensity.build_labelled_views(make_df(spark, ARCHIVE_FIELDS, [event] * 9))
    assert 0 < views.select(propensity.fit(views).probability()).first()[0] < 0.05


def test_cart_propensity_counts_duplicate_views(spark):
    event = {
        "collection": PRODUCT_VIEW,
        "device_id": "d",
        "product_id": "p",
        "time_stamp": 0,
    }
    events = (
        [event] * 90
        + [{**event, "collection": CART}]
        + [{**event, "product_id": "q"}] * 10
    )
    views = propensity.build_labelled_views(make_df(spark, ARCHIVE_FIELDS, events))
    assert views.select(propensity.fit(views).probability()).first()[
        0
    ] == pytest.approx(0.9, 0.01)


def get_validated_recommendations(spark, data_dir) -> tuple[dict, dict]:
    """Validate the ranked lists and return (viewed, recommended) product sets keyed by device."""
    views = device_views(data_dir)
    training = views[views.time_stamp < TRAIN_UNTIL]
    viewed = training.groupby("device_id").product_id.agg(set).to_dict()
    catalogue = set().union(*viewed.values())
    rankings = defaultdict(list)
    for device, *entry in sorted(
        collect_tuples(recommendations.product_recommendations(spark, data_dir))
    ):
        rankings[device].append(entry)
    assert rankings.keys() <= viewed.keys()
    recommended = {
        device: {product for _, product, _ in rankings[device]} for device in viewed
    }
    for device, seen in viewed.items():
        expected_count = min(10, len(catalogue) - len(seen))
        scores = [score for _, _, score in rankings[device]]
        assert [rank for rank, _, _ in rankings[device]] == list(
            range(1, expected_count + 1)
        )
        assert len(recommended[device] & catalogue - seen) == expected_count
        assert scores == sorted(scores, reverse=True)
    return viewed, recommended


def test_recommendations_beat_popularity_baseline(spark, large_shop_dir):
    viewed, recommended = get_validated_recommendations(spark, large_shop_dir)
    reach = Counter(product for seen in viewed.values() for product in seen)
    popular = sorted(reach, key=lambda product: (-reach[product], product))
    views = device_views(large_shop_dir)
    holdout = (
        views[views.time_stamp >= TRAIN_UNTIL].groupby("device_id").product_id.agg(set)
    )
    hits = baseline_hits = 0
    for device in viewed.keys() & set(holdout.index):
        seen = viewed[device]
        unseen = [
            product for product in popular[: 10 + len(seen)] if product not in seen
        ]
        hits += bool(holdout[device] & recommended[device])
        baseline_hits += bool(holdout[device] & set(unseen[:10]))
    assert hits > 1.25 * baseline_hits > 0


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(2)
    paths = [
        [0, *rng.choice(np.arange(1, 90), rng.choice([1, 3, 25]), False)]
        for _ in range(90)
    ]
    paths = [[f"{product:02}" for product in path] for path in [*paths, [0], [99]]]
    reach = Counter(product for path in paths for product in path)
    pairs = [
        (a, b)
        for path in paths
        for i, a in enumerate(path)
        for b in path[i + 1 : i + 4]
    ]
    coviews = Counter(pairs + [(b, a) for a, b in pairs])
    prior = recommendations.PRIOR_DEVICES

    def score_pair(a, b):
        return (coviews[a, b] + prior * (reach[b] / len(paths))) / (reach[a] + prior)

    expected = []
    for device, path in enumerate(paths):
        scored = sorted(
            (-max(score_pair(a, b) for a in path), b) for b in reach if b not in path
        )
        expected += [
            (str(device), rank, b, -score)
            for rank, (score, b) in enumerate(scored[:10], 1)
        ]
    views = [
        (str(device), *entry)
        for device, path in enumerate(paths)
        for entry in enumerate(path)
    ]
    views = make_df(
        spark, "device_id string, time_stamp bigint, product_id string", views
    )
    assert_rows_equal(recommendations.recommend(views), expected)


def test_recommends_all_unseen_products_for_small_catalogue(spark, awkward_dir):
    _, recommended = get_validated_recommendations(spark, awkward_dir)
    assert recommended["crawler"] == set() and any(recommended.values())


def test_products_coviewed_in_holdout_have_similar_embeddings(spark, shop_dir):
    views = device_views(shop_dir)
    embeddings = (
        vectors.product_vectors(spark, shop_dir).toPandas().set_index("product_id")
    )
    counts = views[views.time_stamp < TRAIN_UNTIL].product_id.value_counts()
    assert embeddings.training_views.to_dict() == counts[counts >= 5].to_dict()

    matrix = np.array(embeddings.vector.tolist())
    assert matrix.shape[1] == 16
    matrix -= matrix.mean(axis=0)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = pd.DataFrame(matrix @ matrix.T, embeddings.index, embeddings.index)
    holdout_similarity = np.mean(
        [cosines.at[pair] for pair in get_holdout_transitions(views, embeddings.index)]
    )
    assert (
        holdout_similarity
        > cosines.to_numpy()[~np.eye(len(matrix), dtype=bool)].mean() + 0.3
    )


def test_holdout_transitions_stay_within_product_communities(spark, shop_dir):
    views = device_views(shop_dir)
    training = read_table(spark, shop_dir, "stored_views").where(
        F.col("time_stamp") < TRAIN_UNTIL
    )
    result = detect_product_communities(training).toPandas()
    members = result.groupby("community_id").product_id
    assert sorted(result.product_id) == sorted(
        set(views[views.time_stamp < TRAIN_UNTIL].product_id)
    )
    assert result.community_id.equals(members.transform("min"))
    assert result.products.equals(members.transform("size"))

    communities = dict(zip(result.product_id, result.community_id))
    transitions = pd.DataFrame(
        [
            (communities[a], communities[b])
            for a, b in get_holdout_transitions(views, communities)
        ]
    )
    origins, destinations = (
        transitions[col].value_counts(normalize=True) for col in (0, 1)
    )
    baseline_rate = (origins * destinations).sum()
    assert (transitions[0] == transitions[1]).mean() > baseline_rate + 0.25


def test_segments_have_lower_sse_than_view_count_quintiles(spark, large_shop_dir):
    features_sql = """
        SELECT device_id, count(*), count(DISTINCT product_id), count(DISTINCT {{event_time}}::DATE)
        FROM ({{device_views}}) GROUP BY ALL
    """
    result = segments.visitor_segments(spark, large_shop_dir)
    assert_rows_equal(
        result.drop("segment"), query(large_shop_dir, expand_sql(features_sql))
    )

    devices = result.toPandas().sort_values(["views", "device_id"])
    assert set(devices.segment) == set(range(5))
    points = np.log1p(devices[list(segments.FEATURE_COLUMNS)].to_numpy())
    labels = devices.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    quintiles = np.array_split(points, 5)
    baseline_sse = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert ((points - centroids[labels]) ** 2).sum() < baseline_sse


@pytest.mark.parametrize(("kinds", "used"), [(1, 1), (3, 3), (20, 5)])
def test_no_empty_segments_when_most_devices_are_identical(spark, kinds, used):
    rows = [(1, 1, 1)] * 5_000 + [(views, 1, 1) for views in range(2, kinds + 1)]
    features = make_df(
        spark, "views bigint, products bigint, active_dates bigint", rows
    )
    assert_rows_equal(
        segments.segment(features).select("segment").distinct(), zip(range(used))
    )


def test_forecast_beats_store_mean_baseline(spark, large_shop_dir):
    start = int(forecast.DEFAULT_FORECAST_FROM.timestamp())
    facts = table(large_shop_dir, "FROM stored_views WHERE {{usable_time}}")
    training = facts[facts.time_stamp.between(start - 5 * WEEK, start - 1)]
    means = training.store_id.value_counts() / (5 * 168)
    actual = Counter(zip(facts.store_id, facts.time_stamp // 3600 * 3600))

    result = forecast.hourly_views_forecast(spark, large_shop_dir)
    keys = [
        (store, hour)
        for store in means.index
        for hour in range(start, start + WEEK, 3600)
    ]
    assert_rows_equal(
        result.drop("predicted_views"), [(*key, actual[key]) for key in keys]
    )
    predictions = result.toPandas()
    assert (predictions.predicted_views >= 0).all()
    sse = ((predictions.actual_views - predictions.predicted_views) ** 2).sum()
    assert (
        sse
        < 0.85
        * ((predictions.actual_views - predictions.store_id.map(means)) ** 2).sum()
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    start = int(forecast.DEFAULT_FORECAST_FROM.timestamp())
    facts = read_table(spark, awkward_dir, "stored_views")
    training = facts.where(F.col("time_stamp") < start)
    assert_rows_equal(
        forecast.forecast_week(facts, start), forecast.forecast_week(training, start)
    )


def test_forecast_does_not_treat_single_spike_as_seasonality(spark):
    steady = [("shop", hour * 3600) for hour in range(840)] * 4
    facts = make_df(
        spark, "store_id string, time_stamp bigint", steady + [("shop", 0)] * 5_000
    )
    predicted = forecast.forecast_week(facts, 5 * WEEK).toPandas().predicted_views
    assert predicted.tolist() == pytest.approx([4] * 168)
