"""Test skew-resistant operators against naive reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support.compare import assert_rows_equal, query, collect_tuples
from tests.support.tables import make_df
from viewmart.catalog import expand_sql
from viewmart.graphs.products import product_pagerank
from viewmart.operators import graph, skew
from viewmart.operators.itemsets import find_frequent_itemsets
from viewmart.operators.ordered import (
    BLOCK_COLUMN,
    with_preceding_sums,
    with_range_blocks,
)
from viewmart.operators.ranking import dedup_by_key
from viewmart.operators.skew import (
    SALT_COLUMN,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from viewmart.operators.timeline import find_product_transitions
from viewmart.workspace import session_defaults, get_shared_root

EDGE_SCHEMA = "source int, target int"


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    key = when(col("id") % 3 == 0, 3).when(col("id") % 3 == 1, col("id"))
    return spark.range(9_000).withColumn("key", key)


def test_dedup_keeps_exempt_rows_and_deduplicates_others_before_shuffle(spark, capsys):
    exempt = [("a", 0, True), ("a", 1, True), (None, 3, True), (None, None, True)]
    first_rows = [("a", 1, False), (None, 4, False)]
    duplicates = [("a", 2, False), (None, 5, False)]
    df = make_df(
        spark,
        "key string, place int, spared boolean",
        (exempt + duplicates + first_rows) * 2,
    )
    deduped_df = dedup_by_key(df, ["key"], ["place"], col("spared"))
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "1, Partial" in plan
    assert_rows_equal(deduped_df, exempt * 2 + first_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    labels = [(3, "hot"), (3, "too"), (4, "cold"), (None, "no")]
    lookup_df = make_df(spark, "key int, label string", labels)
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, ["key"], how),
    )


def test_salting_limits_group_size(skewed):
    (hot_keys,) = find_hot_keys(skewed, ["key"])
    group_sizes_df = hot_keys.split(skewed, ["key"]).groupBy("key", SALT_COLUMN).count()
    assert len(hot_keys.parts) == 2
    assert group_sizes_df.agg(F.max("count")).first()[0] < 9_000 / 20


def test_find_hot_keys_handles_mostly_empty_partitions(spark, skewed):
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(find_hot_keys(skewed.coalesce(1), ["key"])[0].parts) == 2
        assert not find_hot_keys(skewed.filter("id < 0"), ["key"])[0].parts


def test_broadcasts_only_small_tables(spark, skewed, capsys):
    for max_rows, is_broadcast in [(10, True), (9, False)]:
        skewed.join(broadcast_if_small(spark.range(10), max_rows), "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_broadcasts_batch_keys_only_within_size_limit(skewed, capsys):
    for max_bytes, is_broadcast in [(1_000, True), (100, False)]:
        matched_df = skew.make_batch_key_filter(
            skewed.filter("id IN (1, 2)"), ["key"], max_bytes
        )(skewed)
        matched_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert matched_df.count() == 3_001


def test_running_sums_span_hot_key_blocks(spark, dice):
    values = {
        key: [dice.randrange(9) for _ in range(size)]
        for key, size in [("a", 900), ("b", 2)]
    }
    rows = [
        (key, index, value) for key in values for index, value in enumerate(values[key])
    ]
    blocks_df = with_range_blocks(
        make_df(spark, "key string, at int, value int", rows), ["key", "at"]
    )
    assert max(Counter(collect_tuples(blocks_df.select(BLOCK_COLUMN))).values()) < 200
    sums_df = with_preceding_sums(blocks_df, ["key"], ["at"], before=col("value"))
    expected = [
        (key, index, preceding_sum)
        for key in values
        for index, preceding_sum in enumerate(accumulate(values[key][:-1], initial=0))
    ]
    assert_rows_equal(sums_df.select("key", "at", "before"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, dice):
    nodes = dice.sample(range(10_000), 1_005)
    chain = nodes[:300]
    star = nodes[300:1_000]
    cycle = nodes[1_000:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    components = {}
    for node, component in collect_tuples(
        graph.connected_components(make_df(spark, EDGE_SCHEMA, edges * 2))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )


def test_find_roots_handles_deep_trees(spark, dice):
    parents = {node: node - 1 for node in range(1, 200)}
    parents |= {
        node: dice.choice([dice.randrange(node), 7, -node])
        for node in range(200, 1_500)
    }

    def walk_to_root(node):
        root, hops = node, 0
        while root in parents:
            root, hops = parents[root], hops + 1
        return node, root, hops

    roots_df = graph.find_roots(make_df(spark, "node int, parent int", parents.items()))
    assert_rows_equal(roots_df, map(walk_to_root, parents))


def test_hop_distances_use_shortest_paths_and_handle_cycles(spark):
    edges = [
        *pairwise(range(21)),
        (20, 0),
        (5, 5),
        (1, 4),
        (30, 31),
        (31, 30),
        (30, 2),
        (40, 19),
    ]
    start_nodes_df = make_df(spark, "node int", [(0,), (40,)])
    distances_df = graph.compute_hop_distances(
        make_df(spark, EDGE_SCHEMA, edges), start_nodes_df
    )
    expected = {node: node if node < 4 else node - 2 for node in range(19)} | {
        40: 0,
        19: 1,
        20: 2,
    }
    assert_rows_equal(distances_df, expected.items())


def assert_is_pagerank(scores_df, nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    damped = 0.85 * transitions / transitions.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - damped, np.full(len(nodes), 0.15 / len(nodes))
    )
    actual = dict(collect_tuples(scores_df))
    assert actual == pytest.approx(dict(zip(nodes, expected)), rel=0.001)
    assert sum(actual.values()) == pytest.approx(1)


def test_pagerank_meets_tolerance_on_slowly_converging_graph(spark):
    nodes = list(range(610))
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1), (3, 4, 1), (5, 6, 1)]
    edges += [(6, leaf, 1 + leaf % 2) for leaf in range(8, 610)]
    scores_df = graph.pagerank(
        make_df(spark, "node int", zip(nodes)),
        make_df(spark, f"{EDGE_SCHEMA}, weight int", edges),
    )
    assert_is_pagerank(scores_df, nodes, edges)


def test_product_pagerank_uses_view_transitions(spark, data_dir):
    views_sql = expand_sql("({{device_views}})")
    transitions_sql = f"""
        SELECT a.product_id, b.product_id AS next, count(*)
        FROM {views_sql} a JOIN {views_sql} b ON b.device_id = a.device_id AND b.place = a.place + 1
        WHERE b.time_stamp - a.time_stamp <= 1800 AND a.product_id <> b.product_id GROUP BY ALL
    """
    nodes = query(data_dir, f"SELECT DISTINCT product_id FROM {views_sql}")[
        "product_id"
    ].to_pylist()
    assert_is_pagerank(
        product_pagerank(spark, data_dir),
        nodes,
        collect_tuples(query(data_dir, transitions_sql)),
    )


def test_label_propagation_detects_dense_communities(spark):
    groups = [range(0, 6), range(6, 12), range(12, 14), range(14, 15)]
    edges = [(a, b, 3) for group in groups for a in group for b in group if a != b]
    edges = make_df(spark, f"{EDGE_SCHEMA}, weight int", [*edges, (5, 6, 1), (6, 5, 1)])
    labels = dict(
        collect_tuples(
            graph.propagate_labels(make_df(spark, "node int", zip(range(15))), edges)
        )
    )
    assert [len({labels[node] for node in group}) for group in groups] == [1] * 4
    assert len(set(labels.values())) == 4


@pytest.mark.parametrize("large_basket", [3, 100])
def test_itemsets_are_exact_regardless_of_large_basket_threshold(
    spark, dice, large_basket
):
    """Four large baskets can be handled separately. The lower threshold forces many more to be split."""
    sizes = [14, 13, 12, 9, 9, 9, *(dice.randint(1, 6) for _ in range(40))]
    baskets = [sorted(dice.sample(range(16), size)) for size in sizes]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, "basket int, item int", rows), 5, 4, large_basket
    )
    expected = [(items, count) for items, count in counts.items() if count >= 5]
    assert any(len(items) == 4 for items, _ in expected)
    assert_rows_equal(itemsets_df, expected)


def test_higher_parallelism_finds_more_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "parallelism", lambda _: 1_000)
    df = spark.range(60_000).withColumn("key", col("id") % 300)
    (hot_keys,) = find_hot_keys(df, ["key"])
    assert len(hot_keys.parts) == 300
    assert (
        salted_join(df, spark.range(300).toDF("key"), ["key"], hot=hot_keys).count()
        == 60_000
    )


def test_transitions_span_blocks_when_timestamps_tie(spark):
    views = [("crawler", 0, f"{index:02}") for index in range(30)]
    views_df = make_df(
        spark, "device_id string, time_stamp bigint, product_id string", views
    )
    pairs = [(a, b) for a, b in combinations(range(30), 2) if b - a <= 3]
    assert_rows_equal(
        find_product_transitions(views_df, places=3),
        [("crawler", f"{a:02}", f"{b:02}") for a, b in pairs],
    )


def test_label_propagation_converges_and_keeps_only_last_iteration_on_disk(spark, dice):
    weights = {
        tuple(sorted(dice.sample(range(150), 2))): dice.randint(1, 99)
        for _ in range(300)
    }
    edges = [
        edge
        for (a, b), weight in weights.items()
        for edge in ((a, b, weight), (b, a, weight))
    ]
    shared_root = Path(get_shared_root(spark))
    existing_dirs = set(shared_root.glob("step-*"))
    nodes_df = make_df(spark, "node int", zip(range(150)))
    edges_df = make_df(spark, f"{EDGE_SCHEMA}, weight int", edges)
    labels = dict(collect_tuples(graph.propagate_labels(nodes_df, edges_df)))
    votes = Counter()
    for source, target, weight in edges:
        votes[target, labels[source]] += weight
    assert all(
        weight <= votes[node, labels[node]] for (node, _), weight in votes.items()
    )
    assert len(set(shared_root.glob("step-*")) - existing_dirs) == 1
