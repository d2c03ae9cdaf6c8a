"""Correctness and task count tests for block-partitioned iterative graph algorithms."""

import random
from collections import Counter
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, xxhash64

from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.tables import make_df
from viewmart.operators import graph, graph_blocks
from viewmart.workspace import SHUFFLE_PARTITIONS

EDGE_SCHEMA = "source int, target int, weight int"
CLIQUE_SIZE = 50


@pytest.fixture
def cliques(spark):
    """Return the nodes and edges of disjoint cliques, with about 50,000 edges per core."""
    nodes = spark.range(1_000 * spark.sparkContext.defaultParallelism).toDF("node")
    first = col("node") - col("node") % CLIQUE_SIZE
    edges = nodes.select(
        "node", explode(sequence(first, first + CLIQUE_SIZE - 1)), lit(1)
    )
    return nodes, edges.toDF("source", "target", "weight").filter("source <> target")


@contextmanager
def few_tasks_despite_many_partitions(spark):
    sc = spark.sparkContext
    job_group = uuid4().hex
    original = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, 10 * sc.defaultParallelism)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(SHUFFLE_PARTITIONS, original)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numCompletedTasks for stage in stages) <= 3 * sc.defaultParallelism


def test_label_propagation_limits_task_count(spark, cliques):
    with few_tasks_despite_many_partitions(spark):
        labels = collect_tuples(graph.propagate_labels(*cliques))
    assert len(labels) == cliques[0].count()
    assert all(node // CLIQUE_SIZE == label // CLIQUE_SIZE for node, label in labels)
    assert set(Counter(label for _, label in labels).values()) == {CLIQUE_SIZE}


def test_label_propagation_matches_reference_with_hubs_and_ties(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "tasks_for_edges", lambda *_: 5)
    rng = random.Random(3)
    nodes = make_df(spark, "node int", zip(range(300)))
    pairs = {
        tuple(sorted(rng.sample(range(290), 2))): rng.randint(2, 3) for _ in range(400)
    }
    pairs |= {(hub, leaf): 1 for hub in (0, 1) for leaf in range(2, 200)}
    edges = [
        edge
        for (a, b), weight in pairs.items()
        for edge in ((a, b, weight), (b, a, weight))
    ]
    draws = array(*(pmod(xxhash64(lit(f"draw {i}"), "node"), 100) for i in range(60)))
    hashed = nodes.select("node", xxhash64("node"), draws).collect()

    ranks = {node: rank for node, rank, _ in hashed}
    labels = list(range(300))
    for step in range(60):
        votes = [Counter({label: 0}) for label in labels]
        for source, target, weight in edges:
            votes[target][labels[source]] += weight
        for node, _, node_draws in hashed:
            current = labels[node]
            ranked = (
                (total, label == current, ranks[label], label)
                for label, total in votes[node].items()
            )
            if node_draws[step] < 70:
                labels[node] = max(ranked)[-1]
    assert_rows_equal(
        graph.propagate_labels(nodes, make_df(spark, EDGE_SCHEMA, edges)),
        enumerate(labels),
    )


def test_labels_ignore_duplicate_nodes_and_dangling_edges_with_empty_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_blocks, "tasks_for_edges", lambda *_: 7)
    nodes = make_df(spark, "node int", zip([1, 1, 2, 3, None]))
    dangling = [
        edge for node in (None, *range(10, 30)) for edge in ((3, node, 9), (node, 3, 9))
    ]
    edges = make_df(
        spark,
        EDGE_SCHEMA,
        [(1, 2, 1), (2, 1, 1), (2, 3, None), (3, 2, None), *dangling],
    )
    labels = sorted(collect_tuples(graph.propagate_labels(nodes, edges)))
    assert labels in ([(1, label), (2, label), (3, 3)] for label in (1, 2))


def test_pagerank_limits_task_count(spark, cliques):
    with few_tasks_despite_many_partitions(spark):
        scores = dict(collect_tuples(graph.pagerank(*cliques)))
    num_nodes = cliques[0].count()
    assert scores == pytest.approx(dict.fromkeys(range(num_nodes), 1 / num_nodes))


def test_message_passing_limits_task_count(spark, cliques):
    nodes, edges = cliques
    with few_tasks_despite_many_partitions(spark), graph.sending_along(edges) as send:
        assert send(nodes).count() == edges.count()
