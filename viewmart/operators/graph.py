"""Iterative graph algorithms built on edge-level or block-level joins.

Edge DataFrames have `source` and `target` columns; node DataFrames have a `node` column. Algorithms
run until convergence rather than for a fixed number of iterations. Each iteration is materialized
to shared storage, which truncates lineage and limits recomputation after an executor failure, and
is released once the next iteration replaces it.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewmart.operators.counts import union_all
from viewmart.operators.graph_blocks import (
    Superstep,
    get_block_ids,
    in_blocks,
    get_local_indices,
    sum_weights,
    tasks_for_edges,
    with_columns,
)
from viewmart.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    materialize_with_hot_keys,
    salted_join,
)
from viewmart.workspace import cached, materialize, materialize_with_metrics, release

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps node states to one message per edge: the edge's columns and the source node's state, with
# the target in the `node` column.
SendFn = Callable[[DataFrame], DataFrame]

_STEPS_PER_PASS = 4
_LEVELS_PER_TABLE = 8
_LABEL_UPDATE_PERCENT = 70
# Flag bit set on votes for a node's current label, so that label wins ties.
_OWN_LABEL = 1 << 62


@contextmanager
def sending_along(edges: DataFrame) -> Iterator[SendFn]:
    """Cache edges for repeated joins and yield a function that joins them with node states.

    The edges are salted, partitioned and sorted once, so each step shuffles only states and
    messages, and a hub's edges are spread across many tasks.
    """
    materialized_edges, hot_keys, metrics = materialize_with_hot_keys(edges, ["source"])
    edges, join_keys, salt_columns = materialized_edges, ["source"], {}
    if hot_keys.parts:
        edges, salt_columns = hot_keys.split(edges, join_keys), {
            SALT_COLUMN: hot_keys.each_salt(join_keys)
        }
        join_keys = ["source", SALT_COLUMN]
    num_partitions = tasks_for_edges(edges.sparkSession, metrics["rows"])
    renamed_edges = edges.withColumnRenamed("target", "node")
    partitioned_edges = renamed_edges.repartition(
        num_partitions, *join_keys
    ).sortWithinPartitions(*join_keys)

    def send(states: DataFrame) -> DataFrame:
        source_states = states.withColumnRenamed("node", "source").withColumns(
            salt_columns
        )
        return partitioned_edges.join(source_states.hint("merge"), join_keys)

    with cached(partitioned_edges, keep_partitions=True):
        yield send
    release(materialized_edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node linked to another. The component ID is a member node.

    Each iteration contracts every node into the node with the lowest random priority within two
    hops. This shrinks any graph by a constant factor, so even a long chain needs only O(log n)
    iterations (Lacki et al., "Connected components at scale via local contractions", 2018).
    """
    both_directions = stack(lit(2), "source", "target", "target", "source")
    current_edges = edges.select(both_directions).toDF("source", "target")
    contractions: list[tuple[DataFrame, HotKeys]] = []
    previous_edges = current_edges
    for seed in count():
        distinct_edges = current_edges.filter(col("source") != col("target")).distinct()
        current_edges, hot_nodes, metrics = materialize_with_hot_keys(
            distinct_edges, ["source"]
        )
        release(previous_edges)
        previous_edges = current_edges
        if not metrics["rows"]:
            break
        mapping, hot_components, _ = materialize_with_hot_keys(
            _find_representatives(current_edges, hot_nodes, seed), ["component"]
        )
        contractions.append((mapping, hot_components))
        for endpoint in ("source", "target"):
            current_edges = salted_join(
                current_edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                hot=hot_nodes,
            )
            current_edges = current_edges.withColumn(endpoint, col("component")).drop(
                "component"
            )

    components = current_edges.select("source", "target").toDF("node", "component")
    for mapping, hot_components in reversed(contractions):
        final_mapping = components.toDF("component", "final")
        components = salted_join(
            mapping, final_mapping, ["component"], "left", hot_components
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _find_representatives(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    def get_priority(endpoint: str) -> Column:
        return struct(
            _random(endpoint, seed).alias("number"), col(endpoint).alias("node")
        )

    min_priority = F.min(least(get_priority("source"), get_priority("target")))
    one_hop_minima = edges.groupBy("source").agg(min_priority.alias("ticket"))
    return (
        salted_join(edges, one_hop_minima, ["source"], hot=hot_nodes)
        .groupBy(col("target").alias("node"))
        .agg(F.min("ticket")["node"].alias("component"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, hops) for each (node, parent) row of a forest.

    Uses pointer jumping: each iteration doubles the distance covered and skips resolved nodes.
    """
    is_unresolved = ~col("at_root")
    pointers = parents.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("hops"),
        lit(False).alias("at_root"),
    )
    resolved: list[DataFrame] = []
    while True:
        pointers, hot_keys, metrics = materialize_with_hot_keys(
            pointers, ["root"], open=count_if(is_unresolved)
        )
        all_pointers = union_all([*resolved, pointers])
        if not metrics["open"]:
            return all_pointers.drop("at_root")
        resolved.append(pointers.filter("at_root"))
        next_pointers = all_pointers.toDF(
            "root", "next_root", "next_hops", "next_at_root"
        )
        pointers = salted_join(
            pointers.filter(is_unresolved), next_pointers, ["root"], "left", hot_keys
        ).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_at_root", lit(True)).alias("at_root"),
        )


def compute_hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return (node, depth) with the minimum hop count from any start node to each reachable node.

    Uses breadth-first search: each step expands only the nodes first visited in the previous step.
    """
    frontier = materialize(start_nodes.select("node", lit(0).alias("depth")).distinct())
    levels = [frontier]
    with sending_along(edges.select("source", "target").distinct()) as send:
        for depth in count(1):
            visited = union_all(levels)
            new_nodes = (
                send(frontier)
                .select("node")
                .distinct()
                .join(visited, "node", "left_anti")
            )
            frontier, metrics = materialize_with_metrics(
                new_nodes.withColumn("depth", lit(depth)), nodes=F.count("*")
            )
            if not metrics["nodes"]:
                return visited
            if len(levels) == _LEVELS_PER_TABLE:
                previous_levels, levels = levels, [materialize(visited)]
                for level in previous_levels:
                    release(level)
            levels.append(frontier)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return weighted PageRank as (node, score). Scores sum to 1 and are accurate to `tolerance`.

    Dangling nodes distribute their scores evenly across all nodes, so every node receives the same
    base amount on top of its incoming contributions. Scores are scaled so that this amount is 1.
    In the exact solution, the residual (score minus incoming contributions) is equal for all nodes.
    The ratio of the maximum to the minimum residual bounds the relative error of every score and
    serves as the convergence criterion.
    """
    score = col("score")
    out_weight = col("outgoing")
    metric_exprs = {
        "nodes": F.count("*"),
        "total": F.sum(score),
        "base": avg(when(out_weight > 0, score * (1 - damping)).otherwise(score)),
    }

    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    all_nodes = nodes.select("node").union(edges.select("target")).distinct()
    initial_scores = all_nodes.join(out_weights, "node", "left").withColumns(
        {"outgoing": out_weight.cast("double"), "score": lit(1.0), "rest": lit(1.0)}
    )
    scores, metrics = materialize_with_metrics(initial_scores, **metric_exprs)
    if not metrics["nodes"]:
        return scores.select("node", "score")
    with in_blocks(scores, edges) as graph:
        previous_scores, scores = scores, graph.nodes
        while True:
            scaled_scores = scores.withColumn("score", score / metrics["base"])
            scores = graph.run(
                scaled_scores, _make_pagerank_step(damping), _STEPS_PER_PASS
            )
            scores, metrics = materialize_with_metrics(
                scores, least=F.min("rest"), greatest=F.max("rest"), **metric_exprs
            )
            release(previous_scores)
            previous_scores = scores
            if metrics["greatest"] <= metrics["least"] * (1 + tolerance):
                return scores.select("node", (score / metrics["total"]).alias("score"))


def _make_pagerank_step(damping: float) -> Superstep:
    """Build a superstep that distributes each node's score in proportion to its edge weights."""

    def send(states: pa.Table) -> pa.ChunkedArray:
        return pc.divide_checked(states["score"], states["outgoing"]).fill_null(0.0)

    def gather(edges: pa.Table) -> pa.Table:
        contributions = edges["sent"].to_numpy() * edges["weight"].to_numpy()
        sums = sum_weights(
            pa.table({"number": edges["number"], "weight": contributions})
        )
        return with_columns(sums, block=get_block_ids(sums))

    def update(states: pa.Table, sums: pa.Table) -> pa.Table:
        incoming = damping * np.bincount(
            get_local_indices(sums), sums["weight"].to_numpy(), states.num_rows
        )
        return with_columns(
            states, score=1 + incoming, rest=states["score"].to_numpy() - incoming
        )

    return Superstep(send, gather, update)


def propagate_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, label) communities, where each node has its highest-weighted neighbour label.

    `edges` must contain both directions with equal weights. Each step updates only a random subset
    of nodes, so labels cannot oscillate between neighbours indefinitely. Iteration stops when no
    node would change its label (Raghavan, Albert and Kumara, 2007).
    """
    nodes = materialize(nodes.select("node").dropna().distinct())
    with in_blocks(nodes, edges) as graph:
        step = _make_label_step(graph.blocks)
        labels = graph.nodes.withColumns(
            {"label": col("number"), "restless": lit(True)}
        )
        for base_seed in count(0, _STEPS_PER_PASS):
            samples = (
                pmod(_random("node", base_seed + i), 100)
                for i in range(_STEPS_PER_PASS)
            )
            update_mask = sum(
                (sample < _LABEL_UPDATE_PERCENT).cast("int") * 2**i
                for i, sample in enumerate(samples)
            )
            previous_labels, labels = labels, labels.withColumn("moves", update_mask)
            labels, metrics = materialize_with_metrics(
                graph.run(labels, step, _STEPS_PER_PASS), restless=count_if("restless")
            )
            release(previous_labels)
            if not metrics["restless"]:
                break
    release(nodes)
    label_lookup = labels.select("number", "node").toDF("label", "name")
    resolved_labels = salted_join(
        labels.select("node", "label"), label_lookup, ["label"]
    )
    return resolved_labels.select("node", col("name").alias("label"))


def _make_label_step(num_blocks: int) -> Superstep:
    """Build a label voting superstep. The `moves` bitmask sets the steps in which a node updates."""

    def gather(edges: pa.Table) -> pa.Table:
        label = edges["sent"].to_numpy()
        vote = np.where(label == edges["own"].to_numpy(), label | _OWN_LABEL, label)
        votes = sum_weights(
            with_columns(edges.select(["number", "hub", "weight"]), vote=vote)
        )
        # A hub's votes span blocks, so route partial sums for the same label to one relay block.
        partial_votes = votes.filter(votes["hub"])
        relay_blocks = (
            partial_votes["number"].to_numpy() + partial_votes["vote"].to_numpy()
        ) % num_blocks
        final_votes = _select_top_votes(votes.filter(pc.invert(votes["hub"])))
        return pa.concat_tables(
            [final_votes, with_columns(partial_votes, block=relay_blocks)]
        )

    def update(states: pa.Table, votes: pa.Table) -> pa.Table:
        top_label = (
            _select_top_votes(votes).sort_by("number")["vote"].to_numpy() & ~_OWN_LABEL
        )
        label = states["label"].to_numpy()
        update_mask = states["moves"].to_numpy()
        new_label = np.where(update_mask & 1, top_label, label)
        return with_columns(
            states, restless=top_label != label, label=new_label, moves=update_mask >> 1
        )

    def relay(votes: pa.Table) -> pa.Table:
        return _select_top_votes(sum_weights(votes))

    return Superstep(lambda states: states["label"], gather, update, relay)


def _select_top_votes(votes: pa.Table) -> pa.Table:
    """Select each node's highest-weight vote (largest vote on ties) and route it to its block."""
    for column in ("weight", "vote"):
        node_indices = (
            votes["number"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        values = votes[column].to_numpy()
        max_values = np.full_like(values, values.min(initial=0))
        np.maximum.at(max_values, node_indices, values)
        votes = votes.filter(values == max_values[node_indices])
    return with_columns(votes, block=get_block_ids(votes))


def _random(column: str, seed: int) -> Column:
    """Return a pseudorandom number per value and seed that is deterministic across task retries."""
    return xxhash64(lit(f"draw {seed}"), column)
