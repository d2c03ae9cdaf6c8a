"""Block-partitioned graphs for iterative algorithms that scan every edge many times.

Joining, sorting and shuffling one row per edge costs far more than the aggregation itself. Instead,
nodes are indexed and edges are partitioned once. Spark then groups and shuffles block messages:
rows that each hold an Arrow table with everything one block sends to another.

Each edge is stored in its target's block, so contributions are aggregated before any shuffle. Edges
into a hub (a high-degree node) are stored in their source's block instead, to avoid task skew.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from viewmart.operators.skew import materialize_with_hot_keys
from viewmart.workspace import cached, materialize, release

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEWEST_EDGES_PER_TASK = 10_000
_MOST_EDGES_PER_TASK = 1_000_000
# A node's `number` is its block ID followed by this many bits for its index within the block.
_LOCAL_INDEX_BITS = 32
_BATCHES_PER_CHUNK = 32
_MESSAGE_FIELDS = "block int, sender int, kind string, content binary"
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "content": pa.binary(),
    }
)
_ENDPOINT_COLUMNS = ("source", "target")

# A block's input or output tables, keyed by message kind.
Tables = dict[str, pa.Table]


class Superstep(NamedTuple):
    """One iteration of a graph algorithm, defined as functions on a block's Arrow tables.

    `send` returns one value per node state in the block. `gather` takes one row per edge, with the
    target's `number`, the edge `weight`, the value `sent` by the source, the target's `own` value
    and its `hub` flag. It returns messages with their destination in the `block` column. The
    optional `relay` adds an intermediate aggregation of messages when the graph has hubs. `update`
    takes the states, sorted by `number`, and their incoming messages, and returns the new states.
    """

    send: Callable[[pa.Table], pa.ChunkedArray]
    gather: Callable[[pa.Table], pa.Table]
    update: Callable[[pa.Table, pa.Table], pa.Table]
    relay: Callable[[pa.Table], pa.Table] | None = None


@dataclass(frozen=True)
class BlockGraph:
    """A block-partitioned graph whose `nodes` each have a numeric ID in the `number` column.

    IDs are ordered by the node's `xxhash64`, then by the node value.
    """

    nodes: DataFrame
    edges: DataFrame
    routes: DataFrame
    blocks: int
    has_hubs: bool

    def run(self, states: DataFrame, step: Superstep, num_steps: int) -> DataFrame:
        """Run `num_steps` supersteps on `states`, which has one row per node with its `number`."""
        send, gather, update, relay = step

        def gather_messages(tables: Tables) -> Tables:
            if (
                "edges" not in tables
                or not (edges := _build_edge_triplets(tables)).num_rows
            ):
                return {}
            return _select_kind(tables, "states") | {"messages": gather(edges)}

        def relay_messages(tables: Tables) -> Tables:
            relayed = {
                kind: relay(table)
                for kind, table in _select_kind(tables, "messages").items()
            }
            return _select_kind(tables, "states") | relayed

        def update_states(tables: Tables) -> Tables:
            if "messages" in tables:
                return {"states": update(tables["states"], tables["messages"])}
            return _sort_states(tables)

        def update_and_send(tables: Tables) -> Tables:
            states = update_states(tables)
            return states | {"sent": _route_values(tables["routes"], states, send)}

        messages = _serialize_rows(
            states.withColumn("block", _block_id_from_number()), "states"
        )
        for _ in range(num_steps):
            messages = _map_blocks(self.routes, messages, self.blocks, update_and_send)
            messages = _map_blocks(self.edges, messages, self.blocks, gather_messages)
            if relay and self.has_hubs:
                messages = _map_blocks(None, messages, self.blocks, relay_messages)
        return _deserialize_rows(
            _map_blocks(None, messages, self.blocks, update_states), states
        )


@contextmanager
def in_blocks(nodes: DataFrame, edges: DataFrame) -> Iterator[BlockGraph]:
    """Yield a `BlockGraph` built from distinct `nodes` and weighted `edges`.

    Edges are ignored unless both endpoints are in `nodes`. Every node gets a zero-weight self-loop
    so that each superstep reaches all nodes.
    """
    node_type = nodes.schema["node"].dataType
    has_integer_weights = dict(edges.dtypes)["weight"].endswith("int")
    weight = col("weight").cast("long" if has_integer_weights else "double")
    self_loops = nodes.select("node", "node", lit(0))
    edges = edges.select(
        *(col(endpoint).cast(node_type) for endpoint in _ENDPOINT_COLUMNS), weight
    ).union(self_loops)
    edges, hot_keys, metrics = materialize_with_hot_keys(edges, ["target"])
    num_blocks = tasks_for_edges(edges.sparkSession, metrics["rows"])

    block_id = _block_id_from_node("node", num_blocks)
    local_index = (
        row_number().over(
            Window.partitionBy(block_id).orderBy(xxhash64("node"), "node")
        )
        - 1
    )
    node_number = shiftleft(block_id.cast("long"), _LOCAL_INDEX_BITS) + local_index
    nodes = materialize(nodes.withColumn("number", node_number))

    endpoint_blocks = {
        f"{endpoint}_block": _block_id_from_node(endpoint, num_blocks)
        for endpoint in _ENDPOINT_COLUMNS
    }
    is_hub = xxhash64("target").isin(list(hot_keys.parts))
    edge_block = when(is_hub, endpoint_blocks["source_block"]).otherwise(
        endpoint_blocks["target_block"]
    )
    assigned_edges = edges.withColumns(
        {**endpoint_blocks, "hub": is_hub, "holder": edge_block, "block": edge_block}
    )
    indexed = materialize(
        _map_blocks(
            None, _serialize_rows(assigned_edges, "edges"), num_blocks, _index_endpoints
        )
    )
    release(edges)

    kind = col("kind")
    node_states = _serialize_rows(
        nodes.select("node", "number", _block_id_from_number().alias("block")), "states"
    )
    lookup_inputs = indexed.filter(kind == "wanted").union(node_states)
    resolved = materialize(
        _map_blocks(None, lookup_inputs, num_blocks, _resolve_endpoints)
    )
    routes = _partition_by_block(resolved.filter(kind == "routes"), num_blocks)
    partitioned_edges = _partition_by_block(
        indexed.filter(kind == "edges").union(resolved.filter(kind == "numbers")),
        num_blocks,
    )
    with cached(routes, keep_partitions=True), cached(
        partitioned_edges, keep_partitions=True
    ):
        yield BlockGraph(
            nodes, partitioned_edges, routes, num_blocks, bool(hot_keys.parts)
        )
    for table in (nodes, indexed, resolved):
        release(table)


def tasks_for_edges(spark: SparkSession, edges: int) -> int:
    """Choose a task count: up to one per core, adding a wave only when tasks reach capacity.

    In each step, every task writes to every shuffle partition. With many small tasks, this overhead
    exceeds the cost of processing the edges.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + edges // (cores * _MOST_EDGES_PER_TASK)
    return min(cores * waves, 2 + edges // _FEWEST_EDGES_PER_TASK)


def get_block_ids(table: pa.Table) -> np.ndarray:
    """Return the ID of the block that stores the node state for each `number`."""
    return table["number"].to_numpy() >> _LOCAL_INDEX_BITS


def get_local_indices(table: pa.Table) -> np.ndarray:
    """Return the row index of each `number` within its block's state table."""
    return table["number"].to_numpy() & ((1 << _LOCAL_INDEX_BITS) - 1)


def sum_weights(table: pa.Table) -> pa.Table:
    """Sum `weight`, grouping by all other columns."""
    keys = [name for name in table.column_names if name != "weight"]
    sums = table.group_by(keys, use_threads=False).aggregate([("weight", "sum")])
    return sums.select([*keys, "weight_sum"]).rename_columns([*keys, "weight"])


def with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def _block_id_from_node(node: str, num_blocks: int) -> Column:
    """Assign a block ID by splitting the hash space into equal ranges."""
    high_bits = shiftright(xxhash64(node), 32) + (1 << 31)
    return shiftright(high_bits * num_blocks, 32).cast("int")


def _block_id_from_number() -> Column:
    return shiftright("number", _LOCAL_INDEX_BITS).cast("int")


def _index_endpoints(tables: Tables) -> Tables:
    """Build lookup requests for a block's edge endpoints and replace each with its request index."""
    edges = tables["edges"]
    endpoints = [
        pa.table({"block": edges[f"{endpoint}_block"], "node": edges[endpoint]})
        for endpoint in _ENDPOINT_COLUMNS
    ]
    requests = (
        pa.concat_tables(endpoints)
        .group_by(["block", "node"], use_threads=False)
        .aggregate([])
    )
    requests = requests.sort_by("block")
    indices = {
        endpoint: pc.index_in(edges[endpoint], requests["node"].combine_chunks())
        for endpoint in _ENDPOINT_COLUMNS
    }
    return {
        "edges": with_columns(edges.select(["weight", "hub"]), **indices),
        "wanted": with_columns(
            requests, holder=pa.repeat(edges["holder"][0], requests.num_rows)
        ),
    }


def _resolve_endpoints(tables: Tables) -> Tables:
    """Build a block's routing table from lookup requests and respond with the node numbers."""
    requests = tables["wanted"]
    states = _sort_states(tables)
    local_nodes = states["states"]["node"] if states else requests["node"][:0]
    local_indices = pc.index_in(requests["node"], local_nodes.combine_chunks())
    routes = pa.table({"holder": requests["holder"], "place": local_indices})
    return {
        "routes": routes,
        "numbers": _route_values(routes, states, lambda table: table["number"]),
    }


def _route_values(
    routes: pa.Table, states: Tables, send: Callable[[pa.Table], pa.ChunkedArray]
) -> pa.Table:
    """Route node values to the requesting blocks in request order, with null for unknown nodes."""
    values = (
        send(states["states"]).take(routes["place"])
        if states
        else pa.nulls(routes.num_rows)
    )
    return pa.table({"block": routes["holder"], "value": values})


def _build_edge_triplets(tables: Tables) -> pa.Table:
    edges = tables["edges"]
    node_numbers = tables["numbers"]["value"]
    node_values = tables["sent"]["value"]
    return with_columns(
        edges.select(["weight", "hub"]),
        number=node_numbers.take(edges["target"]),
        sent=node_values.take(edges["source"]),
        own=node_values.take(edges["target"]),
    ).drop_null()


def _select_kind(tables: Tables, kind: str) -> Tables:
    """Return only the entry for `kind`, or an empty dict if the block received none."""
    return {kind: tables[kind]} if kind in tables else {}


def _sort_states(tables: Tables) -> Tables:
    return {
        kind: table.sort_by("number")
        for kind, table in _select_kind(tables, "states").items()
    }


def _partition_by_block(messages: DataFrame, num_blocks: int) -> DataFrame:
    return messages.repartitionById(num_blocks, "block").sortWithinPartitions("block")


def _map_blocks(
    kept: DataFrame | None,
    messages: DataFrame,
    num_blocks: int,
    func: Callable[[Tables], Tables],
) -> DataFrame:
    """Shuffle `messages` by block, cogroup with `kept` if given, and apply `func` to each block."""

    def process_block(key: tuple, *groups: pa.Table) -> pa.Table:
        tables = {
            kind: table
            for group in groups
            for kind, table in _deserialize_tables(group).items()
        }
        return _serialize_tables(func(tables), key[0].as_py())

    groups = _partition_by_block(messages, num_blocks).groupBy("block")
    if kept is None:
        return groups.applyInArrow(
            lambda key, incoming: process_block(key, incoming), _MESSAGE_FIELDS
        )
    cogrouped = kept.groupBy("block").cogroup(groups)
    return cogrouped.applyInArrow(
        lambda key, stored, incoming: process_block(key, stored, incoming),
        _MESSAGE_FIELDS,
    )


def _serialize_rows(rows: DataFrame, kind: str) -> DataFrame:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            yield from _serialize_tables(
                {kind: pa.Table.from_batches(chunk)}, sender=0
            ).to_batches()

    return rows.mapInArrow(serialize_batches, _MESSAGE_FIELDS)


def _deserialize_rows(messages: DataFrame, template_df: DataFrame) -> DataFrame:
    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in _deserialize_tables(batch).values():
                yield from table.to_batches()

    return messages.mapInArrow(deserialize_batches, template_df.schema.toNullable())


def _serialize_tables(tables: Tables, sender: int) -> pa.Table:
    messages = []
    for kind, table in tables.items():
        for block_id, rows in _split_by_block(table, sender):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_table(rows.combine_chunks())
            payload = sink.getvalue().to_pybytes()
            messages.append(
                {"block": block_id, "sender": sender, "kind": kind, "content": payload}
            )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _split_by_block(table: pa.Table, sender: int) -> Iterator[tuple[int, pa.Table]]:
    """Split rows by `block`, preserving order. Without that column, all rows go to `sender`."""
    if "block" not in table.column_names:
        yield sender, table
        return
    block_ids = table["block"].to_numpy()
    rows = table.drop_columns("block").take(np.argsort(block_ids, kind="stable"))
    offset = 0
    for receiver, size in enumerate(np.bincount(block_ids)):
        if size:
            yield receiver, rows.slice(offset, size)
        offset += size


def _deserialize_tables(messages: pa.Table | pa.RecordBatch) -> Tables:
    """Deserialize messages into one table per kind, with rows ordered by sender block."""
    tables_by_kind = defaultdict(list)
    for message in sorted(messages.to_pylist(), key=lambda message: message["sender"]):
        tables_by_kind[message["kind"]].append(
            pa.ipc.open_stream(message["content"]).read_all()
        )
    return {
        kind: pa.concat_tables(tables, promote_options="default").combine_chunks()
        for kind, tables in tables_by_kind.items()
    }
