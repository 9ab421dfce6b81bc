"""Connected components and shortest distances on an undirected edge list.

Both algorithms partition the edges by block. Each task solves its local subgraph, and an aggregation
merges the results for nodes shared between tasks, so a long chain takes a few iterations instead of
one per edge. Rebalancing splits oversized blocks, a task holds only ``_BATCHES_PER_CHUNK`` Arrow
batches at a time, and every iteration is checkpointed to the shared scratch directory.

Edges have node columns ``a`` and ``b`` of the same type, and a partitioning key ``block``, which can be any
value that adjacent edges tend to share. It affects only the number of iterations, never the result.
"""

from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from outfall.operators.joins import splittable_join
from outfall.sources.scratch import Scratch

_BATCHES_PER_CHUNK = 50
_PASSES_BEFORE_REBLOCKING = 5

BlockSolver = Callable[[pa.RecordBatch, pa.Array, np.ndarray], pa.RecordBatch]
"""Takes a chunk of edges, its distinct nodes, and the node indices of all ``a`` then all ``b`` endpoints."""


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per ``node`` in the edge list with its ``component``, identified by one of its nodes.

    Each iteration contracts nodes into leaders and continues with the edges between different leaders.
    Leaders are chosen by a reseeded hash so that any graph shrinks by a constant factor.
    """
    edges = scratch.save(edges)
    leader_mappings = []
    for seed in count():
        leader_mappings.append(scratch.save(_find_leaders(edges, seed)))
        contracted_edges = scratch.save(_contract_edges(edges, leader_mappings[-1]))
        if contracted_edges.isEmpty():
            break
        edges = contracted_edges.withColumn("block", expr("explode(array(a, b))"))

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        joined = splittable_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def nearest_sources(
    edges: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (lowest on ties) and the ``distance`` in hops.

    ``sources`` has one row per source ``node`` with its string label ``source``. Each iteration processes
    only the blocks where a label can still improve. After a few iterations, only chains that repeatedly
    cross block boundaries remain, so the edges are repartitioned by connected component.
    """
    labels = scratch.save(sources.selectExpr("node", "0 AS distance", "source"))
    edges = edges_to_relax = scratch.save(
        _get_active_edges(edges.withColumn("block", xxhash64("block")), labels, 0)
    )
    for iteration in count(1):
        best_labels = (
            labels.union(_relax_edges(edges_to_relax))
            .groupBy("node")
            .agg(expr("min(struct(distance, source)) AS best"))
        )
        labels = scratch.save(best_labels.selectExpr("node", "best.*"))
        edges = scratch.save(_get_active_edges(edges, labels, iteration))
        if _filter_relaxable_edges(edges).isEmpty():
            break
        if iteration == _PASSES_BEFORE_REBLOCKING:
            blocks = connected_components(
                edges.select("a", "b", "block"), scratch
            ).toDF("a", "block")
            edges = scratch.save(splittable_join(edges.drop("block"), blocks, ["a"]))
        edges_to_relax = splittable_join(
            edges,
            _filter_relaxable_edges(edges).select("block").distinct(),
            ["block"],
            "left_semi",
        )
    return labels


def _map_edge_blocks(edges: DataFrame, solver: BlockSolver, schema: str) -> DataFrame:
    def solve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            yield solver(chunk, endpoints.dictionary, endpoints.indices.to_numpy())

    partitioned_edges = (
        edges.hint("rebalance", "block").sortWithinPartitions("block").drop("block")
    )
    return partitioned_edges.mapInArrow(solve_chunks, schema)


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node that any task found it connected to."""

    def union_find(
        chunk: pa.RecordBatch, nodes: pa.Array, endpoints: np.ndarray
    ) -> pa.RecordBatch:
        priority = np.empty(len(nodes), np.int64)
        priority[endpoints] = np.concatenate([chunk["a_priority"], chunk["b_priority"]])
        priority_order = np.argsort(priority)
        a, b = np.split(np.argsort(priority_order)[endpoints], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {
                "node": nodes.take(priority_order),
                "leader": nodes.take(priority_order[root]),
            }
        )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "*", f"xxhash64({seed}, a) AS a_priority", f"xxhash64({seed}, b) AS b_priority"
    )
    local_leaders = _map_edge_blocks(
        hashed_edges, union_find, f"node {node_type}, leader {node_type}"
    )
    return local_leaders.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = splittable_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    cross_edges = edges.filter("a_leader <> b_leader")
    return cross_edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    ).distinct()


def _get_active_edges(edges: DataFrame, labels: DataFrame, iteration: int) -> DataFrame:
    """Join endpoint labels and drop edges where both are final. After n iterations, distances up to n are final."""
    edges = edges.select("a", "b", "block")
    for endpoint in "ab":
        edges = splittable_join(
            edges,
            labels.toDF(endpoint, f"{endpoint}_distance", f"{endpoint}_source"),
            [endpoint],
            "left",
        )
    return edges.filter(
        f"(a_distance <= {iteration} AND b_distance <= {iteration}) IS NOT TRUE"
    )


def _filter_relaxable_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose relaxation would improve the label of either endpoint."""

    def can_relax(from_node: str, to_node: str) -> str:
        gain = f"{to_node}_distance - {from_node}_distance - 1"
        is_better = f"{to_node}_distance IS NULL OR {gain} > 0 OR ({gain} = 0 AND {from_node}_source < {to_node}_source)"
        return f"({from_node}_distance IS NOT NULL AND ({is_better}))"

    return edges.filter(f"{can_relax('a', 'b')} OR {can_relax('b', 'a')}")


def _relax_edges(labelled_edges: DataFrame) -> DataFrame:
    """Relax each task's local edges until convergence and return the labels that improved."""

    def relax(
        chunk: pa.RecordBatch, nodes: pa.Array, endpoints: np.ndarray
    ) -> pa.RecordBatch:
        endpoint_sources = pa.concat_arrays([chunk["a_source"], chunk["b_source"]])
        sources = endpoint_sources.drop_null().unique().sort()
        ranks = pc.index_in(endpoint_sources, sources).fill_null(-1).to_numpy()
        distances = (
            pa.concat_arrays([chunk["a_distance"], chunk["b_distance"]])
            .fill_null(0)
            .to_numpy()
        )
        # Pack each label into a single integer that sorts by distance, then by source.
        hop_cost = max(len(sources), 1)
        unreached = np.iinfo(np.int64).max // 2
        initial_labels = np.empty(len(nodes), np.int64)
        initial_labels[endpoints] = np.where(
            ranks >= 0, distances.astype(np.int64) * hop_cost + ranks, unreached
        )
        labels = initial_labels.copy()
        neighbours = np.roll(endpoints, len(chunk))
        while (relaxable := labels[neighbours] + hop_cost < labels[endpoints]).any():
            np.minimum.at(
                labels, endpoints[relaxable], labels[neighbours[relaxable]] + hop_cost
            )
        improved = np.flatnonzero(labels < initial_labels)
        distance, rank = np.divmod(labels[improved], hop_cost)
        columns = {
            "node": nodes.take(improved),
            "distance": distance.astype(np.int32),
            "source": sources.take(rank),
        }
        return pa.record_batch(columns)

    node_type = labelled_edges.schema["a"].dataType.simpleString()
    return _map_edge_blocks(
        labelled_edges, relax, f"node {node_type}, distance int, source string"
    )
