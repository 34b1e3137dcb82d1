"""Chain resolution and connected components, in a number of passes logarithmic in the path length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# Approximate number of edges that one task contracts per pass.
EDGES_PER_TASK = 100_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single outgoing edge to its ``target`` until a terminal node is reached.

    Returns ``node``, the terminal node as ``target``, the number of ``hops`` to it, and ``ended``. For a chain that
    is part of a cycle or leads into one, ``ended`` is false and ``target`` and ``hops`` are null.

    Uses pointer jumping: each pass appends the target's path, doubling the length covered. If a pass resolves no
    chain, none of that length exists, so no longer one does either. Resolved chains skip the lookup.
    """
    paths, unresolved_count = materialize_with_count(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    while unresolved_count:
        target_paths = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        extended_paths = skew_aware_lookup_join(
            paths.filter(~F.col("ended")), target_paths, ["target"]
        ).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        all_paths = paths.filter("ended").unionByName(extended_paths)
        paths, metrics = materialize_with_metrics(
            all_paths, F.count_if(~F.col("ended")).alias("open_paths")
        )
        if metrics.open_paths == unresolved_count:
            break
        unresolved_count = metrics.open_paths
    return paths.withColumns(
        {name: F.when(F.col("ended"), F.col(name)) for name in ("target", "hops")}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the bigint edges ``a``, ``b``, with a representative node as its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into its lowest-hash neighbor,
    which shrinks the graph by a constant factor per pass regardless of topology. Here all nodes connected within a
    partition count as neighbors, so a graph whose edges connect nearby IDs shrinks much faster than that.
    Nodes that have only self-loops are excluded.
    """
    contractions = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        leaders = materialize(
            _find_leaders(
                edges, math.ceil(edge_count / edges_per_task), seed=len(contractions)
            )
        )
        contractions.append(leaders)
        if edge_count <= edges_per_task:
            break
        for endpoint in ("a", "b"):
            joined_df = skew_aware_lookup_join(
                edges,
                leaders.withColumnRenamed("node", endpoint),
                [endpoint],
                costly=endpoint == "b",
            )
            edges = joined_df.withColumn(endpoint, F.col("component")).drop("component")
        edges, edge_count = materialize_with_count(_normalize_edges(edges))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        merged_df = skew_aware_lookup_join(
            leaders, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = materialize(
            merged_df.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that it is connected to within any one partition."""
    hashes = {
        f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b")
    }
    partitioned_edges = edges.repartitionByRange(num_partitions, "a", "b").withColumns(
        hashes
    )
    candidates = partitioned_edges.mapInArrow(
        _find_partition_leaders, "node bigint, leader bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "hash").alias("component"))


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_arrays = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not batch_arrays:
        return
    endpoints, endpoint_hashes = np.hstack(batch_arrays).reshape(2, -1)
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(endpoint_hashes[first_indices])
    nodes = nodes[hash_order]
    hashes = endpoint_hashes[first_indices][hash_order]
    leader_indices = _label_local_components(
        np.argsort(hash_order)[endpoints].reshape(2, -1), len(nodes)
    )
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[leader_indices], "hash": hashes[leader_indices]}
    )


def _label_local_components(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its connected component."""
    parents = np.arange(num_nodes)
    while True:
        low, high = np.sort(parents[endpoints], axis=0)
        if np.array_equal(low, high):
            return parents
        np.minimum.at(parents, high, low)
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
