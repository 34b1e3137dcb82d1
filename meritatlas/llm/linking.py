"""Shared utilities for near-duplicate detection: independent per-shard joins and connected components of their links.

Every point is on the build side of one home shard, and is replicated to probe other shards that may contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.operators.graphs import connected_components
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import materialize

# A shard with fewer build-side points is not worth the overhead of a separate task.
MIN_POINTS_PER_SHARD = 1_000

ShardJoin = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def choose_shard_count(
    spark: SparkSession, num_points: int, max_shard_size: int
) -> int:
    """Choose enough shards to fit in memory and keep the cluster busy. More would only increase replication."""
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism, num_points // MIN_POINTS_PER_SHARD
    )
    return max(1, parallelism, math.ceil(num_points / max_shard_size))


def join_shards(
    sharded: DataFrame,
    num_shards: int,
    join_fn: ShardJoin,
    schema: str,
    *sort_columns: str,
) -> DataFrame:
    """Run ``join_fn`` in one task per ``shard``, on all its build rows and a stream of probe (``visiting``) rows."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_batches, probe_batches = [], iter(())
        for batch in batches:
            num_build_rows = batch["visiting"].false_count
            build_batches.append(batch[:num_build_rows])
            if num_build_rows < len(batch):
                probe_batches = chain([batch[num_build_rows:]], batches)
                break
        if any(map(len, build_batches)):
            yield from join_fn(pa.concat_batches(build_batches), probe_batches)

    partitioned = sharded.repartitionById(num_shards, F.col("shard").cast("int"))
    return partitioned.sortWithinPartitions("visiting", *sort_columns).mapInArrow(
        join_partition, schema
    )


class UnionFind:
    """Disjoint sets over a shard's build side, so that a task emits one link per point instead of every pair."""

    def __init__(self, num_points: int) -> None:
        self._parents = np.arange(num_points)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member's set, with path compression."""
        parents = self._parents
        while not np.array_equal(
            grandparents := parents[parents[members]], parents[members]
        ):
            parents[members] = grandparents
        return grandparents

    def link(
        self, anchors: np.ndarray, probe_indices: np.ndarray, build_indices: np.ndarray
    ) -> None:
        """Record links from probe rows to build rows. ``anchors`` stores one match per probe row, or -1 if none."""
        unanchored = anchors[probe_indices] < 0
        anchors[probe_indices[unanchored]] = build_indices[unanchored]
        endpoints = np.stack([anchors[probe_indices], build_indices])
        while endpoints.size:
            endpoints = self.roots(endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(self._parents, endpoints.max(axis=0), endpoints.min(axis=0))


def find_component_min_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``node`` linked to another by the edges (``a``, ``b``), return its component's minimum ``first``."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    component_mins = members.groupBy("component").agg(F.min("first").alias("first"))
    return skew_aware_lookup_join(
        members.drop("first"), component_mins, ["component"]
    ).drop("component")
