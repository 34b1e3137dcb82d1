"""Near-duplicate detection using SimHash fingerprints and exact vantage-point (VP) tree search.

A VP-tree partitions fingerprints by Hamming distance to a vantage point. By the triangle inequality, the distances of
two fingerprints to that point differ by at most their distance to each other, so only those near the split boundary
need to probe the other branch. The top of the tree assigns fingerprints to shards, and each shard builds a subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.llm.linking import (
    UnionFind,
    find_component_min_nodes,
    join_shards,
    choose_shard_count,
)
from meritatlas.llm.rows import (
    ROW_KEY,
    sample_by_hash,
    wrap_with_row_key,
    materialize_with_serial,
    unwrap_rows,
)
from meritatlas.llm.texts import apply_text_udf, hash_shingles
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.scratch import materialize_with_count, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Approximate maximum number of distinct fingerprints per task.
SHARD_FINGERPRINTS = 4_000_000
# Fingerprints sampled per shard to build the top of the tree. The sample affects shard balance, never the result.
SAMPLE_PER_SHARD = 64
LEAF_FINGERPRINTS = 192
# Number of probe-side Arrow batches processed in one traversal of a shard's tree.
PROBE_BATCHES = 100

_EMPTY_INDICES = np.empty(0, np.int64)


def compute_simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full ``text`` as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles, including duplicates. A text with too few words is one shingle; null or blank gives 0.
    """

    def hash_text(text: bytes) -> bytes:
        hashes = hash_shingles(text, shingle_words)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist())),
                "<i8",
            )
        )

    return apply_text_udf(hash_batch, "bigint")


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Group rows into connected components, linking ``fingerprint`` values within ``max_distance`` bits.

    Adds ``component_id``, the component's smallest ``doc_id`` (null if it has none), and ``kept``, which is true for
    exactly one row with that id per component, even if rows or ids are duplicated. A null fingerprint is treated as 0.
    Existing columns with these names are replaced, and empty input returns an empty result.
    """
    materialized, _ = materialize_with_serial(
        df, doc_id=F.col("doc_id"), node=F.zeroifnull("fingerprint")
    )
    grouped = skew_aware_lookup_join(
        materialized,
        materialize(
            _find_group_representatives(materialized, max_distance, shard_size)
        ),
        ["node"],
    )
    output_columns = {
        "component_id": F.col("first.doc_id"),
        "kept": F.col("first.serial") == F.col("serial"),
    }
    return unwrap_rows(grouped.withColumns(output_columns), *output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the documents that ``group_fingerprints`` keeps, preserving all columns regardless of their names.

    Null and blank texts form one group, as do duplicates of a row. Empty input returns an empty result.
    ``docs`` is read more than once, so it should be cheap to recompute.
    """
    keyed = wrap_with_row_key(docs, node=compute_simhash(shingle_words))
    representatives = _find_group_representatives(
        keyed, max_distance, SHARD_FINGERPRINTS
    )
    kept_keys = materialize(
        representatives.filter(F.col("node") == F.col("first.node"))
        .select("first.*")
        .select(*ROW_KEY)
    )
    return unwrap_rows(lookup_join(keyed.drop("node"), kept_keys, ROW_KEY, "left_semi"))


class _VPTreeNode(NamedTuple):
    """An internal node. Fingerprints within ``radius`` of ``vantage`` go to ``inner``. Leaves are integer ids."""

    vantage: np.uint64
    radius: int
    inner: _VPTreeNode | int
    outer: _VPTreeNode | int


def _find_group_representatives(
    df: DataFrame, reach: int, shard_size: int
) -> DataFrame:
    """Map each distinct fingerprint (``node``) to the ``first`` row of its group. Duplicates are searched only once."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "node", "serial"
    )
    nodes, num_nodes = materialize_with_count(
        df.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components = find_component_min_nodes(
        nodes, _find_edges(nodes.select("node"), num_nodes, reach, shard_size)
    )
    joined = nodes.join(
        components.withColumnRenamed("first", "reached"), "node", "left"
    )
    return joined.select("node", F.coalesce("reached", "first").alias("first"))


def _find_edges(
    nodes: DataFrame, num_nodes: int, reach: int, shard_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within Hamming distance ``reach``."""
    target_shards = choose_shard_count(nodes.sparkSession, num_nodes, shard_size)
    sample = sample_by_hash(
        nodes, num_nodes, SAMPLE_PER_SHARD * target_shards, "node"
    ).toArrow()
    leaf_ids = count()
    top = _build_vp_tree(
        _fingerprints_to_numpy(sample), max(1, len(sample) // target_shards), leaf_ids
    )
    routed = nodes.mapInArrow(
        partial(_route_to_shards, top, reach),
        "shard bigint, visiting boolean, node bigint",
    )
    return join_shards(
        routed, next(leaf_ids), partial(_search_shard, reach), "a bigint, b bigint"
    )


def _fingerprints_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _build_vp_tree(
    points: np.ndarray, leaf_size: int, leaf_ids: Iterator[int]
) -> _VPTreeNode | int:
    """Build a VP-tree over distinct points. Outlying vantage points are used because their distances vary the most."""
    if len(points) <= leaf_size:
        return next(leaf_ids)
    vantage = points[np.bitwise_count(points ^ points[0]).argmax()]
    distances = np.bitwise_count(points ^ vantage)
    radius = int(
        np.abs(np.bincount(distances).cumsum()[:-1] - len(points) / 2).argmin()
    )
    inner, outer = (
        _build_vp_tree(points[mask], leaf_size, leaf_ids)
        for mask in (distances <= radius, distances > radius)
    )
    return _VPTreeNode(vantage, radius, inner, outer)


def _route_to_leaves(
    tree: _VPTreeNode | int,
    points: np.ndarray,
    residents: np.ndarray,
    visitors: np.ndarray,
    reach: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf with its build side (``residents``) and probe side (``visitors``), as indices into ``points``.

    When a split separates two build-side points, only the inner one needs to probe the other branch.
    """
    if not len(residents) and not len(visitors):
        return
    if isinstance(tree, int):
        yield tree, residents, visitors
        return
    build_distances = np.bitwise_count(points[residents] ^ tree.vantage)
    probe_distances = np.bitwise_count(points[visitors] ^ tree.vantage)
    is_inner = build_distances <= tree.radius
    near_boundary = residents[is_inner & (build_distances + reach > tree.radius)]
    outer_probes = np.concatenate(
        [visitors[probe_distances + reach > tree.radius], near_boundary]
    )
    yield from _route_to_leaves(
        tree.inner,
        points,
        residents[is_inner],
        visitors[probe_distances <= tree.radius + reach],
        reach,
    )
    yield from _route_to_leaves(
        tree.outer, points, residents[~is_inner], outer_probes, reach
    )


def _route_to_shards(
    top: _VPTreeNode | int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, build_indices, probe_indices in _route_to_leaves(
            top,
            _fingerprints_to_numpy(batch),
            np.arange(len(batch)),
            _EMPTY_INDICES,
            reach,
        ):
            nodes = batch["node"].take(np.concatenate([build_indices, probe_indices]))
            is_probe = np.arange(len(nodes)) >= len(build_indices)
            yield pa.record_batch(
                {
                    "shard": np.full(len(nodes), shard),
                    "visiting": is_probe,
                    "node": nodes,
                }
            )


def _search_shard(
    reach: int, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    points = _fingerprints_to_numpy(residents)
    all_indices = np.arange(len(residents))
    tree = _build_vp_tree(points, LEAF_FINGERPRINTS, count())
    union_find = UnionFind(len(points))
    leaf_members = {}

    def search_leaf(
        leaf: int, queries: np.ndarray, query_indices: np.ndarray, anchors: np.ndarray
    ) -> None:
        is_match = (
            np.bitwise_count(queries[query_indices, None] ^ points[leaf_members[leaf]])
            <= reach
        )
        query_pos, member_pos = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        union_find.link(
            anchors, query_indices[query_pos], leaf_members[leaf][member_pos]
        )

    def build_edges(queries: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
        endpoints = np.stack([queries, points[anchors]]).view(np.int64)
        return pa.record_batch(
            list(endpoints[:, (anchors >= 0) & (endpoints[0] != endpoints[1])]),
            ["a", "b"],
        )

    for leaf, build_indices, probe_indices in _route_to_leaves(
        tree, points, all_indices, _EMPTY_INDICES, reach
    ):
        leaf_members[leaf] = build_indices
        search_leaf(
            leaf, points, np.concatenate([build_indices, probe_indices]), all_indices
        )
    while probe_arrays := [
        _fingerprints_to_numpy(batch) for batch in islice(visitors, PROBE_BATCHES)
    ]:
        queries = np.concatenate(probe_arrays)
        anchors = np.full(len(queries), -1)
        for leaf, _, query_indices in _route_to_leaves(
            tree, queries, _EMPTY_INDICES, np.arange(len(queries)), reach
        ):
            search_leaf(leaf, queries, query_indices, anchors)
        yield build_edges(queries, anchors)
    yield build_edges(points, union_find.roots(all_indices))
