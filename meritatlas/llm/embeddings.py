"""Near-duplicate detection for embeddings, using an exact range join on angular distance.

Each vector is assigned to the Voronoi cell of its nearest pivot. If it has a neighbor within the angle ``reach`` in
another cell, the triangle inequality puts that cell's pivot at most ``2 * reach`` farther away than its own, and the
boundary between the two cells within ``reach``. The vector is replicated only to cells that satisfy both bounds. Cells
are then joined independently, and large ones are split into several shards.

The bounds prune well on clustered data. No exact bound can prune uniform high-dimensional data, so there the join
degrades to comparing every pair of shards, still in bounded memory and without materializing vector pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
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
from meritatlas.llm.rows import sample_by_hash
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import materialize, materialize_with_metrics

MIN_COSINE = 0.9
# Approximate limit on the number of vector elements a task holds in memory.
SHARD_VALUES = 8_000_000
# Maximum number of vectors sampled as pivots. Pivots affect the join's load balance, never its result.
MAX_PIVOTS = 4_096
# Vectors are compared in blocks of TILE x TILE.
TILE = 512
# Slack on the pruning bounds, well above floating-point error, so rounding cannot drop a match.
ANGLE_TOLERANCE = 1e-5

_SHARDED_SCHEMA = "node bigint, copies bigint, vector array<{}>, shard bigint, visiting boolean, angle double"


class _Cell(NamedTuple):
    """The vectors that share a dimension and nearest pivot, and the range of shards they are partitioned across."""

    length: int
    pivot: int
    first_shard: int
    shards: int


def group_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Link all rows whose ``embedding`` cosine similarity is at least ``min_cosine``, computed in double precision.

    Returns one row per input row, with only these columns: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether its id is that minimum).

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other. ``component_id`` is null only if all ids in the component
    are null. Empty input returns no rows.
    """
    vector = F.col("vector")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    input_df = vectors.select("vec_id", F.col("embedding").alias("vector"))
    rows, metrics = materialize_with_metrics(
        input_df.select(
            "vec_id",
            F.when(is_valid, _hash_vector(vector)).alias("digest"),
            F.size(vector).alias("length"),
        ),
        F.count("digest").alias("usable"),
        F.avg(F.when(F.col("digest").isNotNull(), F.col("length"))).alias("length"),
    )
    num_cells = choose_shard_count(
        vectors.sparkSession,
        metrics.usable,
        math.ceil(shard_values / (metrics.length or 1)),
    )
    pivots = _select_pivots(
        sample_by_hash(
            input_df.filter(is_valid),
            metrics.usable,
            min(num_cells, MAX_PIVOTS),
            "vec_id",
            "vector",
        ),
        min_cosine,
    )

    distinct = (
        input_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    )
    points = materialize(
        distinct.withColumns(
            {
                "digest": _hash_vector(vector),
                "length": F.size(vector),
                "pivot": _find_nearest_pivot(vector, pivots),
            }
        ).withColumn("node", F.monotonically_increasing_id())
    )
    shard_plan = _plan_shards(
        points, math.ceil(2 * metrics.usable / num_cells), shard_values
    )
    links = materialize(_find_similarity_links(points, pivots, shard_plan, min_cosine))

    component_ids = find_component_min_nodes(
        points, links.selectExpr("node AS a", "partner AS b")
    ).toDF("node", "reached")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    point_stats = (
        points.join(link_counts, "node", "left")
        .join(component_ids, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("reached", "first").alias("first"),
        )
    )
    component = F.coalesce("first", "vec_id")
    return skew_aware_lookup_join(
        rows, materialize(point_stats.filter(F.col("n_links") > 0)), ["digest"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))


def _select_pivots(sample: DataFrame, min_cosine: float) -> np.ndarray:
    """Return the sample as unit vectors, dropping near-duplicates, which would only split a cluster across cells."""
    vectors = sample.toArrow()["vector"].combine_chunks()
    if not len(vectors):
        return np.ones((1, 1))
    pivots = np.zeros((len(vectors), vectors.value_lengths().to_numpy().max()))
    for rows, unit_vectors in _batch_by_dimension(vectors):
        pivots[rows, : unit_vectors.shape[1]] = unit_vectors
    return pivots[~np.tril(pivots @ pivots.T >= min_cosine, -1).any(axis=1)]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows. Max-abs scaling first avoids overflow when squaring."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and normalized vectors in batches of equal dimension, a few tiles at a time."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(indices, math.ceil(len(indices) / (4 * TILE))):
            yield rows, _normalize_vectors(vectors.take(rows))


def _compute_pivot_angles(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the angle between each vector and each pivot, treating the shorter of the two as zero-padded."""
    shared_dims = min(unit_vectors.shape[1], pivots.shape[1])
    return np.arccos(
        np.clip(unit_vectors[:, :shared_dims] @ pivots[:, :shared_dims].T, -1, 1)
    )


def _find_nearest_pivot(vector: Column, pivots: np.ndarray) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        pivot_indices = np.zeros(len(vectors), np.int64)
        for rows, unit_vectors in _batch_by_dimension(vectors):
            pivot_indices[rows] = _compute_pivot_angles(unit_vectors, pivots).argmin(
                axis=1
            )
        return pa.array(pivot_indices)

    return F.arrow_udf(find_nearest, "bigint")(vector)


def _plan_shards(
    points: DataFrame, target_shard_size: int, shard_values: int
) -> list[_Cell]:
    """Count the points in each cell and allocate enough shards to balance the load and fit in memory."""
    cells, next_shard = [], 0
    for dimension, pivot, size in sorted(
        points.groupBy("length", "pivot").count().collect()
    ):
        num_shards = min(
            size,
            math.ceil(max(size / target_shard_size, size * dimension / shard_values)),
        )
        cells.append(_Cell(dimension, pivot, next_shard, num_shards))
        next_shard += num_shards
    return cells


def _find_similarity_links(
    points: DataFrame, pivots: np.ndarray, cells: list[_Cell], min_cosine: float
) -> DataFrame:
    """Return the matching row count and one connected node for each ``node`` and each shard where it has matches."""
    element_type = points.schema["vector"].dataType.elementType.simpleString()
    salted = points.select(
        "node", "copies", "vector", "pivot", F.xxhash64("digest").alias("lot")
    )
    sharded = salted.mapInArrow(
        partial(_route_to_shards, pivots, cells, math.acos(min_cosine)),
        _SHARDED_SCHEMA.format(element_type),
    )
    num_shards = max(1, sum(cell.shards for cell in cells))
    schema = "node bigint, links bigint, partner bigint"
    return join_shards(
        sharded, num_shards, partial(_join_shard, min_cosine), schema, "angle"
    )


def _route_to_shards(
    pivots: np.ndarray,
    cells: list[_Cell],
    reach: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each vector to its home shard and every shard it must probe, with its angle to that shard's pivot."""
    for batch in batches:
        for rows, unit_vectors in _batch_by_dimension(batch["vector"]):
            points = batch.take(rows)
            angles = _compute_pivot_angles(unit_vectors, pivots)
            home_pivot = points["pivot"].to_numpy()
            payload = points.select(["node", "copies", "vector"])
            same_dim_cells = [
                cell for cell in cells if cell.length == unit_vectors.shape[1]
            ]
            first_shard, shard_counts = np.zeros((2, len(pivots)), np.int64)
            for cell in same_dim_cells:
                first_shard[cell.pivot], shard_counts[cell.pivot] = (
                    cell.first_shard,
                    cell.shards,
                )
            home_shard = (
                first_shard[home_pivot]
                + points["lot"].to_numpy() % shard_counts[home_pivot]
            )
            is_candidate = _find_candidate_cells(angles, pivots, home_pivot, reach)

            for cell in same_dim_cells:
                angle = angles[:, cell.pivot]
                for shard in range(cell.first_shard, cell.first_shard + cell.shards):
                    # Each pair of shards is joined in one direction only, chosen by parity to balance the load.
                    should_probe = (home_shard < shard) == (
                        (home_shard + shard) % 2 == 0
                    )
                    routed_rows = np.flatnonzero(
                        (home_shard == shard)
                        | should_probe & is_candidate[:, cell.pivot]
                    )
                    if len(routed_rows):
                        routing_columns = [
                            np.full(len(routed_rows), shard),
                            home_shard[routed_rows] != shard,
                            angle[routed_rows],
                        ]
                        names = [*payload.schema.names, "shard", "visiting", "angle"]
                        yield pa.record_batch(
                            [*payload.take(routed_rows).columns, *routing_columns],
                            names,
                        )


def _find_candidate_cells(
    angles: np.ndarray, pivots: np.ndarray, home_pivot: np.ndarray, reach: float
) -> np.ndarray:
    """Return a vector-by-pivot mask of the cells that may contain a match.

    The boundary between two cells is the hyperplane bisecting their pivots. The sine of a vector's angle to it is the
    cosine to its home pivot minus the cosine to the other, divided by the chord length between the two pivots.
    """
    home_angle = angles[np.arange(len(angles)), home_pivot, None]
    chords = np.sqrt(np.maximum(2 - 2 * pivots[home_pivot] @ pivots.T, 0))
    near_boundary = (
        np.cos(home_angle) - np.cos(angles)
        <= chords * math.sin(min(reach, math.pi / 2)) + ANGLE_TOLERANCE
    )
    return near_boundary & (angles <= home_angle + 2 * reach + ANGLE_TOLERANCE)


class _JoinSide:
    """One side of a shard join: vectors sorted by ascending angle to the pivot, and their accumulated links."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.nodes, self.copies, self.angles = (
            rows[name].to_numpy() for name in ("node", "copies", "angle")
        )
        self.units = _normalize_vectors(rows["vector"])
        self.links = np.zeros(len(rows), np.int64)
        self.anchors = np.full(len(rows), -1)

    def found(self, build_side: _JoinSide) -> pa.RecordBatch:
        """Return each linked node with its link count and one connected node from ``build_side``."""
        has_links = self.links > 0
        anchor_nodes = build_side.nodes[self.anchors[has_links]]
        return pa.record_batch(
            {
                "node": self.nodes[has_links],
                "links": self.links[has_links],
                "partner": anchor_nodes,
            }
        )


def _join_shard(
    min_cosine: float, own_rows: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    build_side = _JoinSide(own_rows)
    union_find = UnionFind(len(own_rows))
    build_side.anchors = np.arange(len(own_rows))
    max_angle = math.acos(min_cosine) + ANGLE_TOLERANCE
    for probe_side in chain([build_side], map(_JoinSide, visitors)):
        for row_start in range(0, len(probe_side.nodes), TILE):
            rows = np.arange(row_start, min(row_start + TILE, len(probe_side.nodes)))
            # Triangle inequality: two vectors' angles to the pivot differ by at most the angle between them.
            low, high = np.searchsorted(
                build_side.angles,
                probe_side.angles[rows[[0, -1]]] + [-max_angle, max_angle],
            )
            for col_start in range(
                row_start if probe_side is build_side else low, high, TILE
            ):
                _join_tile(
                    probe_side,
                    rows,
                    build_side,
                    np.arange(col_start, min(col_start + TILE, high)),
                    union_find,
                    min_cosine,
                )
        if probe_side is not build_side:
            yield probe_side.found(build_side)
    build_side.anchors = union_find.roots(build_side.anchors)
    yield build_side.found(build_side)


def _join_tile(
    probe_side: _JoinSide,
    rows: np.ndarray,
    build_side: _JoinSide,
    columns: np.ndarray,
    union_find: UnionFind,
    min_cosine: float,
) -> None:
    on_diagonal = probe_side is build_side and rows[0] == columns[0]
    if not on_diagonal and probe_side.angles[rows[-1]] + build_side.angles[
        columns[-1]
    ] + ANGLE_TOLERANCE <= math.acos(min_cosine):
        # The triangle inequality via the pivot guarantees every pair matches, as in a large near-duplicate cluster.
        probe_side.links[rows] += build_side.copies[columns].sum()
        build_side.links[columns] += probe_side.copies[rows].sum()
        union_find.link(probe_side.anchors, rows, np.full(len(rows), columns[0]))
        union_find.link(probe_side.anchors, np.full(len(columns), rows[0]), columns)
        return
    is_match = probe_side.units[rows] @ build_side.units[columns].T >= min_cosine
    row, column = np.divmod(
        np.flatnonzero(np.triu(is_match, 1) if on_diagonal else is_match), len(columns)
    )
    np.add.at(probe_side.links, rows[row], build_side.copies[columns[column]])
    np.add.at(build_side.links, columns[column], probe_side.copies[rows[row]])
    union_find.link(probe_side.anchors, rows[row], columns[column])
