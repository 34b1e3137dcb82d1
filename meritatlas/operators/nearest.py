"""Exact k-nearest-neighbor search on the globe that avoids all-pairs comparisons at any point density.

1. Deduplicate query points by coordinates, and prune co-located targets that can never be selected.
2. Compute an upper bound on each point's neighbor distance from adjacent targets on a space-filling curve.
3. Join each point to the targets in the few grid cells within its bound. The cell size adapts to each point's
   bound, so dense and sparse regions cost about the same per row. Each (point, cell) pair is a *probe*.
4. Subdivide cells that would still produce too many candidate pairs. Use the subcells to tighten the bounds,
   then prune the subcells that fall outside them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    HALF_CIRCUMFERENCE_M,
    to_grid_cell,
    distance_m,
    to_cartesian,
    squared_chord,
    squared_box_distance,
    chord_to_rounded_arc_m,
    z_order,
)
from meritatlas.operators.frames import union_all
from meritatlas.operators.grid import (
    FINEST_SIDE_M,
    SUBDIVISION,
    bounding_box,
    explode_nearby_cells,
)
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    find_high_fanout_keys,
    get_first_n_per_key,
    prefilter_if_few_keys,
)
from meritatlas.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# Maximum number of candidate pairs per grid cell before it is subdivided.
PAIR_BUDGET = 1_000_000

_POINT_COLUMNS = ["latitude", "longitude"]
_CUBE_KEYS = ["side", "cube"]
_MAX_ID = 2**63 - 1
_BOUNDS_SCHEMA = "latitude double, longitude double, distance_m bigint, id bigint"


def nearest_neighbors(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance_m: int = HALF_CIRCUMFERENCE_M,
    pair_budget: int = PAIR_BUDGET,
) -> DataFrame:
    """Add a ``neighbors`` array with each query row's ``k`` nearest targets outside its ``group``, nearest first.

    Both inputs require ``latitude``, ``longitude`` and a non-null ``group``. Targets also require a unique bigint
    ``id``, which breaks distance ties. Each neighbor is a struct of ``distance_m``, in whole metres, and the
    target's non-coordinate columns. ``queries`` is read twice.
    """
    target_columns = [
        "id",
        "group",
        *targets.drop(*_POINT_COLUMNS, "id", "group").columns,
    ]
    candidates = materialize(
        _prune_candidates(targets, ["id"], k).withColumn("there", to_cartesian())
    )
    probes = _build_initial_probes(
        queries.select(*_POINT_COLUMNS).distinct(), candidates, k, max_distance_m
    )

    matches = []
    while True:
        probes, metrics = materialize_with_metrics(
            probes, F.collect_set("side").alias("sides"), F.count("*").alias("probes")
        )
        cell_targets = candidates.drop(*_POINT_COLUMNS).withColumn(
            "side", F.explode(F.lit(metrics.sides).cast("array<double>"))
        )
        cell_targets = cell_targets.withColumn(
            "cube", to_grid_cell(F.col("there"), F.col("side"))
        )
        cell_targets = prefilter_if_few_keys(
            cell_targets,
            F.struct(*_CUBE_KEYS),
            probes.select(F.struct(*_CUBE_KEYS).alias("cube")),
            metrics.probes,
        )
        splittable = probes.filter(F.col("side") > FINEST_SIDE_M)
        hot_cells, hot_cell_count = materialize_with_count(
            find_high_fanout_keys(splittable, cell_targets, _CUBE_KEYS, pair_budget)
        )
        if not hot_cell_count:
            matches.append(_find_targets_within_bound(probes, cell_targets))
            break
        matches.append(
            _find_targets_within_bound(
                probes.join(hot_cells, _CUBE_KEYS, "left_anti"), cell_targets
            )
        )
        probes = _refine_probes(
            probes, cell_targets.join(hot_cells, _CUBE_KEYS, "left_semi"), k
        )

    neighbors_by_point = (
        _prune_candidates(union_all(matches), ["distance_m", "id"], k)
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", *target_columns))).alias(
                "neighbors"
            )
        )
    )
    eligible_neighbors = F.filter(
        F.coalesce("neighbors", F.array()),
        lambda neighbor: neighbor["group"] != F.col("group"),
    )
    return skew_aware_lookup_join(
        queries, neighbors_by_point, _POINT_COLUMNS
    ).withColumn("neighbors", F.slice(eligible_neighbors, 1, k))


def nearest_position_index(
    position: Column, targets: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the target nearest to ``position``, for a small list of targets.

    Distances are rounded to whole metres, and ties resolve to the lowest index.
    """
    target_coords = np.reshape(targets, (-1, len(AXES))).T

    def nearest(positions: pa.Array) -> pa.Array:
        distances = _great_circle_distances_m(
            positions.field(axis).to_numpy()[:, None] - target_coords[i]
            for i, axis in enumerate(AXES)
        )
        return pa.array(np.floor(distances + 0.5).argmin(axis=1), pa.int32())

    return F.arrow_udf(nearest, "int")(position)


def _great_circle_distances_m(offsets: Iterable[np.ndarray]) -> np.ndarray:
    """Convert Cartesian offsets along the three axes to great-circle distances in metres."""
    chords = np.sqrt(sum(offset**2 for offset in offsets))
    return np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_M), 1)) * (
        2 * EARTH_RADIUS_M
    )


def _prune_candidates(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Keep enough rows per point to preserve the top ``k`` after excluding any single group."""
    top_per_group = get_first_n_per_key(
        df, [*_POINT_COLUMNS, "group"], order_by, k
    ).drop("nth")
    return get_first_n_per_key(top_per_group, _POINT_COLUMNS, order_by, 2 * k).drop(
        "nth"
    )


def _neighbor_sort_key(distance: Column, target_id: Column) -> Column:
    """Build the ``(distance_m, id)`` struct used both to sort neighbors and to represent search bounds."""
    return F.struct(distance.cast("long").alias("distance_m"), target_id.alias("id"))


def _bound_from_samples(samples: Column, k: int) -> Column:
    """Return the smallest sort key that covers samples from ``k + 1`` groups, or null if there are fewer groups."""

    def with_sort_key(sample: Column) -> Column:
        sort_key = _neighbor_sort_key(
            distance_m(F.col("at"), sample["there"]), sample["id"]
        )
        return F.struct(sort_key.alias("closeness"), sample["group"].alias("group"))

    def get_bound(sorted_samples: Column) -> Column:
        cutoff_group = F.get(F.array_distinct(sorted_samples["group"]), k)
        return F.get(
            sorted_samples,
            F.array_position(sorted_samples["group"], cutoff_group).cast("int") - 1,
        )["closeness"]

    return F.transform(
        F.array(F.sort_array(F.transform(samples, with_sort_key))), get_bound
    )[0]


def _build_initial_probes(
    points: DataFrame, candidates: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Compute each point's search bound from its Z-order neighbors and emit one probe per cell within it."""
    targets = candidates.select(
        *_POINT_COLUMNS, "id", F.xxhash64("group").alias("group")
    )
    combined = points.unionByName(targets, allowMissingColumns=True)
    z_ordered = (
        combined.withColumn("curve", z_order(F.col("latitude"), F.col("longitude")))
        .repartitionByRange("curve", *_POINT_COLUMNS)
        .sortWithinPartitions("curve", *_POINT_COLUMNS)
        .withColumn("at", to_cartesian())
        .select(*combined.columns, "at.*")
    )
    bounds = z_ordered.mapInArrow(
        lambda batches: _compute_bounds_along_curve(batches, k), _BOUNDS_SCHEMA
    )
    max_bound = _neighbor_sort_key(F.lit(max_distance_m), F.lit(_MAX_ID))
    bound = F.least(_neighbor_sort_key(F.col("distance_m"), F.col("id")), max_bound)
    with_bounds = bounds.select(
        *_POINT_COLUMNS, to_cartesian().alias("at"), bound.alias("limit")
    )
    radius = F.col("limit.distance_m") + 0.5
    with_cell_side = with_bounds.withColumn(
        "side", F.pow(float(SUBDIVISION), F.ceil(F.log(float(SUBDIVISION), 2 * radius)))
    )
    return explode_nearby_cells(
        with_cell_side, F.col("at"), F.col("at"), radius, F.col("side"), "cube"
    )


def _compute_bounds_along_curve(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Compute each query point's bound from the few targets before and after it. Query points have a null id."""
    half_window, previous_targets = k + 2, []
    for batch in batches:
        table = pa.Table.from_batches([*previous_targets, batch])
        is_target = table["id"].is_valid().to_numpy()
        targets, points = table.filter(is_target), table.filter(~is_target)
        previous_targets = targets[-half_window:].to_batches()
        distances, ids = np.full((2, len(points)), _MAX_ID)
        if len(targets):
            sample_indices = is_target.cumsum()[~is_target, None] + np.arange(
                -half_window, half_window
            )
            distances, ids = _compute_batch_bounds(
                points, targets, sample_indices.clip(0, len(targets) - 1), k
            )
        yield pa.record_batch(
            {
                **{name: points[name].to_numpy() for name in _POINT_COLUMNS},
                "distance_m": distances,
                "id": ids,
            }
        )


def _compute_batch_bounds(
    points: pa.Table, targets: pa.Table, sample_indices: np.ndarray, k: int
) -> np.ndarray:
    """Compute the same bounds as ``_bound_from_samples``, vectorized over a batch of points.

    ``sample_indices`` has one row of target indices per point. Returns a row of distances and a row of ids.
    """
    raw_distances = _great_circle_distances_m(
        targets[axis].to_numpy()[sample_indices] - points[axis].to_numpy()[:, None]
        for axis in AXES
    )
    # Add an epsilon when rounding so that a bound is never below the distance Spark computes.
    distances = np.floor(raw_distances + 0.500001).astype(np.int64)
    ids, groups = (targets[name].to_numpy()[sample_indices] for name in ("id", "group"))
    distances, ids, groups = np.take_along_axis(
        np.stack([distances, ids, groups]), np.lexsort((ids, distances))[None], axis=2
    )

    is_new_group = [
        (groups[:, :i] != groups[:, [i]]).all(axis=1)
        for i in range(sample_indices.shape[1])
    ]
    has_enough_groups = np.cumsum(is_new_group, axis=0) > k
    bounds = np.stack([distances, ids])[
        :, np.arange(len(points)), has_enough_groups.argmax(axis=0)
    ]
    return np.where(has_enough_groups[-1], bounds, _MAX_ID)


def _find_targets_within_bound(probes: DataFrame, cell_targets: DataFrame) -> DataFrame:
    """Join each probe to the targets in its cell and keep those within its search bound."""
    chord_squared = squared_chord(F.col("at"), F.col("there"))
    radius = F.col("limit.distance_m") + 1.0
    pairs = (
        probes.join(cell_targets, _CUBE_KEYS)
        .filter(chord_squared < radius * radius)
        .withColumn("distance_m", chord_to_rounded_arc_m(chord_squared))
    )
    matches = pairs.filter(
        _neighbor_sort_key(F.col("distance_m"), F.col("id")) <= F.col("limit")
    )
    return matches.drop(*_CUBE_KEYS, "at", "there", "limit")


def _refine_probes(probes: DataFrame, hot_cell_targets: DataFrame, k: int) -> DataFrame:
    """Replace probes of high-fanout cells with probes of the subcells that may still contain a top-``k`` neighbor."""
    subcell_side = F.col("side") / SUBDIVISION
    subcells = hot_cell_targets.groupBy(
        *_CUBE_KEYS, to_grid_cell(F.col("there"), subcell_side).alias("part")
    ).agg(
        F.min_by(F.struct("there", "id", "group"), "id").alias("sample"),
        *bounding_box(F.col("there")),
    )
    subcell = F.struct(
        subcell_side.alias("side"), F.col("part").alias("cube"), "sample", "low", "high"
    )
    subcells_by_point = (
        probes.join(subcells, _CUBE_KEYS)
        .groupBy(*_POINT_COLUMNS, "at")
        .agg(F.min("limit").alias("limit"), F.collect_list(subcell).alias("parts"))
    )
    with_tighter_bounds = subcells_by_point.withColumn(
        "limit", F.least("limit", _bound_from_samples(F.col("parts.sample"), k))
    )
    min_distance = chord_to_rounded_arc_m(
        squared_box_distance(F.col("at"), F.col("at"), F.col("low"), F.col("high"))
    )
    return (
        with_tighter_bounds.select(*_POINT_COLUMNS, "at", "limit", F.inline("parts"))
        .filter(_neighbor_sort_key(min_distance, F.col("sample.id")) <= F.col("limit"))
        .select(*probes.columns)
    )
