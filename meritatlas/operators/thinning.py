"""Greedy spatial thinning: in rank order, keep each point unless a nearby kept point suppresses it.

The algorithm is sequential, but each decision depends only on the point's neighborhood. Each pass partitions the
globe into overlapping tiles. A task runs the algorithm on the top few points of each grid cell in its tile, which
bounds its input size at any density, and keeps only points that nothing outside that input could suppress.
An anti join then removes the points they suppress. The next pass processes the remainder, using larger tiles if
their point counts stay within the limit.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import AXES, chord_limit, to_grid_cell, to_cartesian
from meritatlas.operators.frames import repartition_by_keys, union_all
from meritatlas.operators.grid import (
    join_nearby,
    cell_side_for_diameter,
    explode_nearby_cells,
)
from meritatlas.operators.keyed import skew_aware_lookup_join, get_first_n_per_key
from meritatlas.scratch import materialize_with_count, materialize

POINTS_PER_CUBE = 8
# Initial tile width and the overlap margin of every tile, in multiples of the spacing.
TILE_SPACINGS = 64
MARGIN_SPACINGS = 5
# Tile width grows by TILE_GROWTH per pass, unless a tile would then exceed TILE_POINTS points.
TILE_GROWTH = 8
TILE_POINTS = 100_000

_POINT_COLUMNS = ("latitude", "longitude")


def with_keeper(points: DataFrame, rank: str, spacing_m: int) -> DataFrame:
    """Add a ``keeper`` column with the lowest ``rank`` among the kept points within ``spacing_m`` metres.

    For a kept point, this is its own rank. Ranks must be unique, and lower ranks take priority. ``points``
    requires ``latitude`` and ``longitude`` and is read twice.
    """
    locations, location_count = materialize_with_count(
        points.groupBy(*_POINT_COLUMNS)
        .agg(F.min(rank).alias("keeper"))
        .withColumn("at", to_cartesian())
    )
    kept_points = _select_kept_points(
        locations.select("at", "keeper"), location_count, spacing_m
    )
    keeper_by_location = (
        join_nearby(locations.drop("keeper"), kept_points, spacing_m)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("keeper").alias("keeper"))
    )
    return skew_aware_lookup_join(points, keeper_by_location, _POINT_COLUMNS)


def _select_kept_points(
    candidates: DataFrame, candidate_count: int, spacing_m: int
) -> DataFrame:
    """Return the points kept by thinning. ``candidates`` must be materialized and have ``candidate_count`` rows."""
    reach = chord_limit(spacing_m)
    tile_side = TILE_SPACINGS * reach
    kept_per_pass = [candidates.limit(0)]
    while candidate_count:
        if (
            candidate_count <= TILE_POINTS
            or _max_points_per_tile(candidates, tile_side * TILE_GROWTH) <= TILE_POINTS
        ):
            tile_side *= TILE_GROWTH
        with_cells = candidates.withColumn(
            "cube", to_grid_cell(F.col("at"), cell_side_for_diameter(spacing_m))
        )
        top_per_cell = get_first_n_per_key(
            with_cells, ["cube"], ["keeper"], POINTS_PER_CUBE
        ).drop("cube")
        tiled_points = explode_nearby_cells(
            top_per_cell,
            F.col("at"),
            F.col("at"),
            MARGIN_SPACINGS * reach,
            tile_side,
            "tile",
        )
        thin_tile = partial(
            _find_definitely_kept_points, tile_side=tile_side, reach=reach
        )
        definitely_kept = (
            repartition_by_keys(tiled_points, "tile")
            .groupBy("tile")
            .applyInArrow(lambda view: thin_tile(view), candidates.schema)
        )
        kept_per_pass.append(materialize(definitely_kept))
        candidates, candidate_count = materialize_with_count(
            join_nearby(
                candidates, kept_per_pass[-1].select("at"), spacing_m, "left_anti"
            )
        )
    return union_all(kept_per_pass)


def _max_points_per_tile(candidates: DataFrame, tile_side: float) -> int:
    return (
        candidates.groupBy(to_grid_cell(F.col("at"), tile_side))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def _find_definitely_kept_points(
    view: pa.Table, tile_side: float, reach: float
) -> pa.Table:
    """Return the points in one tile that are kept regardless of any points outside ``view``."""
    view = view.sort_by("keeper")
    flattened = view.flatten()
    positions = np.stack([flattened[f"at.{axis}"].to_numpy() for axis in AXES])
    tile = np.stack([flattened[f"tile.{axis}"].to_numpy() for axis in AXES])
    is_cell_cutoff = flattened["nth"].to_numpy() == POINTS_PER_CUBE
    distance_outside_tile = (
        np.abs(positions - (tile + 0.5) * tile_side).max(axis=0) - tile_side / 2
    )
    is_uncertain = distance_outside_tile > (MARGIN_SPACINGS - 2.01) * reach

    sweep_coords = positions[np.ptp(positions, axis=1).argmax()]
    sweep_order = np.argsort(sweep_coords)
    band_starts, band_ends = np.searchsorted(
        sweep_coords[sweep_order], [sweep_coords - 2 * reach, sweep_coords + 2 * reach]
    )
    is_suppressed, is_kept = np.zeros((2, len(view)), dtype=bool)
    for i in range(len(view)):
        if is_suppressed[i] and not is_cell_cutoff[i]:
            continue
        band_indices = sweep_order[band_starts[i] : band_ends[i]]
        dx, dy, dz = positions[:, band_indices] - positions[:, [i]]
        squared_distances = dx * dx + dy * dy + dz * dz
        if not is_suppressed[i]:
            is_kept[i] = not is_uncertain[i]
            (is_suppressed if is_kept[i] else is_uncertain)[
                band_indices[squared_distances < reach**2]
            ] = True
        # Points truncated from this cell rank after this point, and any of them may be kept unless this one is.
        if is_cell_cutoff[i] and not is_kept[i]:
            is_uncertain[band_indices[squared_distances < (2 * reach) ** 2]] = True

    is_in_tile = (np.floor(positions / tile_side) == tile).all(axis=0)
    return view.select(["at", "keeper"]).filter(is_kept & is_in_tile)
