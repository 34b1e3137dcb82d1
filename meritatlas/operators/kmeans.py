"""Planar k-means that gives the same centres regardless of row order or partitioning.

Centres are initialized on a bounded-size grid summary, then refined in a few passes over all points.
Those passes use integer sums, so the result does not depend on summation order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.scratch import materialize

SUMMARY_CELLS = 8_000
# Candidate cell widths in degrees. The finest that fits within SUMMARY_CELLS is used; the widest always fits.
CELL_WIDTHS = [2.0**power for power in range(3, -23, -1)]
NUM_RESTARTS = 4
# Allowed offset between a centre and its cluster mean, and the fixed-point unit for sums, both in degrees.
TOLERANCE = 0.007
UNIT = 0.0001

_COORDINATE_COLUMNS = ("latitude", "longitude")


def with_centre(points: DataFrame, k: int, east_scale: float) -> DataFrame:
    """Fit ``k`` centres and add each point's nearest one as ``centre`` (its index), ``centre_lat`` and ``centre_lon``.

    Longitudes are multiplied by ``east_scale`` when computing distances. No cluster is empty; there are fewer than
    ``k`` centres only if there are fewer than ``k`` distinct points. The input is read twice.
    """
    positions = materialize(
        points.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    centres = _initialize_centres(_summarize_grid(positions), k, east_scale)
    if not centres:
        return points.selectExpr(
            "*",
            "int(null) AS centre",
            "double(null) AS centre_lat",
            "double(null) AS centre_lon",
        )
    while (
        new_centres := _update_centres(positions, centres, k, east_scale)
    ) != centres:
        centres = new_centres
    return _assign_to_centres(points, centres, east_scale).drop("gap")


def _assign_to_centres(
    points: DataFrame, centres: list[tuple[float, float]], east_scale: float
) -> DataFrame:
    """Assign each point to its nearest centre and add the squared distance as ``gap``."""
    latitudes, longitudes = (
        collection_literal([centre[axis] for centre in centres], "array<double>")
        for axis in (0, 1)
    )
    # One expression per centre supports codegen, which a higher-order function over the arrays would not.
    distances_sql = ", ".join(
        f"pow(latitude - _north[{index}], 2) + pow((longitude - _east[{index}]) * {east_scale!r}d, 2)"
        for index in range(len(centres))
    )
    distances_df = points.withColumns(
        {"_north": latitudes, "_east": longitudes}
    ).selectExpr("*", f"array({distances_sql}) AS _gaps")
    assigned_df = distances_df.withColumn("gap", F.array_min("_gaps")).withColumn(
        "centre", (F.array_position("_gaps", F.col("gap")) - 1).cast("int")
    )
    centre_cols = {
        "centre_lat": F.get("_north", F.col("centre")),
        "centre_lon": F.get("_east", F.col("centre")),
    }
    return assigned_df.withColumns(centre_cols).drop("_north", "_east", "_gaps")


def _update_centres(
    positions: DataFrame, centres: list[tuple[float, float]], k: int, east_scale: float
) -> list[tuple[float, float]]:
    """Run one iteration: drop empty clusters, move unconverged centres to their means, and reseed up to ``k``."""
    assigned_df = _assign_to_centres(positions, centres, east_scale)
    sums = (
        F.sum(F.rint(F.col(name) / UNIT).cast("long") * F.col("weight")).alias(name)
        for name in _COORDINATE_COLUMNS
    )
    clusters = assigned_df.groupBy("centre").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("spots"), *sums
    )
    clusters = sorted(clusters.collect())

    def compute_next_centre(cluster: Row) -> tuple[float, float]:
        mean = tuple(
            cluster[name] / cluster.weight * UNIT for name in _COORDINATE_COLUMNS
        )
        centre = centres[cluster.centre]
        return centre if np.abs(np.subtract(mean, centre)).max() <= TOLERANCE else mean

    new_centres = [compute_next_centre(cluster) for cluster in clusters]
    splittable_ids = [cluster.centre for cluster in clusters if cluster.spots > 1]
    if len(new_centres) == k or not splittable_ids:
        return new_centres
    farthest_points = assigned_df.filter(
        F.col("centre").isin(splittable_ids) & (F.col("gap") > 0)
    ).orderBy(F.desc("gap"), *_COORDINATE_COLUMNS)
    return new_centres + [
        tuple(row)
        for row in farthest_points.select(*_COORDINATE_COLUMNS).take(
            k - len(new_centres)
        )
    ]


def _summarize_grid(positions: DataFrame) -> np.ndarray:
    """Return latitude, longitude and weight per non-empty cell of the finest grid within about ``SUMMARY_CELLS``."""

    def to_cell_indices(width: Column | float) -> list[Column]:
        return [F.floor(F.col(name) / width) for name in _COORDINATE_COLUMNS]

    grids = positions.withColumn("width", F.explode(F.lit(CELL_WIDTHS))).groupBy(
        "width"
    )
    cell_counts = grids.agg(
        F.approx_count_distinct(
            F.xxhash64(*to_cell_indices(F.col("width"))), 0.1
        ).alias("cells")
    )
    valid_widths = [
        row.width for row in cell_counts.collect() if row.cells <= SUMMARY_CELLS
    ]
    midpoints = (
        ((F.min(name) + F.max(name)) / 2).alias(name) for name in _COORDINATE_COLUMNS
    )
    cells = positions.groupBy(
        *to_cell_indices(min(valid_widths, default=CELL_WIDTHS[0]))
    ).agg(*midpoints, F.sum("weight").alias("weight"))
    return np.array(
        sorted(cells.select(*_COORDINATE_COLUMNS, "weight").collect()), dtype=float
    ).reshape(-1, 3)


def _initialize_centres(
    summary: np.ndarray, k: int, east_scale: float
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on the summary from latitude-band and k-means++ seeds, and return the best centres."""
    if len(summary) <= k:
        return [tuple(cell) for cell in summary[:, :2].tolist()]
    scale = np.array([1, east_scale])
    cells = summary[:, :2] * scale
    weights = summary[:, 2]
    latitude_bands = ((weights.cumsum() - weights / 2) / weights.sum() * k).astype(int)
    rng = np.random.default_rng(0)
    seeds = [
        _compute_cluster_means(cells, weights, latitude_bands),
        *(
            _sample_kmeans_plus_plus(cells, weights, k, rng)
            for _ in range(NUM_RESTARTS)
        ),
    ]
    _, centres = min(
        (_run_lloyd(cells, weights, seed) for seed in seeds),
        key=lambda result: result[0],
    )
    return [tuple(centre) for centre in (centres / scale).tolist()]


def _sample_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = []
    sampling_weights = weights
    squared_distances = np.inf
    for _ in range(k):
        centres.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        squared_distances = np.minimum(
            squared_distances, ((cells - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * squared_distances + np.finfo(float).tiny
    return np.array(centres)


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = np.inf
    while True:
        squared_distances = (cells[:, [0]] - centres[:, 0]) ** 2 + (
            cells[:, [1]] - centres[:, 1]
        ) ** 2
        labels = squared_distances.argmin(axis=1)
        new_cost = weights @ squared_distances[np.arange(len(cells)), labels]
        if new_cost >= cost:
            return new_cost, centres
        cost = new_cost
        centres = _compute_cluster_means(cells, weights, labels)


def _compute_cluster_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    cluster_weights = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * column) for column in cells.T]
    )
    return (
        weighted_sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    )
