"""Spatial grid helpers that express proximity joins as equi-joins on cubic grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import (
    AXES,
    chord_limit,
    to_grid_cell,
    map_axes,
    squared_chord,
)

# Number of subdivisions per cell edge from one grid level to the next.
SUBDIVISION = 4
# Cells below this width in metres are not subdivided, as positions then differ only in their least significant bits.
FINEST_SIDE_M = 1e-7


def bounding_box(position: Column) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of the positions' bounding box."""
    return [
        map_axes(lambda axis: F.min(position[axis])).alias("low"),
        map_axes(lambda axis: F.max(position[axis])).alias("high"),
    ]


def cell_side_for_diameter(diameter_m: int) -> float:
    """Return a side length such that any two positions in a cell are at most ``diameter_m`` metres apart."""
    return chord_limit(diameter_m) / math.sqrt(3) * 0.999


def explode_nearby_cells(
    df: DataFrame,
    low: Column,
    high: Column,
    reach: Column | float,
    cell_side: Column | float,
    output_col: str,
) -> DataFrame:
    """Explode each row into one per cell (``output_col``) that intersects its bounding box padded by ``reach``."""
    for axis in AXES:
        cell_indices = F.sequence(
            F.floor((low[axis] - reach) / cell_side),
            F.floor((high[axis] + reach) / cell_side),
        )
        df = df.withColumn(f"_{axis}", F.explode(cell_indices))
    return df.withColumn(output_col, map_axes(lambda axis: F.col(f"_{axis}"))).drop(
        *(f"_{axis}" for axis in AXES)
    )


def join_nearby(
    df: DataFrame, sparse_df: DataFrame, radius_m: int, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the rows of ``sparse_df`` within ``radius_m`` metres; both have their position in ``at``.

    Rows of ``sparse_df`` must be at least that far from each other, which limits each row to a few join candidates.
    """
    reach = chord_limit(radius_m)
    target = F.col("_there")
    exploded_df = explode_nearby_cells(
        sparse_df.withColumnRenamed("at", "_there"),
        target,
        target,
        reach,
        2 * reach,
        "_cube",
    )
    is_near = (to_grid_cell(F.col("at"), 2 * reach) == F.col("_cube")) & (
        squared_chord(F.col("at"), target) < reach**2
    )
    return df.join(exploded_df, is_near, how).drop("_there", "_cube")
