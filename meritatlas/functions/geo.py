"""Geospatial expressions for coordinates, distances and spatial grid indexes.

A *point* is a struct of latitude and longitude in degrees. A *position* is the same location as a struct of
Earth-centred Cartesian x, y and z in metres. Grid cells are cubes in Cartesian space, so the poles and the
antimeridian need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritatlas.functions.numbers import clamp

EARTH_RADIUS_M = 6_371_000.0
HALF_CIRCUMFERENCE_M = math.ceil(math.pi * EARTH_RADIUS_M)
AXES = ("x", "y", "z")


def valid_point(latitude: Column, longitude: Column) -> Column:
    """Return a point struct, or null if either coordinate is missing or out of range."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        in_range, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def listed_point(coords: Column) -> Column:
    """Build a point from the first two values of a coordinate cache entry; null if they are invalid."""
    return valid_point(F.get(coords, 0), F.get(coords, 1))


def coords_list(latitude: Column, longitude: Column) -> Column:
    """Convert a point to the coordinate cache's array format. Null marks a failed lookup."""
    return F.when(latitude.isNotNull(), F.array(latitude, longitude))


def map_axes(func: Callable[[str], Column]) -> Column:
    """Build a struct of ``func(axis)`` for x, y and z."""
    return F.struct(*(func(axis).alias(axis) for axis in AXES))


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert latitude and longitude to a Cartesian position on the Earth's surface."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two positions."""
    x, y, z = (a[axis] - b[axis] for axis in AXES)
    return x * x + y * y + z * z


def squared_box_distance(
    a_min: Column, a_max: Column, b_min: Column, b_max: Column
) -> Column:
    """Return the minimum squared Euclidean distance between two bounding boxes, given their corners."""
    x, y, z = (
        F.greatest(a_min[axis] - b_max[axis], b_min[axis] - a_max[axis], F.lit(0.0))
        for axis in AXES
    )
    return x * x + y * y + z * z


def chord_to_arc_m(chord_squared: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in metres."""
    sine = F.sqrt(chord_squared) / (2 * EARTH_RADIUS_M)
    return F.nanvl(F.asin(sine), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def chord_to_rounded_arc_m(chord_squared: Column) -> Column:
    """Convert a squared chord length to a great-circle distance, rounded to the nearest metre."""
    return F.floor(chord_to_arc_m(chord_squared) + 0.5)


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions, rounded to the nearest metre."""
    return chord_to_rounded_arc_m(squared_chord(a, b))


def chord_limit(max_distance_m: int) -> float:
    """Return the exclusive upper bound on chord length for a rounded distance of at most ``max_distance_m``."""
    return 2 * EARTH_RADIUS_M * math.sin((max_distance_m + 0.5) / (2 * EARTH_RADIUS_M))


def to_grid_cell(position: Column, cell_size_m: Column | float) -> Column:
    """Return the cell containing a position, in a grid of cubes ``cell_size_m`` metres wide."""
    return map_axes(lambda axis: F.floor(position[axis] / cell_size_m))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the point's Z-order (Morton) code. Points with close codes are usually close geographically."""

    def spread_bits(normalized: Column) -> Column:
        return F.conv(
            F.bin(F.floor(clamp(normalized, 0.0, 1.0) * (2**31 - 1))), 4, 10
        ).cast("long")

    return spread_bits((latitude + 90) / 180) * 2 + spread_bits((longitude + 180) / 360)


def mercator_tile(
    latitude: Column, longitude: Column, zoom: int
) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing the point."""
    num_tiles = 2**zoom
    x = (longitude + 180) * num_tiles / 360
    y = (
        (1 - F.asinh(F.tan(F.radians(clamp(latitude, -89.0, 89.0)))) / math.pi)
        * num_tiles
        / 2
    )
    return clamp(F.floor(x), 0, num_tiles - 1).cast("int"), clamp(
        F.floor(y), 0, num_tiles - 1
    ).cast("int")
