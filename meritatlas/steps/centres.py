"""Coordinate validation against the centres in the municipality register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import distance_m, to_cartesian
from meritatlas.functions.text import collection_literal
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.operators.nearest import nearest_neighbors, nearest_position_index
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize

# A point farther than this from its municipality's centre is probably wrong.
MAX_PLAUSIBLE_DISTANCE_M = 50_000
# Maximum number of centres to send to every task as an array literal.
LISTED_CENTRES = 500

_CENTRE_SCHEMA = (
    "struct<municipality: string, centre: struct<x: double, y: double, z: double>>"
)


def filter_far_from_centre(
    points: DataFrame, register: DataFrame, threshold_m: int
) -> DataFrame:
    """Return rows farther than ``threshold_m`` from their municipality's ``centre``, with ``distance_m`` added."""
    joined_df = skew_aware_lookup_join(
        points, _municipality_centres(register), ["municipality"], "inner", costly=True
    )
    distances_df = joined_df.withColumn(
        "distance_m", distance_m(to_cartesian(), F.col("centre"))
    )
    return distances_df.filter(F.col("distance_m") > threshold_m)


def with_nearest_centre(points: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``nearest``: the ``distance_m`` and ``municipality`` of the nearest centre. Break ties by name, ascending."""
    centres = sorted(_municipality_centres(register).take(LISTED_CENTRES + 1))
    if len(centres) > LISTED_CENTRES:
        municipalities = with_rank(register, ["municipality"], "id").selectExpr(
            "id",
            "id AS group",
            "municipality",
            "centre_lat AS latitude",
            "centre_lon AS longitude",
        )
        nearest_df = nearest_neighbors(
            materialize(points).withColumn("group", F.lit(0)), municipalities, 1
        )
        return nearest_df.select(
            *points.columns, F.get("neighbors", 0).alias("nearest")
        )

    municipalities = collection_literal(
        [row.asDict(recursive=True) for row in centres], f"array<{_CENTRE_SCHEMA}>"
    )
    nearest_df = points.withColumn(
        "_town",
        F.get(
            municipalities,
            nearest_position_index(to_cartesian(), [row.centre for row in centres]),
        ),
    )
    distance = distance_m(to_cartesian(), F.col("_town.centre")).alias("distance_m")
    return nearest_df.select(
        *points.columns, F.struct(distance, "_town.municipality").alias("nearest")
    )


def _municipality_centres(register: DataFrame) -> DataFrame:
    return register.select(
        "municipality", to_cartesian("centre_lat", "centre_lon").alias("centre")
    )
