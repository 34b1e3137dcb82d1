"""Geometric medians on the globe, in a few passes instead of one per step of the search.

A group's points are merged into cubes that grow with their distance from a first guess. That leaves a summary
of bounded size whose mean distances differ from the true ones only in the second order, and a task searches it
for the median. Merging points can only shorten distances, so the summary's optimum is a floor: if the measured
mean distance is close to it, the point is proven good. Otherwise it is the next guess, for a finer summary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meritatlas.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_to_arc_m,
    to_grid_cell,
    map_axes,
    to_cartesian,
    squared_chord,
)
from meritatlas.operators.frames import repartition_by_keys, union_all
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import materialize, materialize_with_metrics

# How far a median's mean distance may lie above the floor: a share of it, plus metres.
RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_SLACK_M = 0.5
# A cube's least distance from the guess, in cube widths, for each pass. The second should always suffice.
GRID_RESOLUTIONS = (16, 64, 256, 1_024)

_STEP_LENGTHS = 2.0 ** np.arange(-12, 25)
_EXTRA_STARTS = 24


def compute_geometric_medians(points: DataFrame, key: str, weight: str) -> DataFrame:
    """Per ``key``: its number of ``points``, the point with the least mean distance to them, and that mean.

    A row stands for ``weight`` points. Rows and medians have ``latitude`` and ``longitude``; ``mean_distance_m`` is
    measured on all the rows. A median that cannot be proven good is never returned: that raises ``ArithmeticError``.
    """
    spots = materialize(
        points.groupBy(key, to_cartesian().alias("at")).agg(
            F.sum(weight).alias("weight")
        )
    )
    guesses = spots.groupBy(key).agg(
        map_axes(lambda axis: F.percentile_approx(f"at.{axis}", 0.5, 100)).alias(
            "guess"
        )
    )
    solution = StructType(
        [
            spots.schema[key],
            *(
                StructField(name, DoubleType())
                for name in ("latitude", "longitude", "floor_m")
            ),
        ]
    )
    is_proven = (
        F.col("mean_distance_m")
        <= F.col("floor_m") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_SLACK_M
    )

    settled = []
    for fineness in GRID_RESOLUTIONS:
        summary = _summarize_grid(
            skew_aware_lookup_join(spots, guesses, [key], "inner"), key, fineness
        )
        medians = (
            repartition_by_keys(summary, key)
            .groupBy(key)
            .applyInArrow(lambda cubes: _solve_median(cubes, key), solution)
        )
        distances = (
            skew_aware_lookup_join(spots, materialize(medians), [key], "inner")
            .groupBy(*medians.columns)
            .agg(
                F.sum("weight").alias("points"),
                _weighted_mean(
                    chord_to_arc_m(squared_chord(F.col("at"), to_cartesian()))
                ).alias("mean_distance_m"),
            )
        )
        measured, tally = materialize_with_metrics(
            distances, F.count_if(~is_proven).alias("unproven")
        )
        settled.append(measured.filter(is_proven))
        if not tally.unproven:
            return union_all(settled).select(
                key, "points", "latitude", "longitude", "mean_distance_m"
            )
        guesses = measured.filter(~is_proven).select(key, to_cartesian().alias("guess"))
    raise ArithmeticError(
        f"The medians of {tally.unproven} groups could not be proven, as for {guesses.first()[key]}"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _summarize_grid(guessed: DataFrame, key: str, fineness: int) -> DataFrame:
    """The weight and centre of mass of each cube. Cubes double in width as the distance from the guess does."""
    away = F.greatest(F.sqrt(squared_chord(F.col("at"), F.col("guess"))), F.lit(1.0))
    sized = guessed.withColumn("side", F.pow(2.0, F.floor(F.log2(away))) / fineness)
    cubes = sized.groupBy(key, "side", to_grid_cell(F.col("at"), F.col("side"))).agg(
        F.sum("weight").alias("weight"),
        *(_weighted_mean(F.col("at")[axis]).alias(axis) for axis in AXES),
    )
    return cubes.select(key, "weight", *AXES)


def _solve_median(cubes: pa.Table, key: str) -> pa.Table:
    """The median of one group's summary, and its mean distance there."""
    cubes = cubes.sort_by([(axis, "ascending") for axis in AXES])
    spots = _normalize_vectors(
        np.column_stack([cubes[axis].to_numpy() for axis in AXES])
    )
    weights = cubes["weight"].to_numpy() / cubes["weight"].to_numpy().sum()

    cost, best = _run_weiszfeld(
        spots[(spots @ (weights @ spots)).argmax()], spots, weights
    )
    # Any better point is within twice the mean distance. Only spots a quarter turn from there can cause a
    # second minimum, and then the search starts again from all over the group.
    if 2 * cost + _compute_pairwise_angles(best[None], spots).max() > np.pi / 2:
        starts = np.searchsorted(
            weights.cumsum(), (np.arange(_EXTRA_STARTS) + 0.5) / _EXTRA_STARTS
        )
        others = (
            _run_weiszfeld(spots[start], spots, weights) for start in np.unique(starts)
        )
        cost, best = min([(cost, best), *others], key=lambda found: found[0])

    x, y, z = best
    return pa.table(
        {
            key: cubes[key][:1],
            "latitude": [np.degrees(np.arctan2(z, np.hypot(x, y)))],
            "longitude": [np.degrees(np.arctan2(y, x))],
            "floor_m": [cost * EARTH_RADIUS_M],
        }
    )


def _run_weiszfeld(
    here: np.ndarray, spots: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Weiszfeld's iteration on the unit sphere, trying longer steps so that flat valleys are crossed quickly."""
    angles = _compute_pairwise_angles(here[None], spots)[0]
    earlier = before = here
    while True:
        apart = angles > 1e-12
        if not apart.any():
            break
        towards = _normalize_vectors(np.cross(np.cross(here, spots[apart]), here))
        step = weights[apart] @ towards / (weights[apart] / angles[apart]).sum()
        # The sum of the last two steps points along a valley that single steps zigzag across.
        moves = np.concatenate(
            [
                np.outer(_STEP_LENGTHS, step),
                np.outer(_STEP_LENGTHS[8:20], here - earlier),
            ]
        )
        trials = np.vstack([_normalize_vectors(here + moves), spots[angles.argmin()]])
        trial_angles = _compute_pairwise_angles(trials, spots)
        winner = (trial_angles @ weights).argmin()
        if trial_angles[winner] @ weights >= angles @ weights * (1 - 1e-9):
            break
        earlier = before
        before = here
        here = trials[winner]
        angles = trial_angles[winner]
    return float(angles @ weights), here


def _compute_pairwise_angles(places: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """The angle from each place to each spot."""
    chords = np.sqrt(
        sum((places[:, [axis]] - spots[:, axis]) ** 2 for axis in range(3))
    )
    return 2 * np.arcsin(np.minimum(chords / 2, 1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
