"""Merit color schemes: ten equal-width bands over the map's merit range, and three fixed tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band colors, from the lowest merit (red) to the highest (blue).
PALETTE = (
    "#FF0000",
    "#FF4000",
    "#FF8000",
    "#FFB000",
    "#FFD700",
    "#B8FF00",
    "#80FF00",
    "#00FF80",
    "#0080FF",
    "#0040FF",
)
BANDS = len(PALETTE)

# Minimum merit for the green and orange tiers, and the maximum possible merit.
GREEN_THRESHOLD = 250
ORANGE_THRESHOLD = 200
MAX_MERIT = 340


def min_max_normalize(value: Column, low: Column, high: Column) -> Column:
    """Scale the value so that ``low`` maps to 0 and ``high`` to 1. Return 0 if the bounds are equal."""
    return F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))


def equal_width_band(normalized: Column) -> Column:
    """Return the equal-width band index of a normalized value. The maximum falls in the last band."""
    return F.least(F.floor(normalized * BANDS), F.lit(BANDS - 1)).cast("int")


def band_color(band: Column) -> Column:
    """Return the palette color for a band index."""
    return F.get(F.lit(list(PALETTE)), band)


def tier_color(merit: Column) -> Column:
    """Return the tier color using fixed thresholds, independent of other schools."""
    return (
        F.when(merit >= GREEN_THRESHOLD, "green")
        .when(merit >= ORANGE_THRESHOLD, "orange")
        .otherwise("red")
    )
