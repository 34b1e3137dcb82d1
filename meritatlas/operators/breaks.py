"""Natural breaks: contiguous value bands that approximately minimize the within-band squared deviation.

Spark aggregates the values into a histogram, and Fisher's dynamic program splits its bins optimally. Rounding values to
bin midpoints changes the square root of any split's cost by at most the root of the total squared quantization error,
which bounds the optimality gap. While that bound is too loose, the bins with the largest error are refined.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-pass limits on the number of bins created and the number of existing bins split to create them.
BINS_PER_PASS = 2_048
SPLITS_PER_PASS = 32


class Bin(NamedTuple):
    """A histogram bin with its minimum value, maximum value and row count."""

    low: float
    high: float
    rows: int


def compute_natural_breaks(
    counts: DataFrame,
    value_col: str,
    count_col: str,
    num_bands: int,
    tolerance: float = 0.05,
) -> list[float]:
    """Return the minimum of each band after the first, for a split within relative ``tolerance`` of the optimal cost.

    ``counts`` holds the row count for each value and is read once per pass. There are fewer than ``num_bands`` bands
    only if there are fewer distinct values.
    """
    initial_bin = Bin(
        *counts.agg(F.min(value_col), F.max(value_col), F.sum(count_col)).first()
    )
    if initial_bin.low == initial_bin.high:
        return []
    bins, coarse_bins = [initial_bin], [initial_bin]
    while True:
        bins = sorted(
            {*bins} - {*coarse_bins}
            | {*_split_bins(counts, F.col(value_col), count_col, coarse_bins)}
        )
        low, high, row_counts = np.array(bins, dtype=np.longdouble).T
        cost, starts = _find_best_split(
            low / 2 + high / 2, row_counts, min(num_bands, len(bins))
        )
        bin_errors = row_counts * (high / 2 - low / 2) ** 2
        error_bound = np.sqrt(bin_errors.sum())
        if not error_bound or np.sqrt(cost) + error_bound <= math.sqrt(
            1 + tolerance
        ) * (np.sqrt(cost) - error_bound):
            return [bins[start].low for start in starts]
        coarse_bins = [
            bins[i]
            for i in np.argsort(-bin_errors, kind="stable")[:SPLITS_PER_PASS]
            if bin_errors[i]
        ]


def band_by_breaks(value: Column, breaks: list[float]) -> Column:
    """Return the zero-based band index of ``value``."""
    return sum(((value >= start).cast("int") for start in breaks), F.lit(0))


def _split_bins(
    counts: DataFrame, value: Column, count_col: str, coarse_bins: list[Bin]
) -> list[Bin]:
    """Split each bin into equal-width sub-bins and return the non-empty ones."""
    num_sub_bins = BINS_PER_PASS // len(coarse_bins)

    def assign_sub_bin(index: int, low: float, high: float) -> Column:
        scale = max(abs(low), abs(high))
        fraction = (value / scale - low / scale) / (high / scale - low / scale)
        return F.when(
            value.between(low, high),
            index * (num_sub_bins + 1) + F.floor(fraction * num_sub_bins),
        )

    binned = counts.withColumn(
        "piece",
        F.coalesce(
            *(assign_sub_bin(i, bin.low, bin.high) for i, bin in enumerate(coarse_bins))
        ),
    )
    sub_bins = (
        binned.filter(F.col("piece").isNotNull())
        .groupBy("piece")
        .agg(F.min(value), F.max(value), F.sum(count_col))
    )
    return [Bin(*row) for row in sub_bins.drop("piece").collect()]


def _find_best_split(
    values: np.ndarray, weights: np.ndarray, num_bands: int
) -> tuple[float, list[int]]:
    """Return the minimum cost of banding sorted, weighted values, and the start index of each band after the first."""
    costs = np.full((num_bands + 1, len(values) + 1), np.inf, dtype=values.dtype)
    costs[0, 0] = 0
    last_start = np.zeros(costs.shape, dtype=int)
    for end in range(1, len(values) + 1):
        # Accumulate backward from the end of the band so a distant outlier does not reduce precision for other values.
        offsets = (values[:end] - values[end - 1])[::-1]
        reversed_weights = weights[:end][::-1]
        band_costs = (reversed_weights * offsets**2).cumsum() - (
            reversed_weights * offsets
        ).cumsum() ** 2 / reversed_weights.cumsum()
        candidate_costs = costs[:-1, :end] + band_costs[::-1]
        last_start[1:, end] = candidate_costs.argmin(axis=1)
        costs[1:, end] = candidate_costs[np.arange(num_bands), last_start[1:, end]]

    starts = [len(values)]
    for band in range(num_bands, 1, -1):
        starts.insert(0, last_start[band, starts[0]])
    return max(costs[-1, -1], 0), starts[:-1]
