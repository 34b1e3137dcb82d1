"""Outputs published alongside the map markers: the result table, legend and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.colors import BANDS, band_color
from meritatlas.functions.owners import is_municipal, is_private
from meritatlas.operators.ordering import sort_by_rank
from meritatlas.sources.result_files import csv_writer, json_writer, text_writer
from meritatlas.sources.site import write_map_page
from meritatlas.sources.versions import Writer
from meritatlas.steps.caches import POINT_COLUMNS
from meritatlas.steps.markers import (
    build_merit_markers,
    ranked_markers,
    build_tier_markers,
    with_feature,
)
from meritatlas.steps.schools import merit_range, rank_order


def result_columns(typed: bool = False) -> list[Column | str]:
    """Return the columns of the result CSV in output order."""
    school_type = [F.col("owner_type").alias("school_type")] if typed else []
    return [
        "school_id",
        "school_name",
        "municipality",
        "address",
        "merit_value",
        *school_type,
        *POINT_COLUMNS,
    ]


def type_counts() -> list[Column]:
    """Return the ``private_schools`` and ``municipal_schools`` aggregates, which may not sum to the total."""
    return [
        F.count_if(is_private()).alias("private_schools"),
        F.count_if(is_municipal()).alias("municipal_schools"),
    ]


def map_totals(schools: DataFrame) -> DataFrame:
    """Return a single row with a map's school counts by owner type and its merit range and mean."""
    return schools.agg(
        F.count("*").alias("mapped"),
        *type_counts(),
        F.count_if(~is_private() & ~is_municipal()).alias("other_schools"),
        *merit_range(),
        F.avg("merit_value").alias("mean_merit"),
    )


def build_legend(
    schools: DataFrame,
    typed: bool = False,
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Build a legend of all ten color bands for each map (grouped by ``by``), with the map's totals on every row.

    Each input row contributes ``weight`` to the band counts and to ``mapped``.
    """

    def weighted_count_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, weight)))

    band_counts = F.array(
        *(weighted_count_if(F.col("band") == band) for band in range(BANDS))
    ).alias("sizes")
    totals = (
        weighted_count_if(F.lit(True)).alias("mapped"),
        *merit_range(),
        *(type_counts() if typed else []),
    )
    map_stats = schools.groupBy(*by).agg(band_counts, *totals)

    def get_lower_bound(band: Column) -> Column:
        return F.col("min_merit") + (F.col("max_merit") - F.col("min_merit")) * (
            band / BANDS
        )

    return map_stats.select("*", F.posexplode("sizes").alias("band", "schools")).select(
        "band",
        band_color(F.col("band")).alias("color"),
        get_lower_bound(F.col("band")).alias("range_start"),
        get_lower_bound(F.col("band") + 1).alias("range_end"),
        "schools",
        *map_stats.drop("sizes").columns,
    )


def layer_writer(markers: DataFrame, by: Sequence[str] = ()) -> Writer:
    """Return a writer that saves a marker layer as newline-delimited GeoJSON."""
    return text_writer(with_feature(markers), "feature", by)


def page_writer(
    title: str, markers: DataFrame, legend: DataFrame | None = None
) -> Writer:
    """Return a writer that saves a marker layer as a web page with an optional ``legend``."""
    return lambda path: write_map_page(path, title, with_feature(markers), legend)


def map_page_writers(schools: DataFrame, typed: bool = False) -> dict[str, Writer]:
    """Return writers for the merit and ranked pages. ``schools`` must already have ranks and colors."""
    legend = build_legend(schools, typed)
    return {
        "merit_page": page_writer(
            "School merit", build_merit_markers(schools, typed), legend
        ),
        "ranked_page": page_writer(
            "School ranks by merit", ranked_markers(schools, typed), legend
        ),
    }


def map_file_writers(
    schools: DataFrame, typed: bool = False, by: Sequence[str] = (), pages: bool = False
) -> dict[str, Writer]:
    """Return writers for a map of ranked, colored schools: the CSV (highest merit first), both layers and the legend."""
    sorted_df = sort_by_rank(schools, "merit_rank", "ranked_total", by)
    return {
        "schools": csv_writer(sorted_df.select(*by, *result_columns(typed)), by),
        "merit_layer": layer_writer(build_merit_markers(schools, typed), by),
        "ranked_layer": layer_writer(ranked_markers(schools, typed), by),
        "legend": json_writer(build_legend(schools, typed, by), by),
        **(map_page_writers(schools, typed) if pages else {}),
    }


def tier_map_file_writers(schools: DataFrame, pages: bool = False) -> dict[str, Writer]:
    """Return writers for a map of schools colored by fixed thresholds: the CSV (highest merit first) and one layer."""
    markers = build_tier_markers(schools)
    return {
        "schools": csv_writer(schools.orderBy(*rank_order()).select(*result_columns())),
        "merit_layer": layer_writer(markers),
        **({"merit_page": page_writer("The best schools", markers)} if pages else {}),
    }
