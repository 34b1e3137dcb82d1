"""Individual outputs of the cache-only map: legends, exports, layers, tiles and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.colors import BANDS, band_color
from meritatlas.functions.geo import mercator_tile
from meritatlas.operators.breaks import band_by_breaks, compute_natural_breaks
from meritatlas.operators.frames import union_all
from meritatlas.operators.ordering import with_group_rank
from meritatlas.plans.shared import load_mapped_schools, load_mapped_school_counts
from meritatlas.scratch import materialize, materialize_with_metrics
from meritatlas.sources.result_files import (
    csv_writer,
    text_writer,
    parquet_writer,
    read_csv,
)
from meritatlas.sources.site import INITIAL_ZOOM, build_file_index
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import POINT_COLUMNS
from meritatlas.steps.map_data import (
    build_legend,
    map_page_writers,
    map_totals,
    result_columns,
)
from meritatlas.steps.markers import build_merit_markers, ranked_markers, with_feature
from meritatlas.steps.schools import (
    RANK_COLUMNS,
    with_merit_color,
    rank_order,
    with_merit_rank,
    with_merit_rank_and_color,
)

MAX_ZOOM = 12
# Critical z-score for a two-tailed test at the 5% significance level.
SIGNIFICANCE_Z = 1.96


def map_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the totals shown beside the owner-type map: school counts by owner type, merit range and mean."""
    return map_totals(load_mapped_schools(Workspace(spark, data_dir, work_dir)))


def map_legend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the legend: ten equal-width merit bands with their colors and school counts."""
    bands = build_legend(
        with_merit_color(_count_by_merit(Workspace(spark, data_dir, work_dir))),
        weight=F.col("count"),
    )
    return bands.select("band", "color", "range_start", "range_end", "schools")


def natural_break_bands(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute ten merit bands using natural breaks, since equal-width bands put most schools in a few colors."""
    counts = materialize(_count_by_merit(Workspace(spark, data_dir, work_dir)))
    merit = F.col("merit_value")
    row_count = F.col("count")
    band = band_by_breaks(
        merit, compute_natural_breaks(counts, "merit_value", "count", BANDS)
    )
    return (
        counts.withColumn("band", band)
        .groupBy("band")
        .agg(
            band_color(F.col("band")).alias("color"),
            F.min(merit).alias("low_merit"),
            F.max(merit).alias("high_merit"),
            (F.sum(merit * row_count) / F.sum(row_count)).alias("mean_merit"),
            F.sum(row_count).alias("schools"),
        )
    )


def export_result_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the mapped schools as CSV, highest merit first, and return the rows read back from the files."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = (
        load_mapped_schools(workspace)
        .orderBy(*rank_order())
        .select(*result_columns(typed=True))
    )
    return read_csv(
        spark,
        f"{workspace.publish('result_csv', schools=csv_writer(schools))}/schools",
        schools.schema,
    )


def merit_map_geojson(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the merit map's markers, with colors and popups, as one GeoJSON feature per line."""
    workspace = Workspace(spark, data_dir, work_dir)
    markers = with_feature(
        build_merit_markers(
            with_merit_color(load_mapped_schools(workspace).drop("owner_type"))
        ).drop("shape")
    )
    workspace.publish("merit_geojson", features=text_writer(markers, "feature"))
    return markers.select(
        "row_id", "school_id", *POINT_COLUMNS, "color", "popup", "feature"
    )


def ranked_marker_layer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the ranked map's markers as tables, with and without owner types, and return those with owner types."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = with_merit_rank_and_color(load_mapped_schools(workspace))
    columns = [
        "row_id",
        *POINT_COLUMNS,
        "shape",
        "radius",
        "fill_color",
        "stroke_color",
        "label",
        "popup",
    ]
    typed, untyped = (
        ranked_markers(schools, has_types).select(
            *columns, "fill_opacity", "weight", "label_anchor"
        )
        for has_types in (True, False)
    )
    workspace.publish(
        "ranked_markers", typed=parquet_writer(typed), untyped=parquet_writer(untyped)
    )
    return typed.select(*columns)


def map_tile_pyramid(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the markers per map tile, partitioned by zoom level, so the map scales to millions of markers.

    Only the maximum zoom level is computed from the schools; lower levels are rolled up from its tiles.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    schools = with_merit_rank(
        load_mapped_schools(workspace).select(*RANK_COLUMNS, *POINT_COLUMNS)
    )
    x, y = mercator_tile(F.col("latitude"), F.col("longitude"), MAX_ZOOM)
    max_zoom_tiles = schools.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("schools"),
        F.sum("merit_value").alias("merit_sum"),
        F.min("merit_rank").alias("best_rank"),
    )
    exploded = max_zoom_tiles.withColumn(
        "zoom", F.explode(F.sequence(F.lit(INITIAL_ZOOM), F.lit(MAX_ZOOM)))
    )
    tile_coords = (
        F.expr(f"shiftright({axis}, {MAX_ZOOM} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    )
    tiles = exploded.groupBy("zoom", *tile_coords).agg(
        F.sum("schools").alias("schools"),
        (F.sum("merit_sum") / F.sum("schools")).alias("mean_merit"),
        F.min("best_rank").alias("best_rank"),
    )
    path = workspace.publish("tile_pyramid", tiles=parquet_writer(tiles, by=["zoom"]))
    return (
        spark.read.schema(tiles.schema).parquet(f"{path}/tiles").select(*tiles.columns)
    )


def merit_hot_spots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag the map tiles in statistically significant clusters of high or low merit.

    The ``z_score`` is the Getis-Ord Gi* statistic for the block formed by a tile and its eight neighbors. It is null
    if the block contains all schools, or if all merit values are equal.
    """
    merit = F.col("merit_value")
    tile_columns = ("tile_x", "tile_y")
    tile_coords = dict(
        zip(
            tile_columns, mercator_tile(F.col("latitude"), F.col("longitude"), MAX_ZOOM)
        )
    )
    schools, global_stats = materialize_with_metrics(
        load_mapped_schools(Workspace(spark, data_dir, work_dir))
        .withColumns(tile_coords)
        .select(*tile_columns, merit),
        F.count("*").alias("schools"),
        F.avg(merit).alias("mean"),
        F.when(F.min(merit) < F.max(merit), F.stddev_pop(merit)).alias("deviation"),
    )
    tiles = schools.groupBy(*tile_columns).agg(
        F.count("*").alias("rows"), F.sum(merit - global_stats.mean).alias("excess")
    )
    neighbors = tiles.withColumn("east", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "south", F.explode(F.lit([-1, 0, 1]))
    )
    blocks = neighbors.groupBy(
        F.expr("tile_x + east AS tile_x"), F.expr("tile_y + south AS tile_y")
    ).agg(
        F.sum(F.when(F.expr("east = 0 AND south = 0"), F.col("rows"))).alias("schools"),
        F.sum("rows").alias("block_schools"),
        (F.sum("excess") / F.sum("rows")).alias("excess"),
    )
    block_size = F.col("block_schools")
    std_error = global_stats.deviation * F.sqrt(
        F.try_divide(
            (global_stats.schools - block_size) / block_size,
            F.lit(global_stats.schools - 1),
        )
    )
    z_score = F.try_divide("excess", std_error)
    spot_type = (
        F.when(z_score >= SIGNIFICANCE_Z, "hot")
        .when(z_score <= -SIGNIFICANCE_Z, "cold")
        .otherwise("none")
    )
    scores = {
        "block_mean": F.col("excess") + global_stats.mean,
        "z_score": z_score,
        "spot": spot_type,
    }
    return blocks.dropna(subset="schools").withColumns(scores).drop("excess")


def map_preview_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return a sample of the markers, stratified by color, for a lightweight preview.

    Keeps ``1 / one_in`` of each color's markers, rounded up, with weights that sum to the total marker count.
    Rows are sampled by a hash of their id, so the sample does not depend on row order or task retries.
    """
    columns = ["row_id", "school_id", "merit_value", *POINT_COLUMNS]
    schools = with_merit_color(
        load_mapped_schools(Workspace(spark, data_dir, work_dir)).select(*columns)
    ).select(*columns, "color")
    row_hash = F.xxhash64("row_id", F.lit(seed))
    ranked = with_group_rank(
        schools, ["color"], [row_hash, "row_id"], "turn", F.count("*").alias("rows")
    )
    sample_size = F.ceil(F.col("rows") / one_in)
    return ranked.filter(F.col("turn") <= sample_size).select(
        *columns, "color", (F.col("rows") / sample_size).alias("weight")
    )


def publish_interactive_maps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the merit map and ranked map, with owner types, as browsable pages with popups and a legend.

    Returns the marker files written for each ``page``, with their bounding boxes and sizes.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    page_writers = map_page_writers(
        with_merit_rank_and_color(load_mapped_schools(workspace)), typed=True
    )
    path = workspace.publish("site", **page_writers)
    return union_all(
        build_file_index(spark.read.text(f"{path}/{name}/level0"), 0)
        .select(F.lit(name).alias("page"), "*")
        .drop("level")
        for name in page_writers
    )


def _count_by_merit(workspace: Workspace) -> DataFrame:
    return (
        load_mapped_school_counts(workspace, "merit_value")
        .groupBy("merit_value")
        .agg(F.sum("rows").alias("count"))
    )
