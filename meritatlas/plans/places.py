"""Spatial reports on the mapped schools. Distances are great-circle, in whole metres unless stated otherwise."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.owners import is_municipal, is_private
from meritatlas.operators.geomedian import compute_geometric_medians
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.operators.kmeans import with_centre
from meritatlas.operators.linkage import with_cluster
from meritatlas.operators.nearest import nearest_neighbors
from meritatlas.operators.thinning import with_keeper
from meritatlas.plans.shared import load_mapped_schools, load_mapped_school_counts
from meritatlas.scratch import materialize
from meritatlas.sources.site import MAP_CENTRE
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import POINT_COLUMNS
from meritatlas.steps.centres import (
    MAX_PLAUSIBLE_DISTANCE_M,
    filter_far_from_centre,
    with_nearest_centre,
)
from meritatlas.steps.schools import RANK_COLUMNS, with_merit_rank


def nearest_schools(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    count: int = 3,
    within_m: int = 10_000,
) -> DataFrame:
    """List each mapped school's nearest neighbors with the merit gap (neighbor minus school)."""
    schools = _prepare_neighbor_input(Workspace(spark, data_dir, work_dir)).drop(
        "owner_type"
    )
    matches = nearest_neighbors(schools, schools, count, within_m)
    return matches.select(
        "*", F.posexplode("neighbors").alias("index", "neighbor")
    ).select(
        F.col("id").alias("row_id"),
        (F.col("index") + 1).alias("nearness"),
        F.col("neighbor.id").alias("neighbor_row_id"),
        "neighbor.distance_m",
        (F.col("neighbor.merit_value") - F.col("merit_value")).alias("merit_gap"),
    )


def private_vs_nearest_municipal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each mapped private school to the nearest municipal one, at any distance, for a like-for-like comparison."""
    schools = _prepare_neighbor_input(Workspace(spark, data_dir, work_dir))
    matches = nearest_neighbors(
        schools.filter(is_private()),
        schools.filter(is_municipal()).drop("owner_type"),
        1,
    )
    return matches.withColumn("match", F.get("neighbors", 0)).select(
        F.col("id").alias("row_id"),
        F.col("group").alias("school_id"),
        F.col("match.id").alias("municipal_row_id"),
        "match.distance_m",
        (F.col("merit_value") - F.col("match.merit_value")).alias("merit_gap"),
    )


def misplaced_schools(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    beyond_m: int = MAX_PLAUSIBLE_DISTANCE_M,
) -> DataFrame:
    """Find the markers far from their own municipality's centre, and the municipality they are nearest to."""
    workspace = Workspace(spark, data_dir, work_dir)
    municipalities = workspace.table("municipalities")
    schools = load_mapped_schools(workspace).select(
        "row_id", "school_id", "municipality", *POINT_COLUMNS
    )
    return with_nearest_centre(
        filter_far_from_centre(schools, municipalities, beyond_m), municipalities
    ).select(
        "row_id",
        "school_id",
        "municipality",
        "distance_m",
        F.col("nearest.municipality").alias("nearest_municipality"),
        F.col("nearest.distance_m").alias("nearest_distance_m"),
    )


def marker_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, link_m: int = 100
) -> DataFrame:
    """Group schools into campuses by single-linkage clustering, so that each can be drawn as one marker."""
    schools = load_mapped_schools(Workspace(spark, data_dir, work_dir)).select(
        "row_id", "school_id", "merit_value", *POINT_COLUMNS
    )
    clustered = materialize(with_cluster(materialize(schools), link_m))
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("row_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.avg("merit_value").alias("cluster_merit"),
    )
    return skew_aware_lookup_join(
        clustered.select("row_id", "school_id", "cluster"), cluster_stats, ["cluster"]
    ).drop("cluster")


def declutter_rank_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    spacing_m: int = 250,
) -> DataFrame:
    """Mark each rank label as shown, or record the overlapping higher-ranked label that hides it."""
    schools = load_mapped_schools(Workspace(spark, data_dir, work_dir))
    labels = with_merit_rank(schools.select(*RANK_COLUMNS, *POINT_COLUMNS)).select(
        "row_id", "merit_rank", *POINT_COLUMNS
    )
    row_ids_by_rank = labels.select(
        F.col("merit_rank").alias("keeper"), F.col("row_id").alias("keeper_row_id")
    )
    is_shown = F.col("keeper") == F.col("merit_rank")
    return skew_aware_lookup_join(
        with_keeper(labels, "merit_rank", spacing_m),
        row_ids_by_rank,
        ["keeper"],
        costly=True,
    ).select(
        "row_id",
        "merit_rank",
        is_shown.alias("shown"),
        F.when(~is_shown, F.col("keeper_row_id")).alias("hidden_by"),
    )


def municipality_median_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the geometric median of each municipality's schools, a fallback position that is robust to outliers."""
    schools = load_mapped_school_counts(Workspace(spark, data_dir, work_dir)).filter(
        F.col("municipality").isNotNull()
    )
    return compute_geometric_medians(schools, "municipality", "rows").withColumnRenamed(
        "points", "schools"
    )


def school_map_regions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, count: int = 20
) -> DataFrame:
    """Cluster schools into compact regions with k-means, for an overview that ignores administrative borders.

    Distances use an equirectangular projection that is true to scale at the map's central latitude.
    """
    schools = materialize(
        load_mapped_schools(Workspace(spark, data_dir, work_dir)).select(
            "row_id", *POINT_COLUMNS
        )
    )
    clustered = with_centre(
        schools, count, east_scale=math.cos(math.radians(MAP_CENTRE[0]))
    )
    # Small enough to broadcast: one row for each of the ``count`` regions.
    region_ids = F.broadcast(
        clustered.groupBy("centre").agg(F.min("row_id").alias("region_id"))
    )
    return clustered.join(region_ids, "centre").select(
        "row_id", *POINT_COLUMNS, "region_id", "centre_lat", "centre_lon"
    )


def _prepare_neighbor_input(workspace: Workspace) -> DataFrame:
    """Prepare mapped rows for the neighbor search, with the school id as ``group`` to exclude self-matches."""
    schools = load_mapped_schools(workspace).withColumnsRenamed(
        {"row_id": "id", "school_id": "group"}
    )
    return materialize(
        schools.select("id", "group", "merit_value", "owner_type", *POINT_COLUMNS)
    )
