"""Dry-run reports on the main job, given the current caches, pages and geocoder responses. Nothing is saved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.geocoders import PRIMARY, cost_usd
from meritatlas.functions.text import concat_parts
from meritatlas.operators.keyed import get_earliest_per_key, probe_misses
from meritatlas.plans.shared import (
    load_schools_for_lookup,
    load_geocoder_answers,
    resolve_schools,
    resolve_addresses,
)
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import POINT_COLUMNS
from meritatlas.steps.geocoding import PLACE_COLUMNS, geocode_places
from meritatlas.steps.resolution import (
    filter_located,
    build_new_address_entries,
    compute_run_metrics_by_key,
    with_address_outcome,
)
from meritatlas.steps.schools import RANK_COLUMNS, merit_range, rank_order


def run_outcome_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report how each school's address and coordinates were resolved, or which step failed."""
    outcomes = _resolve_outcomes(Workspace(spark, data_dir, work_dir))
    return outcomes.select(
        "row_id",
        "school_id",
        "address",
        "address_status",
        "coord_status",
        *POINT_COLUMNS,
    )


def run_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize a run in one row: rows loaded, processed and mapped, cache hits, failures and merit statistics."""
    workspace = Workspace(spark, data_dir, work_dir)
    cache_probe = probe_misses(
        load_schools_for_lookup(workspace), workspace.address_cache.read(), "school_id"
    )
    schools_with_address = with_address_outcome(
        cache_probe.completed(
            build_new_address_entries(cache_probe, workspace.table("school_pages"))
        )
    )
    metrics = compute_run_metrics_by_key(
        schools_with_address,
        workspace.coord_cache.read(),
        load_geocoder_answers(workspace),
        PRIMARY,
    )
    return metrics.select(
        workspace.results().select(F.count("*")).scalar().alias("loaded"),
        *metrics.columns,
    )


def cache_only_coverage_gap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List schools that cannot be mapped from the caches alone, with the reason and whether a full run maps them."""

    def build_gap_reason(cache_name: str, is_new_col: str) -> Column:
        return concat_parts(
            cache_name, F.when(F.col(is_new_col), "_miss").otherwise("_negative")
        )

    reason = F.when(
        F.col("address_is_new") | F.col("address").isNull(),
        build_gap_reason("address", "address_is_new"),
    ).when(
        F.col("point_is_new") | F.col("latitude").isNull(),
        build_gap_reason("coord", "point_is_new"),
    )
    coverage = _resolve_outcomes(Workspace(spark, data_dir, work_dir)).select(
        "row_id",
        "school_id",
        "municipality",
        reason.alias("reason"),
        F.col("latitude").isNotNull().alias("full_run_maps"),
    )
    return coverage.filter(F.col("reason").isNotNull())


def stacked_markers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find coordinates shared by different schools on the full map, with the top-ranked row at each."""
    markers = filter_located(_resolve_outcomes(Workspace(spark, data_dir, work_dir)))
    point_stats = markers.groupBy(*POINT_COLUMNS).agg(
        F.min_by("row_id", F.struct(*rank_order())).alias("top_row_id"),
        F.count("*").alias("markers"),
        F.count_distinct("school_id").alias("schools"),
        F.count_distinct("address").alias("addresses"),
        *merit_range(),
    )
    return point_stats.filter(F.col("schools") > 1).select(
        "top_row_id", *point_stats.drop("top_row_id").columns
    )


def geocoding_cost_estimate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate a full run's geocoding cost with no coordinate cache, an empty cache and the current cache."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = resolve_addresses(
        workspace, load_schools_for_lookup(workspace)
    ).schools.select("cache_key", *PLACE_COLUMNS, *RANK_COLUMNS)
    places = get_earliest_per_key(
        schools, ["cache_key", *PLACE_COLUMNS], rank_order(), F.count("*").alias("rows")
    )
    key_stats = get_earliest_per_key(
        geocode_places(places, load_geocoder_answers(workspace), PRIMARY),
        ["cache_key"],
        rank_order(),
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("queries_tried")).alias("row_queries"),
    )
    cached_keys = workspace.coord_cache.read().select(
        "cache_key", F.lit(True).alias("is_cached")
    )
    uncached_queries = F.when(F.col("is_cached").isNull(), F.col("queries_tried"))

    def build_scenario(name: str, lookups: Column, requests: Column) -> Column:
        return F.struct(
            F.lit(name).alias("scenario"),
            F.zeroifnull(lookups).alias("lookups"),
            F.zeroifnull(requests).alias("requests"),
        )

    scenarios = F.array(
        build_scenario("no_cache", F.sum("rows"), F.sum("row_queries")),
        build_scenario("cold_cache", F.count("*"), F.sum("queries_tried")),
        build_scenario(
            "warm_cache", F.count(uncached_queries), F.sum(uncached_queries)
        ),
    )
    totals = (
        key_stats.join(cached_keys, "cache_key", "left")
        .agg(scenarios.alias("scenarios"))
        .select(F.inline("scenarios"))
    )
    return totals.withColumn(
        "cost_usd", cost_usd(F.lit(PRIMARY.name), F.col("requests"))
    )


def _resolve_outcomes(workspace: Workspace) -> DataFrame:
    return resolve_schools(workspace, load_schools_for_lookup(workspace))
