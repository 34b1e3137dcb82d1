"""End-to-end jobs that build map files from this year's statistics.

All jobs read the statistics from the ``school_results`` table, or from the semicolon-delimited file given by
``statistics``, and process only the ``top_n`` highest-ranked valid rows unless it is ``None``. With ``pages``, each
marker layer is also published as a browsable page.
"""

from __future__ import annotations

import time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.concurrency import run_concurrently
from meritatlas.functions.geo import distance_m, to_cartesian
from meritatlas.functions.geocoders import BACKUP, PRIMARY
from meritatlas.functions.owners import is_municipal, is_private, owner_type_label
from meritatlas.operators.frames import with_totals
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.plans.caches import (
    export_cache_files,
    stale_cached_addresses,
    upsert_caches,
)
from meritatlas.plans.shared import (
    load_schools_for_lookup,
    load_mapped_schools,
    resolve_schools,
    resolve_addresses,
    resolve_points,
)
from meritatlas.scratch import materialize_with_count, materialize, write_table
from meritatlas.sources.result_files import report_writer, log_report, write_report
from meritatlas.sources.versions import Writer
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import POINT_COLUMNS, count_cache_entries, with_cache_key
from meritatlas.steps.map_data import (
    map_file_writers,
    map_totals,
    result_columns,
    tier_map_file_writers,
)
from meritatlas.steps.markers import build_merit_markers, build_tier_markers
from meritatlas.steps.resolution import (
    resolve_cache_key_collisions,
    filter_located,
    build_outcome_log,
    compute_run_metrics,
)
from meritatlas.steps.schools import (
    DEFAULT_TOP_N,
    select_schools,
    compute_cleaning_metrics,
    with_color_from_range,
    with_merit_rank,
    with_merit_rank_and_color,
    with_tier_color,
)


class FullRun(NamedTuple):
    """The main job's materialized tables: mapped ``schools``, per-row ``outcomes`` and the published outcome ``log``."""

    schools: DataFrame
    outcomes: DataFrame
    log: DataFrame


def full_extraction_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    pages: bool = False,
) -> DataFrame:
    """Run the main job: locate every school using the caches, ingested pages and primary geocoder responses.

    Saves both caches with their new entries, including failures, and publishes the CSV, both marker layers, the
    legend, per-school outcomes and a report with elapsed time. A school without an address falls back to its
    municipality.
    """
    schools = _run_full_pipeline(
        Workspace(spark, data_dir, work_dir), statistics, top_n, pages
    ).schools
    return schools.select("row_id", *result_columns(), "color")


def run_with_cache_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    pages: bool = False,
    cache_dir: str | None = None,
) -> DataFrame:
    """Import the JSON caches, run the main job and export both caches back to JSON.

    Reads the files from ``cache_dir``, such as a previous run's ``cache_export``, or else the ``cache_files`` table.
    Returns the published outcome for each school, with its marker color if it has a marker.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    upsert_caches(spark, data_dir, workspace.work_dir, cache_dir=cache_dir)
    outcomes = _run_full_pipeline(workspace, statistics, top_n, pages).log
    export_cache_files(spark, data_dir, workspace.work_dir)
    return outcomes


def relocate_moved_schools(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh cached addresses that differ from the latest pages, rebuild the map and report the marker changes.

    A marker has ``moved`` or is the ``same``, is newly ``placed``, ``lost`` or still ``unplaced``. The old point is
    never used as a fallback for an address that cannot be geocoded.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    # This workspace pins both caches to the versions read here, regardless of what the other one saves.
    snapshot = Workspace(spark, data_dir, workspace.work_dir)
    addresses, _ = snapshot.caches()
    stale = materialize(
        stale_cached_addresses(spark, data_dir, workspace.work_dir).drop(
            "fetched_at", "finding"
        )
    )
    refreshed = addresses.join(stale, "school_id", "left")
    workspace.address_cache.save(
        refreshed.select(
            "school_id", F.coalesce("page_address", "address").alias("address")
        )
    )
    new_run = _run_full_pipeline(workspace)
    affected = _outcomes_before_renewal(snapshot, stale, new_run.outcomes)
    old_locations = materialize(
        affected.select(
            "row_id",
            F.col("address").alias("old_address"),
            to_cartesian().alias("was_at"),
        )
    )

    had_point = F.col("was_at.x").isNotNull()
    has_point = F.col("latitude").isNotNull()
    moved_m = F.when(had_point & has_point, distance_m(F.col("was_at"), to_cartesian()))
    change = (
        F.when(moved_m > 0, "moved")
        .when(moved_m == 0, "same")
        .when(has_point, "placed")
        .when(had_point, "lost")
    )
    return old_locations.join(new_run.log, "row_id").select(
        *(
            "row_id",
            "school_id",
            "old_address",
            F.col("address").alias("new_address"),
            *POINT_COLUMNS,
        ),
        moved_m.alias("moved_m"),
        change.otherwise("unplaced").alias("marker_change"),
    )


def cache_only_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    pages: bool = False,
) -> DataFrame:
    """Rebuild the map from the caches only, without new lookups or cache updates.

    Colors and ranks are computed over the schools with cached coordinates. Publishes the CSV, both marker layers,
    the legend and a report.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    schools = with_merit_rank_and_color(
        load_mapped_schools(workspace, statistics, top_n)
    )
    workspace.publish(
        "merit_map",
        **map_file_writers(schools, pages=pages),
        report=_cache_report_writer(workspace, schools),
    )
    return schools.select(
        "row_id", *result_columns(), "color", "merit_rank", "ranked_total"
    )


def typed_cache_only_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    pages: bool = False,
) -> DataFrame:
    """Rebuild the map from the caches with diamond markers for private schools, and count schools by owner type."""
    workspace = Workspace(spark, data_dir, work_dir)
    totals = F.count_if(is_private()).alias("private_total"), F.count_if(
        is_municipal()
    ).alias("municipal_total")
    schools = with_merit_rank_and_color(
        load_mapped_schools(workspace, statistics, top_n), *totals
    )
    workspace.publish(
        "typed_map",
        **map_file_writers(schools, typed=True, pages=pages),
        report=_cache_report_writer(workspace, schools),
    )
    return build_merit_markers(schools, typed=True).select(
        "row_id",
        *result_columns(typed=True),
        "color",
        "merit_rank",
        owner_type_label().alias("type_label"),
        "shape",
        "radius",
        "popup",
        "private_total",
        "municipal_total",
    )


def backup_best_schools_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = DEFAULT_TOP_N,
    pages: bool = False,
) -> DataFrame:
    """Locate the top schools with the free backup geocoder, and color them by fixed thresholds.

    Only these schools are looked up, and any that cannot be geocoded are not replaced. Saves the same caches as the
    main job, and publishes the CSV, the marker layer, per-school outcomes and a report with elapsed time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    results = workspace.results(statistics)
    outcomes = resolve_schools(
        workspace,
        select_schools(results, top_n).drop("owner_type"),
        BACKUP,
        save=True,
        at_most=top_n,
    )
    schools = with_tier_color(filter_located(outcomes))
    metrics = compute_cleaning_metrics(results), compute_run_metrics(outcomes)
    _publish_run(
        workspace,
        "best_schools_map",
        tier_map_file_writers(schools, pages),
        build_outcome_log(outcomes),
        *metrics,
    )
    return schools.select("row_id", *result_columns(), "color")


def backup_cache_only_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = DEFAULT_TOP_N,
    pages: bool = False,
) -> DataFrame:
    """Rebuild the top schools map from the caches only. Schools without cached coordinates are not replaced."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = with_tier_color(
        materialize(load_mapped_schools(workspace, statistics, top_n))
    )
    workspace.publish(
        "best_schools_map",
        **tier_map_file_writers(schools, pages),
        report=_cache_report_writer(workspace, schools),
    )
    return build_tier_markers(schools).select(
        "row_id", *result_columns(), "color", "popup"
    )


def resume_interrupted_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the main job's lookups in two passes, and report which pass resolved each school.

    The first pass processes the top ``stop_after`` rows, by default half of all rows, and saves both caches. The
    second resumes from the saved state alone and repeats no lookups. An origin is ``cache``, ``before_stop`` or
    ``after_restart``; addresses and points match those of an uninterrupted run.
    """
    initial_workspace = Workspace(spark, data_dir, work_dir)
    ranked = with_merit_rank(load_schools_for_lookup(initial_workspace))
    is_before_stop = F.col("merit_rank") <= (
        F.col("ranked_total") / 2 if stop_after is None else stop_after
    )
    school_addresses, initial_addresses = resolve_addresses(
        initial_workspace, ranked.filter(is_before_stop), save=True
    )
    initial_points = resolve_points(
        initial_workspace, school_addresses, save=True
    ).new_entries

    resumed_workspace = Workspace(spark, data_dir, initial_workspace.work_dir)
    outcomes = resolve_schools(
        resumed_workspace, load_schools_for_lookup(resumed_workspace), save=True
    )
    for prefix, join_key, entries in (
        ("address", "school_id", initial_addresses),
        ("point", "cache_key", initial_points),
    ):
        origin = F.when(F.col(f"{prefix}_is_new"), "after_restart").when(
            F.col("asked_by").isNotNull(), "before_stop"
        )
        joined = skew_aware_lookup_join(
            outcomes, entries.select(join_key, "asked_by"), [join_key], costly=True
        )
        outcomes = joined.withColumn(
            f"{prefix}_origin", origin.otherwise("cache")
        ).drop("asked_by")
    result = outcomes.select(
        "row_id",
        "school_id",
        "address",
        *POINT_COLUMNS,
        "address_origin",
        "point_origin",
    )
    return resumed_workspace.publish_table("resumed_run", result)


def _outcomes_before_renewal(
    snapshot: Workspace, stale: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the outcomes a full run on the ``snapshot`` caches would give for schools with a ``stale`` entry.

    Another school matters only if it determines the point for an uncached key that it shares with them. The refresh
    does not change its place, so such schools can be identified from the post-refresh ``outcomes``.
    """
    schools = load_schools_for_lookup(snapshot)
    is_stale = F.col("is_stale")
    old_entries = stale.select("school_id", F.col("cached_address").alias("address"))
    affected = materialize(
        with_cache_key(
            skew_aware_lookup_join(schools, old_entries, ["school_id"], "inner")
        )
    )
    uncached = outcomes.filter(F.col("point_is_new")).select(*affected.columns)
    other_rows = uncached.join(
        affected, ["row_id", "school_id"], "left_anti"
    ).withColumn("is_stale", F.lit(False))
    stale_rows = affected.withColumn("is_stale", F.lit(True))
    colliding_rows = resolve_cache_key_collisions(
        stale_rows.unionByName(other_rows)
    ).filter(~is_stale)
    to_resolve, row_count = materialize_with_count(
        stale_rows.unionByName(colliding_rows).drop("address", "cache_key")
    )
    return resolve_schools(snapshot, to_resolve, at_most=row_count).filter(is_stale)


def _run_full_pipeline(
    workspace: Workspace,
    statistics: str | None = None,
    top_n: int | None = None,
    pages: bool = False,
) -> FullRun:
    """Run the main pipeline. Outcomes are materialized because the ranks, the log and the report all read them."""
    results = workspace.results(statistics)
    selected = select_schools(results, top_n).drop("owner_type")
    outcomes = materialize(
        resolve_schools(workspace, selected, PRIMARY, save=True, at_most=top_n)
    )
    schools = with_merit_rank_and_color(
        filter_located(outcomes).select("row_id", *result_columns())
    )
    mapped_merit = F.when(F.col("latitude").isNotNull(), F.col("merit_value"))
    colored = with_color_from_range(
        with_totals(
            outcomes,
            F.min(mapped_merit).alias("min_merit"),
            F.max(mapped_merit).alias("max_merit"),
        )
    )
    outcome_log = build_outcome_log(
        colored, F.when(mapped_merit.isNotNull(), F.col("color")).alias("color")
    )
    metrics = compute_cleaning_metrics(results), compute_run_metrics(outcomes)
    published_log = _publish_run(
        workspace,
        "merit_map",
        map_file_writers(schools, pages=pages),
        outcome_log,
        *metrics,
    )
    return FullRun(schools, outcomes, published_log)


def _publish_run(
    workspace: Workspace,
    name: str,
    files: dict[str, Writer],
    outcomes: DataFrame,
    *metrics: DataFrame,
) -> DataFrame:
    """Publish a map and its outcomes, writing the report last. Returns the outcomes read back from storage."""
    with workspace.output(name).writing() as path:
        report, stored_outcomes, *_ = run_concurrently(
            workspace.spark,
            partial(log_report, path, *metrics),
            partial(write_table, outcomes, f"{path}/outcomes"),
            *(partial(writer, f"{path}/{part}") for part, writer in files.items()),
        )
        write_report(
            workspace.spark,
            f"{path}/report",
            {**report, "elapsed_s": time.monotonic() - workspace.opened_at},
        )
    return stored_outcomes


def _cache_report_writer(workspace: Workspace, schools: DataFrame) -> Writer:
    return report_writer(
        "Map from the caches",
        count_cache_entries(*workspace.caches()),
        map_totals(schools),
    )
