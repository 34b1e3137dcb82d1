"""Detect and repair data quality issues that leave a school unmapped, misplaced or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.geo import distance_m, to_cartesian, valid_point
from meritatlas.functions.geocoders import (
    GEOCODERS,
    parse_cache_key,
    build_municipality_query,
)
from meritatlas.functions.text import normalize_whitespace
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    get_earliest_per_key,
    get_latest_per_key,
    prefilter_if_few_keys,
)
from meritatlas.plans.shared import (
    load_schools_for_lookup,
    load_geocoder_answers,
    resolve_schools,
)
from meritatlas.scratch import materialize_with_count, materialize
from meritatlas.sources.cache_files import (
    ADDRESSES,
    SAVE_ORDER,
    parse_address_entries,
    read_cache_files,
)
from meritatlas.sources.statistics_files import get_accepted_results, validate_lines
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import (
    POINT_COLUMNS,
    get_valid_points,
    update_cached_points,
)
from meritatlas.steps.centres import MAX_PLAUSIBLE_DISTANCE_M, filter_far_from_centre
from meritatlas.steps.geocoding import (
    filter_answered_calls,
    prefilter_answers,
    with_answers,
)
from meritatlas.steps.schools import get_listed_schools, merit_range, get_valid_schools
from meritatlas.steps.yearly import RELEASE_ORDER


def repeated_schools(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List schools with duplicate rows in the statistics, since each duplicate gets its own rank and marker.

    The finding is ``copy`` if the rows match, ``revised_merit`` if their merits differ, and ``other_details`` otherwise.
    """
    schools = get_valid_schools(Workspace(spark, data_dir, work_dir).results())
    listings = schools.groupBy("school_id").agg(
        F.count("*").alias("listings"),
        F.max("row_id").alias("last_row_id"),
        *merit_range(),
        F.count_distinct(F.struct("school_name", "municipality", "owner_type")).alias(
            "descriptions"
        ),
    )
    finding = (
        F.when(F.col("min_merit") < F.col("max_merit"), "revised_merit")
        .when(F.col("descriptions") > 1, "other_details")
        .otherwise("copy")
    )
    return (
        listings.filter(F.col("listings") > 1)
        .withColumn("finding", finding)
        .drop("descriptions")
    )


def town_level_markers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the schools that a full run geocodes to their municipality's fallback point instead of their address.

    The coordinate cache does not record which query produced a point, and a run counts these schools as found. A
    fallback point is one that any geocoder returned for a municipality-only query, or that is cached without an address.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    query = build_municipality_query(F.col("municipality")).alias("query_text")
    located = resolve_schools(workspace, load_schools_for_lookup(workspace)).filter(
        F.col("latitude").isNotNull()
    )
    markers = located.select(
        "row_id", "school_id", "municipality", "address", *POINT_COLUMNS, query
    )
    municipality_queries, query_count = materialize_with_count(
        get_valid_schools(workspace.results()).select(query).distinct()
    )
    answered_calls = prefilter_if_few_keys(
        filter_answered_calls(workspace.table("geocoder_calls")),
        "query_text",
        municipality_queries,
        query_count,
    )
    cached_fallbacks = _read_cached_places(workspace).filter(
        F.col("address").isNull() & F.col("municipality").isNotNull()
    )
    fallback_points = materialize(
        answered_calls.select("query_text", *POINT_COLUMNS)
        .union(cached_fallbacks.select(query, *POINT_COLUMNS))
        .distinct()
    )
    return skew_aware_lookup_join(
        markers,
        fallback_points,
        ["query_text", *POINT_COLUMNS],
        "left_semi",
        costly=True,
    ).drop("query_text")


def repair_municipality_names(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Suggest a registered municipality for each valid row whose municipality is missing or unregistered.

    Such rows miss the coordinate cache and are left out of their county's ranking. The method is ``spelling`` if only
    case and whitespace differ, else ``history`` if an earlier export has the school's municipality, otherwise ``none``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    registered_names = workspace.table("municipalities").select("municipality")
    normalized_name = F.lower(normalize_whitespace(F.col("municipality"))).alias(
        "spelling"
    )
    unregistered = skew_aware_lookup_join(
        load_schools_for_lookup(workspace),
        registered_names,
        ["municipality"],
        "left_anti",
    )
    unmatched, unmatched_count = materialize_with_count(
        unregistered.select("*", normalized_name)
    )

    spelling_lookup = registered_names.groupBy(normalized_name).agg(
        F.min("municipality").alias("by_spelling")
    )
    order_columns = ["school_year", *RELEASE_ORDER]
    listings = get_accepted_results(
        validate_lines(workspace.export_lines(exports))
    ).select("school_id", "municipality", *order_columns)
    candidate_listings = prefilter_if_few_keys(
        listings, "school_id", unmatched.select("school_id"), unmatched_count
    )
    history = skew_aware_lookup_join(
        candidate_listings, registered_names, ["municipality"], "left_semi", costly=True
    )
    latest_listings = get_latest_per_key(history, ["school_id"], order_columns)
    history_lookup = materialize(
        latest_listings.select("school_id", F.col("municipality").alias("by_history"))
    )
    with_spelling_match = skew_aware_lookup_join(
        unmatched, spelling_lookup, ["spelling"]
    )

    method = F.when(F.col("by_spelling").isNotNull(), "spelling").when(
        F.col("by_history").isNotNull(), "history"
    )
    return skew_aware_lookup_join(
        with_spelling_match, history_lookup, ["school_id"], costly=True
    ).select(
        "row_id",
        "school_id",
        "municipality",
        F.coalesce("by_spelling", "by_history").alias("registered_name"),
        method.otherwise("none").alias("method"),
    )


def repair_misplaced_points(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    beyond_m: int = MAX_PLAUSIBLE_DISTANCE_M,
) -> DataFrame:
    """Replace cached points that are far from their municipality with plausible ones, and save the cache.

    Prefers the same point with its coordinates ``swapped``, then the most precise in-range result from either
    geocoder. A municipality-level result never replaces an address's point, as a remote school's location may be
    correct. Returns every outlier; those with a null ``source`` were left unchanged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    outliers, outlier_count = materialize_with_count(
        filter_far_from_centre(
            _read_cached_places(workspace), workspace.table("municipalities"), beyond_m
        )
    )
    answers = load_geocoder_answers(workspace)

    swapped_point = valid_point(F.col("longitude"), F.col("latitude"))
    candidates_by_source = {
        "swapped": outliers.withColumns(
            {
                "try_order": F.lit(0),
                **{name: swapped_point[name] for name in POINT_COLUMNS},
            }
        )
    }
    for name, geocoder in GEOCODERS.items():
        geocoded = with_answers(
            outliers.drop(*POINT_COLUMNS),
            prefilter_answers(answers, outliers, outlier_count, geocoder),
            geocoder,
        )
        candidates_by_source[name] = geocoded.filter(
            (F.col("match_level") != "municipality") | F.col("address").isNull()
        )
    candidates = union_all(
        df.select(
            "cache_key",
            "centre",
            *POINT_COLUMNS,
            "try_order",
            F.lit(name).alias("source"),
            F.lit(priority).alias("nth"),
        )
        for priority, (name, df) in enumerate(candidates_by_source.items())
    )
    plausible_candidates = candidates.filter(
        distance_m(to_cartesian(), F.col("centre")) <= beyond_m
    )
    best_candidates = get_earliest_per_key(
        plausible_candidates, ["cache_key"], ["try_order", "nth"]
    ).select("cache_key", "source", *POINT_COLUMNS)

    repairs = materialize(
        outliers.select("cache_key", "distance_m").join(
            best_candidates, "cache_key", "left"
        )
    )
    workspace.coord_cache.save(
        update_cached_points(workspace.coord_cache.read(), repairs)
    )
    return repairs


def restore_school_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    address_files: str | None = None,
) -> DataFrame:
    """Restore the leading zeros of ids in saved JSON address caches, and add those entries to the cache.

    Unlike ``upsert_caches``, this only handles ids that were ever saved as numbers, and never overwrites. The latest
    entry for an id, padded or not, is ``restored`` if a listed school has the id and it is not cached; otherwise it is
    ``already_cached`` or ``unlisted``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    files = (
        read_cache_files(spark, address_files, ADDRESSES)
        if address_files
        else workspace.table("cache_files")
    )
    was_unpadded = F.max(F.col("saved_id") != F.col("school_id")).alias("was_short")
    leading_zero_entries = parse_address_entries(files).filter(
        F.col("school_id").startswith("0")
    )
    entries = get_latest_per_key(
        leading_zero_entries, ["school_id"], SAVE_ORDER, was_unpadded
    ).filter("was_short")

    listed_ids = (
        get_listed_schools(workspace.results())
        .select("school_id", F.lit(True).alias("is_listed"))
        .distinct()
    )
    cached_ids = workspace.address_cache.read().select(
        "school_id", F.lit(True).alias("is_cached")
    )
    for ids in (listed_ids, cached_ids):
        entries = entries.join(
            ids.filter(F.col("school_id").startswith("0")), "school_id", "left"
        )

    outcome = (
        F.when(F.col("is_cached"), "already_cached")
        .when(F.col("is_listed"), "restored")
        .otherwise("unlisted")
    )
    classified = materialize(
        entries.select("school_id", "saved_id", "address", outcome.alias("outcome"))
    )
    workspace.address_cache.extend(classified.filter(F.col("outcome") == "restored"))
    return classified


def _read_cached_places(workspace: Workspace) -> DataFrame:
    return get_valid_points(workspace.coord_cache.read()).withColumns(
        parse_cache_key(F.col("cache_key"))
    )
