"""Resolve each school's address and coordinates from the caches, falling back to pages and geocoder responses.

Each missing key is looked up once, for the highest-ranked row that needs it. The new entry records that row's id in
``asked_by``, which is null for entries that were already cached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import coords_list
from meritatlas.functions.geocoders import Geocoder
from meritatlas.functions.numbers import percent
from meritatlas.operators.keyed import (
    ProbeResult,
    skew_aware_lookup_join,
    get_earliest_per_key,
)
from meritatlas.scratch import materialize_with_count
from meritatlas.steps.caches import POINT_COLUMNS, with_cache_key, with_points
from meritatlas.steps.geocoding import PLACE_COLUMNS, prefilter_answers, geocode_places
from meritatlas.steps.pages import prefilter_pages, with_current_address
from meritatlas.steps.schools import RANK_COLUMNS, merit_range, rank_order


def find_uncached_schools(schools: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the highest-ranked row of each school missing from the address cache. Cached failures count as hits."""
    return _best_row_per_school(
        skew_aware_lookup_join(schools, addresses, ["school_id"], "left_anti")
    )


def build_new_address_entries(probe: ProbeResult, pages: DataFrame) -> DataFrame:
    """Build entries for address cache misses. The address is null if no page contains one."""
    resolved = with_current_address(
        _best_row_per_school(probe.misses),
        prefilter_pages(pages, probe.misses, probe.missed_rows),
    )
    return resolved.select("school_id", "address", F.col("row_id").alias("asked_by"))


def build_new_coord_entries(
    probe: ProbeResult, answers: DataFrame, geocoder: Geocoder, read_once: bool = True
) -> DataFrame:
    """Build entries for coordinate cache misses. The coordinates are null if no query has an answer.

    If different places share a cache key, the highest-ranked row's place is geocoded. ``read_once`` has the same
    meaning as in ``with_answers``.
    """
    missing_places = get_earliest_per_key(
        probe.misses.select("cache_key", *PLACE_COLUMNS, *RANK_COLUMNS),
        ["cache_key"],
        rank_order(),
    )
    candidate_answers = prefilter_answers(
        answers, probe.misses, probe.missed_rows, geocoder
    )
    return geocode_places(
        missing_places.select("cache_key", *PLACE_COLUMNS, "row_id"),
        candidate_answers,
        geocoder,
        read_once,
    ).select(
        "cache_key",
        coords_list(F.col("latitude"), F.col("longitude")).alias("coords"),
        F.col("row_id").alias("asked_by"),
        "match_level",
    )


def resolve_cache_key_collisions(schools: DataFrame) -> DataFrame:
    """Return the highest-ranked row for each ``cache_key`` shared by different places.

    ``build_new_coord_entries`` geocodes that row's place for all rows with the key.
    """
    place = F.struct(*PLACE_COLUMNS)
    top_rows = get_earliest_per_key(
        schools,
        ["cache_key"],
        rank_order(),
        (F.min(place) != F.max(place)).alias("_ambiguous"),
    )
    return top_rows.filter(F.col("_ambiguous")).select(*schools.columns)


def with_address_outcome(schools: DataFrame) -> DataFrame:
    """Convert each row's address entry to ``address``, ``cache_key``, ``address_is_new`` and ``address_status``.

    Only the row that triggered a lookup is ``NEW`` or ``FAILED``; the school's remaining rows are ``CACHED``.
    """
    status = (
        F.when(~F.col("asked_by").eqNullSafe(F.col("row_id")), "CACHED")
        .when(F.col("address").isNotNull(), "NEW")
        .otherwise("FAILED")
    )
    outcome_columns = {
        "address_is_new": F.col("asked_by").isNotNull(),
        "address_status": status,
    }
    return with_cache_key(schools).withColumns(outcome_columns).drop("asked_by")


def with_point_outcome(schools: DataFrame) -> DataFrame:
    """Convert each row's coordinate entry to a point, ``point_is_new`` and ``coord_status`` (``OK`` or ``FAIL``)."""
    status = F.when(F.col("latitude").isNotNull(), "OK").otherwise("FAIL")
    outcome_columns = {
        "point_is_new": F.col("asked_by").isNotNull(),
        "coord_status": status,
    }
    return with_points(schools).withColumns(outcome_columns).drop("asked_by")


def filter_located(outcomes: DataFrame) -> DataFrame:
    """Keep the rows that have coordinates, filling null addresses with the municipality."""
    located = outcomes.filter(F.col("latitude").isNotNull())
    return located.withColumn("address", F.coalesce("address", "municipality"))


def build_outcome_log(outcomes: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the per-row lookup results that a run publishes."""
    lookup_columns = (
        "address",
        "address_status",
        "cache_key",
        "coord_status",
        *POINT_COLUMNS,
    )
    return outcomes.select("row_id", "school_id", *lookup_columns, *extra_columns)


def compute_run_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one row of run metrics. The merit range covers all processed rows; the mean covers only mapped rows."""
    processed = F.count("*")
    mapped = F.count("latitude")
    return outcomes.agg(
        processed.alias("processed"),
        mapped.alias("mapped"),
        percent(mapped, processed).alias("success_pct"),
        F.count_if(F.col("address_status") == "CACHED").alias("cache_hits"),
        (processed - F.count("address")).alias("failed_addresses"),
        (processed - mapped).alias("failed_geocoding"),
        *merit_range(),
        F.avg(F.when(F.col("latitude").isNotNull(), F.col("merit_value"))).alias(
            "mean_merit"
        ),
    )


def compute_run_metrics_by_key(
    address_outcomes: DataFrame,
    coords: DataFrame,
    answers: DataFrame,
    geocoder: Geocoder,
) -> DataFrame:
    """Like ``compute_run_metrics``, but for ``with_address_outcome`` output, without joining coordinates to each row.

    Rows are pre-aggregated by key before the cache join to avoid skew. Cache hits are then collapsed into two rows,
    with and without coordinates, so only the misses are materialized individually.
    """
    count_columns = {
        "processed": F.lit(1),
        "cache_hits": (F.col("address_status") == "CACHED").cast("int"),
        "failed_addresses": F.col("address").isNull().cast("int"),
    }
    merit_agg_funcs = {"merit_sum": F.sum, "min_merit": F.min, "max_merit": F.max}
    aggregates = [F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    aggregates += [
        agg_func(name).alias(name) for name, agg_func in merit_agg_funcs.items()
    ]
    row_metrics = address_outcomes.withColumns(
        {**count_columns, **dict.fromkeys(merit_agg_funcs, F.col("merit_value"))}
    )
    places = row_metrics.select(
        "cache_key", *PLACE_COLUMNS, *RANK_COLUMNS, *count_columns, *merit_agg_funcs
    )

    has_point = F.col("latitude").isNotNull()
    is_miss = F.col("cached_point").isNull()
    cached = with_points(coords).select("cache_key", has_point.alias("cached_point"))
    key_metrics = get_earliest_per_key(
        places, ["cache_key"], rank_order(), *aggregates
    ).join(cached, "cache_key", "left")
    rekeyed = key_metrics.withColumn("cache_key", F.when(is_miss, F.col("cache_key")))
    materialized, row_count = materialize_with_count(
        get_earliest_per_key(
            rekeyed, ["cache_key", "cached_point"], rank_order(), *aggregates
        )
    )
    probe = ProbeResult(
        "cache_key",
        materialized.filter(~is_miss),
        materialized.filter(is_miss),
        row_count,
    )

    def sum_mapped(name: str) -> Column:
        return F.sum(F.when(F.coalesce("cached_point", has_point), F.col(name)))

    outcomes = with_points(
        probe.completed(
            build_new_coord_entries(probe, answers, geocoder, read_once=False)
        )
    )
    mean_merit = sum_mapped("merit_sum") / sum_mapped("processed")
    return outcomes.agg(
        *aggregates,
        F.zeroifnull(sum_mapped("processed")).alias("mapped"),
        mean_merit.alias("mean_merit"),
    ).select(
        "processed",
        "mapped",
        percent(F.col("mapped"), F.col("processed")).alias("success_pct"),
        "cache_hits",
        "failed_addresses",
        (F.col("processed") - F.col("mapped")).alias("failed_geocoding"),
        *("min_merit", "max_merit", "mean_merit"),
    )


def _best_row_per_school(schools: DataFrame) -> DataFrame:
    return get_earliest_per_key(
        schools.select(*RANK_COLUMNS), ["school_id"], rank_order()
    )
