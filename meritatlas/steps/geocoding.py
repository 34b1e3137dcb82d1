"""Resolve places to coordinates using landed geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geocoders import (
    Geocoder,
    extract_response_point,
    build_fallback_queries,
)
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    get_latest_per_key,
    prefilter_if_few_keys,
)
from meritatlas.scratch import materialize
from meritatlas.sources.tables import CALL_ORDER
from meritatlas.steps.caches import POINT_COLUMNS, with_cache_state
from meritatlas.steps.schools import count_rows_per_school

PLACE_COLUMNS = ("address", "municipality")


def filter_answered_calls(calls: DataFrame) -> DataFrame:
    """Return the successful calls whose response contains a valid point."""
    successful_calls = calls.withColumn("point", extract_response_point()).filter(
        (F.col("status") == "OK") & F.col("point").isNotNull()
    )
    return successful_calls.select(
        "provider", "query_text", "point.*", "call_id", "requested_at"
    )


def find_uncached_places(
    schools: DataFrame, addresses: DataFrame, coords: DataFrame
) -> DataFrame:
    """Return distinct places, with ``school_rows``, that have an address cache entry but no coordinate cache entry."""
    cache_states = with_cache_state(count_rows_per_school(schools), addresses, coords)
    uncached_df = cache_states.filter(
        (F.col("address_state") != "miss") & (F.col("coord_state") == "miss")
    )
    return uncached_df.groupBy(*PLACE_COLUMNS).agg(F.sum("rows").alias("school_rows"))


def with_queries(places: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Explode each place into its fallback queries, adding a 1-based ``try_order``, ``match_level`` and ``query_text``."""
    queries = build_fallback_queries(F.col("address"), F.col("municipality"), geocoder)
    exploded_df = places.select("*", F.posexplode(queries).alias("_index", "_query"))
    return exploded_df.select(
        *places.columns, (F.col("_index") + 1).alias("try_order"), "_query.*"
    )


def prefilter_answers(
    responses: DataFrame, places: DataFrame, max_places: int, geocoder: Geocoder
) -> DataFrame:
    """Filter responses to the queries for ``places`` if the row count bound ``max_places`` is small enough."""
    queries = with_queries(places.select(*PLACE_COLUMNS), geocoder).select("query_text")
    return prefilter_if_few_keys(
        responses, "query_text", queries, max_places * len(geocoder.levels)
    )


def with_answers(
    places: DataFrame,
    responses: DataFrame,
    geocoder: Geocoder,
    materialize_inputs: bool = False,
) -> DataFrame:
    """Apply ``with_queries`` and add the coordinates from the geocoder's latest response to each query, if any.

    The join scans the responses separately for hot keys and the remaining keys. With ``materialize_inputs``, both
    sides are materialized before the join.
    """
    provider_responses = responses.filter(F.col("provider") == geocoder.name).select(
        "query_text", *POINT_COLUMNS, *CALL_ORDER
    )
    queries = with_queries(places, geocoder)
    latest_df = get_latest_per_key(provider_responses, ["query_text"], CALL_ORDER).drop(
        *CALL_ORDER
    )
    if materialize_inputs:
        queries = materialize(queries)
        latest_df = materialize(latest_df)
    return skew_aware_lookup_join(
        queries, latest_df, ["query_text"], costly=not materialize_inputs
    )


def geocode_places(
    places: DataFrame,
    responses: DataFrame,
    geocoder: Geocoder,
    materialize_inputs: bool = False,
) -> DataFrame:
    """Geocode distinct ``address`` and ``municipality`` rows using the first fallback query that matches.

    Adds ``match_level``, ``queries_tried`` and the coordinates. If nothing matches, all queries count as tried. All
    levels are looked up together. See ``with_answers`` for ``materialize_inputs``.
    """
    query_results = with_answers(places, responses, geocoder, materialize_inputs)
    match_order = F.when(F.col("latitude").isNotNull(), F.col("try_order"))
    levels = F.lit(list(geocoder.levels))
    # Encode the level as an integer, since a string would force a sort aggregate instead of a hash aggregate.
    level_position = F.min_by(
        F.array_position(levels, F.col("match_level")).cast("int"), match_order
    )
    return query_results.groupBy(*places.columns).agg(
        F.get(levels, level_position - 1).alias("match_level"),
        F.coalesce(F.min(match_order), F.max("try_order")).alias("queries_tried"),
        *(F.min_by(name, match_order).alias(name) for name in POINT_COLUMNS),
    )
