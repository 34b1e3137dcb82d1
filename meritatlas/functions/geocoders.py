"""Settings, query building and response parsing for the primary and backup geocoders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritatlas.functions.geo import valid_point
from meritatlas.functions.text import (
    empty_to_null,
    first_word,
    concat_parts,
    fill_missing_text,
)

# The country appended to every query, and the placeholder for a missing address in a coordinate cache key.
COUNTRY = "Sweden"
NO_ADDRESS = "None"


@dataclass(frozen=True)
class Geocoder:
    """A geocoding provider's limits, pricing and match levels, the latter ordered from most to least precise."""

    name: str
    levels: tuple[str, ...]
    requests_per_second: int
    attempts: int
    usd_per_thousand: float


PRIMARY = Geocoder("primary", ("full", "address", "municipality"), 50, 1, 5.0)
BACKUP = Geocoder(
    "backup", ("full", "address", "first_token", "municipality"), 1, 2, 0.0
)
GEOCODERS = {geocoder.name: geocoder for geocoder in (PRIMARY, BACKUP)}


def cache_key(address: Column, municipality: Column) -> Column:
    """Build the coordinate cache key, ``address|municipality``. The address may itself contain ``|``."""
    return concat_parts(
        F.coalesce(empty_to_null(address), F.lit(NO_ADDRESS)),
        "|",
        fill_missing_text(municipality),
    )


def parse_cache_key(key: Column) -> dict[str, Column]:
    """Split a cache key at its last ``|`` into ``address`` (null if missing) and ``municipality``."""
    municipality = F.when(key.contains("|"), F.substring_index(key, "|", -1))
    address = F.left(key, F.length(key) - F.length(municipality) - 1)
    return {
        "address": F.nullif(address, F.lit(NO_ADDRESS)),
        "municipality": municipality,
    }


def build_municipality_query(municipality: Column) -> Column:
    """Build the municipality-only query, which is always the final fallback."""
    return concat_parts(fill_missing_text(municipality), f", {COUNTRY}")


def build_fallback_queries(
    address: Column, municipality: Column, geocoder: Geocoder
) -> Column:
    """Build the queries in fallback order, as structs of ``match_level`` and ``query_text``.

    Levels that need a missing address component are skipped.
    """
    municipality_query = build_municipality_query(municipality)
    texts = {
        "full": concat_parts(address, ", ", municipality_query),
        "address": concat_parts(address, f", {COUNTRY}"),
        "first_token": concat_parts(first_word(address), ", ", municipality_query),
        "municipality": municipality_query,
    }
    queries = (
        F.struct(F.lit(level).alias("match_level"), texts[level].alias("query_text"))
        for level in geocoder.levels
    )
    return F.filter(F.array(*queries), lambda query: query["query_text"].isNotNull())


def extract_response_point() -> Column:
    """Extract the point from a ``geocoder_calls`` response, or null. Only the top match is used."""
    location = F.get("results", 0)["geometry"]["location"]
    provider = F.col("provider")
    succeeded = F.col("status") == "OK"
    return F.when(
        succeeded & (provider == PRIMARY.name),
        valid_point(location["lat"], location["lng"]),
    ).when(
        succeeded & (provider == BACKUP.name),
        valid_point(F.col("place.latitude"), F.col("place.longitude")),
    )


def get_provider_setting(
    provider: Column, getter: Callable[[Geocoder], float]
) -> Column:
    """Look up a provider setting, such as its rate limit; null for an unknown provider."""
    return F.coalesce(
        *(
            F.when(provider == name, getter(geocoder))
            for name, geocoder in GEOCODERS.items()
        )
    )


def cost_usd(provider: Column, request_count: Column) -> Column:
    """Return the provider's cost in USD for the given number of requests."""
    return (
        request_count
        * get_provider_setting(provider, lambda geocoder: geocoder.usd_per_thousand)
        / 1000
    )
