"""School lookups in the address and coordinate caches.

A key has one of three states: a *hit* has a usable value, a *negative* is a cached failure that is not
retried, and a *miss* is absent. Keys are always compared by exact string match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import coords_list, listed_point
from meritatlas.functions.geocoders import cache_key
from meritatlas.functions.text import empty_to_null, is_non_empty
from meritatlas.operators.keyed import skew_aware_lookup_join, prefilter_if_few_keys

POINT_COLUMNS = ("latitude", "longitude")


def with_points(coords: DataFrame) -> DataFrame:
    """Replace ``coords`` with ``latitude`` and ``longitude``, both null unless the array holds a valid point."""
    point = listed_point(F.col("coords"))
    return coords.withColumns({name: point[name] for name in POINT_COLUMNS}).drop(
        "coords"
    )


def get_valid_points(coords: DataFrame) -> DataFrame:
    """Return the coordinate cache entries that have a valid point."""
    return with_points(coords.filter(listed_point(F.col("coords")).isNotNull()))


def update_cached_points(coords: DataFrame, points: DataFrame) -> DataFrame:
    """Update existing coordinate cache entries from ``points``. Keys without a new point are left unchanged."""
    updates = points.select(
        "cache_key", coords_list(*map(F.col, POINT_COLUMNS)).alias("replacement")
    )
    joined_df = coords.join(updates, "cache_key", "left")
    return joined_df.select(
        "cache_key", F.coalesce("replacement", "coords").alias("coords")
    )


def with_cache_key(schools: DataFrame) -> DataFrame:
    """Add a ``cache_key`` built from the address and municipality, and convert an empty ``address`` to null."""
    address = F.col("address")
    key = cache_key(address, F.col("municipality"))
    return schools.withColumns({"address": empty_to_null(address), "cache_key": key})


def with_address(
    schools: DataFrame, addresses: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each school's cached ``address`` (null if missing or empty) and the derived ``cache_key``."""
    return with_cache_key(
        skew_aware_lookup_join(schools, addresses, ["school_id"], how)
    )


def locate_from_caches(
    schools: DataFrame,
    addresses: DataFrame,
    coords: DataFrame,
    at_most: int | None = None,
) -> DataFrame:
    """Return the schools that hit both caches, with address and coordinates. There is no municipality fallback.

    ``at_most`` is an upper bound on the number of schools, if known.
    """
    filtered_addresses = prefilter_if_few_keys(
        addresses, "school_id", schools.select("school_id"), at_most
    )
    school_addresses = with_address(
        schools, filtered_addresses.filter(is_non_empty(F.col("address"))), "inner"
    )
    filtered_coords = prefilter_if_few_keys(
        coords, "cache_key", school_addresses.select("cache_key"), at_most
    )
    return skew_aware_lookup_join(
        school_addresses,
        get_valid_points(filtered_coords),
        ["cache_key"],
        "inner",
        costly=True,
    ).drop("cache_key")


def with_cache_state(
    schools: DataFrame, addresses: DataFrame, coords: DataFrame, *coord_columns: str
) -> DataFrame:
    """Add ``address``, ``cache_key``, ``address_state`` and ``coord_state`` to every school.

    Any ``coord_columns`` are selected from the coordinate cache in the same join.
    """
    address_states = addresses.withColumn(
        "address_state", _cache_state(is_non_empty(F.col("address")))
    )
    coord_state = _cache_state(listed_point(F.col("coords")).isNotNull())
    coord_states = coords.select(
        "cache_key", coord_state.alias("coord_state"), *coord_columns
    )
    joined_df = skew_aware_lookup_join(
        with_address(schools, address_states), coord_states, ["cache_key"], costly=True
    )
    return joined_df.fillna("miss", ["address_state", "coord_state"])


def union_cache_entries(addresses: DataFrame, coords: DataFrame) -> DataFrame:
    """Union both caches into one table of ``cache_name``, ``entry_key``, address, coordinates and shared columns."""
    address_rows = addresses.withColumns(
        {"cache_name": F.lit("address"), "entry_key": F.col("school_id")}
    )
    coord_rows = with_points(coords).withColumns(
        {"cache_name": F.lit("coord"), "entry_key": F.col("cache_key")}
    )
    shared_columns = [name for name in addresses.columns if name in coords.columns]
    combined_df = address_rows.unionByName(coord_rows, allowMissingColumns=True)
    return combined_df.select(
        "cache_name", "entry_key", "address", *POINT_COLUMNS, *shared_columns
    )


def is_usable_entry() -> Column:
    """Check whether a row from ``union_cache_entries`` has an address or a point."""
    return is_non_empty(F.col("address")) | F.col("latitude").isNotNull()


def get_referenced_keys(schools: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the distinct ``cache_name`` and ``entry_key`` pairs referenced by ``schools``."""
    school_addresses = with_address(
        schools.select("school_id", "municipality").distinct(), addresses
    )
    keys_by_cache = F.create_map(
        F.lit("address"), "school_id", F.lit("coord"), "cache_key"
    )
    return school_addresses.select(
        F.explode(keys_by_cache).alias("cache_name", "entry_key")
    ).distinct()


def count_cache_entries(addresses: DataFrame, coords: DataFrame) -> DataFrame:
    """Return a single row with the total and usable entry counts for each cache."""
    return union_cache_entries(addresses, coords).agg(
        F.count_if(F.col("cache_name") == "address").alias("address_entries"),
        F.count_if(is_non_empty(F.col("address"))).alias("cached_addresses"),
        F.count_if(F.col("cache_name") == "coord").alias("coord_entries"),
        F.count("latitude").alias("cached_points"),
    )


def _cache_state(is_usable: Column) -> Column:
    return F.when(is_usable, "hit").otherwise("negative")
