"""Filling, moving, inspecting and tidying the address cache and the coordinate cache."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.concurrency import run_concurrently
from meritatlas.functions.geo import coords_list, listed_point
from meritatlas.functions.geocoders import BACKUP, PRIMARY
from meritatlas.functions.text import is_non_empty
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import get_earliest_per_key
from meritatlas.plans.shared import (
    load_schools_for_lookup,
    load_geocoder_answers,
    load_schools_with_cache_state,
    resolve_addresses,
    resolve_points,
)
from meritatlas.scratch import materialize_with_count, materialize
from meritatlas.sources.cache_files import (
    ADDRESSES,
    COORDS,
    CacheKind,
    parse_entries,
    validate_files,
    get_latest_entries,
    read_cache_files,
    rejected_files,
    write_cache_files,
)
from meritatlas.sources.result_files import json_writer, parquet_writer
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import (
    POINT_COLUMNS,
    union_cache_entries,
    is_usable_entry,
    get_referenced_keys,
    with_points,
    update_cached_points,
)
from meritatlas.steps.geocoding import PLACE_COLUMNS, prefilter_answers, geocode_places
from meritatlas.steps.pages import with_current_address
from meritatlas.steps.respelling import fuzzy_match_addresses
from meritatlas.steps.schools import get_listed_schools, get_valid_schools


def refresh_address_cache(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Add the schools that the address cache lacks from their landed pages, failures included, and save it."""
    space = Workspace(spark, data_dir, work_dir)
    earlier = space.address_cache.read()
    resolved = resolve_addresses(
        space,
        load_schools_for_lookup(space, statistics, top_n),
        save=True,
        at_most=top_n,
    )
    return _union_with_new_entries(earlier, resolved.new_entries)


def refresh_coord_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add the keys that the coordinate cache lacks from the primary geocoder's replies, and save it."""
    space = Workspace(spark, data_dir, work_dir)
    earlier = space.coord_cache.read()
    resolved = resolve_points(
        space,
        resolve_addresses(space, load_schools_for_lookup(space)).schools,
        save=True,
    )
    return with_points(_union_with_new_entries(earlier, resolved.new_entries)).select(
        "cache_key", *POINT_COLUMNS, "is_new"
    )


def import_address_cache_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    address_files: str | None = None,
) -> DataFrame:
    """Turn saved JSON address caches into one table in which the newest entry wins, even a failure.

    Reads the file or folder ``address_files``, or else the ``cache_files`` table. Ids that were saved as numbers get
    their eight digits back. Unreadable files are listed beside the table and stop nothing.
    """
    return _import(Workspace(spark, data_dir, work_dir), ADDRESSES, address_files)


def import_coord_cache_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    coord_files: str | None = None,
) -> DataFrame:
    """Turn saved JSON coordinate caches into one table in which the newest entry wins, even a failure.

    Reads the file or folder ``coord_files``, or else the ``cache_files`` table. Unreadable files are listed
    beside the table and stop nothing.
    """
    entries = _import(Workspace(spark, data_dir, work_dir), COORDS, coord_files)
    return with_points(entries).select(
        "cache_key", *POINT_COLUMNS, "file_id", "saved_at"
    )


def cache_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tell for every saved cache file whether it can be imported, and how many entries it holds."""
    return validate_files(Workspace(spark, data_dir, work_dir).table("cache_files"))


def upsert_caches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    address_files: str | None = None,
    coord_files: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Merge saved JSON caches into both caches and save them. An imported entry wins, even a failure.

    Reads the files or folders named, or the ``cache_files`` table if none is. ``cache_dir`` holds files of both kinds,
    with ``address`` or ``coord`` in their names. Rejected files are listed in ``cache_import`` and stop nothing.
    Returns what was stored, each entry marked ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    """
    space = Workspace(spark, data_dir, work_dir)
    files = _load_cache_files(
        space, {ADDRESSES: address_files, COORDS: coord_files, None: cache_dir}
    )
    addresses = _upsert_entries(
        space.address_cache.read(), files, ADDRESSES, lambda text: text
    )
    coords = _upsert_entries(space.coord_cache.read(), files, COORDS, listed_point)
    report = partial(
        space.publish, "cache_import", rejected_files=json_writer(rejected_files(files))
    )
    saved, _ = run_concurrently(
        spark, partial(_save_caches, space, addresses, coords), report
    )
    return union_cache_entries(*saved)


def export_cache_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish both caches as JSON files for single-machine tools, and return the files' content read back."""
    space = Workspace(spark, data_dir, work_dir)
    addresses, coords = space.caches()
    points = with_points(coords).select(
        "cache_key", coords_list(*map(F.col, POINT_COLUMNS)).alias("coords")
    )
    path = space.publish(
        "cache_export",
        address=lambda folder: write_cache_files(addresses, folder, ADDRESSES),
        coord=lambda folder: write_cache_files(points, folder, COORDS),
    )

    def read_back(kind: CacheKind) -> DataFrame:
        files = read_cache_files(spark, f"{path}/{kind.name}", kind)
        return parse_entries(files, kind).select(kind.key, kind.value)

    return union_cache_entries(read_back(ADDRESSES), read_back(COORDS))


def probe_caches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Show for every school whether each cache has a value (hit), a failure (negative) or nothing (miss)."""
    probes = load_schools_with_cache_state(Workspace(spark, data_dir, work_dir))
    return probes.select(
        "row_id",
        "school_id",
        "municipality",
        "address",
        "address_state",
        "cache_key",
        "coord_state",
    )


def cache_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each cache's size, its failures, and how many of the keys this year's schools want it has."""
    space = Workspace(spark, data_dir, work_dir)
    addresses, coords = space.caches()
    entries = union_cache_entries(addresses, coords).select(
        "cache_name", "entry_key", is_usable_entry().alias("is_usable")
    )
    wanted = get_referenced_keys(
        get_valid_schools(space.results()), addresses
    ).withColumn("is_wanted", F.lit(True))
    keys = entries.join(wanted, ["entry_key", "cache_name"], "full")
    # These rows count for nothing, but give an empty cache its line.
    names = spark.range(1).select(
        F.explode(F.lit([ADDRESSES.name, COORDS.name])).alias("cache_name")
    )
    is_usable = F.col("is_usable")
    is_wanted = F.col("is_wanted")
    return (
        keys.unionByName(names, allowMissingColumns=True)
        .groupBy("cache_name")
        .agg(
            F.count(is_usable).alias("entries"),
            F.count_if(is_usable).alias("usable"),
            F.count_if(~is_usable).alias("failures"),
            F.count_if(is_wanted & is_usable.isNotNull()).alias("wanted_present"),
            F.count_if(is_wanted & is_usable.isNull()).alias("wanted_missing"),
        )
    )


def retry_failed_geocodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Give the remembered geocoding failures that schools still use a second chance with both geocoders.

    The primary geocoder wins at any level. Saves the coordinate cache with the recovered points.
    """
    space = Workspace(spark, data_dir, work_dir)
    coords = space.coord_cache.read()
    answers = load_geocoder_answers(space)
    failed = (
        load_schools_with_cache_state(space)
        .filter(F.col("coord_state") == "negative")
        .select("cache_key", *PLACE_COLUMNS, "row_id")
    )
    places, size = materialize_with_count(
        get_earliest_per_key(failed, ["cache_key"], ["row_id"])
    )
    is_found = F.col("latitude").isNotNull()
    attempts = union_all(
        geocode_places(
            places, prefilter_answers(answers, places, size, geocoder), geocoder
        ).withColumns(
            {
                "provider": F.when(is_found, geocoder.name),
                "preference": F.lit(preference),
            }
        )
        for preference, geocoder in enumerate((PRIMARY, BACKUP))
    )
    best = get_earliest_per_key(attempts, ["cache_key"], [~is_found, "preference"])
    retried = materialize(
        best.select("cache_key", "provider", "match_level", *POINT_COLUMNS)
    )
    space.coord_cache.save(update_cached_points(coords, retried))
    return retried


def prune_unused_cache_entries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save both caches without the entries that no listed school can use, and return those entries.

    A school counts as listed even if its merit is hidden this year.
    """
    space = Workspace(spark, data_dir, work_dir)
    addresses, coords = space.caches()
    used = materialize(
        get_referenced_keys(get_listed_schools(space.results()), addresses)
    )

    def pruned(cache: DataFrame, kind: CacheKind) -> DataFrame:
        keys = used.filter(F.col("cache_name") == kind.name).select(
            F.col("entry_key").alias(kind.key)
        )
        return cache.join(keys, kind.key, "left_semi")

    _save_caches(space, pruned(addresses, ADDRESSES), pruned(coords, COORDS))
    removed = union_cache_entries(addresses, coords).join(
        used, ["entry_key", "cache_name"], "left_anti"
    )
    return removed.select(
        "cache_name", "entry_key", (~is_usable_entry()).alias("was_failure")
    )


def stale_cached_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the cached addresses (changed) and failures (recovered) that the school's newest page contradicts."""
    space = Workspace(spark, data_dir, work_dir)
    cached = space.address_cache.read().withColumnRenamed("address", "cached_address")
    shown = with_current_address(cached, space.table("school_pages")).withColumnRenamed(
        "address", "page_address"
    )
    differs = F.col("page_address").isNotNull() & ~F.col("page_address").eqNullSafe(
        F.col("cached_address")
    )
    finding = F.when(is_non_empty(F.col("cached_address")), "changed").otherwise(
        "recovered"
    )
    return shown.filter(differs).select(
        *cached.columns, "page_address", "fetched_at", finding.alias("finding")
    )


def fuzzy_address_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Place the schools whose address misses the coordinate cache only by its spelling, at no cost in lookups."""
    space = Workspace(spark, data_dir, work_dir)
    missed = load_schools_with_cache_state(space).filter(
        (F.col("address_state") == "hit")
        & (F.col("coord_state") == "miss")
        & F.col("municipality").isNotNull()
    )
    matched = fuzzy_match_addresses(
        missed.select("row_id", "school_id", *PLACE_COLUMNS), space.coord_cache.read()
    )
    return matched.select("row_id", "school_id", "matched_key", "edits", *POINT_COLUMNS)


def _union_with_new_entries(earlier: DataFrame, new_entries: DataFrame) -> DataFrame:
    added = new_entries.select(*earlier.columns, F.lit(True).alias("is_new"))
    return earlier.withColumn("is_new", F.lit(False)).unionByName(added)


def _save_caches(
    space: Workspace, addresses: DataFrame, coords: DataFrame
) -> list[DataFrame]:
    saves = partial(space.address_cache.save, addresses), partial(
        space.coord_cache.save, coords
    )
    return run_concurrently(space.spark, *saves)


def _load_cache_files(
    space: Workspace, paths: dict[CacheKind | None, str | None]
) -> DataFrame:
    named = [
        read_cache_files(space.spark, path, kind)
        for kind, path in paths.items()
        if path
    ]
    return union_all(named) if named else space.table_or_empty("cache_files")


def _import(space: Workspace, kind: CacheKind, path: str | None) -> DataFrame:
    files = _load_cache_files(space, {kind: path})
    entries = get_latest_entries(files, kind)
    rejected = rejected_files(files.filter(F.col("kind") == kind.name))
    folder = space.publish(
        f"{kind.name}_import",
        entries=parquet_writer(entries),
        rejected_files=json_writer(rejected),
    )
    return space.spark.read.schema(entries.schema).parquet(f"{folder}/entries")


def _upsert_entries(
    cache: DataFrame,
    files: DataFrame,
    kind: CacheKind,
    meaning: Callable[[Column], Column],
) -> DataFrame:
    """The cache with the files' entries and each key's ``action``; values of equal ``meaning`` are unchanged."""
    old, new = F.col("old"), F.col("new")
    sides = cache.select(kind.key, F.struct(kind.value).alias("old")).join(
        get_latest_entries(files, kind).select(
            kind.key, F.struct(kind.value).alias("new")
        ),
        kind.key,
        "full",
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(
            meaning(old[kind.value]).eqNullSafe(meaning(new[kind.value])), "unchanged"
        )
        .otherwise("updated")
    )
    return sides.select(
        kind.key,
        F.coalesce(new, old)[kind.value].alias(kind.value),
        action.alias("action"),
    )
