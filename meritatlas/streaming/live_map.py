"""Maintain the full map from the combined streams of page fetches and geocoder responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.geocoders import PRIMARY
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    prefilter_if_few_keys,
    probe_table,
)
from meritatlas.plans.shared import load_schools_for_lookup
from meritatlas.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from meritatlas.sources.streamed import ADDRESSES, ANSWERS, CALL_FILES, StreamTable
from meritatlas.sources.tables import source_file_metadata
from meritatlas.sources.versions import VersionedTable
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import (
    POINT_COLUMNS,
    with_cache_state,
    with_cache_key,
    with_points,
)
from meritatlas.steps.geocoding import filter_answered_calls
from meritatlas.steps.pages import find_uncached_addresses
from meritatlas.steps.resolution import filter_located, build_new_coord_entries
from meritatlas.steps.schools import with_merit_color
from meritatlas.streaming.store import Pace, StreamStore

MARKER_COLUMNS = (
    "row_id",
    "school_id",
    "municipality",
    "address",
    "merit_value",
    *POINT_COLUMNS,
)
MARKER_SCHEMA = (
    "row_id bigint, school_id string, municipality string, address string, merit_value double, "
    "latitude double, longitude double, match_level string"
)


class MicroBatch(NamedTuple):
    """The contents of one micro-batch: pages and their row count, plus geocoder calls and their source files."""

    pages: DataFrame
    page_rows: int
    calls: DataFrame
    call_files: DataFrame


def stream_live_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the full map as pages and geocoder responses arrive, adding, moving and removing markers.

    Schools resolved by the saved caches are written once. The rest are resolved again after each batch from the
    latest addresses and answers, which batch jobs in the same work directory also use. Colors depend on all
    markers, so they are added at read time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_live_map")
    live_map = VersionedTable(spark, f"{workspace.work_dir}/live_map", MARKER_SCHEMA)
    addresses = workspace.address_cache.saved()
    coords = workspace.coord_cache.saved()

    cache_lookups = materialize(
        with_cache_state(
            load_schools_for_lookup(workspace), addresses, coords, "coords"
        )
    )
    is_miss = (F.col("address_state") == "miss") | (F.col("coord_state") == "miss")
    cached_markers = _build_markers(
        cache_lookups.filter(~is_miss).withColumn("match_level", F.lit(None))
    )
    pending, pending_count = materialize_with_count(
        cache_lookups.filter(is_miss).drop("coords")
    )

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        micro_batch = _materialize_batch(batch)
        # Materialize so that the tasks sorting the pages do not also hold the merge's sorts in memory.
        new_addresses = materialize(
            find_uncached_addresses(micro_batch.pages, addresses, micro_batch.page_rows)
        )
        return {
            ADDRESSES: new_addresses,
            ANSWERS: filter_answered_calls(micro_batch.calls),
            CALL_FILES: micro_batch.call_files,
        }

    def refresh_map() -> None:
        candidate_addresses = prefilter_if_few_keys(
            store.unmerged(ADDRESSES),
            "school_id",
            pending.select("school_id"),
            pending_count,
        )
        page_addresses = ADDRESSES.merge(candidate_addresses).selectExpr(
            "school_id", "address AS shown", "'miss' AS address_state"
        )
        joined = skew_aware_lookup_join(
            pending, page_addresses, ["school_id", "address_state"]
        )
        keyed_schools = materialize(
            with_cache_key(joined.withColumn("address", F.coalesce("address", "shown")))
        )
        probe = probe_table(keyed_schools, coords, "cache_key", pending_count)
        new_entries = materialize(
            build_new_coord_entries(probe, store.unmerged(ANSWERS), PRIMARY)
        )
        live_map.overlay(cached_markers, _build_markers(probe.completed(new_entries)))

    pages = pace.read(workspace, "school_pages").select(F.struct("*").alias("page"))
    calls = pace.read(workspace, "geocoder_calls", source_file_metadata()).select(
        F.struct("*").alias("call")
    )
    store.run(
        pages.unionByName(calls, allowMissingColumns=True),
        pace,
        build_updates,
        afterwards=refresh_map,
    )
    if live_map.base is None:
        refresh_map()
    return with_merit_color(live_map.read()).select(
        *MARKER_COLUMNS, "color", "match_level"
    )


def _materialize_batch(batch: DataFrame) -> MicroBatch:
    """Materialize a micro-batch and split it into pages and calls.

    Spark does no pruning on a micro-batch, so each use would otherwise reread all columns of both streams. The
    calls' source files are collected in the same pass; the trigger's file limit bounds their number.
    """
    page = (
        F.col("page")
        .dropFields("worker_id", "elapsed_ms", "redirect_url")
        .alias("page")
    )
    call = F.col("call").dropFields("worker_id", "elapsed_ms").alias("call")
    aggregates = F.count("page.url").alias("page_rows"), F.to_json(
        F.collect_set("call.file")
    ).alias("files")
    materialized, metrics = materialize_with_metrics(
        batch.select(page, call), *aggregates
    )
    files = F.from_json(F.lit(metrics.files), f"array<struct<{CALL_FILES.schema}>>")
    return MicroBatch(
        pages=materialized.select("page.*").filter(F.col("url").isNotNull()),
        page_rows=metrics.page_rows,
        calls=materialized.select("call.*").filter(F.col("status").isNotNull()),
        call_files=batch.sparkSession.range(1, numPartitions=1).select(F.inline(files)),
    )


def _build_markers(schools: DataFrame) -> DataFrame:
    """Build markers for rows with valid ``coords``. A null ``match_level`` means the point came from the cache."""
    match_level = F.coalesce("match_level", F.lit("cache")).alias("match_level")
    return filter_located(with_points(schools)).select(*MARKER_COLUMNS, match_level)
