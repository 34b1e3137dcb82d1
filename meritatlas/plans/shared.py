"""Helpers that most jobs use to locate a workspace's schools, by cache-only lookup or by full resolution."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.clock import micros_to_timestamp
from meritatlas.functions.geocoders import PRIMARY, Geocoder
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import probe_table
from meritatlas.sources.streamed import ANSWERS, CALL_FILES
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import locate_from_caches, with_cache_state
from meritatlas.steps.geocoding import filter_answered_calls
from meritatlas.steps.resolution import (
    build_new_address_entries,
    build_new_coord_entries,
    with_address_outcome,
    with_point_outcome,
)
from meritatlas.steps.schools import (
    select_schools,
    count_rows_per_school,
    get_valid_schools,
)


class LookupResult(NamedTuple):
    """Schools with their cache lookup outcome, and the new entries built for the cache misses."""

    schools: DataFrame
    new_entries: DataFrame


def load_mapped_schools(
    workspace: Workspace, statistics: str | None = None, top_n: int | None = None
) -> DataFrame:
    """Load the valid rows, or the ``top_n`` by merit, and keep those that can be located from the caches alone."""
    return locate_from_caches(
        select_schools(workspace.results(statistics), top_n), *workspace.caches(), top_n
    )


def load_mapped_school_counts(workspace: Workspace, *extra_columns: str) -> DataFrame:
    """Like ``load_mapped_schools``, but pre-aggregated by school and ``extra_columns``, with the count in ``rows``."""
    return locate_from_caches(
        count_rows_per_school(get_valid_schools(workspace.results()), *extra_columns),
        *workspace.caches(),
    )


def load_schools_with_cache_state(workspace: Workspace) -> DataFrame:
    """Load all valid rows with their state in each cache."""
    return with_cache_state(get_valid_schools(workspace.results()), *workspace.caches())


def load_schools_for_lookup(
    workspace: Workspace, statistics: str | None = None, top_n: int | None = None
) -> DataFrame:
    """Load the valid rows, or the ``top_n`` by merit, with only the columns needed for lookups."""
    return select_schools(workspace.results(statistics), top_n).drop(
        "school_name", "owner_type"
    )


def load_geocoder_answers(workspace: Workspace) -> DataFrame:
    """Load geocoder responses, including at least the latest one for each query.

    A gazetteer stored by ``build_gazetteer`` or a stream is read instead of the call files it was built from.
    """
    batch_output = workspace.output("gazetteer")
    tables = (ANSWERS, CALL_FILES)
    gazetteers = [
        [store.unmerged(table) for table in tables]
        for store in workspace.streams_keeping(ANSWERS)
    ]
    if batch_output.current():
        gazetteers.append(
            [batch_output.read_part(table.name, table.schema) for table in tables]
        )
    if not gazetteers:
        return filter_answered_calls(workspace.table("geocoder_calls"))
    answers, processed_files = map(union_all, zip(*gazetteers))
    oldest_unprocessed_micros = (
        workspace.files_of("geocoder_calls")
        .subtract(processed_files)
        .agg(F.unix_micros(F.min("written_at")))
        .first()[0]
    )
    return answers.unionByName(
        filter_answered_calls(
            workspace.table(
                "geocoder_calls",
                written_since=micros_to_timestamp(oldest_unprocessed_micros),
            )
        )
    )


def resolve_addresses(
    workspace: Workspace,
    schools: DataFrame,
    save: bool = False,
    at_most: int | None = None,
) -> LookupResult:
    """Resolve each school's address from the cache, falling back to its ingested page."""
    cache_probe = probe_table(
        schools, workspace.address_cache.read(), "school_id", at_most
    )
    new_entries = build_new_address_entries(
        cache_probe, workspace.table("school_pages")
    )
    if save:
        new_entries = workspace.address_cache.extend(new_entries)
    return LookupResult(
        with_address_outcome(cache_probe.completed(new_entries)), new_entries
    )


def resolve_points(
    workspace: Workspace,
    schools_with_address: DataFrame,
    geocoder: Geocoder = PRIMARY,
    save: bool = False,
    at_most: int | None = None,
) -> LookupResult:
    """Geocode the schools from ``resolve_addresses`` using the cache, falling back to ingested geocoder responses."""
    cache_probe = probe_table(
        schools_with_address,
        workspace.coord_cache.read(),
        "cache_key",
        at_most,
        costly=True,
    )
    new_entries = build_new_coord_entries(
        cache_probe, load_geocoder_answers(workspace), geocoder
    )
    if save:
        new_entries = workspace.coord_cache.extend(new_entries)
    return LookupResult(
        with_point_outcome(cache_probe.completed(new_entries)), new_entries
    )


def resolve_schools(
    workspace: Workspace,
    schools: DataFrame,
    geocoder: Geocoder = PRIMARY,
    save: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Return every school with its address, coordinates and lookup statuses. Each cache is joined once.

    With ``save``, new entries are added to each cache as soon as they are computed, so an interruption loses at most
    the current step, and the result is cheap to re-read. ``at_most`` is an upper bound on the school count, if known.
    """
    schools_with_address = resolve_addresses(workspace, schools, save, at_most).schools
    return resolve_points(
        workspace, schools_with_address, geocoder, save, at_most
    ).schools
