"""Jobs that call the live services for data that has not been ingested yet.

Responses are written to the work directory, where the batch jobs read them alongside the tables in the data
directory. They are written per batch, so an interruption loses at most one batch and a rerun requests only the rest.

A key is not cached until a service has returned a final response for it. An outage, however few requests it
affects, is therefore never cached as a failed lookup for a school.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.geocoders import PRIMARY, Geocoder, extract_response_point
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize_with_count, materialize, write_table
from meritatlas.sources.tables import SCHEMAS, empty_dataframe
from meritatlas.sources.web import Service, call_geocoder, fetch_pages
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import with_cache_key
from meritatlas.steps.geocoding import PLACE_COLUMNS, find_uncached_places, with_queries
from meritatlas.steps.pages import get_latest_pages, get_school_fetches
from meritatlas.steps.resolution import find_uncached_schools
from meritatlas.steps.schools import select_schools, rank_order

log = logging.getLogger(__name__)

# The batch size is the number of requests the service's rate limit allows in this interval.
BATCH_SECONDS = 60

# Predicates that match final responses, including "not found", and exclude service failures.
_FINAL_STATUS_FILTERS = {
    "school_pages": "status IN (200, 404, 410)",
    "geocoder_calls": "status IN ('OK', 'EMPTY')",
}


class ServiceOutageError(RuntimeError):
    """Raised to abort a run when a geocoder rejects the API key, since further requests would also fail."""


def fetch_pages_live(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    *,
    site: Service,
) -> DataFrame:
    """Fetch pages for schools with neither a cache entry nor an ingested page, highest merit first.

    Returns the new fetches, including failures and redirect hops.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    schools = select_schools(workspace.results(statistics), top_n)
    uncached = find_uncached_schools(schools, workspace.address_cache.saved())
    to_fetch = materialize(
        uncached.join(
            get_latest_pages(workspace.table_or_empty("school_pages")),
            "school_id",
            "left_anti",
        )
    )
    workspace.address_cache.note_lookups(to_fetch, unsettled=to_fetch)
    fetches = _ingest_responses(
        workspace,
        "school_pages",
        to_fetch,
        rank_order(),
        site,
        lambda batch: fetch_pages(batch, site),
    )

    unresolved = materialize(
        to_fetch.join(
            get_school_fetches(fetches.filter(_FINAL_STATUS_FILTERS["school_pages"])),
            "school_id",
            "anti",
        )
    )
    workspace.address_cache.note_lookups(to_fetch, unresolved)
    # Until its page is fetched, a school falls back to its municipality, which has not been geocoded for it.
    unresolved_schools = skew_aware_lookup_join(
        schools, unresolved.select("school_id"), ["school_id"], "left_semi"
    )
    fallback_places = with_cache_key(
        unresolved_schools.withColumn("address", F.lit(""))
    )
    workspace.coord_cache.note_lookups(fallback_places, unsettled=fallback_places)
    return fetches


def geocode_live(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statistics: str | None = None,
    top_n: int | None = None,
    *,
    service: Service,
    geocoder: Geocoder = PRIMARY,
) -> DataFrame:
    """Geocode the cached addresses that are missing from the coordinate cache, and return the new calls.

    Each fallback level runs over all places at once, so a query shared by several places is sent only once.
    A query is skipped if an earlier level resolved its place or the geocoder already returned a final response to it.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    schools = select_schools(workspace.results(statistics), top_n)
    places = materialize(
        with_cache_key(find_uncached_places(schools, *workspace.caches()))
    )
    workspace.coord_cache.note_lookups(places, unsettled=places)
    queries = with_queries(places, geocoder)
    previous_calls = workspace.table_or_empty("geocoder_calls").filter(
        F.col("provider") == geocoder.name
    )
    pending = _mark_answered_queries(
        queries.withColumn("is_answered", F.lit(None)), previous_calls
    )

    def send_batch(batch: DataFrame) -> DataFrame:
        return call_geocoder(batch, service, geocoder)

    new_calls, unresolved = [], []
    for level in geocoder.levels:
        pending = materialize(pending)
        is_current_level = F.col("match_level") == level
        to_send = (
            pending.filter(is_current_level & F.col("is_answered").isNull())
            .select("query_text")
            .distinct()
        )
        new_calls.append(
            _ingest_responses(
                workspace,
                "geocoder_calls",
                to_send,
                ["query_text"],
                service,
                send_batch,
            )
        )
        updated = _mark_answered_queries(pending, new_calls[-1])
        unresolved.append(
            updated.filter(is_current_level & F.col("is_answered").isNull())
        )
        resolved = updated.filter(is_current_level & F.col("is_answered")).select(
            *PLACE_COLUMNS
        )
        pending = lookup_join(
            updated.filter(~is_current_level), resolved, PLACE_COLUMNS, "left_anti"
        )
    workspace.coord_cache.note_lookups(places, union_all(unresolved))
    return union_all(new_calls)


def _mark_answered_queries(queries: DataFrame, calls: DataFrame) -> DataFrame:
    """Fill in ``is_answered`` for queries with a final response in ``calls``: true for a match, false otherwise."""
    final_calls = calls.filter(_FINAL_STATUS_FILTERS["geocoder_calls"])
    responses = final_calls.groupBy("query_text").agg(
        F.max(extract_response_point().isNotNull()).alias("has_point")
    )
    joined = lookup_join(queries, responses, ["query_text"])
    return joined.withColumn(
        "is_answered", F.coalesce("is_answered", "has_point")
    ).drop("has_point")


def _ingest_responses(
    workspace: Workspace,
    table: str,
    requests: DataFrame,
    order_by: Sequence[Column | str],
    service: Service,
    send_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Send the requests in batches, write each batch's responses, and return them all read back from storage."""
    queue, total = materialize_with_count(requests)
    batch_size = math.ceil(service.requests_per_second * BATCH_SECONDS)
    start_time = time.monotonic()
    paths = []
    landing = workspace.landing(table)
    first_batch_id = max(landing.complete(), default=0) + 1
    # Write one batch even when there are no requests, so the table exists for downstream jobs.
    for batch_id, batch in enumerate(
        [queue] if total <= batch_size else _iter_batches(queue, order_by, batch_size),
        first_batch_id,
    ):
        with landing.writing(batch_id) as path:
            responses = write_table(
                (
                    send_batch(batch)
                    if total
                    else empty_dataframe(workspace.spark, SCHEMAS[table])
                ),
                path,
            )
        if not responses.filter(F.col("status").cast("string") == "REFUSED").isEmpty():
            raise ServiceOutageError(
                f"The service refuses our requests; its replies are in {path}"
            )
        paths.append(path)
        _log_progress(
            table,
            min(len(paths) * batch_size, total),
            total,
            time.monotonic() - start_time,
        )
    return workspace.spark.read.schema(SCHEMAS[table]).parquet(*paths)


def _iter_batches(
    rows: DataFrame, order_by: Sequence[Column | str], size: int
) -> Iterator[DataFrame]:
    """Yield the rows in batches. They are materialized with row numbers, so each batch reads only its own range."""
    numbered, total = materialize_with_count(with_rank(rows, order_by, "turn"))
    for offset in range(0, total, size):
        yield numbered.filter(F.col("turn").between(offset + 1, offset + size))


def _log_progress(table: str, completed: int, total: int, elapsed_s: float) -> None:
    remaining_s = elapsed_s * (total - completed) / completed if completed else 0.0
    log.info(
        "Landed %d of %d for %s in %.0f s, about %.0f s to go",
        completed,
        total,
        table,
        elapsed_s,
        remaining_s,
    )
