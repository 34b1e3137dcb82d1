"""Reports on ingested school page fetches. Duplicate deliveries of a fetch are always counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.markup import plain_text
from meritatlas.functions.pages import school_id_in
from meritatlas.operators.frames import ensure_parallelism
from meritatlas.operators.graphs import resolve_chains
from meritatlas.operators.keyed import skew_aware_lookup_join, get_latest_per_key
from meritatlas.operators.ordering import build_value_history, with_rank
from meritatlas.scratch import materialize_with_count, materialize
from meritatlas.sources.tables import FETCH_ORDER
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.pages import (
    get_latest_pages,
    prefilter_pages,
    get_school_fetches,
    is_successful_fetch,
    with_current_address,
    with_fetch_address,
)
from meritatlas.steps.resolution import find_uncached_schools
from meritatlas.steps.schools import rank_order, get_valid_schools


def latest_school_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each school's latest successfully fetched page, with its fetch count across all statuses."""
    pages = Workspace(spark, data_dir, work_dir).table("school_pages")
    # Count separately to keep the page HTML out of the shuffle on fetch id.
    fetch_counts = (
        get_school_fetches(pages)
        .groupBy("school_id")
        .agg(F.count_distinct("fetch_id").alias("fetches"))
    )
    return get_latest_pages(pages).join(fetch_counts, "school_id")


def page_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert every successfully fetched page to plain text, preserving line breaks."""
    pages = Workspace(spark, data_dir, work_dir).table("school_pages")
    successful_fetches = pages.filter(
        is_successful_fetch() & F.col("html").isNotNull()
    ).select("fetch_id", "html")
    texts = ensure_parallelism(successful_fetches, "fetch_id").select(
        "fetch_id", plain_text(F.col("html")).alias("plain_text")
    )
    return texts.distinct()


def extract_page_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract each fetch's postal address from the line after its label, falling back to a looser pattern."""
    fetches = (
        Workspace(spark, data_dir, work_dir)
        .table("school_pages")
        .select("fetch_id", "status", "html")
    )
    return (
        with_fetch_address(ensure_parallelism(fetches, "fetch_id"))
        .select("fetch_id", "address", "method")
        .distinct()
    )


def page_fetch_worklist(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Queue schools missing from the address cache by merit rank, flagging those whose page is already ingested."""
    workspace = Workspace(spark, data_dir, work_dir)
    uncached = find_uncached_schools(
        get_valid_schools(workspace.results()), workspace.address_cache.read()
    )
    ingested = get_latest_pages(workspace.table("school_pages")).select(
        "school_id", F.lit(True).alias("page_landed")
    )
    queue = with_rank(
        uncached.join(ingested, "school_id", "left"), rank_order(), "queue_position"
    )
    return queue.fillna({"page_landed": False}).select(
        "school_id",
        F.col("merit_value").alias("best_merit"),
        "queue_position",
        "page_landed",
    )


def address_change_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the change history of each school's published address, ignoring fetches without an address."""
    pages = Workspace(spark, data_dir, work_dir).table("school_pages")
    fetches = get_school_fetches(pages.filter(is_successful_fetch())).select(
        "school_id", *FETCH_ORDER, "status", "html"
    )
    fetches_with_address = with_fetch_address(
        ensure_parallelism(fetches, "fetch_id")
    ).filter(F.col("address").isNotNull())
    observations = materialize(
        fetches_with_address.select("school_id", "address", *FETCH_ORDER).distinct()
    )
    return build_value_history(
        observations, "school_id", "address", *FETCH_ORDER
    ).withColumnRenamed("events", "fetches")


def resolve_page_redirects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve closed schools' redirect chains, of any length, to the final page and its address."""
    pages = Workspace(spark, data_dir, work_dir).table("school_pages")
    target = F.when(F.col("status") >= 300, school_id_in(F.col("redirect_url")))
    responses = get_school_fetches(
        pages.filter(F.col("status").between(200, 399))
    ).select(F.col("school_id").alias("node"), target.alias("target"), *FETCH_ORDER)
    redirects = get_latest_per_key(responses, ["node"], FETCH_ORDER).filter(
        F.col("target").isNotNull()
    )
    chains = resolve_chains(redirects).withColumnRenamed("target", "school_id")
    final_ids, final_id_count = materialize_with_count(
        chains.filter("ended").select("school_id").distinct()
    )
    addresses = materialize(
        with_current_address(
            final_ids, prefilter_pages(pages, final_ids, final_id_count)
        )
    )
    return skew_aware_lookup_join(chains, addresses, ["school_id"]).select(
        F.col("node").alias("school_id"),
        F.col("school_id").alias("final_id"),
        F.col("hops").cast("int"),
        (~F.col("ended")).alias("in_loop"),
        "address",
    )
