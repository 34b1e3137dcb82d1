"""Extract addresses from landed school page fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.markup import plain_text
from meritatlas.functions.pages import (
    line_after_label,
    school_id_in,
    extract_text_after_label,
)
from meritatlas.operators.frames import with_column_once
from meritatlas.operators.keyed import get_latest_per_key, prefilter_if_few_keys
from meritatlas.scratch import materialize_with_count
from meritatlas.sources.tables import FETCH_ORDER


def is_successful_fetch() -> Column:
    """Check whether a fetch returned HTTP 200."""
    return F.col("status") == 200


def get_school_fetches(pages: DataFrame) -> DataFrame:
    """Extract ``school_id`` from each fetch's URL and drop fetches without one."""
    return with_column_once(pages, "school_id", school_id_in(F.col("url"))).filter(
        F.col("school_id").isNotNull()
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return each school's latest successful fetch, even if the page is empty. Redirects are not followed."""
    fetches = get_school_fetches(pages.filter(is_successful_fetch())).select(
        "school_id", "fetch_id", "fetched_at", "html"
    )
    return get_latest_per_key(fetches, ["school_id"], FETCH_ORDER)


def with_page_address(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the parsed ``address`` and extraction ``method``: ``next_line``, ``pattern`` or ``none``."""
    text, line = F.col("_text"), F.col("_line")
    text_df = with_column_once(pages, "_text", plain_text(F.col("html"))).withColumn(
        "_line", line_after_label(text)
    )
    parsed_df = with_column_once(
        text_df, "address", F.coalesce(line, extract_text_after_label(text))
    )
    method = (
        F.when(line.isNotNull(), "next_line")
        .when(F.col("address").isNotNull(), "pattern")
        .otherwise("none")
    )
    return parsed_df.withColumn("method", method).drop("html", "_text", "_line")


def with_fetch_address(fetches: DataFrame) -> DataFrame:
    """Apply ``with_page_address`` to fetches of any status. Error pages may also contain the label, so are not parsed."""
    return with_page_address(
        fetches.withColumn("html", F.when(is_successful_fetch(), F.col("html")))
    )


def prefilter_pages(
    pages: DataFrame, schools: DataFrame, max_schools: int
) -> DataFrame:
    """Filter fetches to those for ``schools`` if the row count bound ``max_schools`` is small enough."""
    return prefilter_if_few_keys(
        pages, school_id_in(F.col("url")), schools.select("school_id"), max_schools
    )


def with_current_address(schools: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``fetched_at`` and ``address`` from each school's latest page, if any. ``schools`` must be deduplicated.

    Only the matched pages are converted to text. There is no fallback to older fetches.
    """
    # Force a sort-merge join: pages compress so well that Spark would underestimate their size and broadcast them.
    latest_pages = get_latest_pages(pages).drop("fetch_id").hint("merge")
    return with_page_address(schools.join(latest_pages, "school_id", "left")).drop(
        "method"
    )


def find_uncached_addresses(
    pages: DataFrame, addresses: DataFrame, materialized_count: int | None = None
) -> DataFrame:
    """Return the latest successful fetch and its ``address`` for each uncached school in ``pages``.

    A failed fetch contributes only its school ID. Its timestamp is nulled, so any successful fetch takes precedence.
    If ``pages`` is already materialized, pass its row count as ``materialized_count`` so that it is not materialized
    again and is shuffled only once.
    """
    masked_columns = (
        F.when(is_successful_fetch(), F.col(name)).alias(name)
        for name in (*FETCH_ORDER, "html")
    )
    fetches = get_school_fetches(pages).select("school_id", *masked_columns)
    latest_fetches = get_latest_per_key(fetches, ["school_id"], FETCH_ORDER)
    row_count = materialized_count
    if row_count is None:
        latest_fetches, row_count = materialize_with_count(latest_fetches)
    cached_addresses = prefilter_if_few_keys(
        addresses, "school_id", latest_fetches.select("school_id"), row_count
    )
    return with_page_address(
        latest_fetches.join(cached_addresses, "school_id", "left_anti")
    ).drop("method")
