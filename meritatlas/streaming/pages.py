"""Streaming jobs over incoming page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_start,
)
from meritatlas.operators.frames import ensure_parallelism
from meritatlas.sources.streamed import ADDRESSES, StreamTable
from meritatlas.sources.tables import FETCH_ORDER
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.pages import (
    is_successful_fetch,
    find_uncached_addresses,
    with_fetch_address,
)
from meritatlas.streaming.store import Pace, StreamStore

# A gap longer than this between a worker's consecutive fetches ends its session.
SESSION_GAP = 10 * MINUTE

SEEN_FETCHES = StreamTable("seen", "fetch_id bigint, fetched_at timestamp", large=True)
OUTCOMES = ("with_address", "without_address", "redirected", "failed")


def stream_address_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Extend the address cache from incoming pages, including failed lookups.

    Saved entries never change. Every other school uses its latest successful fetch, which is visible to jobs
    sharing the work directory from the next batch on.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_address_cache")
    saved_cache = workspace.address_cache.saved()
    store.run(
        pace.read(workspace, "school_pages"),
        pace,
        lambda batch: {ADDRESSES: find_uncached_addresses(batch, saved_cache)},
    )
    new_addresses = (
        store.read(ADDRESSES)
        .join(saved_cache, "school_id", "left_anti")
        .drop("fetched_at")
    )
    return saved_cache.selectExpr("*", "bigint(null) fetch_id", "false is_new").union(
        new_addresses.selectExpr("*", "true")
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count fetches by outcome for each UTC hour, to detect outages and page layout changes."""
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_fetch_health")
    counters = ("fetches", *OUTCOMES, "timed", "elapsed_ms")
    hourly_counts = StreamTable(
        "hours",
        ", ".join(["hour_start timestamp", *(f"{name} bigint" for name in counters)]),
        lambda df: df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in counters)
        ),
    )
    outcome = (
        F.when(F.col("address").isNotNull(), "with_address")
        .when(is_successful_fetch(), "without_address")
        .when(F.col("status").between(300, 399), "redirected")
        .otherwise("failed")
    )

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        parsed = with_fetch_address(ensure_parallelism(batch, "fetch_id"))
        fetches = parsed.select(*FETCH_ORDER, "elapsed_ms", outcome.alias("outcome"))
        new_fetches = store.first_arrivals(
            fetches, SEEN_FETCHES, "fetch_id", "fetched_at"
        )
        increments = new_fetches.select(
            period_start(F.col("fetched_at"), HOUR).alias("hour_start"),
            F.lit(1).alias("fetches"),
            *((F.col("outcome") == name).cast("int").alias(name) for name in OUTCOMES),
            F.col("elapsed_ms").isNotNull().cast("int").alias("timed"),
            "elapsed_ms",
        )
        return {SEEN_FETCHES: new_fetches, hourly_counts: increments}

    store.run(
        pace.read(workspace, "school_pages").select(
            *FETCH_ORDER, "status", "elapsed_ms", "html"
        ),
        pace,
        build_updates,
    )
    mean_elapsed = F.try_divide("elapsed_ms", "timed").alias("mean_elapsed_ms")
    return store.read(hourly_counts).select(
        "hour_start", "fetches", *OUTCOMES, mean_elapsed
    )


def stream_crawl_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each worker's fetches, tracking session length and throughput. A late fetch may merge two sessions."""
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_crawl_runs")
    sessions = StreamTable(
        "runs",
        "worker_id bigint, started_at timestamp, ended_at timestamp, fetches bigint, succeeded bigint",
        _merge_sessions,
    )

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        new_fetches = store.first_arrivals(
            batch, SEEN_FETCHES, "fetch_id", "fetched_at"
        )
        single_fetch_session = {
            "started_at": F.col("fetched_at"),
            "ended_at": F.col("fetched_at"),
            "fetches": F.lit(1),
        }
        return {
            SEEN_FETCHES: new_fetches,
            sessions: new_fetches.withColumns(single_fetch_session),
        }

    success = F.when(is_successful_fetch(), 1).otherwise(0).alias("succeeded")
    store.run(
        pace.read(workspace, "school_pages").select(*FETCH_ORDER, "worker_id", success),
        pace,
        build_updates,
    )
    duration_seconds = micros_between(F.col("started_at"), F.col("ended_at")) / SECOND
    return store.read(sessions).withColumn(
        "fetches_per_second", F.try_divide("fetches", duration_seconds)
    )


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions that are at most ``SESSION_GAP`` apart.

    Partial sessions that start in the same time bucket of that length always belong together, so they are aggregated
    before the shuffle. A worker's window therefore holds at most one row per bucket, regardless of its fetch count.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"),
        F.sum("succeeded").alias("succeeded"),
    ]
    buckets = pieces.groupBy(
        "worker_id", period_start(F.col("started_at"), SESSION_GAP)
    ).agg(*aggregates)
    worker_window = Window.partitionBy("worker_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_flagged = buckets.withColumn(
        "after_pause", micros_between(previous_end, F.col("started_at")) > SESSION_GAP
    )
    sessionized = gap_flagged.withColumn(
        "run", F.count_if("after_pause").over(worker_window)
    )
    return sessionized.groupBy("worker_id", "run").agg(*aggregates).drop("run")
