"""Geocoding jobs that read ingested responses, and geocoder usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.clock import SECOND, period_start, utc_date
from meritatlas.functions.geo import distance_m, to_cartesian
from meritatlas.functions.geocoders import (
    BACKUP,
    GEOCODERS,
    PRIMARY,
    Geocoder,
    get_provider_setting,
)
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import lookup_join
from meritatlas.plans.shared import load_geocoder_answers
from meritatlas.scratch import materialize
from meritatlas.sources.result_files import parquet_writer
from meritatlas.sources.streamed import ANSWERS
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import POINT_COLUMNS, with_address
from meritatlas.steps.geocoding import (
    PLACE_COLUMNS,
    geocode_places,
    find_uncached_places,
    with_queries,
)
from meritatlas.steps.schools import count_rows_per_school, get_valid_schools

# Maximum distance in meters at which two geocoder results count as the same place.
AGREEMENT_M = 1_000
# A query is frequent if it accounts for at least 1/N of its provider's calls.
FREQUENT_ONE_IN = 1_000
# Distinct counts are exact up to 2**SKETCH_BITS queries, with a standard error of 0.8% beyond that.
SKETCH_BITS = 14


def build_gazetteer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the raw responses, including retries and errors, into one result per provider and query.

    Failed attempts never override a result, regardless of order. Subsequent runs of this job, and lookups against
    ingested responses, read the compacted table plus only the calls ingested since.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    # List the files before loading the calls, so a file that arrives in between is not marked as processed.
    files = workspace.files_of("geocoder_calls")
    workspace.publish(
        "gazetteer",
        answers=parquet_writer(ANSWERS.merge(load_geocoder_answers(workspace))),
        files=parquet_writer(files),
    )
    return workspace.output("gazetteer").read_part("answers", ANSWERS.schema)


def geocode_worklist(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List each geocoder's queries and their fallback order for known addresses missing from the coordinate cache."""
    workspace = Workspace(spark, data_dir, work_dir)
    places = find_uncached_places(
        get_valid_schools(workspace.results()), *workspace.caches()
    )
    queries = union_all(
        with_queries(places, geocoder).withColumn("provider", F.lit(name))
        for name, geocoder in GEOCODERS.items()
    )
    return queries.select(
        *PLACE_COLUMNS, "provider", "try_order", "query_text", "school_rows"
    )


def geocode_cascade_primary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each distinct address with the primary geocoder: full query, then address only, then municipality."""
    return _run_geocode_cascade(Workspace(spark, data_dir, work_dir), PRIMARY)


def geocode_cascade_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each distinct address with the backup geocoder, which also tries the address's first word."""
    return _run_geocode_cascade(Workspace(spark, data_dir, work_dir), BACKUP)


def geocoder_disagreement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the two geocoders' results per query to assess whether the free one is sufficient."""
    results = ANSWERS.merge(load_geocoder_answers(Workspace(spark, data_dir, work_dir)))
    pivoted = (
        results.groupBy("query_text")
        .pivot("provider", list(GEOCODERS))
        .agg(*(F.max(c).alias(c) for c in POINT_COLUMNS))
    )
    distance = distance_m(
        *(to_cartesian(f"{name}_latitude", f"{name}_longitude") for name in GEOCODERS)
    )
    verdict = (
        F.when(F.col("backup_latitude").isNull(), "primary_only")
        .when(F.col("primary_latitude").isNull(), "backup_only")
        .when(F.col("distance_m") <= AGREEMENT_M, "agree")
        .otherwise("disagree")
    )
    return pivoted.withColumn("distance_m", distance).select(
        "query_text", "distance_m", verdict.alias("verdict")
    )


def rate_limit_breaches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the one-second windows in which a worker exceeded a geocoder's rate limit."""
    calls = Workspace(spark, data_dir, work_dir).table("geocoder_calls")
    provider_calls = calls.filter(F.col("provider").isin(*GEOCODERS)).select(
        "provider",
        "worker_id",
        period_start(F.col("requested_at"), SECOND).alias("second_start"),
        "call_id",
        (F.col("status") == "THROTTLED").alias("was_throttled"),
    )
    calls_per_second = (
        provider_calls.distinct()
        .groupBy("provider", "worker_id", "second_start")
        .agg(
            F.count("*").alias("calls"),
            get_provider_setting(
                F.col("provider"), lambda geocoder: geocoder.requests_per_second
            ).alias("allowed"),
            F.count_if("was_throttled").alias("throttled"),
        )
    )
    return calls_per_second.filter(F.col("calls") > F.col("allowed"))


def approx_distinct_queries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct query counts per geocoder, for cache sizing.

    Only one sketch per task, provider and day is shuffled. Unlike HyperLogLog, Theta sketches give the same
    estimate regardless of input order. They ignore empty strings, so the queries are hashed first.
    """
    calls = Workspace(spark, data_dir, work_dir).table("geocoder_calls")
    daily_sketches = calls.groupBy(
        "provider", utc_date(F.col("requested_at")).alias("call_date")
    ).agg(F.theta_sketch_agg(F.xxhash64("query_text"), SKETCH_BITS).alias("sketch"))
    cumulative_sketch = F.theta_union_agg("sketch", SKETCH_BITS).over(
        Window.partitionBy("provider").orderBy("call_date")
    )
    return daily_sketches.select(
        "provider",
        "call_date",
        F.theta_sketch_estimate("sketch").alias("daily_queries"),
        F.theta_sketch_estimate(cumulative_sketch).alias("queries_so_far"),
    )


def frequent_geocoder_queries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the queries that account for at least 0.1% of a geocoder's calls and so waste the most requests.

    Counts are exact because calls delivered twice must be deduplicated, which a frequency sketch cannot do.
    """
    calls = Workspace(spark, data_dir, work_dir).table("geocoder_calls")
    counts = materialize(
        calls.groupBy("provider", "query_text").agg(
            F.count_distinct("call_id").alias("estimated_calls")
        )
    )
    totals = materialize(
        counts.groupBy("provider").agg(F.sum("estimated_calls").alias("all_calls"))
    )
    is_frequent = F.col("estimated_calls") * FREQUENT_ONE_IN >= F.col("all_calls")
    return (
        lookup_join(counts, totals, ["provider"]).filter(is_frequent).drop("all_calls")
    )


def _run_geocode_cascade(workspace: Workspace, geocoder: Geocoder) -> DataFrame:
    school_addresses = with_address(
        count_rows_per_school(get_valid_schools(workspace.results())),
        workspace.address_cache.read(),
    )
    return geocode_places(
        school_addresses.select(*PLACE_COLUMNS).distinct(),
        load_geocoder_answers(workspace),
        geocoder,
    )
