"""Streaming jobs over school results and raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import materialize_with_count, materialize
from meritatlas.sources.statistics_files import (
    HEADER_SCHEMA,
    get_accepted_results,
    headers,
    is_data_line,
    validate_lines,
)
from meritatlas.sources.streamed import StreamTable
from meritatlas.sources.tables import SCHEMAS
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import locate_from_caches
from meritatlas.steps.schools import (
    DEFAULT_TOP_N,
    get_top_schools,
    rank_order,
    with_tier_color,
    get_valid_schools,
)
from meritatlas.steps.yearly import RESULT_SCHEMA, YEARLY_COLUMNS, newest_results
from meritatlas.streaming.store import Pace, StreamStore


def stream_mapped_schools(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each incoming school that can be located from the caches to a marker table.

    Colors use fixed thresholds, so stored rows never need updating. A small batch only scans the caches.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_mapped_schools")
    caches = workspace.caches()
    markers = StreamTable(
        "markers",
        "row_id bigint, school_id string, school_name string, municipality string, address string, "
        "merit_value double, latitude double, longitude double, color string",
        large=True,
    )

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        schools, row_count = materialize_with_count(get_valid_schools(batch))
        return {
            markers: with_tier_color(
                locate_from_caches(schools, *caches, at_most=row_count)
            )
        }

    store.run(pace.read(workspace, "school_results"), pace, build_updates)
    return store.read(markers)


def stream_best_schools(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Republish the top 100 schools after each batch of results. That list is the job's only state."""
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_best_schools")
    top_schools = StreamTable(
        "best",
        "merit_rank bigint, row_id bigint, school_id string, school_name string, merit_value double",
        _rank_top_schools,
    )
    schools = get_valid_schools(
        pace.read(workspace, "school_results"),
        F.lit(None).cast("long").alias("merit_rank"),
    )
    store.run(schools, pace, lambda batch: {top_schools: batch})
    return store.read(top_schools)


def stream_statistics_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert one result per school and year as export and correction lines arrive, in any order.

    Lines that arrive before their file's header are buffered in a separate table until the header arrives.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_statistics_files")
    results = StreamTable("results", RESULT_SCHEMA, newest_results, large=True)
    file_headers = StreamTable(
        "headers", HEADER_SCHEMA, lambda df: df.distinct(), large=True
    )
    pending_lines = StreamTable("waiting", SCHEMAS["stat_lines"], replaced=True)

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        new_headers = materialize(headers(batch))
        all_headers = new_headers.unionByName(store.read(file_headers)).distinct()
        lines = batch.filter(is_data_line()).unionByName(store.read(pending_lines))
        return {
            results: get_accepted_results(validate_lines(lines, all_headers)),
            file_headers: new_headers,
            pending_lines: skew_aware_lookup_join(
                lines, all_headers, ["file_name"], "left_anti"
            ),
        }

    store.run(pace.read(workspace, "stat_lines"), pace, build_updates)
    return store.read(results).select(*YEARLY_COLUMNS)


def _rank_top_schools(schools: DataFrame) -> DataFrame:
    """Select the top schools and recompute their ``merit_rank``."""
    top_schools = get_top_schools(schools.drop("merit_rank"), DEFAULT_TOP_N)
    entry = F.struct(
        F.struct(*rank_order()).alias("order"),
        F.struct(*top_schools.columns).alias("school"),
    )
    ranked = top_schools.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).select(F.posexplode("entries"))
    return ranked.select(
        (F.col("pos") + 1).cast("long").alias("merit_rank"), "col.school.*"
    )
