"""Streaming jobs over incoming geocoder calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.clock import utc_date
from meritatlas.functions.geocoders import GEOCODERS, extract_response_point, cost_usd
from meritatlas.functions.numbers import percent
from meritatlas.sources.streamed import ANSWERS, CALL_FILES, StreamTable
from meritatlas.sources.tables import source_file_metadata
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.geocoding import filter_answered_calls
from meritatlas.streaming.store import Pace, StreamStore


def stream_gazetteer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest answer per geocoder and query. Failed calls and late-arriving older answers are ignored.

    Jobs that share the work directory use this table for lookups instead of the raw calls it has ingested.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_gazetteer")
    calls = pace.read(workspace, "geocoder_calls", source_file_metadata())
    store.run(
        calls,
        pace,
        lambda batch: {
            ANSWERS: filter_answered_calls(batch),
            CALL_FILES: batch.select("file.*"),
        },
    )
    return store.read(ANSWERS).drop("requested_at")


def stream_geocoder_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track each geocoder's calls, success rate, cost and running cost per UTC day."""
    workspace = Workspace(spark, data_dir, work_dir)
    store = StreamStore(workspace, "stream_geocoder_spend")
    seen_calls = StreamTable(
        "seen", "call_id bigint, requested_at timestamp", large=True
    )
    daily_counts = StreamTable(
        "days",
        "provider string, call_date date, calls bigint, answered bigint",
        _sum_daily_counts,
    )

    def build_updates(batch: DataFrame) -> dict[StreamTable, DataFrame]:
        new_calls = store.first_arrivals(batch, seen_calls, "call_id", "requested_at")
        return {
            seen_calls: new_calls,
            daily_counts: new_calls.withColumns(
                {"call_date": utc_date(F.col("requested_at")), "calls": F.lit(1)}
            ),
        }

    calls = pace.read(workspace, "geocoder_calls").filter(
        F.col("provider").isin(*GEOCODERS)
    )
    answered = extract_response_point().isNotNull().cast("int").alias("answered")
    store.run(
        calls.select("call_id", "requested_at", "provider", answered),
        pace,
        build_updates,
    )

    provider = F.col("provider")
    call_count = F.col("calls")
    running_count = F.sum(call_count).over(
        Window.partitionBy(provider).orderBy("call_date")
    )
    return store.read(daily_counts).withColumns(
        {
            "success_pct": percent(F.col("answered"), call_count),
            "cost_usd": cost_usd(provider, call_count),
            "running_cost_usd": cost_usd(provider, running_count),
        }
    )


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("provider", "call_date").agg(
        *(F.sum(name).alias(name) for name in ("calls", "answered"))
    )
