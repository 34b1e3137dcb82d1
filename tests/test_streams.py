"""Tests that streams match their batch results regardless of input order, batching or mid-batch failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from meritatlas.catalog import JOBS
from meritatlas.definitions import load_sql_definition
from meritatlas.sources.streamed import CALL_FILES, FAN_IN, StreamedTables, StreamTable
from meritatlas.sources.versions import VersionStore
from meritatlas.sources.workspace import Workspace
from meritatlas.streaming.geocoder import stream_gazetteer
from meritatlas.streaming.pages import stream_crawl_runs
from meritatlas.streaming.store import Pace
from tests import odd_tables
from tests.conftest import configured
from tests.support import (
    assert_same_rows,
    timestamp_at,
    logged_events,
    latest_output_path,
    count_rows_read,
    run_sql,
    get_task_metrics,
    write_tables,
)

STREAM_SOURCES = {
    "stream_address_cache": "school_pages",
    "stream_best_schools": "school_results",
    "stream_crawl_runs": "school_pages",
    "stream_fetch_health": "school_pages",
    "stream_gazetteer": "geocoder_calls",
    "stream_geocoder_spend": "geocoder_calls",
    "stream_mapped_schools": "school_results",
    "stream_statistics_files": "stat_lines",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(("name", "source"), STREAM_SOURCES.items())
def test_stream_matches_batch_with_out_of_order_rows_across_restarts(
    spark, tmp_path, name, source
):
    tables = odd_tables.build_tables(seed=2)
    rows = tables.pop(source)
    random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    work_dir = str(tmp_path / "work")
    for num_files, new_rows in (
        (0, []),
        (2, rows[: len(rows) // 2]),
        (2, rows[len(rows) // 2 :]),
        (0, []),
    ):
        write_tables(data_dir, num_files, **{source: new_rows})
        result = JOBS[name](spark, data_dir, work_dir, ONE_FILE_PER_BATCH).toArrow()
    assert_same_rows(result, run_sql(data_dir, load_sql_definition(name)))


@pytest.mark.parametrize("published_before_stop", [False, True])
@pytest.mark.parametrize(
    "name", ["stream_best_schools", "stream_fetch_health", "stream_statistics_files"]
)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name, published_before_stop
):
    original_publish = VersionStore.publish

    def inject_failure(path):
        raise RuntimeError("stopped")

    def failing_publish(store, parts, number):
        if number == 1:
            inject_failure(
                original_publish(
                    store,
                    (
                        parts
                        if published_before_stop
                        else {**parts, "last": inject_failure}
                    ),
                    number,
                )
            )
        return original_publish(store, parts, number)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionStore, "publish", failing_publish)
        JOBS[name](spark, odd_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    assert_same_rows(
        JOBS[name](spark, odd_dir, str(tmp_path), ONE_FILE_PER_BATCH),
        run_sql(odd_dir, load_sql_definition(name)),
    )


def test_large_table_is_compacted_only_periodically(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        FAN_IN + 2,
        geocoder_calls=odd_tables.build_tables()["geocoder_calls"],
    )
    gazetteer_df = stream_gazetteer(
        spark, data_dir, str(tmp_path / "work"), ONE_FILE_PER_BATCH
    )
    assert_same_rows(
        gazetteer_df, run_sql(data_dir, load_sql_definition("stream_gazetteer"))
    )
    batches_read = {int(file.split("/")[-3][1:7]) for file in gazetteer_df.inputFiles()}
    assert batches_read == {FAN_IN - 1, FAN_IN, FAN_IN + 1}


def test_compaction_rewrites_each_batch_once_per_level():
    table = StreamTable("large", "id bigint", large=True)
    batches_written = sum(
        batch_id + 1 - table.first_batch_in(batch_id) for batch_id in range(FAN_IN**3)
    )
    assert batches_written <= 4 * FAN_IN**3 and table.first_batch_in(FAN_IN**3 - 1) == 0


def test_late_fetch_merges_two_stored_crawl_runs(spark, tmp_path):
    def ingest_and_get_run_sizes(*seconds):
        fetches = [
            {
                "fetch_id": int(second),
                "url": "",
                "fetched_at": timestamp_at(second),
                "worker_id": 1,
            }
            for second in seconds
        ]
        stream_crawl_runs(
            spark, write_tables(tmp_path, school_pages=fetches), str(tmp_path)
        )
        runs_df = spark.read.parquet(
            str(latest_output_path(tmp_path, "stream_crawl_runs") / "runs")
        )
        return [run.fetches for run in runs_df.orderBy("started_at").collect()]

    assert ingest_and_get_run_sizes(0, 600, 1_800, 2_400.000001) == [2, 1, 1]
    assert ingest_and_get_run_sizes(1_200, 600) == [4, 1]


def test_live_map_matches_batch_after_each_incremental_run(spark, tmp_path):
    tables = odd_tables.build_tables(seed=2)
    pages = tables.pop("school_pages")
    calls = tables.pop("geocoder_calls")
    data_dir = write_tables(tmp_path / "data", **tables)
    for new_pages, new_calls in (
        ([], calls[::2]),
        (pages[::2], []),
        (pages[1::2], calls[1::2]),
        ([], []),
    ):
        write_tables(
            data_dir,
            bool(new_pages or new_calls),
            school_pages=new_pages,
            geocoder_calls=new_calls,
        )
        markers_df = JOBS["stream_live_map"](spark, data_dir, str(tmp_path / "work"))
        assert_same_rows(
            markers_df, run_sql(data_dir, load_sql_definition("stream_live_map"))
        )


def test_live_map_reads_batch_once_and_tracks_all_geocoder_call_files(spark, tmp_path):
    fetch = {
        "fetch_id": 1,
        "url": "?schoolUnitID=new",
        "fetched_at": timestamp_at(0),
        "status": 200,
        "html": "Adress: Torget",
    }
    call = {
        "call_id": 1,
        "provider": "primary",
        "query_text": "Torget, Sweden",
        "requested_at": timestamp_at(0),
    }
    successful_call = {
        **call,
        "status": "OK",
        "results": [{"geometry": {"location": {"lat": 61.0, "lng": 15.0}}}],
    }
    pages = [fetch, {}, {"url": "?schoolUnitID=failed"}] * 1_000
    calls = [successful_call, call, {}] * 1_000
    school_ids = "new", "new", "cached", "failed", None
    data_dir = write_tables(
        tmp_path / "data",
        files=3,
        school_results=[
            {"row_id": n, "school_id": key, "merit_raw": "200"}
            for n, key in enumerate(school_ids)
        ],
        school_pages=pages,
        geocoder_calls=calls,
        address_cache=[{"school_id": "cached", "address": "Gatan"}],
        coord_cache=[
            {"cache_key": "Gatan|nan", "coords": [60.0, 15.0]},
            {"cache_key": "None|nan"},
        ],
    )
    with logged_events(spark, "TaskEnd") as tasks:
        markers_df = JOBS["stream_live_map"](spark, data_dir, str(tmp_path / "work"))
    geocoded_rows = sorted(
        markers_df.select("row_id", "latitude", "match_level").collect()
    )
    assert geocoded_rows == [
        (0, 61.0, "address"),
        (1, 61.0, "address"),
        (2, 60.0, "cache"),
    ]
    # Each stream is read once, plus at most one storage scan each for the calls, page URLs and pages.
    assert count_rows_read(tasks) <= 2 * len(calls) + 3 * len(pages)

    workspace = Workspace(spark, data_dir, str(tmp_path / "work"))
    assert_same_rows(
        StreamedTables(workspace.output("stream_live_map")).read(CALL_FILES),
        workspace.files_of("geocoder_calls"),
    )


@pytest.mark.parametrize(
    "streams", [["stream_address_cache", "stream_gazetteer"], ["stream_live_map"]]
)
def test_map_job_reuses_stream_output_without_raw_pages_or_calls(
    spark, odd_dir, tmp_path, streams
):
    for name in streams:
        JOBS[name](spark, odd_dir, str(tmp_path / "work"))
    partial_data_dir = write_tables(
        tmp_path / "bare",
        **{**odd_tables.build_tables(), "school_pages": [], "geocoder_calls": []},
    )
    mapped_df = JOBS["full_extraction_run"](
        spark, partial_data_dir, str(tmp_path / "work")
    )
    assert_same_rows(
        mapped_df, run_sql(odd_dir, load_sql_definition("full_extraction_run"))
    )


@pytest.mark.parametrize("name", ["stream_address_cache", "stream_mapped_schools"])
def test_small_batch_does_not_shuffle_entire_cache(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        school_results=[{"row_id": 1, "school_id": "1", "merit_raw": "200"}],
        school_pages=[
            {
                "fetch_id": 1,
                "url": "?schoolUnitID=new",
                "fetched_at": timestamp_at(0),
                "status": 200,
            }
        ],
        address_cache=[
            {"school_id": str(n), "address": f"Gatan {n}"} for n in range(1_000)
        ],
        coord_cache=[
            {"cache_key": f"Gatan {n}|nan", "coords": [60.0, 15.0]}
            for n in range(1_000)
        ],
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), logged_events(spark, "TaskEnd") as tasks:
        JOBS[name](spark, data_dir)
    assert (
        0
        < sum(
            get_task_metrics(tasks, "Shuffle Write Metrics", "Shuffle Records Written")
        )
        < 50
    )
