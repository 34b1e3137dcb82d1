"""Test the live jobs against stubbed services. All URLs, responses and API keys are synthetic."""

import io
import json
import socket
import time
from contextlib import nullcontext
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from meritatlas import cli
from meritatlas.functions.geocoders import BACKUP
from meritatlas.plans import caches, live, map_runs, pages
from meritatlas.sources.web import HttpResponse, Service, fetch_pages, http_get
from meritatlas.sources.workspace import Workspace
from meritatlas.streaming.pages import stream_crawl_runs
from tests.support import (
    timestamp_at,
    read_json_lines,
    latest_output_path,
    collect_rows,
    write_tables,
)

PAGE_URL = "https://schools.example/unit?schoolUnitID={}"
GEOCODER_URL = "https://geocoder.example/find?q={}"


def make_http_stub(responses, default_response):
    """Return an HTTP GET stub that selects its response by the URL's last query parameter value."""

    def get(url, timeout_s):
        response = responses.get(unquote(url.rpartition("=")[2]), default_response)
        if isinstance(response, Exception):
            raise response
        return response

    return get


def make_primary_geocoder_reply(*points, status="OK"):
    results = [
        {"geometry": {"location": {"lat": lat, "lng": lng}}} for lat, lng in points
    ]
    return HttpResponse(200, json.dumps({"status": status, "results": results}))


def schools(count):
    return [
        {"row_id": n, "school_id": str(n), "municipality": "Lund", "merit_raw": str(n)}
        for n in range(count)
    ]


def test_fetches_only_missing_pages_and_persists_every_outcome(spark, tmp_path):
    existing_fetch = {
        "fetch_id": 1,
        "url": PAGE_URL.format(1),
        "fetched_at": timestamp_at(0),
        "worker_id": 0,
        "status": 200,
    }
    data_dir = write_tables(
        tmp_path,
        school_results=schools(6),
        address_cache=[{"school_id": "0"}],
        school_pages=[existing_fetch],
    )
    responses = {
        "2": HttpResponse(301, location="?schoolUnitID=5"),
        "3": TimeoutError(),
        "4": HttpResponse(404, "gone"),
    }
    site = Service(
        PAGE_URL,
        10,
        get=make_http_stub(responses, HttpResponse(200, "Adress: Torget 1")),
    )

    fetches = live.fetch_pages_live(spark, data_dir, data_dir, site=site).orderBy(
        "url", "fetch_id"
    )
    assert fetches.select("url", "status", "redirect_url", "html").collect() == [
        (PAGE_URL.format(2), 200, None, "Adress: Torget 1"),
        (PAGE_URL.format(2), 301, PAGE_URL.format(5), ""),
        (PAGE_URL.format(3), None, None, None),
        (PAGE_URL.format(4), 404, None, "gone"),
        *[(PAGE_URL.format(5), 200, None, "Adress: Torget 1")] * 2,
    ]
    retried_fetches = live.fetch_pages_live(
        spark, data_dir, data_dir, site=site
    ).collect()
    assert sorted(row.url[-1] for row in retried_fetches) == list("34")

    caches.refresh_address_cache(spark, data_dir, data_dir)
    expected_cache = {"0": None, "1": None, "2": "Torget 1", "4": None, "5": "Torget 1"}
    assert (
        dict(Workspace(spark, data_dir, data_dir).address_cache.read().collect())
        == expected_cache
    )
    assert pages.resolve_page_redirects(spark, data_dir, data_dir).collect() == [
        ("2", "5", 1, False, "Torget 1")
    ]
    assert (
        stream_crawl_runs(spark, data_dir, data_dir).groupBy().sum("fetches").first()[0]
        == 1 + 6 + 2
    )


def test_throughput_reaches_half_the_rate_limit_with_high_latency_and_few_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    site = Service(
        PAGE_URL, 50, get=lambda url, timeout_s: time.sleep(0.3) or HttpResponse(200)
    )
    fetches = fetch_pages(
        spark.range(300).selectExpr("string(id) AS school_id"), site
    ).collect()
    timestamps = sorted(fetch.fetched_at.timestamp() for fetch in fetches)
    assert 25 <= len(timestamps) / (timestamps[-1] - timestamps[0]) <= 51


def test_fetches_respect_global_rate_limit_and_prioritize_highest_merit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "BATCH_SECONDS", 2)
    site = Service(PAGE_URL, 8, get=make_http_stub({}, HttpResponse(200)))
    fetches_df = live.fetch_pages_live(
        spark, write_tables(tmp_path, school_results=schools(30)), site=site
    )
    fetches = sorted(collect_rows(fetches_df), key=lambda fetch: fetch["fetched_at"])
    timestamps = [fetch["fetched_at"].timestamp() for fetch in fetches]
    assert (
        len({fetch["fetch_id"] for fetch in fetches}) == 30
        and len({fetch["worker_id"] for fetch in fetches}) > 1
    )
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[8:]))
        >= 0.99
    )
    assert {fetch["url"] for fetch in fetches[:16]} == {
        PAGE_URL.format(n) for n in range(14, 30)
    }


def test_geocoding_deduplicates_fallback_queries_and_retries_only_failures(
    spark, tmp_path
):
    addresses = [
        {"school_id": str(n), "address": address}
        for n, address in enumerate(["A 1", "A 1", "B 2", "C 3", "D 4"])
    ]
    data_dir = write_tables(
        tmp_path,
        school_results=schools(6),
        address_cache=addresses,
        coord_cache=[{"cache_key": "D 4|Lund"}],
    )
    responses = {
        "A 1, Lund, Sweden": make_primary_geocoder_reply((55.1, 13.1), (1, 1)),
        "B 2, Lund, Sweden": HttpResponse(200, "<html>"),
        "B 2, Sweden": make_primary_geocoder_reply(status="OVER_QUERY_LIMIT"),
        "C 3, Sweden": TimeoutError(),
        "Lund, Sweden": make_primary_geocoder_reply((55.7, 13.2)),
    }
    service = Service(
        GEOCODER_URL,
        8,
        get=make_http_stub(
            responses, make_primary_geocoder_reply(status="ZERO_RESULTS")
        ),
    )

    def geocode_and_collect_calls():
        calls = live.geocode_live(spark, data_dir, data_dir, service=service)
        return sorted(calls.select("query_text", "status").collect())

    failed_calls = [
        ("B 2, Lund, Sweden", "ERROR"),
        ("B 2, Sweden", "THROTTLED"),
        ("C 3, Sweden", "TIMEOUT"),
    ]
    completed_calls = [
        ("A 1, Lund, Sweden", "OK"),
        ("C 3, Lund, Sweden", "EMPTY"),
        ("Lund, Sweden", "OK"),
    ]
    assert geocode_and_collect_calls() == sorted(completed_calls + failed_calls)
    assert geocode_and_collect_calls() == failed_calls


def test_backup_geocoder_retries_once_and_falls_back_to_first_address_word(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        school_results=schools(1),
        address_cache=[{"school_id": "0", "address": "Torget 1"}],
    )
    responses = {
        "Torget 1, Sweden": HttpResponse(429),
        "Torget, Lund, Sweden": HttpResponse(200, '[{"lat": "55.7", "lon": "13.2"}]'),
    }
    service = Service(
        GEOCODER_URL, 8, get=make_http_stub(responses, HttpResponse(200, "[]"))
    )
    calls = (
        live.geocode_live(spark, data_dir, service=service, geocoder=BACKUP)
        .orderBy("call_id")
        .collect()
    )
    assert [call.status for call in calls] == [
        "EMPTY",
        "EMPTY",
        "THROTTLED",
        "THROTTLED",
        "OK",
    ]
    assert calls[-1].place == (55.7, 13.2)


@pytest.mark.parametrize(
    ("count", "status"),
    [(1, "REQUEST_DENIED"), (19, "UNKNOWN_ERROR"), (20, "REQUEST_DENIED")],
)
def test_outage_is_not_cached_as_failed_lookup(spark, tmp_path, count, status):
    addresses = [{"school_id": str(n), "address": f"Gatan {n}"} for n in range(count)]
    data_dir = write_tables(
        tmp_path,
        school_results=schools(count),
        address_cache=addresses,
        school_pages=[],
    )

    def geocode(response):
        return live.geocode_live(
            spark,
            data_dir,
            data_dir,
            service=Service(GEOCODER_URL, 50, get=make_http_stub({}, response)),
        )

    with (
        pytest.raises(live.ServiceOutageError)
        if status == "REQUEST_DENIED"
        else nullcontext()
    ):
        geocode(make_primary_geocoder_reply(status=status))
    assert map_runs.full_extraction_run(spark, data_dir, data_dir).isEmpty()
    assert Workspace(spark, data_dir, data_dir).coord_cache.read().isEmpty()
    assert geocode(make_primary_geocoder_reply((55.1, 13.1))).count() == count
    assert map_runs.full_extraction_run(spark, data_dir, data_dir).count() == count
    assert Workspace(spark, data_dir, data_dir).coord_cache.read().count() == count


def test_map_command_runs_end_to_end_from_raw_statistics(spark, tmp_path, monkeypatch):
    responses = {
        "0": HttpResponse(200, "<dt>Adress</dt>\n<dd>&Ouml;stra torget 1</dd>"),
        "Östra torget 1, Lund, Sweden": make_primary_geocoder_reply((55.1, 13.1)),
        "Lund, Sweden": make_primary_geocoder_reply((55.7, 13.2)),
    }
    monkeypatch.setattr(
        cli,
        "Service",
        partial(Service, get=make_http_stub(responses, HttpResponse(404))),
    )
    (tmp_path / "key.txt").write_text("made-up-key\n")
    data_dir = write_tables(tmp_path / "data", school_results=schools(2))
    work_dir = str(tmp_path / "work")
    argv = [
        "map",
        "--data-dir",
        data_dir,
        "--work-dir",
        work_dir,
        "--page-url",
        PAGE_URL,
    ]
    argv += [
        "--geocoder-url",
        "https://geocoder.example/find?key={key}&q={}",
        "--api-key-file",
        f"{tmp_path}/key.txt",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))

    features = read_json_lines(
        latest_output_path(work_dir, "merit_map") / "merit_layer"
    )
    points = {
        feature["properties"]["school_id"]: feature["geometry"]["coordinates"]
        for feature in features
    }
    assert points == {"0": [13.1, 55.1], "1": [13.2, 55.7]}
    assert not any(
        b"made-up-key" in file.read_bytes()
        for file in Path(work_dir).rglob("*")
        if file.is_file()
    )


def test_http_get_returns_any_status_without_following_redirects(monkeypatch):
    def fake_create_connection(address, timeout, *options):
        if address[0] == "slow.example":
            raise TimeoutError
        raw_response = (
            "HTTP/1.1 301 Moved\r\nLocation: /new\r\n\r\nflyttad hit: ö".encode()
        )
        noop_methods = dict.fromkeys(
            ["sendall", "setsockopt", "close"], lambda *args: None
        )
        return SimpleNamespace(
            makefile=lambda mode: io.BytesIO(raw_response), **noop_methods
        )

    monkeypatch.setattr(socket, "create_connection", fake_create_connection)
    monkeypatch.setenv("no_proxy", "*")
    assert http_get("http://schools.example/old", 1) == HttpResponse(
        301, "flyttad hit: ö", "/new"
    )
    with pytest.raises(TimeoutError):
        http_get("http://slow.example/", 1)
