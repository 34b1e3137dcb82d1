"""Test jobs on small synthetic datasets against manually calculated results."""

import pytest

from meritatlas.catalog import JOBS
from meritatlas.sources.statistics_files import HEADER_NAMES, REQUIRED_COLUMNS
from tests.support import timestamp_at, collect_rows, write_tables

COLORS = "#FF0000 #FF4000 #FF8000 #FFB000 #FFD700 #B8FF00 #80FF00 #00FF80 #0080FF #0040FF".split()
RESULT_COLUMNS = "row_id school_id school_name municipality owner_type owner_name pupils_raw merit_raw".split()
RESULTS = [
    (1, "a", "Norra", "Lund", "Enskild", "Kedjan", "10", "300"),
    (2, "b", None, "Lund", "Kommunal", "Staden", "30", "250,0"),
    (3, "a", "Norra", "Lund", "Enskild", "Kedjan", "..", "250"),
    (4, "c", "<Östra>", "Ystad", "Kommunal", "Kedjan", "0", "200"),
    (5, "d", "Västra", "LUND", "enskild", "", "20", "199,5"),
    (6, "e", "Södra", None, "Enskild ", None, None, "100"),
    (7, "f", "Nya", "Lund", None, "Staden", None, "150"),
    (8, "g", "Gamla", "Lund", "Kommunal", None, None, "150"),
    (9, "h", "Lilla", "Ystad", "Kommunal", None, None, "120"),
    (10, "", "Summa", "Lund", "Enskild", "Kedjan", "99", "340"),
    (11, "i", "Dolda", "Lund", "Enskild", "Kedjan", "5", ".."),
    (12, "j", "Fria", "Åre", "Enskild", None, None, "50"),
]
ADDRESSES = dict(
    a="Torget 1",
    b="Torget 1",
    c="Hamnen 2",
    d="Vägen 3",
    e="Stigen 5",
    g=None,
    h="Gränd 4",
    z="",
)
COORDS = {
    "Torget 1|Lund": [55.7, 13.2],
    "Hamnen 2|Ystad": [55.4, 13.8, 9.0],
    "Stigen 5|nan": [60.0, 15.0],
    "Gränd 4|Ystad": [95.0, 0.0],
    "Unused|Lund": None,
}
COUNTIES = {"Lund": "Söder", "Ystad": "Söder", "Åre": "Norr"}
HEADER = ";".join(HEADER_NAMES[name] for name in REQUIRED_COLUMNS)


def make_fetch_record(fetch_id, school_id, second, html=None, status=200, to=None):
    url, redirect_url = (
        key and f"https://schools.example/unit?schoolUnitID={key}"
        for key in (school_id, to)
    )
    return dict(
        fetch_id=fetch_id,
        url=url,
        fetched_at=timestamp_at(second),
        status=status,
        html=html,
        redirect_url=redirect_url,
    )


def make_geocoder_call(
    call_id, provider, query, point=None, second=0, status="EMPTY", worker=1
):
    request = dict(
        call_id=call_id,
        provider=provider,
        query_text=query,
        requested_at=timestamp_at(second),
        worker_id=worker,
    )
    if point is None:
        return {**request, "status": status}
    results = [{"geometry": {"location": dict(zip(("lat", "lng"), point))}}]
    return {
        **request,
        "status": "OK",
        "results": results,
        "place": dict(zip(("latitude", "longitude"), point)),
    }


def make_export_rows(
    file_name, year, lines, header=f"{HEADER};{HEADER_NAMES['owner_type']}"
):
    file_metadata = {
        "file_name": file_name,
        "school_year": year,
        "published_at": timestamp_at(0),
    }
    return [
        {**file_metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate([header, *lines], start=6)
    ]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    page_addresses = [
        ("f", "Nya gatan 6"),
        ("a", "torget 1"),
        ("g", "Allén 7"),
        ("z", "Z 1"),
        ("c", "Hamnen 2"),
        ("b", "Förr"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        school_results=[dict(zip(RESULT_COLUMNS, row)) for row in RESULTS],
        address_cache=[
            {"school_id": key, "address": address} for key, address in ADDRESSES.items()
        ],
        coord_cache=[
            {"cache_key": key, "coords": coords} for key, coords in COORDS.items()
        ],
        municipalities=[
            {"municipality": name, "county": county}
            for name, county in COUNTIES.items()
        ],
        school_pages=[
            *(
                make_fetch_record(n, key, 0, f"Adress: {text}")
                for n, (key, text) in enumerate(page_addresses)
            ),
            make_fetch_record(9, "b", 1),
        ],
        geocoder_calls=[
            make_geocoder_call(1, "primary", "Lund, Sweden", (55.7, 13.2)),
            make_geocoder_call(2, "primary", "Vägen 3, Sweden", (55.70001, 13.2)),
            make_geocoder_call(3, "backup", "Åre, Sweden", (63.4, 13.1)),
        ],
        stat_lines=[
            *make_export_rows(
                "1",
                2021,
                [
                    "a;Norra;Lund;200;Enskild",
                    "b;Södra;Lund;200;",
                    "c;Östra;;100;Kommunal",
                ],
            ),
            *make_export_rows(
                "2",
                2022,
                ["a;;Ystad;190", "b;Södra;Lund;260", "c;Östra;;..", "d;Nya;Lund;150"],
                HEADER,
            ),
            *make_export_rows(
                "4",
                2024,
                ["a;Norra;Lund;210;Enskild"] * 2
                + ["b;Södra;Lund;220;Kommunal", "", "Slut;;;;;", ";"],
            ),
            *make_export_rows("bad", 2023, ["a;200"], "Skol-enhetskod;Merit"),
            {
                "file_name": "short",
                "line_no": 1,
                "school_year": 2023,
                "published_at": timestamp_at(0),
                "line": "<html>",
            },
        ],
    )


@pytest.fixture
def check(spark, example_dir, tmp_path):
    """Return a helper that runs a job on ``tables`` (default: the example tables) and compares all rows, ignoring order."""

    def assert_job_output(job_name, expected, tables=None, **options):
        data_dir = write_tables(tmp_path, **tables) if tables else example_dir
        actual = [
            tuple(row.values())
            for row in collect_rows(JOBS[job_name](spark, data_dir, **options))
        ]
        for row in expected:
            approx_row = tuple(
                pytest.approx(value) if isinstance(value, (int, float)) else value
                for value in row
            )
            assert approx_row in actual
            actual.remove(approx_row)
        assert actual == []

    return assert_job_output


def test_backup_cache_only_run_does_not_replace_unmapped_schools(check):
    shared_location = ("Lund", "Torget 1")
    expected = [
        (
            1,
            "a",
            "Norra",
            *shared_location,
            300,
            55.7,
            13.2,
            "green",
            "Norra<br>Merit: 300.0<br>Torget 1",
        ),
        (
            2,
            "b",
            None,
            *shared_location,
            250,
            55.7,
            13.2,
            "green",
            "nan<br>Merit: 250.0<br>Torget 1",
        ),
        (
            3,
            "a",
            "Norra",
            *shared_location,
            250,
            55.7,
            13.2,
            "green",
            "Norra<br>Merit: 250.0<br>Torget 1",
        ),
        (
            4,
            "c",
            "<Östra>",
            "Ystad",
            "Hamnen 2",
            200,
            55.4,
            13.8,
            "orange",
            "<Östra><br>Merit: 200.0<br>Hamnen 2",
        ),
    ]
    check("backup_cache_only_run", expected, top_n=5)


def test_cache_only_coverage_gap(check):
    expected = [
        (5, "d", "LUND", "coord_miss", True),
        (7, "f", "Lund", "address_miss", True),
        (8, "g", "Lund", "address_negative", True),
        (9, "h", "Ystad", "coord_negative", False),
        (12, "j", "Åre", "address_miss", False),
    ]
    check("cache_only_coverage_gap", expected)


def test_stacked_markers_require_identical_coordinates(check):
    check("stacked_markers", [(1, 55.7, 13.2, 5, 4, 3, 150, 300)])


def test_geocoding_cost_estimate(check):
    expected = [
        ("no_cache", 10, 25, 0.125),
        ("cold_cache", 8, 19, 0.095),
        ("warm_cache", 4, 7, 0.035),
    ]
    check("geocoding_cost_estimate", expected)


def test_cache_statistics(check):
    check("cache_statistics", [("address", 8, 6, 2, 7, 2), ("coord", 5, 3, 2, 4, 3)])


def test_stale_cached_addresses_use_only_latest_page(check):
    recovered = [
        ("g", None, "Allén 7", timestamp_at(0), "recovered"),
        ("z", "", "Z 1", timestamp_at(0), "recovered"),
    ]
    check(
        "stale_cached_addresses",
        [("a", "Torget 1", "torget 1", timestamp_at(0), "changed"), *recovered],
    )


def test_geocode_worklist_excludes_address_cache_misses(check):
    primary_queries = ["Vägen 3, LUND", "Vägen 3", "LUND"]
    backup_queries = ["Vägen 3, LUND", "Vägen 3", "Vägen, LUND", "LUND"]
    expected = [
        (None, "Lund", provider, 1, "Lund, Sweden", 1)
        for provider in ("primary", "backup")
    ]
    for provider, queries in (("primary", primary_queries), ("backup", backup_queries)):
        expected += [
            ("Vägen 3", "LUND", provider, n, f"{query}, Sweden", 1)
            for n, query in enumerate(queries, 1)
        ]
    check("geocode_worklist", expected)


def test_merit_color_bands(check):
    expected = [
        (1, "a", 300, 1, 9, COLORS[9], "green"),
        (2, "b", 250, 0.8, 8, COLORS[8], "green"),
        (3, "a", 250, 0.8, 8, COLORS[8], "green"),
        (4, "c", 200, 0.6, 6, COLORS[6], "orange"),
        (5, "d", 199.5, 0.598, 5, COLORS[5], "red"),
        (6, "e", 100, 0.2, 2, COLORS[2], "red"),
        (7, "f", 150, 0.4, 4, COLORS[4], "red"),
        (8, "g", 150, 0.4, 4, COLORS[4], "red"),
        (9, "h", 120, 0.28, 2, COLORS[2], "red"),
        (12, "j", 50, 0, 0, COLORS[0], "red"),
    ]
    check("merit_color_bands", expected)


def test_local_ranks(check):
    expected = [
        (1, "a", "Lund", "Söder", 1, 1, 5, 1, 7),
        (3, "a", "Lund", "Söder", 2, 2, 5, 2, 7),
        (2, "b", "Lund", "Söder", 3, 3, 5, 3, 7),
        (4, "c", "Ystad", "Söder", 4, 1, 2, 4, 7),
        (5, "d", "LUND", None, 5, 1, 1, None, None),
        (7, "f", "Lund", "Söder", 6, 4, 5, 5, 7),
        (8, "g", "Lund", "Söder", 7, 5, 5, 6, 7),
        (9, "h", "Ystad", "Söder", 8, 2, 2, 7, 7),
        (6, "e", None, None, 9, None, None, None, None),
        (12, "j", "Åre", "Norr", 10, 1, 1, 1, 1),
    ]
    check("local_ranks", expected)


def test_regional_merit_rollup(check):
    expected = [
        ("municipality", "Söder", "Lund", 5, 220, 250, 262.5, 3, 2),
        ("municipality", "Söder", "Ystad", 2, 160, 160, None, 0, 1),
        ("municipality", "Norr", "Åre", 1, 50, 50, None, 0, 1),
        ("municipality", None, "LUND", 1, 199.5, 199.5, 199.5, 0, 1),
        ("municipality", None, None, 1, 100, 100, None, 0, 1),
        ("county", "Söder", None, 7, 1420 / 7, 200, 262.5, 3, 3),
        ("county", "Norr", None, 1, 50, 50, None, 0, 1),
        ("county", None, None, 2, 149.75, 149.75, 199.5, 0, 2),
        ("nation", None, None, 10, 176.95, 174.75, 241.5, 3, 6),
    ]
    check("regional_merit_rollup", expected)


def test_private_municipal_gap(check):
    expected = [
        ("Lund", 2, 2, 275, 200, 75),
        ("Ystad", 0, 2, None, 160, None),
        ("Åre", 1, 0, 50, None, None),
    ]
    check("private_municipal_gap", expected)


def test_owner_comparison(check):
    check(
        "owner_comparison", [("Kedjan", 2, 2, 250, 1, 1), ("Staden", 2, 1, 200, 3, 0)]
    )


def test_map_summary(check):
    check("map_summary", [(5, 2, 2, 1, 100, 300, 220)])


def test_map_legend_uses_merit_range_of_mapped_schools(check):
    band_counts = [1, 0, 0, 0, 0, 1, 0, 2, 0, 1]
    check(
        "map_legend",
        [
            (band, COLORS[band], 100 + 20 * band, 120 + 20 * band, band_counts[band])
            for band in range(10)
        ],
    )


def test_merit_hot_spots(check):
    stddev = 4_600**0.5
    expected = [
        (2198, 1281, 3, 3, 800 / 3, (800 / 3 - 220) / stddev * 6**0.5, "none"),
        (2205, 1287, 1, 1, 200, -20 / stddev, "none"),
        (2218, 1189, 1, 1, 100, -120 / stddev, "none"),
    ]
    check("merit_hot_spots", expected)


def test_statistics_file_audit(check):
    expected = [
        ("1", "ok", 3, 0, 0, 0, 3, 100, 200),
        ("2", "ok", 4, 0, 0, 1, 3, 150, 260),
        ("4", "ok", 5, 1, 1, 0, 3, 210, 220),
        ("bad", "missing_column", 1, 0, 0, 0, 0, None, None),
        ("short", "no_header", 0, 0, 0, 0, 0, None, None),
    ]
    check("statistics_file_audit", expected)


def test_yearly_rank_changes_compare_only_consecutive_years(check):
    without_prior_year = [
        (2021, "a", 200, 1),
        (2021, "b", 200, 2),
        (2021, "c", 100, 3),
        (2022, "d", 150, 3),
    ]
    without_prior_year += [(2024, "b", 220, 1), (2024, "a", 210, 2)]
    with_prior_year = [
        (2022, "b", 260, 1, 200, 2, 60, 1),
        (2022, "a", 190, 2, 200, 1, -10, -1),
    ]
    check(
        "yearly_rank_changes",
        [
            *with_prior_year,
            *((*row, None, None, None, None) for row in without_prior_year),
        ],
    )


def test_school_attribute_history(check):
    expected = [
        ("a", 1, "Norra", "Lund", "Enskild", 2021, 2021, False),
        ("a", 2, "Norra", "Ystad", "Enskild", 2022, 2022, False),
        ("a", 3, "Norra", "Lund", "Enskild", 2024, 2024, True),
        ("b", 1, "Södra", "Lund", None, 2021, 2022, False),
        ("b", 2, "Södra", "Lund", "Kommunal", 2024, 2024, True),
        ("c", 1, "Östra", None, "Kommunal", 2021, 2021, True),
        ("d", 1, "Nya", "Lund", None, 2022, 2022, True),
    ]
    check("school_attribute_history", expected)


def test_school_turnover_counts_suppressed_merit_and_ignores_relocation(check):
    expected = [
        (2021, "Lund", 2, None, 0),
        (2021, None, 1, None, 1),
        (2022, "Ystad", 1, 0, None),
    ]
    check(
        "school_turnover",
        [*expected, (2022, "Lund", 2, 1, None), (2024, "Lund", 2, None, None)],
    )


def test_merit_inequality_by_year(check):
    expected = [
        (2021, 3, 20_000 / 9, 400 / 3_000, 1, 0, 0),
        (2022, 3, 6_200 / 3, 440 / 3_600, 0, 150 / 6_200, 6_050 / 6_200),
        (2024, 2, 25, 20 / 1_720, 0, 0, 1),
    ]
    check("merit_inequality_by_year", expected)


def test_import_address_cache_files(check):
    snapshots = [
        (
            9,
            "address",
            0,
            '{"1234567.0": "Old", "a.0.0": " A ", "123456789": "", "7": "Old"}',
        ),
        (1, "address", 1, '{"01234567": "First", "1234567": null, "7.0": "Tied"}'),
        (2, "address", 1, '{"00000007": "\\u00d6"}'),
        (3, "address", 2, '{"7": "Cut off"'),
        (4, "Address", 2, '{"7": "Other kind"}'),
    ]
    files = [
        dict(file_id=n, kind=kind, saved_at=timestamp_at(second), body=body)
        for n, kind, second, body in snapshots
    ]
    expected = [
        ("01234567", None, 1, timestamp_at(1)),
        ("00000007", "Ö", 2, timestamp_at(1)),
        ("a.0", " A ", 9, timestamp_at(0)),
    ]
    check(
        "import_address_cache_files",
        [*expected, ("123456789", "", 9, timestamp_at(0))],
        {"cache_files": files},
    )


def test_latest_school_pages(check):
    pages = [
        make_fetch_record(1, "a", 5, "tied"),
        make_fetch_record(2, "a&schoolUnitID=b", 5),
        *[make_fetch_record(3, "a#top", 0, "late")] * 2,
    ]
    pages += [
        make_fetch_record(4, "a", 9, status=500),
        make_fetch_record(5, "b", 0, status=404),
        make_fetch_record(6, "&x=1", 0),
        make_fetch_record(7, "a.0", 0, ""),
    ]
    check(
        "latest_school_pages",
        [("a", 2, timestamp_at(5), None, 4), ("a.0", 7, timestamp_at(0), "", 1)],
        {"school_pages": pages},
    )


def test_page_text(check):
    expected_by_html = {
        "a<br>b\r\n<!-- <p> -->c<SCRIPT>'</p>'</script> 1 < 2": "ab\r\nc 1 < 2",
        "&amp;lt; &lt;b&gt;&nbsp;&#228;&#xE4; a & b": "&lt; <b>\xa0ää a & b",
        "kept<style>never closed": "kept",
        "<p></p>": "",
    }
    pages = [
        make_fetch_record(n, "a", 0, html) for n, html in enumerate(expected_by_html)
    ] * 2
    pages += [make_fetch_record(8, "a", 0), make_fetch_record(9, "a", 0, "x", 404)]
    check(
        "page_text", list(enumerate(expected_by_html.values())), {"school_pages": pages}
    )


def test_extract_page_addresses(check):
    expected_by_html = {
        "Adress: Early\n\xa0Adress\r\nabc\nAdress\n\tTorg ": ("Torg", "next_line"),
        "Adress\nabc": ("abc", "pattern"),
        "Adressen finns": ("en finns", "pattern"),
        "adress: Gatan 1<!-- Adress: Dold -->": (None, "none"),
        "Adress: ": (None, "none"),
        None: (None, "none"),
    }
    pages = [
        make_fetch_record(n, "a", 0, html) for n, html in enumerate(expected_by_html)
    ] * 2 + [make_fetch_record(9, "a", 0, "Adress: Fel", None)]
    expected = [(n, *result) for n, result in enumerate(expected_by_html.values())]
    check(
        "extract_page_addresses",
        [*expected, (9, None, "none")],
        {"school_pages": pages},
    )


def test_address_change_history(check):
    page_addresses = [
        (9, 0, "A"),
        (1, 1, ""),
        (2, 2, "A"),
        (2, 2, "A"),
        (3, 3, "B"),
        (4, 3, "A"),
    ]
    pages = [
        make_fetch_record(n, "a", second, f"Adress: {address}")
        for n, second, address in page_addresses
    ]
    expected = [
        ("a", 1, "A", timestamp_at(0), timestamp_at(3), 2),
        ("a", 2, "B", timestamp_at(3), timestamp_at(3), 1),
        ("a", 3, "A", timestamp_at(3), None, 1),
    ]
    check("address_change_history", expected, {"school_pages": pages})


def test_resolve_page_redirects(check):
    redirects = ["ab", "bc", "dx", "ef", "ff", "gc"]
    pages = [
        make_fetch_record(n, source, 0, status=301, to=target)
        for n, (source, target) in enumerate(redirects)
    ]
    pages += [
        make_fetch_record(7, "c", 0, "Adress: Torget 1"),
        make_fetch_record(8, "g", 0),
        make_fetch_record(9, "a", 1, status=500),
    ]
    resolved = [
        ("a", "c", 2, False, "Torget 1"),
        ("b", "c", 1, False, "Torget 1"),
        ("d", "x", 1, False, None),
    ]
    check(
        "resolve_page_redirects",
        [*resolved, *((key, None, None, True, None) for key in "ef")],
        {"school_pages": pages},
    )


def test_geocoder_disagreement_rounds_distance_before_threshold_check(check):
    latitude_offsets = {"near": 1_000.4 / 111_194.93, "far": 1_000.6 / 111_194.93}
    responses = [("primary", query, 0) for query in ("near", "far", "paid")] + [
        ("backup", "near", 9)
    ]
    responses += [
        ("backup", query, latitude_offsets.get(query, 0))
        for query in ("near", "far", "Paid")
    ]
    calls = [
        make_geocoder_call(n, provider, query, (latitude, 0))
        for n, (provider, query, latitude) in enumerate(responses)
    ]
    calls += [
        make_geocoder_call(8, "backup", "paid"),
        make_geocoder_call(9, "primary", "nobody"),
    ]
    expected = [
        ("near", 1_000, "agree"),
        ("far", 1_001, "disagree"),
        ("paid", None, "primary_only"),
    ]
    check(
        "geocoder_disagreement",
        [*expected, ("Paid", None, "backup_only")],
        {"geocoder_calls": calls},
    )


def test_rate_limit_breaches(check):
    calls = [
        make_geocoder_call(n, "primary", "q", second=n // 51) for n in range(101)
    ] * 2
    calls += [
        make_geocoder_call(200, "backup", "q", status="THROTTLED"),
        make_geocoder_call(201, "backup", "q", second=0.999999),
    ]
    calls += [
        make_geocoder_call(202, "backup", "q", second=1),
        make_geocoder_call(203, "backup", "q", second=1, worker=2),
    ]
    calls += [make_geocoder_call(n, "other", "q") for n in range(300, 400)]
    expected = [
        ("primary", 1, timestamp_at(0), 51, 50, 0),
        ("backup", 1, timestamp_at(0), 2, 1, 1),
    ]
    check("rate_limit_breaches", expected, {"geocoder_calls": calls})


def test_frequent_geocoder_queries_deduplicate_redelivered_calls(check):
    calls = [
        make_geocoder_call(n, "primary", "often" if n < 3 else str(n))
        for n in range(3_000)
    ]
    calls += [calls[-1]] * 9 + [make_geocoder_call(-1, "backup", "once")]
    check(
        "frequent_geocoder_queries",
        [("primary", "often", 3), ("backup", "once", 1)],
        {"geocoder_calls": calls},
    )
