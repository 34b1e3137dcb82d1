"""Tests for the repair jobs' proposed fixes and cache updates, using hand-written cases."""

from meritatlas.plans import map_runs, places, repairs
from meritatlas.sources.statistics_files import HEADER_NAMES, REQUIRED_COLUMNS
from meritatlas.sources.workspace import Workspace
from tests.support import timestamp_at, index_by_key, write_schools, write_tables

MUNICIPALITY_REGISTER = [
    {"municipality": "Ort", "county": "Mitt", "centre_lat": 60.0, "centre_lon": 15.0},
    {
        "municipality": "Östra Byn",
        "county": "Mitt",
        "centre_lat": 61.0,
        "centre_lon": 17.0,
    },
]
NEAR = (60.1, 15.1)
NEARER = (60.01, 15.01)
FAR = (66.0, 22.0)


def make_geocoder_calls(*call_specs):
    """Build geocoder call records, oldest first, from (provider, query, point) tuples."""
    return [
        {
            "call_id": call_id,
            "provider": provider,
            "query_text": f"{query}, Sweden",
            "requested_at": timestamp_at(call_id),
            "status": "OK",
            "results": [
                {"geometry": {"location": {"lat": latitude, "lng": longitude}}}
            ],
            "place": {"latitude": latitude, "longitude": longitude},
        }
        for call_id, (provider, query, (latitude, longitude)) in enumerate(call_specs)
    ]


def test_classifies_duplicates_by_differing_columns(spark, tmp_path):
    rows = [
        ("a", "200", "Norra"),
        ("a", "200,0", "Norra"),
        ("b", "200", "Norra"),
        ("b", "201", "Södra"),
    ]
    rows += [
        ("c", "200", "Norra"),
        ("c", "200", None),
        ("d", "200", "Norra"),
        ("d", "..", "Norra"),
    ]
    schools = [
        {"school_id": key, "merit_raw": merit, "school_name": name, "point": NEAR}
        for key, merit, name in rows
    ]
    actual = repairs.repeated_schools(spark, write_schools(tmp_path, schools)).select(
        "school_id", "finding"
    )
    assert dict(actual.collect()) == {
        "a": "copy",
        "b": "revised_merit",
        "c": "other_details",
    }


def test_flags_schools_at_any_fallback_point_of_their_municipality(spark, tmp_path):
    schools = [
        {"point": NEAR},
        {"point": NEARER},
        {"point": FAR},
        {"point": NEAR, "municipality": "Östra Byn"},
    ]
    write_schools(tmp_path, schools)
    calls = make_geocoder_calls(
        ("backup", "Ort", NEAR),
        ("backup", "Ort", (60.0, 15.0)),
        ("primary", "Gatan 3, Ort", FAR),
    )
    write_tables(
        tmp_path,
        geocoder_calls=calls,
        coord_cache=[{"cache_key": "None|Ort", "coords": NEARER}],
    )
    without_address = {
        "row_id": 5,
        "school_id": "unknown",
        "municipality": "Ort",
        "merit_raw": "200",
    }
    write_tables(tmp_path, school_results=[without_address], school_pages=[])
    assert index_by_key(
        repairs.town_level_markers(spark, str(tmp_path)), "row_id"
    ).keys() == {1, 2, 5}


def test_municipality_repair_prefers_spelling_match_over_history(spark, tmp_path):
    def make_export(year, *lines):
        header = ";".join(HEADER_NAMES[name] for name in REQUIRED_COLUMNS)
        metadata = {
            "file_name": f"{year}.csv",
            "school_year": year,
            "published_at": timestamp_at(-year),
        }
        return [
            {**metadata, "line_no": line_no, "line": line}
            for line_no, line in enumerate([header, *lines], start=6)
        ]

    municipalities = ["Ort", " ÖSTRA  BYN", None, "Orten"]
    write_schools(
        tmp_path,
        [
            {"point": NEAR, "municipality": municipality}
            for municipality in municipalities
        ],
    )
    lines = make_export(2022, "00000003;;Östra Byn;1") + make_export(
        2023, "00000002;;Ort;1", "00000003;;Ort;1"
    )
    write_tables(
        tmp_path,
        municipalities=MUNICIPALITY_REGISTER,
        stat_lines=lines + make_export(2024, "00000003;;Okänd;1"),
    )
    actual = repairs.repair_municipality_names(spark, str(tmp_path)).select(
        "row_id", "registered_name", "method"
    )
    assert sorted(actual.collect()) == [
        (2, "Östra Byn", "spelling"),
        (3, "Ort", "history"),
        (4, None, "none"),
    ]


def test_misplaced_points_are_replaced_only_by_plausible_candidates(spark, tmp_path):
    write_schools(
        tmp_path, [{"point": point} for point in (NEAR, NEAR[::-1], FAR, FAR, FAR)]
    )
    calls = make_geocoder_calls(
        ("primary", "Gatan 2, Ort", NEARER),
        ("primary", "Gatan 3, Ort", FAR),
        ("primary", "Gatan 3", NEAR),
        ("backup", "Gatan 3, Ort", NEARER),
        ("primary", "Gatan 4, Ort", NEAR),
        ("backup", "Gatan 4, Ort", NEARER),
        ("primary", "Ort", NEARER),
    )
    folders = write_tables(
        tmp_path, municipalities=MUNICIPALITY_REGISTER, geocoder_calls=calls
    ), str(tmp_path / "work")
    assert sorted(
        repairs.repair_misplaced_points(spark, *folders).drop("distance_m").collect()
    ) == [
        ("Gatan 2|Ort", "swapped", *NEAR),
        ("Gatan 3|Ort", "backup", *NEARER),
        ("Gatan 4|Ort", "primary", *NEAR),
        ("Gatan 5|Ort", None, None, None),
    ]
    assert index_by_key(places.misplaced_schools(spark, *folders), "row_id").keys() == {
        5
    }
    assert Workspace(spark, *folders).coord_cache.read().count() == 5


def test_school_is_mapped_after_id_is_restored(spark, tmp_path):
    address_file = tmp_path / "addresses.json"
    address_file.write_text(
        '{"1.0": "Gatan 1", "2.0": "Gatan 1", "3.0": "Gatan 1", "12345678.0": "Gatan 1"}'
    )
    data_dir = write_tables(
        tmp_path / "data",
        school_results=[
            {"row_id": n, "school_id": f"{n:08d}", "merit_raw": "200"} for n in (1, 2)
        ],
        address_cache=[{"school_id": "00000002"}],
        coord_cache=[{"cache_key": "Gatan 1|nan", "coords": NEAR}],
    )

    def run_restore():
        outcomes_df = repairs.restore_school_ids(
            spark, data_dir, str(tmp_path), address_files=str(address_file)
        )
        return [row.outcome for row in sorted(outcomes_df.collect())]

    assert run_restore() == ["restored", "already_cached", "unlisted"]
    assert run_restore() == ["already_cached", "already_cached", "unlisted"]
    assert index_by_key(
        map_runs.cache_only_run(spark, data_dir, str(tmp_path)), "row_id"
    ).keys() == {1}


def test_keeps_latest_entry_per_normalized_school_id(spark, tmp_path):
    bodies = [
        '{"1.0": "Old 1", "00000002": "Old 2", "00000003": "Sound 3"}',
        '{"00000001": "New 1", "2.0": "New 2"}',
    ]
    data_dir = write_tables(
        tmp_path,
        school_results=[{"row_id": n, "school_id": f"{n:08d}"} for n in (1, 2, 3)],
        cache_files=[
            {
                "file_id": -n,
                "kind": "address",
                "saved_at": timestamp_at(n),
                "body": bodies[n],
            }
            for n in (0, 1)
        ],
    )
    restored_df = repairs.restore_school_ids(spark, data_dir).select(
        "school_id", "address"
    )
    assert sorted(restored_df.collect()) == [
        ("00000001", "New 1"),
        ("00000002", "New 2"),
    ]
