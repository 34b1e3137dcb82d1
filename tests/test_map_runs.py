"""Tests for end-to-end job outputs and cache reuse across runs."""

import csv
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meritatlas import cli
from meritatlas.definitions import load_sql_definition
from meritatlas.plans import map_runs, maps
from meritatlas.scratch import get_shared_folder
from meritatlas.sources import filesystem
from meritatlas.sources.statistics_files import HEADER_NAMES
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import with_points
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    read_json_lines,
    logged_events,
    list_part_files,
    latest_output_path,
    collect_rows,
    count_rows_read,
    run_sql,
    write_schools,
    write_tables,
)

CSV_HEADER = [
    "school_id",
    "school_name",
    "municipality",
    "address",
    "merit_value",
    "latitude",
    "longitude",
]


def read_csv_rows(folder):
    rows = []
    for file in list_part_files(folder):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_report(folder):
    return json.loads((folder / "report.json").read_text())


def read_tables_via_sql(data_dir, *names):
    return {
        name: collect_rows(run_sql(data_dir, f"SELECT * FROM {name}")) for name in names
    }


def reply(call_id, query, latitude):
    results = [{"geometry": {"location": {"lat": latitude, "lng": 15.0}}}]
    call = {
        "call_id": call_id,
        "provider": "primary",
        "requested_at": timestamp_at(call_id),
        "status": "OK",
    }
    return {**call, "query_text": query, "results": results}


def page(fetch_id, school_id, address):
    fetch = {"fetch_id": fetch_id, "fetched_at": timestamp_at(fetch_id), "status": 200}
    return {
        **fetch,
        "url": f"?schoolUnitID={school_id}",
        "html": address and f"Adress: {address}",
    }


def run_cli(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_full_run_publishes_map_and_saves_both_caches(cluster, odd_dir, tmp_path):
    result = collect_rows(map_runs.full_extraction_run(cluster, odd_dir, str(tmp_path)))
    result.sort(key=lambda row: (-row["merit_value"], row["school_id"], row["row_id"]))
    folder = latest_output_path(tmp_path, "merit_map")

    csv_rows = read_csv_rows(folder / "schools")
    assert list(csv_rows[0]) == CSV_HEADER
    assert csv_rows == [
        {name: "" if row[name] is None else str(row[name]) for name in CSV_HEADER}
        for row in result
    ]
    assert (
        len(read_json_lines(folder / "merit_layer"))
        == len(read_json_lines(folder / "ranked_layer"))
        == len(result)
    )
    assert {
        band["color"]: band["schools"]
        for band in read_json_lines(folder / "legend")
        if band["schools"]
    } == {
        row["color"]: sum(other["color"] == row["color"] for other in result)
        for row in result
    }
    report = read_report(folder)
    expected = collect_rows(run_sql(odd_dir, load_sql_definition("run_statistics")))[0]
    assert {name: report[name] for name in expected} == pytest.approx(expected)
    assert (
        report["no_id"] + report["no_merit"] + report["processed"] == report["loaded"]
    )
    assert report["elapsed_s"] > 0
    expected_log = run_sql(odd_dir, load_sql_definition("run_outcome_log"))
    assert_same_rows(
        pq.read_table(folder / "outcomes").select(expected_log.column_names),
        expected_log,
    )

    addresses, coords = Workspace(cluster, odd_dir, str(tmp_path)).caches()
    assert_same_rows(
        addresses,
        run_sql(odd_dir, load_sql_definition("refresh_address_cache")).drop("is_new"),
    )
    assert_same_rows(
        with_points(coords),
        run_sql(odd_dir, load_sql_definition("refresh_coord_cache")).drop("is_new"),
    )


def test_cold_start_populates_caches_for_rerun(spark, small_dir, tmp_path):
    sources = read_tables_via_sql(
        small_dir, "school_results", "school_pages", "geocoder_calls"
    )
    work_dir = str(tmp_path / "work")
    first_run = map_runs.full_extraction_run(
        spark, write_tables(tmp_path / "cold", **sources), work_dir
    )
    empty_caches_dir = write_tables(
        tmp_path / "empty", **sources, address_cache=[], coord_cache=[]
    )
    assert_same_rows(
        first_run, run_sql(empty_caches_dir, load_sql_definition("full_extraction_run"))
    )

    results_only_dir = write_tables(
        tmp_path / "bare",
        school_results=sources["school_results"],
        school_pages=[],
        geocoder_calls=[],
    )
    assert_same_rows(
        map_runs.full_extraction_run(spark, results_only_dir, work_dir), first_run
    )


def test_backup_run_looks_up_only_top_n_schools(spark, sample_dir, tmp_path):
    map_runs.backup_best_schools_run(spark, sample_dir, str(tmp_path), top_n=30)
    top_ids = {
        row["school_id"]
        for row in collect_rows(
            run_sql(sample_dir, load_sql_definition("national_rank"))
        )
        if row["merit_rank"] <= 30
    }
    initial_cache, updated_cache = (
        index_by_key(
            Workspace(spark, sample_dir, work_dir).address_cache.read(), "school_id"
        )
        for work_dir in (None, str(tmp_path))
    )
    assert (
        updated_cache.keys() - initial_cache.keys()
        == top_ids - initial_cache.keys()
        != set()
    )
    assert (
        read_report(latest_output_path(tmp_path, "best_schools_map"))["processed"] == 30
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_part_files(tmp_path / "address_cache")
    )
    assert rows_written == len(updated_cache) - len(initial_cache)


def test_run_loads_cache_files_and_rerun_needs_only_exported_caches(
    spark, small_dir, tmp_path
):
    merged = collect_rows(run_sql(small_dir, load_sql_definition("upsert_caches")))
    entries = {
        name: [entry for entry in merged if entry["cache_name"] == name]
        for name in ("address", "coord")
    }
    seeded_dir = write_tables(
        tmp_path / "start",
        **read_tables_via_sql(
            small_dir, "school_results", "school_pages", "geocoder_calls"
        ),
        address_cache=[
            {"school_id": entry["entry_key"], "address": entry["address"]}
            for entry in entries["address"]
        ],
        coord_cache=[
            {
                "cache_key": entry["entry_key"],
                "coords": [entry["latitude"], entry["longitude"]],
            }
            for entry in entries["coord"]
        ],
    )
    first_run = map_runs.run_with_cache_files(spark, small_dir, str(tmp_path / "work"))
    assert_same_rows(
        first_run.drop("cache_key", "color"),
        run_sql(seeded_dir, load_sql_definition("run_outcome_log")),
    )
    expected_colors = run_sql(
        seeded_dir, load_sql_definition("full_extraction_run")
    ).select(["row_id", "color"])
    assert_same_rows(first_run.select("row_id", "color").dropna(), expected_colors)

    results_only_dir = write_tables(
        tmp_path / "bare",
        **read_tables_via_sql(small_dir, "school_results"),
        school_pages=[],
        geocoder_calls=[],
    )
    export_dir = latest_output_path(tmp_path / "work", "cache_export")
    run_cli(
        spark,
        "map",
        "--data-dir",
        results_only_dir,
        "--work-dir",
        tmp_path / "again",
        "--cache-dir",
        export_dir,
    )
    second_run = pq.read_table(
        latest_output_path(tmp_path / "again", "merit_map") / "outcomes"
    )
    assert_same_rows(
        second_run, first_run.withColumn("address_status", F.lit("CACHED"))
    )
    rerun_files = list_part_files(
        latest_output_path(tmp_path / "again", "cache_export")
    )
    assert [file.read_bytes() for file in rerun_files] == [
        file.read_bytes() for file in list_part_files(export_dir)
    ]


def test_moved_schools_are_relocated_once(spark, tmp_path):
    moves = {
        "a": ("Old", "New"),
        "b": ("Old", "Beside"),
        "c": (None, "New"),
        "d": ("Old", "Nowhere"),
    }
    moves |= {"e": ("", "Nowhere"), "f": ("Old", "Old")}
    points = {"Old": [60.0, 15.0], "New": [61.0, 15.0], "Beside": [60.000001, 15.0]}
    fetch = {"fetch_id": 1, "fetched_at": timestamp_at(0), "status": 200}
    data_dir = write_tables(
        tmp_path,
        school_results=[
            {"row_id": n, "school_id": key, "merit_raw": "200"}
            for n, key in enumerate("abcdefa")
        ],
        address_cache=[
            {"school_id": key, "address": old} for key, (old, _) in moves.items()
        ],
        coord_cache=[
            {"cache_key": f"{address}|nan", "coords": point}
            for address, point in points.items()
        ],
        school_pages=[
            {**fetch, "url": f"?schoolUnitID={key}", "html": f"Adress: {moves[key][1]}"}
            for key in moves
        ],
        geocoder_calls=[],
    )
    assert sorted(
        map_runs.relocate_moved_schools(spark, data_dir, data_dir).collect()
    ) == [
        (0, "a", "Old", "New", 61.0, 15.0, 111_195, "moved"),
        (1, "b", "Old", "Beside", 60.000001, 15.0, 0, "same"),
        (2, "c", None, "New", 61.0, 15.0, None, "placed"),
        (3, "d", "Old", "Nowhere", None, None, None, "lost"),
        (4, "e", None, "Nowhere", None, None, None, "unplaced"),
        (6, "a", "Old", "New", 61.0, 15.0, 111_195, "moved"),
    ]
    assert [
        row["school_id"]
        for row in read_csv_rows(latest_output_path(tmp_path, "merit_map") / "schools")
    ] == list("aabcf")
    assert map_runs.relocate_moved_schools(spark, data_dir, data_dir).isEmpty()


def test_old_coordinates_come_from_top_ranked_row_with_same_cache_key(spark, tmp_path):
    # Synthetic data: distinct locations whose cache keys collide. The last line holds invalid rows.
    schools = [
        *(("a", None, "100"), ("a", None, "100"), ("uncached", None, "300")),
        *(("b", "Y|Z", "100"), ("cached", "Z", "300")),
        *(("c", "Ort", "100"), ("second", "Ort", "200"), ("best", "Ort", "300")),
        *(("d", "By", "100"), ("e", "By", "300")),
        *((None, "By", "400"), ("", "By", "400"), ("second", "By", None)),
    ]
    cached_addresses = {
        "a": None,
        "b": "X",
        "cached": "X|Y",
        "c": "",
        "second": "None",
        "d": None,
        "e": "Old",
    }
    page_addresses = {
        **dict.fromkeys("abcd", "New"),
        "e": "None",
        "uncached": "None",
        "best": None,
    }
    queries = (
        "None, nan",
        "X|Y, Z",
        "Ort",
        "By",
        "Old, By",
        "nan",
        "X, Y|Z",
        "None, Ort",
        "None, By",
    )
    data_dir = write_tables(
        tmp_path,
        school_results=[
            {
                "row_id": n,
                "school_id": key,
                "municipality": municipality,
                "merit_raw": merit,
            }
            for n, (key, municipality, merit) in enumerate(schools)
        ],
        address_cache=[
            {"school_id": key, "address": address}
            for key, address in cached_addresses.items()
        ],
        coord_cache=[],
        school_pages=2
        * [page(n, *entry) for n, entry in enumerate(page_addresses.items())],
        geocoder_calls=2
        * [
            reply(n, f"{query}, Sweden", 60.0 + n)
            for n, query in enumerate(("New", *queries))
        ],
    )
    moved_rows = map_runs.relocate_moved_schools(spark, data_dir).collect()
    assert sorted(
        (row.row_id, row.old_address, round(row.moved_m / 111_195))
        for row in moved_rows
    ) == [
        (0, None, 1),
        (1, None, 1),
        (3, "X", 2),
        (5, None, 3),
        (8, None, 4),
        (9, "Old", 4),
    ]


def test_relocation_scans_pages_and_geocoder_calls_only_twice(cluster, tmp_path):
    unused_ids = range(100, 5_100)
    data_dir = write_tables(
        tmp_path,
        school_results=[
            {"row_id": n, "school_id": str(n), "merit_raw": "200"} for n in range(5)
        ],
        address_cache=[{"school_id": "0", "address": "Old"}],
        coord_cache=[],
        school_pages=[page(n, n, "New") for n in range(5)]
        + [page(n, n, None) for n in unused_ids],
        geocoder_calls=[reply(1, "Old, Sweden", 60.0), reply(2, "New, Sweden", 61.0)]
        + [reply(n, "Elsewhere", 62.0) for n in unused_ids],
    )
    with logged_events(cluster, "TaskEnd") as task_events:
        moved_rows = map_runs.relocate_moved_schools(cluster, data_dir).collect()
    assert moved_rows == [(0, "0", "Old", "New", 61.0, 15.0, 111_195, "moved")]
    # Two scans of the pages (stale and missing addresses) and two of the geocoder calls (old and new coordinates).
    assert count_rows_read(task_events) // len(unused_ids) == 4


@pytest.mark.parametrize(
    ("stop_after", "origins"),
    [(0, {"cache", "after_restart"}), (10_000, {"cache", "before_stop"})],
)
def test_interruption_point_affects_only_origin_columns(
    spark, odd_dir, stop_after, origins
):
    resumed_df = map_runs.resume_interrupted_run(spark, odd_dir, stop_after=stop_after)
    expected = run_sql(odd_dir, load_sql_definition("run_outcome_log")).drop(
        ["address_status", "coord_status"]
    )
    assert_same_rows(resumed_df.drop("address_origin", "point_origin"), expected)
    assert {
        origin
        for row in resumed_df.select("address_origin", "point_origin").collect()
        for origin in row
    } == origins


def test_missing_owner_type_column_defaults_to_unknown(spark, tmp_path):
    write_schools(tmp_path, [{"point": (60.0, 15.0)}])
    for file in list_part_files(tmp_path / "school_results.parquet"):
        pq.write_table(pq.read_table(file).drop("owner_type"), file)
    row = map_runs.typed_cache_only_run(spark, str(tmp_path)).first()
    assert (row.school_type, row.shape, row.private_total, row.municipal_total) == (
        "Unknown",
        "circle",
        0,
        0,
    )


def test_cli_builds_map_from_semicolon_delimited_csv(spark, small_dir, tmp_path):
    csv_path = tmp_path / "slutbetyg årskurs 9, 2025.csv"
    with csv_path.open("w", newline="", encoding="utf-8-sig") as csv_file:
        csv_file.write("Uttag\r\n\r\nÅr: 2025;;\r\n\r\n\r\n")
        writer = csv.writer(csv_file, delimiter=";")
        writer.writerow(HEADER_NAMES.values())
        results = sorted(
            read_tables_via_sql(small_dir, "school_results")["school_results"],
            key=lambda row: row["row_id"],
        )
        writer.writerows([row[name] for name in HEADER_NAMES] for row in results)

    step_paths_before = filesystem.glob_paths(
        spark, f"{get_shared_folder(spark)}/*/step-*"
    )
    run_cli(
        spark,
        "map",
        "--data-dir",
        small_dir,
        "--work-dir",
        tmp_path / "file",
        "--statistics",
        csv_path,
    )
    run_cli(spark, "map", "--data-dir", small_dir, "--work-dir", tmp_path / "table")
    from_file, from_table = (
        latest_output_path(tmp_path / name, "merit_map") for name in ("file", "table")
    )
    assert (
        read_csv_rows(from_file / "schools")
        == read_csv_rows(from_table / "schools")
        != []
    )
    assert read_report(from_file) | {"elapsed_s": 0} == pytest.approx(
        read_report(from_table) | {"elapsed_s": 0}
    )
    assert (from_file / "merit_page/index.html").exists() and (
        from_file / "ranked_page/index.html"
    ).exists()
    assert (
        filesystem.glob_paths(spark, f"{get_shared_folder(spark)}/*/step-*")
        == step_paths_before
    )


def test_rejects_csv_missing_required_columns(spark, small_dir, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n" * 5 + "Skola;Skolkommun\nNorra;Lund\n")
    with pytest.raises(ValueError, match="Skol-enhetskod"):
        map_runs.cache_only_run(spark, small_dir, statistics=str(csv_path))


@pytest.mark.parametrize(
    ("words", "output", "top_n"),
    [
        (["map", "--map-only"], "merit_map", None),
        (["map", "--map-only", "--top", 25], "merit_map", 25),
        (["typed-map"], "typed_map", None),
        (["backup-map", "--map-only"], "best_schools_map", 100),
    ],
)
def test_map_only_commands_do_not_write_caches(
    spark, small_dir, tmp_path, words, output, top_n
):
    run_cli(spark, *words, "--data-dir", small_dir, "--work-dir", tmp_path)
    ranks = index_by_key(
        run_sql(small_dir, load_sql_definition("national_rank")), "row_id"
    )
    mapped_schools = index_by_key(
        run_sql(small_dir, load_sql_definition("cache_only_run")), "row_id"
    )
    expected_count = sum(
        ranks[row_id]["merit_rank"] <= (top_n or len(ranks))
        for row_id in mapped_schools
    )
    folder = latest_output_path(tmp_path, output)
    assert [path.name for path in tmp_path.iterdir()] == [output]
    assert read_report(folder)["mapped"] == expected_count
    assert (
        len(read_csv_rows(folder / "schools"))
        == len(read_json_lines(folder / "merit_layer"))
        == expected_count
    )


def test_cli_runs_jobs_by_name_with_job_specific_options(spark, small_dir, tmp_path):
    run_cli(
        spark,
        "nearest_schools",
        "--data-dir",
        small_dir,
        "--work-dir",
        tmp_path,
        "--count",
        1,
    )
    assert set(
        pq.read_table(latest_output_path(tmp_path, "results/nearest_schools"))[
            "nearness"
        ].to_pylist()
    ) == {1}
    run_cli(
        spark,
        "stream_best_schools",
        "--data-dir",
        small_dir,
        "--work-dir",
        tmp_path,
        "--files-per-batch",
        1,
    )
    assert (
        pq.read_table(
            latest_output_path(tmp_path, "results/stream_best_schools")
        ).num_rows
        == 100
    )


def test_typed_map_includes_school_types_in_csv_layers_and_legend(
    spark, odd_dir, tmp_path
):
    totals = map_runs.typed_cache_only_run(spark, odd_dir, str(tmp_path)).first()
    folder = latest_output_path(tmp_path, "typed_map")
    assert list(read_csv_rows(folder / "schools")[0]) == [
        *CSV_HEADER[:5],
        "school_type",
        *CSV_HEADER[5:],
    ]
    for layer, radii in (
        ("merit_layer", {"diamond": 8, "circle": 6}),
        ("ranked_layer", {"diamond": 10, "circle": 8}),
    ):
        styles = [feature["properties"] for feature in read_json_lines(folder / layer)]
        assert {(style["shape"], style["radius"]) for style in styles} == set(
            radii.items()
        )
        assert {style["color"] for style in styles} == {"black"}
    counts = {
        (band["private_schools"], band["municipal_schools"])
        for band in read_json_lines(folder / "legend")
    }
    assert counts == {(totals.private_total, totals.municipal_total)}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_geojson_features_match_source_rows(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    actual = index_by_key(
        maps.merit_map_geojson(spark, data_dir, str(tmp_path)), "row_id"
    )
    schools = index_by_key(
        run_sql(data_dir, load_sql_definition("cache_only_run")), "row_id"
    )
    assert actual.keys() == schools.keys()
    for row_id, school in schools.items():
        name, municipality = (
            "nan" if school[key] is None else school[key]
            for key in ("school_name", "municipality")
        )
        lines = [
            f"<b>{name}</b>",
            f"Merit: {school['merit_value']:.1f}/340",
            f"Municipality: {municipality}",
        ]
        popup = "<br>".join([*lines, f"Address: {school['address']}"])
        color = school["color"]
        style = {
            "color": color,
            "fill_color": color,
            "radius": 6,
            "fill_opacity": 0.8,
            "weight": 2,
        }
        assert (actual[row_id]["popup"], actual[row_id]["color"]) == (popup, color)
        assert json.loads(actual[row_id]["feature"]) == {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "coordinates": [school["longitude"], school["latitude"]],
            },
            "properties": {"school_id": school["school_id"], "popup": popup, **style},
        }
    written_features = read_json_lines(latest_output_path(tmp_path, "merit_geojson"))
    assert sorted(map(str, written_features)) == sorted(
        str(json.loads(row["feature"])) for row in actual.values()
    )


def test_untyped_ranked_layer_omits_only_school_type_details(spark, odd_dir, tmp_path):
    typed_df = maps.ranked_marker_layer(spark, odd_dir, str(tmp_path))
    untyped_columns = {
        "shape": F.lit("circle"),
        "radius": F.lit(8),
        "stroke_color": F.col("fill_color"),
        "popup": F.regexp_replace("popup", r"<br>Type: \w+ \(\w+\)", ""),
        "fill_opacity": F.lit(0.8),
        "weight": F.lit(2),
        "label_anchor": F.lit([-15, 8]),
    }
    assert_same_rows(
        pq.read_table(latest_output_path(tmp_path, "ranked_markers") / "untyped"),
        typed_df.withColumns(untyped_columns),
    )


def test_each_zoom_partition_is_independently_readable(spark, odd_dir, tmp_path):
    maps.map_tile_pyramid(spark, odd_dir, str(tmp_path))
    mapped_count = run_sql(odd_dir, load_sql_definition("cache_only_run")).num_rows
    for zoom in range(5, 13):
        tiles = pq.read_table(
            latest_output_path(tmp_path, "tile_pyramid") / f"tiles/zoom={zoom}"
        )
        assert sum(tiles["schools"].to_pylist()) == mapped_count


def test_csv_export_fully_replaces_previous_export(
    spark, sample_dir, odd_dir, tmp_path
):
    maps.export_result_csv(spark, sample_dir, str(tmp_path))
    second_export = maps.export_result_csv(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        second_export, run_sql(odd_dir, load_sql_definition("export_result_csv"))
    )
    assert (
        len(read_csv_rows(latest_output_path(tmp_path, "result_csv")))
        == second_export.count()
    )
