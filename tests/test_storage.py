"""Storage tests: idempotent reruns, failure recovery, and parity between file and table inputs."""

import json
import os
import random
import threading
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meritatlas import scratch
from meritatlas.definitions import load_sql_definition
from meritatlas.plans import caches, map_runs, pages, yearly
from meritatlas.scratch import materialize, get_shared_folder
from meritatlas.sources import versions
from meritatlas.sources.cache_files import ADDRESSES, write_cache_files
from meritatlas.sources.result_files import parquet_writer
from meritatlas.sources.statistics_files import (
    HEADER_NAMES,
    REQUIRED_COLUMNS,
    read_lines,
)
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import with_points
from tests.conftest import configured
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    read_json_lines,
    list_part_files,
    latest_output_path,
    collect_rows,
    run_sql,
    write_schools,
    write_tables,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_metrics_fall_back_to_table_scan_on_observation_timeout(spark, monkeypatch):
    df = spark.range(10)
    metrics = [F.count("*").alias("rows"), F.max("id").alias("last")]
    assert scratch.materialize_with_metrics(df, *metrics)[1].asDict() == {
        "rows": 10,
        "last": 9,
    }
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_S", 0.01)
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: threading.Event().wait())
    )
    assert scratch.materialize_with_metrics(df, *metrics)[1].asDict() == {
        "rows": 10,
        "last": 9,
    }


def test_failed_save_preserves_previous_cache(spark, empty_dir, tmp_path):
    cache = Workspace(spark, empty_dir, str(tmp_path)).address_cache
    entries_df = spark.range(8).select(
        F.col("id").cast("string").alias("school_id"), F.lit("old").alias("address")
    )
    cache.save(entries_df)
    with pytest.raises(Exception, match="stopped"):
        cache.save(
            entries_df.withColumn(
                "address", F.expr("if(school_id = '7', raise_error('stopped'), 'half')")
            )
        )
    assert_same_rows(cache.read(), entries_df)
    cache.save(entries_df.withColumn("address", F.lit("new")))
    assert {row.address for row in cache.read().collect()} == {"new"}


def create_address_df(spark, school_id):
    return spark.range(1).select(
        F.lit(school_id).alias("school_id"), F.lit("Gatan 1").alias("address")
    )


def test_cache_extend_compacts_only_appended_entries_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MOST_PIECES", 4)
    data_dir = write_tables(tmp_path / "data", address_cache=[{"school_id": "given"}])
    written_ids = []
    for school_id in "abcd":
        Workspace(spark, data_dir, str(tmp_path)).address_cache.extend(
            create_address_df(spark, school_id)
        )
        files = list_part_files(latest_output_path(tmp_path, "address_cache"))
        written_ids.append(
            "".join(
                sorted(
                    row["school_id"]
                    for file in files
                    for row in collect_rows(pq.read_table(file))
                )
            )
        )
    assert written_ids == ["a", "b", "c", "abcd"]
    saved_df = Workspace(
        spark, str(tmp_path / "no data"), str(tmp_path)
    ).address_cache.read()
    assert index_by_key(saved_df, "school_id").keys() == {"given", *"abcd"}


def test_concurrent_writers_do_not_duplicate_cache_key(spark, empty_dir, tmp_path):
    def open_cache():
        return Workspace(spark, empty_dir, str(tmp_path)).address_cache

    open_cache().save(create_address_df(spark, "old"))
    writers = [open_cache(), open_cache()]
    assert [writer.read().count() for writer in writers] == [1, 1]
    for writer in writers:
        writer.extend(create_address_df(spark, "new"))
    assert index_by_key(open_cache().read(), "school_id").keys() == {"old", "new"}


def test_publish_is_atomic(spark, empty_dir, tmp_path):
    workspace = Workspace(spark, empty_dir, str(tmp_path))
    first_version = workspace.publish("map", rows=parquet_writer(spark.range(1)))
    with pytest.raises(ZeroDivisionError):
        workspace.publish(
            "map", rows=parquet_writer(spark.range(2)), legend=lambda path: 1 / 0
        )
    assert workspace.output("map").current().endswith(first_version)


def test_cache_refresh_is_idempotent(spark, odd_dir, tmp_path):
    for refresh in (caches.refresh_address_cache, caches.refresh_coord_cache):
        first_df, second_df = (refresh(spark, odd_dir, str(tmp_path)) for _ in range(2))
        assert first_df.filter("is_new").count() > 0
        assert_same_rows(second_df, first_df.withColumn("is_new", F.lit(False)))
    assert pages.page_fetch_worklist(spark, odd_dir, str(tmp_path)).isEmpty()


def test_cache_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        caches.upsert_caches(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        second_df, first_df.replace(["inserted", "updated"], "unchanged", "action")
    )


def test_cache_pruning_is_idempotent_and_preserves_map(spark, odd_dir, tmp_path):
    assert caches.prune_unused_cache_entries(spark, odd_dir, str(tmp_path)).count() > 0
    assert caches.prune_unused_cache_entries(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_same_rows(
        map_runs.cache_only_run(spark, odd_dir, str(tmp_path)),
        run_sql(odd_dir, load_sql_definition("cache_only_run")),
    )


def test_geocode_retry_stores_only_recovered_points(spark, odd_dir, tmp_path):
    retried_rows = collect_rows(
        caches.retry_failed_geocodes(spark, odd_dir, str(tmp_path)).drop(
            "provider", "match_level"
        )
    )
    expected = index_by_key(
        run_sql(odd_dir, load_sql_definition("cached_points")), "cache_key"
    ) | {row["cache_key"]: row for row in retried_rows}
    assert (
        index_by_key(
            with_points(Workspace(spark, odd_dir, str(tmp_path)).coord_cache.read()),
            "cache_key",
        )
        == expected
    )


def test_cache_import_reports_rejected_files(spark, odd_dir, tmp_path):
    caches.import_coord_cache_files(spark, odd_dir, str(tmp_path))
    audit = collect_rows(run_sql(odd_dir, load_sql_definition("cache_file_audit")))
    assert {
        row["file_id"]: row["verdict"]
        for row in read_json_lines(
            latest_output_path(tmp_path, "coord_import") / "rejected_files"
        )
    } == {
        row["file_id"]: row["verdict"]
        for row in audit
        if row["kind"] == "coord" and row["verdict"] != "ok"
    }


def test_corrupt_cache_file_validation_matches_python_json_parser(spark, tmp_path):
    def count_entries(kind, body):
        def is_valid_value(value):
            if kind == "address" or type(value) is not list:
                return value is None or kind == "address" and type(value) is str
            return all(
                number is None or type(number) in (int, float) for number in value
            )

        try:
            pairs = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            return None
        return (
            len(pairs)
            if type(pairs) is tuple and all(is_valid_value(value) for _, value in pairs)
            else None
        )

    # Generate synthetic corruption by randomly mutating valid JSON.
    valid_bodies = {
        "address": '{"1": "Gata \\u00f6 \\"1\\"\\n", "1": null,\n "2": ""}',
        "coord": '{"a|b": [59.25, -1.8e+1], "c": null, "d": [], "e": [0, NaN, null]}',
    }
    rng, files = random.Random(0), []
    for file_id, (kind, body) in enumerate(
        rng.choices(list(valid_bodies.items()), k=4_000)
    ):
        for offset in rng.choices(range(len(body)), k=rng.randrange(3)):
            body = (
                body[:offset]
                + rng.choice([*'"\\,:[]{}.-+e0u \n\x0cå', ""])
                + body[offset + rng.randrange(2) :]
            )
        files.append(
            {
                "file_id": file_id,
                "kind": kind,
                "saved_at": timestamp_at(0),
                "body": body,
            }
        )
    audit = index_by_key(
        caches.cache_file_audit(spark, write_tables(tmp_path, cache_files=files)),
        "file_id",
    )
    assert [
        file
        for file in files
        if audit[file["file_id"]]["entries"]
        != count_entries(file["kind"], file["body"])
    ] == []


def test_malformed_value_does_not_overwrite_valid_entry(spark, tmp_path):
    bodies = [
        ("coord", '{"g":[1.0,2.0],"h":[59.,18.0]}'),
        ("coord", '{"h":[59.1,abc]}'),
        ("coord", '{"h":"59"}'),
    ]
    bodies += [("address", '{"h":"b\\u00"}'), ("Address", "{}")]
    files = [
        {"file_id": n, "kind": kind, "saved_at": timestamp_at(0), "body": body}
        for n, (kind, body) in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path,
        cache_files=files,
        coord_cache=[{"cache_key": "h", "coords": [60.0, 15.0]}],
    )
    assert caches.upsert_caches(spark, data_dir, data_dir).collect() == [
        ("coord", "h", None, 60.0, 15.0, "kept")
    ]
    rejected_files = read_json_lines(
        latest_output_path(tmp_path, "cache_import") / "rejected_files"
    )
    assert [file["verdict"] for file in rejected_files] == [
        *["not_a_json_object"] * 4,
        "unknown_kind",
    ]


@pytest.mark.parametrize(
    ("tables", "entries_per_file"),
    [("odd_dir", 1_000), ("odd_dir", 1), ("empty_dir", 10)],
)
def test_each_exported_cache_file_is_single_plain_json_object(
    spark, request, tmp_path, tables, entries_per_file
):
    cache_df = Workspace(spark, request.getfixturevalue(tables)).address_cache.read()
    write_cache_files(cache_df, str(tmp_path / "out"), ADDRESSES, entries_per_file)
    texts = [file.read_text("utf-8") for file in list_part_files(tmp_path)]
    assert texts and not any("\\u" in text for text in texts)
    assert sorted(
        entry for text in texts for entry in json.loads(text).items()
    ) == sorted(cache_df.collect())


def test_cache_export_preserves_very_long_address(spark, tmp_path):
    data_dir = write_schools(
        tmp_path, [{"address": 'Torget "1": {a}, ' * 6_000, "point": (60.0, 15.0)}]
    )
    assert_same_rows(
        caches.export_cache_files(spark, data_dir),
        run_sql(data_dir, load_sql_definition("export_cache_files")),
    )


def test_upsert_imports_single_node_json_caches(spark, tmp_path):
    (tmp_path / "addresses.json").write_text(
        json.dumps({"123.0": "Ö-vägen 1", "124": None}, indent=2)
    )
    (tmp_path / "coords.json").write_text(
        json.dumps({"Ö-vägen 1|Lund": [55.7, 13.2], "None|Lund": None}, indent=2)
    )
    school = {
        "row_id": 1,
        "school_id": "00000123",
        "municipality": "Lund",
        "merit_raw": "250,5",
    }
    workspace_dirs = write_tables(tmp_path / "data", school_results=[school]), str(
        tmp_path / "work"
    )
    assert (
        caches.upsert_caches(
            spark, *workspace_dirs, address_files=str(tmp_path / "addresses.json")
        ).count()
        == 2
    )
    assert (
        caches.upsert_caches(
            spark, *workspace_dirs, coord_files=str(tmp_path / "coords.json")
        ).count()
        == 4
    )
    geocoded_df = map_runs.cache_only_run(spark, *workspace_dirs).select(
        "address", "latitude", "longitude"
    )
    assert geocoded_df.collect() == [("Ö-vägen 1", 55.7, 13.2)]


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    files = {
        "uttag 2021+å%.csv": [f"rad {n};ö" * (n % 3) for n in range(3_000)],
        "late_2022.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), "utf-8", newline="")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = (
            read_lines(spark, str(tmp_path))
            .select("file_name", "line_no", "school_year", "line")
            .collect()
        )
    assert sorted(actual) == sorted(
        (name, n, year, line)
        for (name, lines), year in zip(files.items(), (2021, 2022))
        for n, line in enumerate(lines, 1)
    )


def test_export_directory_ingestion_matches_table_ingestion(
    spark, sample_dir, tmp_path
):
    files_sql = "SELECT file_name, published_at, list(line ORDER BY line_no) AS lines FROM stat_lines GROUP BY ALL"
    for name, published_at, lines in (
        row.values() for row in collect_rows(run_sql(sample_dir, files_sql))
    ):
        (tmp_path / name).write_text("\n".join(lines) + "\n", "utf-8")
        os.utime(tmp_path / name, (published_at.timestamp(),) * 2)
    actual_df = yearly.ingest_statistics_files(spark, sample_dir, exports=str(tmp_path))
    assert_same_rows(
        actual_df, run_sql(sample_dir, load_sql_definition("ingest_statistics_files"))
    )


def test_rejected_lines_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    yearly.ingest_statistics_files(spark, odd_dir, str(tmp_path))
    rejected_lines = pq.read_table(
        latest_output_path(tmp_path, "ingested") / "lines",
        filters=[("outcome", "!=", "accepted")],
    )
    quarantine = rejected_lines.select(
        ["file_name", "line_no", "line", "outcome"]
    ).rename_columns({"outcome": "reason"})
    expected_sql = (
        "SELECT file_name, line_no, line, if(verdict = 'ok', outcome, verdict) AS reason "
        f"FROM ({load_sql_definition('export_lines')}) WHERE reason <> 'accepted'"
    )
    assert_same_rows(quarantine, run_sql(odd_dir, expected_sql))
    assert set(quarantine["reason"].to_pylist()) == {
        "no_header",
        "missing_column",
        "too_long",
        "no_id",
        "no_merit",
    }


def test_yearly_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines = collect_rows(run_sql(odd_dir, "SELECT * FROM stat_lines"))
    file_names = sorted({line["file_name"] for line in lines}, reverse=True)
    for batch_id, batch_files in enumerate(
        [file_names[:6], file_names[4:], file_names]
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            stat_lines=[line for line in lines if line["file_name"] in batch_files],
        )
        merged_df = yearly.merge_yearly_results(spark, data_dir, str(tmp_path / "work"))
        if batch_id:
            assert_same_rows(
                merged_df, run_sql(odd_dir, load_sql_definition("merge_yearly_results"))
            )


def test_yearly_merge_is_independent_of_line_batching(spark, odd_dir, tmp_path):
    lines = collect_rows(
        run_sql(odd_dir, "SELECT * FROM stat_lines ORDER BY file_name, line_no")
    )
    random.Random(0).shuffle(lines)
    for batch_id in range(3):
        data_dir = write_tables(
            tmp_path / str(batch_id), stat_lines=lines[:30] + lines[30 + batch_id :: 3]
        )
        merged_df = yearly.merge_yearly_results(spark, data_dir, str(tmp_path / "work"))
    assert_same_rows(
        merged_df, run_sql(odd_dir, load_sql_definition("merge_yearly_results"))
    )


def test_yearly_merge_ingests_export_republished_with_same_name(spark, tmp_path):
    export_path = tmp_path / "2024.csv"
    header = ";".join(HEADER_NAMES[name] for name in REQUIRED_COLUMNS)
    for published_at, lines in (
        (1_000, "a;;;200"),
        (2_000, "a;;;250\nb;;;100"),
        (2_000, "a;;;250\nb;;;100"),
    ):
        export_path.write_text("\n" * 5 + f"{header}\n{lines}", "utf-8")
        os.utime(export_path, (published_at, published_at))
        merged_df = yearly.merge_yearly_results(
            spark, str(tmp_path), str(tmp_path / "work"), str(export_path)
        )
    assert sorted(
        merged_df.select("school_id", "merit_value", "versions").collect()
    ) == [("a", 250, 2), ("b", 100, 1)]


def test_map_files_are_partitioned_by_school_year(spark, odd_dir, tmp_path):
    yearly_counts = (
        yearly.yearly_maps_from_files(spark, odd_dir, str(tmp_path))
        .groupBy("school_year")
        .count()
        .collect()
    )
    output_dir = latest_output_path(tmp_path, "yearly_maps")
    assert len(yearly_counts) > 1
    for year, school_count in yearly_counts:
        assert list_part_files(output_dir / f"schools/school_year={year}")
        assert (
            sum(
                band["schools"]
                for band in read_json_lines(output_dir / f"legend/school_year={year}")
            )
            == school_count
        )
        labels = [
            feature["properties"]["label"]
            for feature in read_json_lines(
                output_dir / f"ranked_layer/school_year={year}"
            )
        ]
        assert sorted(map(int, labels)) == list(range(1, school_count + 1))
