"""Helpers shared by the tests: writing small tables, running the SQL definitions and comparing rows."""

import glob
import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
REAL = pa.float64()
INSTANT = pa.timestamp("us", "UTC")
MATCH_TYPE = pa.struct(
    {"geometry": pa.struct({"location": pa.struct({"lat": REAL, "lng": REAL})})}
)
RESULT_TEXT_COLUMNS = "school_id school_name municipality owner_type owner_name pupils_raw passed_raw eligible_raw merit_raw"
TABLE_COLUMNS = {
    "school_results": {
        "row_id": LONG,
        **dict.fromkeys(RESULT_TEXT_COLUMNS.split(), TEXT),
    },
    "stat_lines": {
        "file_name": TEXT,
        "line_no": LONG,
        "school_year": INT,
        "published_at": INSTANT,
        "line": TEXT,
    },
    "school_pages": {
        "fetch_id": LONG,
        "url": TEXT,
        "fetched_at": INSTANT,
        "worker_id": LONG,
        "status": INT,
        "elapsed_ms": INT,
        "redirect_url": TEXT,
        "html": TEXT,
    },
    "geocoder_calls": {
        "call_id": LONG,
        "provider": TEXT,
        "query_text": TEXT,
        "requested_at": INSTANT,
        "worker_id": LONG,
        "status": TEXT,
        "elapsed_ms": INT,
        "results": pa.list_(MATCH_TYPE),
        "place": pa.struct({"latitude": REAL, "longitude": REAL}),
    },
    "address_cache": {"school_id": TEXT, "address": TEXT},
    "coord_cache": {"cache_key": TEXT, "coords": pa.list_(REAL)},
    "cache_files": {"file_id": LONG, "kind": TEXT, "saved_at": INSTANT, "body": TEXT},
    "municipalities": {
        "municipality": TEXT,
        "county": TEXT,
        "centre_lat": REAL,
        "centre_lon": REAL,
    },
}


def timestamp_at(seconds):
    return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def write_tables(data_dir, files=1, **tables):
    """Append rows, given as dicts, to the named Parquet tables in ``data_dir``; missing values are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            part_path = table_dir / f"part-{len(os.listdir(table_dir)):04d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows[part::files], pa.schema(TABLE_COLUMNS[name])),
                part_path,
            )
    return str(data_dir)


def write_schools(data_dir, schools):
    """Write the school results, address cache and coordinate cache from dicts with a ``point`` and any result columns."""
    results, addresses, coords = [], {}, {}
    for row_id, school in enumerate(schools, start=1):
        row = {
            "row_id": row_id,
            "school_id": f"{row_id:08d}",
            "municipality": "Ort",
            "merit_raw": "200",
            **school,
        }
        address = addresses.setdefault(
            row["school_id"], row.get("address", f"Gatan {row_id}")
        )
        coords[
            f"{address}|{'nan' if row['municipality'] is None else row['municipality']}"
        ] = list(row["point"])
        results.append(row)
    return write_tables(
        data_dir,
        files=2,
        school_results=results,
        address_cache=[
            {"school_id": key, "address": value} for key, value in addresses.items()
        ],
        coord_cache=[
            {"cache_key": key, "coords": value} for key, value in coords.items()
        ],
    )


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                file_pattern = (
                    os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                )
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_rows(table):
    """Return the rows of a DataFrame or an Arrow table as dicts."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def index_by_key(table, key):
    rows = collect_rows(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that column names, column order and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    def sort_key(row):
        values = list(row.values())
        string_values = [
            str(value.timestamp() if isinstance(value, datetime) else value)
            for value in values
        ]
        return [
            text
            for text, value in zip(string_values, values)
            if not isinstance(value, float)
        ], string_values

    for actual_row, expected_row in zip(
        sorted(collect_rows(actual), key=sort_key),
        sorted(collect_rows(expected), key=sort_key),
    ):
        for name, value in expected_row.items():
            both_floats = isinstance(value, float) and isinstance(
                actual_row[name], float
            )
            is_equal = (
                math.isclose(actual_row[name], value, rel_tol=1e-12, abs_tol=1e-9)
                if both_floats
                else actual_row[name] == value
            )
            assert is_equal, f"{name} differs:\n{actual_row}\n{expected_row}"


@contextmanager
def logged_events(spark, kind):
    """Yield a list that is populated on exit with the Spark events of type ``kind`` logged during the block."""
    (log_path,), events = (
        Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob("local-*"),
        [],
    )
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    with log_path.open("rb") as log_file:
        flush(120_000)
        log_file.seek(0, os.SEEK_END)
        yield events
        flush(120_000)
        events += (
            json.loads(line)
            for line in log_file
            if kind.encode() in line[:100] and line.endswith(b"\n")
        )


@contextmanager
def losing_shuffles(spark):
    """Simulate worker loss, invalidating all shuffle output, whenever a new shuffle registers its first map output.

    Asserts on exit that Spark retried at least one stage.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    output_tracker = jvm_context.env().mapOutputTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def watch_shuffles(last_shuffle_id):
        while not stop_event.wait(0.01):
            for shuffle_id in range(last_shuffle_id + 1, last_shuffle_id + 12):
                if output_tracker.getNumAvailableOutputs(shuffle_id):
                    jvm_context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )
                    last_shuffle_id = shuffle_id

    watcher = Thread(target=watch_shuffles, args=[jvm_context.newShuffleId()])
    watcher.start()
    try:
        with logged_events(spark, "TaskEnd") as tasks:
            yield
    finally:
        stop_event.set()
        watcher.join()
    assert any(task["Stage Attempt ID"] for task in tasks)


def get_task_metrics(tasks, group, name):
    return [
        task["Task Metrics"][group][name] for task in tasks if "Task Metrics" in task
    ]


def count_rows_read(tasks):
    return sum(get_task_metrics(tasks, "Input Metrics", "Records Read"))


def latest_output_path(work_dir, name):
    """Return the directory of the latest complete version of an output."""
    return Path(sorted(glob.glob(f"{work_dir}/{name}/v*/_COMPLETE"))[-1]).parent


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in list_part_files(directory)
        for line in file.read_text("utf-8").split("\n")
        if line
    ]


def pairwise_distances_m(points, other_points):
    """Return the matrix of unrounded haversine distances, in metres, from ``points`` to ``other_points``."""
    (lat, lon), (other_lat, other_lon) = (
        np.radians(np.reshape(p, (-1, 2))).T for p in (points, other_points)
    )
    lon_term = (
        np.cos(lat[:, None])
        * np.cos(other_lat)
        * np.sin((lon[:, None] - other_lon) / 2) ** 2
    )
    haversine = np.sin((lat[:, None] - other_lat) / 2) ** 2 + lon_term
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def rounded_distances_m(points, other_points):
    return np.floor(pairwise_distances_m(points, other_points) + 0.5).astype(int)
