"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "school_results": (
        "row_id bigint, school_id string, school_name string, municipality string, owner_type string, "
        "owner_name string, pupils_raw string, passed_raw string, eligible_raw string, merit_raw string"
    ),
    "stat_lines": "file_name string, line_no bigint, school_year int, published_at timestamp, line string",
    "school_pages": (
        "fetch_id bigint, url string, fetched_at timestamp, worker_id bigint, status int, elapsed_ms int, "
        "redirect_url string, html string"
    ),
    "geocoder_calls": (
        "call_id bigint, provider string, query_text string, requested_at timestamp, worker_id bigint, "
        "status string, elapsed_ms int, "
        "results array<struct<geometry: struct<location: struct<lat: double, lng: double>>>>, "
        "place struct<latitude: double, longitude: double>"
    ),
    "address_cache": "school_id string, address string",
    "coord_cache": "cache_key string, coords array<double>",
    "cache_files": "file_id bigint, kind string, saved_at timestamp, body string",
    "municipalities": "municipality string, county string, centre_lat double, centre_lon double",
}
# Landing tables written by the live jobs, and the columns that order their rows chronologically.
LANDING_TABLES = ("school_pages", "geocoder_calls")
FETCH_ORDER = ("fetched_at", "fetch_id")
CALL_ORDER = ("requested_at", "call_id")

# Schemas for a stored gazetteer: its geocoder responses and the call log files it was built from.
ANSWER_SCHEMA = "provider string, query_text string, latitude double, longitude double, call_id bigint, requested_at timestamp"
FILE_SCHEMA = "path string, length bigint, written_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def source_file_metadata() -> Column:
    """Return each row's source file metadata as a ``file`` struct matching ``FILE_SCHEMA``."""
    metadata = F.struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return metadata.cast(StructType.fromDDL(FILE_SCHEMA)).alias("file")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
