"""Output formats for published results. Each ``*_writer`` function returns a writer for ``Workspace.publish``."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meritatlas.sources import filesystem
from meritatlas.sources.versions import Writer

log = logging.getLogger(__name__)

# Use RFC 4180 quoting instead of Spark's backslash escapes, and disable trimming, so that text round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parquet_writer(df: DataFrame, by: Sequence[str] = ()) -> Writer:
    """Return a writer for a Parquet table partitioned by the columns in ``by``."""
    return lambda path: df.write.partitionBy(*by).parquet(path)


def csv_writer(df: DataFrame, by: Sequence[str] = ()) -> Writer:
    """Return a writer for UTF-8 CSV files with headers. Sort order is preserved when files are read in name order."""
    return lambda path: df.write.partitionBy(*by).options(**CSV_OPTIONS).csv(path)


def json_writer(df: DataFrame, by: Sequence[str] = ()) -> Writer:
    """Return a JSON Lines writer that keeps null fields."""
    return (
        lambda path: df.write.partitionBy(*by)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def text_writer(df: DataFrame, text_column: str, by: Sequence[str] = ()) -> Writer:
    """Return a writer that outputs ``text_column`` as plain text, one row per line."""
    return lambda path: df.select(*by, text_column).write.partitionBy(*by).text(path)


def report_writer(title: str, *figures: DataFrame) -> Writer:
    """Return a writer that logs the metrics from single-row DataFrames and saves them as one JSON file."""
    return lambda path: write_report(
        figures[0].sparkSession, path, log_report(title, *figures)
    )


def write_report(spark: SparkSession, path: str, report: dict[str, object]) -> None:
    """Write ``report`` to ``<path>.json``."""
    filesystem.write_text(spark, f"{path}.json", json.dumps(report, indent=2) + "\n")


def log_report(title: str, *figures: DataFrame) -> dict[str, object]:
    """Log the metrics from single-row DataFrames and return them as a dict."""
    report = {
        name: value for df in figures for name, value in df.first().asDict().items()
    }
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in report.items())
    )
    return report


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``csv_writer``, failing on a header mismatch or a malformed row."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
