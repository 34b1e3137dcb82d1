"""Parse raw statistics exports: five lines of preamble, a header, then semicolon-separated data.

Column order and count vary between files, so each data line is joined to its own file's header. No file has to be
collected into a single task, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.delimited import split_raw_fields, unquoted
from meritatlas.functions.numbers import parse_figure
from meritatlas.functions.owners import UNKNOWN
from meritatlas.functions.text import empty_to_null
from meritatlas.operators.frames import with_column_once
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize

HEADER_LINE = 6
HEADER_SCHEMA = "file_name string, header string"

# Maps each column to its header name in the exports.
HEADER_NAMES = {
    "school_id": "Skol-enhetskod",
    "school_name": "Skola",
    "municipality": "Skolkommun",
    "owner_type": "Typ av huvudman",
    "owner_name": "Huvudman",
    "pupils_raw": "Antal elever",
    "passed_raw": "Andel godkända (%)",
    "eligible_raw": "Andel behöriga (%)",
    "merit_raw": "Genomsnittligt meritvärde (17 ämnen)",
}
REQUIRED_COLUMNS = ("school_id", "school_name", "municipality", "merit_raw")

LINE_COLUMNS = ("file_name", "line_no", "school_year", "published_at")
RESULT_COLUMNS = (
    *LINE_COLUMNS,
    "school_id",
    "school_name",
    "municipality",
    "owner_type",
    "merit_value",
)
FILE_YEAR_PATTERN = r"(?<!\d)(?:19|20)\d\d(?!\d)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory into numbered lines with the ``stat_lines`` schema.

    The school year is the first year in the file name, and the release time is the file's modification time. File
    splits are read in parallel, and their line numbers are offset by the line counts of the preceding splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time").alias("published_at"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("serial").alias("last"), F.count("*").alias("lines")
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = split_stats.select(
        "file_name",
        "split",
        (cumulative_line_count - F.col("last")).alias("shift"),
        F.regexp_extract("file_name", FILE_YEAR_PATTERN, 0)
        .try_cast("int")
        .alias("school_year"),
    )
    numbered_lines = lookup_join(
        lines, split_offsets, ["file_name", "split"]
    ).withColumn("line_no", F.col("serial") + F.col("shift"))
    return numbered_lines.select(*LINE_COLUMNS, "line")


def headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` line of each file that has one."""
    return lines.filter(F.col("line_no") == HEADER_LINE).select(
        "file_name", F.col("line").alias("header")
    )


def is_data_line() -> Column:
    """Return a predicate that matches non-empty lines after the header."""
    return (F.col("line_no") > HEADER_LINE) & (F.col("line") != "")


def validate_lines(
    lines: DataFrame, file_headers: DataFrame | None = None
) -> DataFrame:
    """Parse and validate each line, adding its fields, ``merit_value``, ``verdict`` and ``outcome``.

    ``verdict`` is the file-level status: ``ok``, ``missing_column`` or ``no_header``. ``outcome`` is the line-level
    status, set only for data lines in ``ok`` files: the first of ``too_long``, ``no_id``, ``no_merit`` and
    ``accepted`` that applies. Headers are extracted from ``lines`` unless ``file_headers`` is provided.
    """
    layouts = materialize(
        _parse_headers(headers(lines) if file_headers is None else file_headers)
    )
    lines_with_layout = skew_aware_lookup_join(lines, layouts, ["file_name"]).fillna(
        {"verdict": "no_header"}
    )
    is_parseable = is_data_line() & (F.col("verdict") == "ok")
    tokenized_lines = with_column_once(
        lines_with_layout,
        "fields",
        F.when(is_parseable, split_raw_fields(F.col("line"))),
    )
    fields = {
        name: empty_to_null(unquoted(F.get("fields", F.col("places")[name])))
        for name in HEADER_NAMES
    }
    fields["owner_type"] = F.when(
        F.col("places.owner_type").isNull(), UNKNOWN
    ).otherwise(fields["owner_type"])
    outcome = (
        F.when(F.col("fields").isNull(), None)
        .when(F.size("fields") > F.col("width"), "too_long")
        .when(F.col("school_id").isNull(), "no_id")
        .when(F.col("merit_value").isNull(), "no_merit")
        .otherwise("accepted")
    )
    parsed_lines = with_column_once(
        tokenized_lines.withColumns(fields),
        "merit_value",
        parse_figure(F.col("merit_raw")),
    )
    return parsed_lines.withColumn("outcome", outcome).drop("width", "places", "fields")


def get_accepted_results(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed results."""
    return validated_lines.filter(F.col("outcome") == "accepted").select(
        *RESULT_COLUMNS
    )


def get_results_and_rejects(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed results, along with the rejected lines, which keep their raw ``line``.

    The ``outcome`` column distinguishes them. Every line of a rejected file is rejected, with the file's ``verdict``
    as its ``outcome``.
    """
    outcome = F.when(F.col("verdict") != "ok", F.col("verdict")).otherwise(
        F.col("outcome")
    )
    output_lines = validated_lines.filter(
        is_data_line() | (F.col("verdict") != "ok")
    ).withColumn("outcome", outcome)
    raw_line = F.when(F.col("outcome") != "accepted", F.col("line"))
    return output_lines.select(*RESULT_COLUMNS, raw_line.alias("line"), "outcome")


def read_school_results(spark: SparkSession, path: str) -> DataFrame:
    """Read an export file or directory into a DataFrame with the ``school_results`` schema.

    Raises ``ValueError`` if a file has no valid header. A line with too many fields becomes a row of null values,
    so that it is counted as loaded and dropped downstream.
    """
    validated_lines = validate_lines(read_lines(spark, path))
    invalid_file = (
        validated_lines.filter((F.col("line_no") == 1) & (F.col("verdict") != "ok"))
        .select("file_name")
        .first()
    )
    if invalid_file:
        required_headers = ", ".join(HEADER_NAMES[name] for name in REQUIRED_COLUMNS)
        raise ValueError(
            f"Line {HEADER_LINE} of {invalid_file.file_name} must name the columns {required_headers}"
        )
    rows = validated_lines.filter(is_data_line()).select(
        "file_name",
        "line_no",
        *(
            F.when(F.col("outcome") != "too_long", F.col(name)).alias(name)
            for name in HEADER_NAMES
        ),
    )
    return with_rank(rows, ["file_name", "line_no"], "row_id").select(
        "row_id", *HEADER_NAMES
    )


def _parse_headers(file_headers: DataFrame) -> DataFrame:
    """Return each header's column count (``width``), ``verdict`` and zero-based known column indexes (``places``)."""
    tokenized_headers = file_headers.select(
        "file_name",
        F.transform(split_raw_fields(F.col("header")), unquoted).alias("names"),
    )
    column_indexes = (
        (F.nullifzero(F.array_position("names", header_name)) - 1)
        .cast("int")
        .alias(name)
        for name, header_name in HEADER_NAMES.items()
    )
    missing_columns = F.array_except(
        F.lit([HEADER_NAMES[name] for name in REQUIRED_COLUMNS]), "names"
    )
    return tokenized_headers.select(
        "file_name",
        F.size("names").alias("width"),
        F.struct(*column_indexes).alias("places"),
        F.when(F.size(missing_columns) == 0, "ok")
        .otherwise("missing_column")
        .alias("verdict"),
    )
