"""Build one result per school and year from yearly exports and late-arriving corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meritatlas.operators.keyed import get_latest_per_key
from meritatlas.operators.ordering import with_group_rank
from meritatlas.sources.statistics_files import get_accepted_results, validate_lines

SCHOOL_YEAR_KEYS = ("school_year", "school_id")
RELEASE_ORDER = ("published_at", "file_name", "line_no")
RESULT_SCHEMA = (
    "school_year int, school_id string, school_name string, municipality string, owner_type string, "
    "merit_value double, file_name string, published_at timestamp, line_no bigint"
)
YEARLY_COLUMNS = (
    *SCHOOL_YEAR_KEYS,
    "school_name",
    "municipality",
    "owner_type",
    "merit_value",
    "file_name",
)
# The ledger is a bitmap of processed lines: one row per block of 64 line numbers in a release, one bit per line.
LEDGER_SCHEMA = "file_name string, published_at timestamp, block bigint, bits bigint"

_BLOCK_KEYS = ["file_name", "published_at", "block"]


def newest_results(results: DataFrame, *totals: Column) -> DataFrame:
    """Return the most recently published row, with all its columns, for each school and year."""
    return get_latest_per_key(
        results, ["school_id", "school_year"], RELEASE_ORDER, *totals
    )


def build_yearly_results(lines: DataFrame) -> DataFrame:
    """Validate raw lines and apply ``newest_results``. A rejected line never replaces an earlier result."""
    return newest_results(get_accepted_results(validate_lines(lines))).select(
        *YEARLY_COLUMNS
    )


def add_to_ledger(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ledger with the given lines marked as processed."""
    new_entries = lines.selectExpr(
        "file_name",
        "published_at",
        "line_no >> 6 AS block",
        "1L << (line_no & 63) AS bits",
    )
    return (
        ledger.unionByName(new_entries)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.bit_or("bits").alias("bits"))
    )


def filter_unprocessed_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the lines not yet recorded in the ledger."""
    joined = lines.withColumn("block", F.expr("line_no >> 6")).join(
        ledger, _BLOCK_KEYS, "left"
    )
    return joined.filter("bits IS NULL OR getbit(bits, line_no & 63) = 0").select(
        *lines.columns
    )


def with_yearly_rank(results: DataFrame, *totals: Column) -> DataFrame:
    """Add ``merit_rank`` within each school year, and any aggregates over that year's rows."""
    sort_keys = [F.col("merit_value").desc(), "school_id"]
    return with_group_rank(results, ["school_year"], sort_keys, "merit_rank", *totals)


def school_history_window() -> WindowSpec:
    """Return a per-school window ordered by year. With one row per year, every partition stays small."""
    return Window.partitionBy("school_id").orderBy("school_year")


def adjacent_year_value(value: Column | str, offset: int) -> Column:
    """Return the school's value in the previous (``offset`` -1) or next (1) year, or null if that year is missing."""
    years_apart = F.lead("school_year", offset).over(school_history_window()).cast(
        "long"
    ) - F.col("school_year")
    return F.when(
        years_apart == offset, F.lead(value, offset).over(school_history_window())
    )
