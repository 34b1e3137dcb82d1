"""Clean the school statistics, rank the schools and assign their colors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.colors import (
    band_color,
    equal_width_band,
    min_max_normalize,
    tier_color,
)
from meritatlas.functions.numbers import parse_figure
from meritatlas.functions.text import is_non_empty
from meritatlas.operators.frames import materialize_with_totals, with_column_once
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize

SCHOOL_COLUMNS = (
    "row_id",
    "school_id",
    "school_name",
    "municipality",
    "owner_type",
    "merit_value",
)
RANK_COLUMNS = ("row_id", "school_id", "merit_value")

# Default number of schools in a top-N list.
DEFAULT_TOP_N = 100
# Largest top-N list that a single task may merge; larger lists are filtered from a distributed ranking.
MERGED_LIST_LIMIT = 10_000


def rank_order() -> list[Column]:
    """Return sort keys: highest merit first, then school id and row id. All ascend, so they also work in a struct."""
    return [-F.col("merit_value"), F.col("school_id"), F.col("row_id")]


def merit_range() -> list[Column]:
    """Return the ``min_merit`` and ``max_merit`` aggregates."""
    return [
        F.min("merit_value").alias("min_merit"),
        F.max("merit_value").alias("max_merit"),
    ]


def get_listed_schools(results: DataFrame) -> DataFrame:
    """Keep rows with a school id and add ``merit_value``, which is null if the merit is not numeric."""
    listed = results.filter(is_non_empty(F.col("school_id")))
    return with_column_once(listed, "merit_value", parse_figure(F.col("merit_raw")))


def get_valid_schools(results: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return rows with a school id and a numeric merit. Schools are not deduplicated."""
    return (
        get_listed_schools(results)
        .filter(F.col("merit_value").isNotNull())
        .select(*SCHOOL_COLUMNS, *extra_columns)
    )


def count_rows_per_school(schools: DataFrame, *extra_columns: str) -> DataFrame:
    """Count ``rows`` per school, municipality and any extra columns.

    Jobs that only need counts join on this aggregate, so a heavily duplicated school is looked up once.
    """
    return schools.groupBy("school_id", "municipality", *extra_columns).agg(
        F.count("*").alias("rows")
    )


def compute_cleaning_metrics(results: DataFrame) -> DataFrame:
    """Return one row with the counts of loaded, dropped (by reason) and valid rows, and the range of valid merits."""
    has_id = is_non_empty(F.col("school_id"))
    parsed = results.select(
        has_id.alias("has_id"),
        F.when(has_id, parse_figure(F.col("merit_raw"))).alias("merit_value"),
    )
    return parsed.agg(
        F.count("*").alias("loaded"),
        F.count_if(~F.col("has_id")).alias("no_id"),
        F.count_if(F.col("has_id") & F.col("merit_value").isNull()).alias("no_merit"),
        F.count("merit_value").alias("valid"),
        *merit_range(),
    )


def ranked_total() -> Column:
    """Return the ``ranked_total`` aggregate: the number of rows being ranked."""
    return F.count("*").alias("ranked_total")


def with_merit_rank(schools: DataFrame, *aggregates: Column) -> DataFrame:
    """Add ``merit_rank`` (1-based, no ties), ``ranked_total`` and any other aggregates over all rows."""
    return with_rank(schools, rank_order(), "merit_rank", ranked_total(), *aggregates)


def get_top_schools(schools: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-ranked rows."""
    if top_n <= MERGED_LIST_LIMIT:
        return schools.orderBy(*rank_order()).limit(top_n)
    return (
        with_merit_rank(schools)
        .filter(F.col("merit_rank") <= top_n)
        .select(*schools.columns)
    )


def select_schools(results: DataFrame, top_n: int | None) -> DataFrame:
    """Select the rows for a run: all valid rows, or the ``top_n`` best, materialized to avoid recomputation."""
    schools = get_valid_schools(results)
    return schools if top_n is None else materialize(get_top_schools(schools, top_n))


def with_merit_color(schools: DataFrame) -> DataFrame:
    """Materialize the rows and add ``normalized``, ``band`` and ``color`` based on their merit range."""
    return with_color_from_range(materialize_with_totals(schools, *merit_range()))


def with_merit_rank_and_color(schools: DataFrame, *aggregates: Column) -> DataFrame:
    """Combine ``with_merit_rank`` and ``with_merit_color`` in one pass."""
    return with_color_from_range(with_merit_rank(schools, *merit_range(), *aggregates))


def with_color_from_range(schools: DataFrame) -> DataFrame:
    """Add ``normalized``, ``band`` and ``color`` using each row's ``min_merit`` and ``max_merit``, then drop both."""
    return (
        schools.withColumn(
            "normalized",
            min_max_normalize(
                F.col("merit_value"), F.col("min_merit"), F.col("max_merit")
            ),
        )
        .withColumn("band", equal_width_band(F.col("normalized")))
        .withColumn("color", band_color(F.col("band")))
        .drop("min_merit", "max_merit")
    )


def with_tier_color(schools: DataFrame) -> DataFrame:
    """Add ``color`` based on fixed merit thresholds."""
    return schools.withColumn("color", tier_color(F.col("merit_value")))
