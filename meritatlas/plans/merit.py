"""Reports on this year's merit values, over all valid rows whether or not they can be mapped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.colors import tier_color
from meritatlas.functions.numbers import parse_figure
from meritatlas.functions.owners import MUNICIPAL, PRIVATE, is_municipal, is_private
from meritatlas.functions.text import is_non_empty
from meritatlas.operators.frames import with_totals
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.operators.ordering import exact_medians, with_running_total
from meritatlas.scratch import materialize
from meritatlas.sources.result_files import log_report
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.map_data import type_counts
from meritatlas.steps.schools import (
    compute_cleaning_metrics,
    with_color_from_range,
    merit_range,
    with_merit_rank,
    get_valid_schools,
)

# Accuracy for percentile_approx: a decile's rank error is at most 1/N of its group's row count.
DECILE_ACCURACY = 1_000


def clean_school_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep the rows that have a school id and a numeric merit, and log how many were loaded and kept."""
    results = Workspace(spark, data_dir, work_dir).results()
    log_report("Statistics", compute_cleaning_metrics(results))
    return get_valid_schools(results)


def merit_color_bands(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each school a band and color within the overall merit range, and a fixed-threshold tier."""
    valid_schools = get_valid_schools(Workspace(spark, data_dir, work_dir).results())
    schools = with_color_from_range(with_totals(valid_schools, *merit_range()))
    tier = tier_color(F.col("merit_value")).alias("tier")
    return schools.select(
        "row_id", "school_id", "merit_value", "normalized", "band", "color", tier
    )


def national_rank(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank schools nationally by merit. Ties are broken by school id, so ranks are unique."""
    schools = get_valid_schools(Workspace(spark, data_dir, work_dir).results())
    return with_merit_rank(
        schools.select("row_id", "school_id", "school_name", "merit_value")
    )


def local_ranks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank each school within its municipality and county, alongside its national rank."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = _with_county(workspace, get_valid_schools(workspace.results()))
    ranked = with_merit_rank(
        schools.select("row_id", "school_id", "municipality", "county", "merit_value")
    )
    for area in ("municipality", "county"):
        rank_column = f"{area}_rank"
        total_column = f"{area}_total"
        increment = F.when(F.col(area).isNotNull(), 1)
        ranked = with_running_total(
            ranked, [area], "merit_rank", increment, rank_column, total_column
        )
    return ranked.drop("merit_value", "ranked_total")


def regional_merit_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate merit by municipality, by county and nationwide: mean, exact median and pupil-weighted mean."""
    workspace = Workspace(spark, data_dir, work_dir)
    schools = get_valid_schools(
        workspace.results(), parse_figure(F.col("pupils_raw")).alias("pupils")
    )
    merit = F.col("merit_value")
    row_count = F.col("rows")
    pupils = F.col("pupils")
    area_level = (
        F.when(F.grouping("county") == 1, "nation")
        .when(F.grouping("municipality") == 1, "county")
        .otherwise("municipality")
    )
    grouping_sets = [
        ["merit_value", "county", "municipality"],
        ["merit_value", "county"],
        ["merit_value"],
    ]
    merit_counts = materialize(
        _with_county(workspace, schools)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            area_level.alias("area_level"),
            F.count("*").alias("rows"),
            F.sum(F.when(pupils > 0, pupils)).alias("pupils"),
        )
    )
    area_keys = ["area_level", "county", "municipality"]
    metrics = merit_counts.groupBy(*area_keys).agg(
        F.sum(row_count).alias("schools"),
        (F.sum(merit * row_count) / F.sum(row_count)).alias("mean_merit"),
        (F.sum(merit * pupils) / F.sum(pupils)).alias("weighted_merit"),
        F.sum(F.when(tier_color(merit) == "green", row_count).otherwise(0)).alias(
            "green_schools"
        ),
        F.sum(F.when(tier_color(merit) == "red", row_count).otherwise(0)).alias(
            "red_schools"
        ),
    )
    medians = exact_medians(
        merit_counts, area_keys, "merit_value", "rows", "median_merit"
    )
    return lookup_join(metrics, medians, area_keys).select(
        *area_keys,
        "schools",
        "mean_merit",
        "median_merit",
        "weighted_merit",
        "green_schools",
        "red_schools",
    )


def private_municipal_gap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the private schools' mean merit minus the municipal schools' for each municipality."""
    schools = get_valid_schools(Workspace(spark, data_dir, work_dir).results())
    eligible_schools = schools.filter(
        F.col("municipality").isNotNull() & F.col("owner_type").isin(PRIVATE, MUNICIPAL)
    )
    means = eligible_schools.groupBy("municipality").agg(
        *type_counts(),
        F.avg(F.when(is_private(), F.col("merit_value"))).alias("private_mean"),
        F.avg(F.when(is_municipal(), F.col("merit_value"))).alias("municipal_mean"),
    )
    return means.withColumn(
        "merit_gap", F.col("private_mean") - F.col("municipal_mean")
    )


def owner_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare owners by school and municipality counts, mean merit, best rank and rows in the national top decile."""
    schools = get_valid_schools(
        Workspace(spark, data_dir, work_dir).results(), "owner_name"
    )
    schools_with_owner = with_merit_rank(
        schools.drop("school_name", "owner_type")
    ).filter(is_non_empty(F.col("owner_name")))
    return schools_with_owner.groupBy("owner_name").agg(
        F.count_distinct("school_id").alias("schools"),
        F.count_distinct("municipality").alias("municipality_count"),
        F.avg("merit_value").alias("mean_merit"),
        F.min("merit_rank").alias("best_rank"),
        F.count_if(F.col("merit_rank") * 10 <= F.col("ranked_total")).alias(
            "top_tenth_rows"
        ),
    )


def approx_merit_deciles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate merit deciles nationwide and per municipality, for equal-frequency legend bands."""
    schools = get_valid_schools(Workspace(spark, data_dir, work_dir).results())
    areas = schools.rollup("municipality").agg(
        F.when(F.grouping("municipality") == 1, "nation")
        .otherwise("municipality")
        .alias("area_level"),
        F.count("*").alias("schools"),
        F.percentile_approx(
            "merit_value", [decile / 10 for decile in range(1, 10)], DECILE_ACCURACY
        ).alias("merits"),
    )
    known_areas = areas.filter(
        (F.col("area_level") == "nation") | F.col("municipality").isNotNull()
    )
    return known_areas.select(
        "*", F.posexplode("merits").alias("index", "merit_value")
    ).select(
        "area_level",
        "municipality",
        (F.col("index") + 1).alias("decile"),
        "schools",
        "merit_value",
    )


def _with_county(workspace: Workspace, schools: DataFrame) -> DataFrame:
    return skew_aware_lookup_join(
        schools,
        workspace.table("municipalities").select("municipality", "county"),
        ["municipality"],
    )
