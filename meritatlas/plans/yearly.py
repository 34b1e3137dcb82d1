"""Jobs that process the raw statistics exports from previous years.

Every job reads the ``stat_lines`` table, or the directory of UTF-8 export files given by ``exports``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.owners import UNKNOWN
from meritatlas.operators.frames import materialize_with_totals
from meritatlas.operators.keyed import lookup_join
from meritatlas.scratch import materialize
from meritatlas.sources.result_files import parquet_writer
from meritatlas.sources.statistics_files import (
    HEADER_SCHEMA,
    get_accepted_results,
    headers,
    is_data_line,
    validate_lines,
    get_results_and_rejects,
)
from meritatlas.sources.tables import SCHEMAS
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.caches import locate_from_caches
from meritatlas.steps.map_data import map_file_writers, result_columns
from meritatlas.steps.schools import with_color_from_range, merit_range, ranked_total
from meritatlas.steps.yearly import (
    LEDGER_SCHEMA,
    RELEASE_ORDER,
    RESULT_SCHEMA,
    SCHOOL_YEAR_KEYS,
    YEARLY_COLUMNS,
    adjacent_year_value,
    add_to_ledger,
    newest_results,
    filter_unprocessed_lines,
    with_yearly_rank,
    school_history_window,
    build_yearly_results,
)


def ingest_statistics_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Ingest raw exports into a validated, typed table, and quarantine rejected files and lines with a reason.

    The output is written in one pass, partitioned by outcome: ``lines/outcome=accepted`` holds the accepted rows,
    and each rejection reason has its own partition.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    lines = get_results_and_rejects(validate_lines(workspace.export_lines(exports)))
    path = workspace.publish("ingested", lines=parquet_writer(lines, by=["outcome"]))
    return get_accepted_results(
        spark.read.schema(lines.schema).parquet(f"{path}/lines")
    )


def statistics_file_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Count each export file's data lines: total, accepted, and rejected by reason."""
    validated_lines = validate_lines(
        Workspace(spark, data_dir, work_dir).export_lines(exports)
    )
    outcome = F.col("outcome")
    return (
        validated_lines.withColumn(
            "merit_value", F.when(outcome == "accepted", F.col("merit_value"))
        )
        .groupBy("file_name", "verdict")
        .agg(
            F.count_if(is_data_line()).alias("data_lines"),
            *(
                F.count_if(outcome == name).alias(name)
                for name in ("too_long", "no_id", "no_merit", "accepted")
            ),
            *merit_range(),
        )
    )


def merge_yearly_results(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Upsert exports and late corrections into a stored table with one result per school and year.

    Lines are identified by file name, release time and line number. Replayed lines therefore count only once,
    while late-arriving lines and files republished under the same name are still processed. Lines that arrive
    before their header are buffered until it is available.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = workspace.output("yearly_results")
    input_lines = workspace.export_lines(exports)
    ledger = store.read_part("merged", LEDGER_SCHEMA)
    existing_results = store.read_part("results", f"{RESULT_SCHEMA}, versions bigint")

    new_headers = headers(input_lines)
    all_headers = materialize(
        new_headers.union(
            store.read_part("headers", HEADER_SCHEMA).join(
                new_headers, "file_name", "anti"
            )
        )
    )
    pending_lines = store.read_part("waiting", SCHEMAS["stat_lines"]).join(
        input_lines, list(RELEASE_ORDER), "anti"
    )
    lines = materialize(
        get_results_and_rejects(
            validate_lines(
                filter_unprocessed_lines(input_lines, ledger).unionByName(
                    pending_lines
                ),
                all_headers,
            )
        )
    )

    new_results = get_accepted_results(lines).withColumn("versions", F.lit(1))
    workspace.publish(
        "yearly_results",
        results=parquet_writer(
            newest_results(
                existing_results.unionByName(new_results),
                F.sum("versions").alias("versions"),
            )
        ),
        merged=parquet_writer(add_to_ledger(ledger, new_results)),
        headers=parquet_writer(all_headers),
        waiting=parquet_writer(
            lines.filter(is_data_line() & (F.col("outcome") == "no_header")).select(
                *input_lines.columns
            )
        ),
    )
    return store.read_part("results", f"{RESULT_SCHEMA}, versions bigint").select(
        *YEARLY_COLUMNS, "versions"
    )


def yearly_maps_from_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Build a typed map per school year from cached locations, each with its own ranks, colors and output files."""
    workspace = Workspace(spark, data_dir, work_dir)
    geocoded = locate_from_caches(
        build_yearly_results(workspace.export_lines(exports)).drop("file_name"),
        *workspace.caches(),
    )
    schools = with_color_from_range(
        with_yearly_rank(geocoded, ranked_total(), *merit_range())
    )
    workspace.publish(
        "yearly_maps", **map_file_writers(schools, typed=True, by=["school_year"])
    )
    return schools.select(
        "school_year", *result_columns(typed=True), "color", "merit_rank"
    )


def yearly_rank_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Compute each school's year-over-year change in merit and national rank; positive values mean improvement."""
    results = build_yearly_results(
        Workspace(spark, data_dir, work_dir).export_lines(exports)
    )
    previous_year_columns = {
        "previous_merit": adjacent_year_value("merit_value", -1),
        "previous_rank": adjacent_year_value("merit_rank", -1),
    }
    change_columns = {
        "merit_change": F.col("merit_value") - F.col("previous_merit"),
        "places_gained": F.col("previous_rank") - F.col("merit_rank"),
    }
    ranks = with_yearly_rank(results.select(*SCHOOL_YEAR_KEYS, "merit_value"))
    return ranks.withColumns(previous_year_columns).withColumns(change_columns)


def school_attribute_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Publish an SCD Type 2 history of each school's name, municipality and owner type.

    Each version records its first and last year. Missing values are forward-filled, so they do not count as changes.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    history_window = school_history_window()
    attributes = ("school_name", "municipality", "owner_type")
    results = build_yearly_results(workspace.export_lines(exports)).replace(
        UNKNOWN, None, ["owner_type"]
    )
    filled = results.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(history_window)
            for name in attributes
        }
    )
    state = F.struct(*attributes)
    changes = filled.withColumn(
        "is_change", ~state.eqNullSafe(F.lag(state).over(history_window))
    )
    versions = (
        changes.withColumn(
            "version", F.count_if("is_change").over(history_window).cast("int")
        )
        .groupBy("school_id", "version", *attributes)
        .agg(
            F.min("school_year").alias("first_year"),
            F.max("school_year").alias("last_year"),
        )
    )
    is_latest = F.col("version") == F.max("version").over(
        Window.partitionBy("school_id")
    )
    return workspace.publish_table(
        "attribute_history", versions.withColumn("is_latest", is_latest)
    )


def school_turnover(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Count the schools that are new to the ranking or drop out the next year, by year and municipality.

    Each count is null if its comparison year has no results at all.
    """
    results = build_yearly_results(
        Workspace(spark, data_dir, work_dir).export_lines(exports)
    )
    year_offsets = {"entered": -1, "leaving": 1}
    flagged = results.withColumns(
        {
            name: adjacent_year_value("school_year", offset).isNull()
            for name, offset in year_offsets.items()
        }
    )
    counts = flagged.groupBy("school_year", "municipality").agg(
        F.count("*").alias("schools"),
        *(F.count_if(name).alias(name) for name in year_offsets),
    )

    def null_if_year_missing(name: str, offset: int) -> Column:
        return F.when(
            F.array_contains("years", F.col("school_year").cast("long") + offset),
            F.col(name),
        )

    counts_with_years = materialize_with_totals(
        counts, F.collect_set(F.col("school_year").cast("long")).alias("years")
    )
    return counts_with_years.withColumns(
        {
            name: null_if_year_missing(name, offset)
            for name, offset in year_offsets.items()
        }
    ).drop("years")


def merit_inequality_by_year(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Compute the variance and Gini coefficient of merit values for each year.

    The variance is decomposed into between-county, between-municipality and within-municipality shares, which are
    null if all merit values are equal. The Gini coefficient is derived from ranks to avoid pairwise comparisons,
    and is null unless the mean is positive.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    results = build_yearly_results(workspace.export_lines(exports)).select(
        *SCHOOL_YEAR_KEYS, "municipality", "merit_value"
    )
    merit = F.col("merit_value")
    deviation = F.col("excess")
    school_count = F.col("schools")
    mean = (
        F.when(F.min(merit) < F.max(merit), F.avg(merit))
        .otherwise(F.min(merit))
        .alias("mean")
    )
    ranks = with_yearly_rank(results, ranked_total(), mean).withColumn(
        "excess", merit - F.col("mean")
    )

    year_keys = ("school_year", "mean")
    municipality_totals = ranks.groupBy(*year_keys, "municipality").agg(
        F.count("*").alias("schools"),
        F.sum(deviation).alias("excess"),
        F.sum(deviation**2).alias("of_schools"),
        F.sum((F.col("ranked_total") + 1 - 2 * F.col("merit_rank")) * deviation).alias(
            "gaps"
        ),
    )

    def roll_up(
        group_totals: DataFrame, sum_of_squares_column: str, *keys: str
    ) -> DataFrame:
        """Aggregate group totals by year and ``keys``, adding the between-group sum of squares."""
        contributions = group_totals.withColumn(
            sum_of_squares_column, deviation**2 / school_count
        )
        measure_columns = contributions.drop(
            *year_keys, "municipality", "county"
        ).columns
        return contributions.groupBy(*year_keys, *keys).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )

    totals_with_county = lookup_join(
        municipality_totals,
        workspace.table("municipalities").select("municipality", "county"),
        ["municipality"],
    )
    return roll_up(
        roll_up(totals_with_county, "of_towns", "county"), "of_counties"
    ).selectExpr(
        "school_year",
        "schools",
        "of_schools / schools AS merit_variance",
        "if(mean > 0, gaps / schools / schools / mean, NULL) AS gini",
        "try_divide(of_counties, of_schools) AS county_share",
        "try_divide(of_towns - of_counties, of_schools) AS municipality_share",
        "try_divide(of_schools - of_towns, of_schools) AS within_share",
    )
