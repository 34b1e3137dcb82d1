"""Models that estimate suppressed, missing or future values. Each job logs and saves an evaluation report.

Imputation models are cross-fitted: schools are assigned to folds by id, and each row is scored by a model trained
on the other folds. Every prediction is therefore out-of-fold and can also be used for evaluation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritatlas.functions.colors import MAX_MERIT
from meritatlas.functions.numbers import clamp, parse_figure
from meritatlas.functions.owners import is_municipal, is_private
from meritatlas.functions.text import collection_literal
from meritatlas.operators.learning import (
    compute_roc_auc,
    cross_fit_naive_bayes,
    fit_least_squares,
    predict_linear,
    compute_gram_matrices,
)
from meritatlas.scratch import materialize, materialize_with_metrics
from meritatlas.sources.result_files import report_writer
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.schools import get_listed_schools, get_valid_schools
from meritatlas.steps.yearly import (
    SCHOOL_YEAR_KEYS,
    school_history_window,
    build_yearly_results,
)

NUM_FOLDS = 5
# Regularization in pseudo-observations: shrinks weights towards zero and per-feature odds towards the prior.
RIDGE_PENALTY = 1.0
SMOOTHING = 10.0
# Merit points per unit of a forecast feature, so that the same ridge penalty suits those features too.
MERIT_UNIT = 10.0


def impute_missing_merit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate every listed school's merit from its pass rates, size and owner type, to impute suppressed values."""
    workspace = Workspace(spark, data_dir, work_dir)
    base_columns = ["row_id", "school_id", "merit_value"]
    schools = materialize(
        get_listed_schools(workspace.results())
        .select("*", *_parsed_numeric_columns())
        .select(*base_columns, *_merit_features())
    )
    features = [F.col(name) for name in schools.drop(*base_columns).columns]
    labeled = schools.filter(F.col("merit_value").isNotNull())
    gram_matrices = compute_gram_matrices(
        labeled, features, _clamp_merit(F.col("merit_value")), _fold_id()
    )

    def fit_excluding_fold(held_out_fold: int) -> list[float]:
        train_matrices = [
            matrix for fold, matrix in gram_matrices.items() if fold != held_out_fold
        ]
        return (
            fit_least_squares(sum(train_matrices), RIDGE_PENALTY)
            if train_matrices
            else [MAX_MERIT / 2] + [0.0] * len(features)
        )

    fold_weights = collection_literal(
        [fit_excluding_fold(fold) for fold in range(NUM_FOLDS)], "array<array<double>>"
    )
    estimated_merit = _clamp_merit(predict_linear(features, F.col("weights"))).alias(
        "estimated_merit"
    )
    predictions = schools.withColumn("weights", F.get(fold_weights, _fold_id())).select(
        *base_columns, estimated_merit
    )
    metrics = predictions.agg(
        F.count("merit_value").alias("held_out_rows"),
        _rmse("estimated_merit", "merit_value").alias("held_out_rmse"),
        F.count_if(F.col("merit_value").isNull()).alias("imputed_rows"),
    )
    workspace.publish(
        "merit_imputation", report=report_writer("Merit imputation", metrics)
    )
    return predictions


def predict_owner_type(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each school is private from its name, municipality, size and merit.

    The owner's name is not a feature, as it is usually missing whenever the owner type is.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    words = F.regexp_extract_all(
        F.lower(F.coalesce("school_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    hashed_features = F.concat(
        # Suffixes are more informative than whole words, as school names are compounds that rarely repeat.
        F.transform(
            words, lambda word: F.xxhash64(F.lit("word"), F.right(word, F.lit(6)))
        ),
        F.array(
            F.xxhash64(F.lit("first word"), F.get(words, 0)),
            F.xxhash64(F.lit("municipality"), "municipality"),
            F.xxhash64(
                F.lit("size"), F.floor(F.log2(parse_figure(F.col("pupils_raw"))) * 2)
            ),
            F.xxhash64(F.lit("merit"), F.floor(F.col("merit_value") / MERIT_UNIT)),
        ),
    )
    schools = get_valid_schools(workspace.results(), "pupils_raw").select(
        "row_id",
        "school_id",
        F.when(is_private() | is_municipal(), is_private()).alias("label"),
        _fold_id().alias("fold"),
        F.array_distinct(hashed_features).alias("traits"),
    )
    scored = cross_fit_naive_bayes(schools, NUM_FOLDS, SMOOTHING).select(
        "row_id", "school_id", "label", "probability"
    )
    predictions = materialize(
        scored.withColumnsRenamed(
            {"label": "is_private", "probability": "private_probability"}
        )
    )
    metrics = compute_roc_auc(
        predictions, "is_private", "private_probability", "row_id"
    )
    workspace.publish(
        "owner_type_prediction",
        report=report_writer("Owner type prediction on held-out schools", metrics),
    )
    return predictions


def forecast_merit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast next year's merit for the schools listed in the latest year, and backtest on that year.

    The model learns from all schools' histories how far merit reverts to the school's own mean and the overall mean.
    The backtest model excludes the latest year from training. Without training data, the latest merit carries forward.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    results = build_yearly_results(workspace.export_lines()).select(
        *SCHOOL_YEAR_KEYS, "merit_value"
    )
    merit = _clamp_merit(F.col("merit_value"))
    running_window = school_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_mean = F.avg(merit).over(running_window)
    running_count = F.count("*").over(running_window)
    running_stats = F.struct(
        merit.alias("last"), running_mean.alias("mean"), running_count.alias("years")
    )
    histories = results.withColumn("now", running_stats).withColumn(
        "before", F.lag("now").over(school_history_window())
    )
    school_years, year_metrics = materialize_with_metrics(
        histories, F.max("school_year").alias("last_year")
    )
    is_last_year = F.col("school_year") == F.lit(year_metrics.last_year)

    current_stats = F.col("now")
    previous_stats = F.col("before")
    transitions = school_years.filter(previous_stats.isNotNull())
    gram_matrices = compute_gram_matrices(
        transitions,
        _trend_features(previous_stats),
        current_stats["last"] - previous_stats["last"],
        is_last_year.cast("int"),
    )

    def predict_next_merit(history: Column, train_splits: list[int]) -> Column:
        features = _trend_features(history)
        train_matrices = [
            gram_matrices[split] for split in train_splits if split in gram_matrices
        ]
        change = (
            predict_linear(
                features, fit_least_squares(sum(train_matrices), RIDGE_PENALTY)
            )
            if train_matrices
            else 0.0
        )
        return _clamp_merit(history["last"] + change)

    forecasts = school_years.filter(is_last_year).select(
        "school_id",
        (F.col("school_year") + 1).alias("forecast_year"),
        F.col("merit_value").alias("last_merit"),
        predict_next_merit(previous_stats, [0]).alias("backtest"),
        predict_next_merit(current_stats, [0, 1]).alias("forecast"),
        previous_stats["last"].alias("repeated"),
    )
    metrics = forecasts.agg(
        F.count("backtest").alias("tested_schools"),
        _rmse("backtest", "last_merit").alias("backtest_rmse"),
        _rmse("repeated", "last_merit").alias("repeat_latest_rmse"),
    )
    workspace.publish("merit_forecast", report=report_writer("Merit forecast", metrics))
    return forecasts.drop("repeated")


def expected_merit_residuals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each school's merit residual from a least-squares fit on pass rate, size and owner type."""
    workspace = Workspace(spark, data_dir, work_dir)
    complete_cases = get_valid_schools(
        workspace.results(), *_parsed_numeric_columns()
    ).filter(F.col("passed").isNotNull() & (F.col("pupils") > 0))
    predictors = {
        "passed": F.col("passed"),
        "log_pupils": F.log("pupils"),
        "private": is_private().cast("double"),
    }
    schools, (means, stddevs) = materialize_with_metrics(
        complete_cases.withColumns(predictors).select(
            "row_id", "school_id", "merit_value", *predictors
        ),
        F.array(*map(F.avg, predictors)).alias("means"),
        F.array(
            *(
                F.when(F.max(name) > F.min(name), F.stddev_pop(name))
                for name in predictors
            )
        ).alias("spreads"),
    )

    # Standardized predictors keep the equations well conditioned, and constant ones drop out exactly.
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    features = [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(predictors, means, scales)
    ]
    gram_matrices = compute_gram_matrices(
        schools, features, F.col("merit_value"), F.lit(0)
    )
    weights = (
        fit_least_squares(gram_matrices[0])
        if gram_matrices
        else [0.0] * (len(features) + 1)
    )

    fitted = schools.withColumn(
        "expected_merit", predict_linear(features, weights)
    ).drop(*predictors)
    fitted = fitted.withColumn(
        "residual", F.col("merit_value") - F.col("expected_merit")
    )
    slopes = np.multiply(weights[1:], scales).tolist()
    intercept = weights[0] - sum(
        slope * mean for slope, mean in zip(slopes, means) if slope
    )
    fit_summary = fitted.agg(
        F.count("*").alias("rows"),
        *(
            F.lit(value).alias(name)
            for name, value in zip(["intercept", *predictors], [intercept, *slopes])
        ),
        (1 - F.try_divide(F.var_pop("residual"), F.var_pop("merit_value"))).alias(
            "variance_explained"
        ),
    )
    workspace.publish(
        "expected_merit", report=report_writer("Expected merit", fit_summary)
    )
    return fitted


def _parsed_numeric_columns() -> list[Column]:
    return [
        parse_figure(F.col(f"{name}_raw")).alias(name)
        for name in ("passed", "eligible", "pupils")
    ]


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("school_id"), F.lit(NUM_FOLDS)).cast("int")


def _clamp_merit(merit: Column) -> Column:
    return clamp(merit, 0.0, float(MAX_MERIT))


def _rmse(prediction_col: str, label_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2)))


def _merit_features() -> list[Column]:
    """Build imputation features. Each rate adds log-odds (it saturates near 100%) and a term for when the other is null."""
    passed, eligible = (
        clamp(F.col(name), 0.5, 99.5) for name in ("passed", "eligible")
    )
    log_pupils = F.log(clamp(F.col("pupils"), 1.0, 1e4))
    features = [
        is_private(),
        log_pupils,
        log_pupils.isNull(),
        passed.isNull() & eligible.isNull(),
    ]
    for rate, other_rate in ((passed, eligible), (eligible, passed)):
        log_odds = F.log(rate / (100 - rate))
        features += [
            rate.isNull(),
            rate / 10,
            log_odds,
            F.when(other_rate.isNull(), log_odds),
        ]
    return [
        F.zeroifnull(feature.cast("double")).alias(f"feature_{i}")
        for i, feature in enumerate(features)
    ]


def _trend_features(history: Column) -> list[Column]:
    """Build forecast features: the latest deviation from the school's mean, and its level, discounted for short histories."""
    level = (history["mean"] - MAX_MERIT / 2) / MERIT_UNIT
    return [
        (history["last"] - history["mean"]) / MERIT_UNIT,
        level,
        level / history["years"],
        1 / history["years"],
    ]
