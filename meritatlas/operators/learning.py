"""Least squares and naive Bayes models fitted from sufficient statistics, plus ROC AUC evaluation.

The statistics are additive, so one pass over the data yields a model for every held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize_with_metrics

WEIGHT_DECIMALS = 7


def compute_gram_matrices(
    df: DataFrame, features: Sequence[Column], target: Column, group: Column
) -> dict[int, np.ndarray]:
    """Return the Gram matrix of ``[1, *features, target]`` for each value of the low-cardinality ``group`` column."""
    terms = [F.lit(1.0), *features, target]
    terms_df = df.select(
        group.alias("part"),
        *(term.cast("double").alias(f"t{n}") for n, term in enumerate(terms)),
    )
    upper_indices = np.triu_indices(len(terms))
    sums = F.expr(
        f"array({', '.join(f'sum(t{a} * t{b})' for a, b in zip(*upper_indices))})"
    )
    matrices = {}
    for group_id, products in sorted(terms_df.groupBy("part").agg(sums).collect()):
        matrices[group_id] = np.zeros((len(terms), len(terms)))
        matrices[group_id][upper_indices] = matrices[group_id].T[upper_indices] = (
            products
        )
    return matrices


def fit_least_squares(gram_matrix: np.ndarray, l2_penalty: float = 0.0) -> list[float]:
    """Return the least squares intercept and feature weights for a matrix from ``compute_gram_matrices``.

    Constant and collinear features share their weight. ``l2_penalty`` regularizes the weights, but not the intercept.
    """
    penalty_matrix = np.diag([0.0] + [l2_penalty] * (len(gram_matrix) - 2))
    weights = np.linalg.lstsq(
        gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1], rcond=1e-12
    )[0]
    # Round so that floating-point summation order does not affect the predictions.
    return weights.round(WEIGHT_DECIMALS).tolist()


def predict_linear(
    features: Sequence[Column], weights: Column | Sequence[float]
) -> Column:
    """Return the prediction for ``fit_least_squares`` weights, given as numbers or as an array column."""
    return sum(
        (feature * weights[n] for n, feature in enumerate(features, start=1)),
        F.lit(weights[0]),
    )


def cross_fit_naive_bayes(df: DataFrame, num_folds: int, smoothing: float) -> DataFrame:
    """Replace ``traits`` with the out-of-fold naive Bayes ``probability`` that ``label`` is true.

    Rows must be distinct, with a zero-based ``fold``, a nullable ``label`` and a bigint feature array ``traits``.
    Each feature's odds are smoothed towards the prior with a pseudocount of ``smoothing``. The counts stay in a
    DataFrame, so there is no limit on the number of features.
    """
    label, fold = F.col("label"), F.col("fold")
    count_exprs = [
        F.array(
            *(F.count_if(in_class & (fold != index)) for index in range(num_folds))
        ).alias(name)
        for name, in_class in (("yes", label), ("no", ~label))
    ]
    df, class_counts = materialize_with_metrics(df, *count_exprs)
    prior = F.get(
        F.lit(
            [
                (pos + 1) / (pos + neg + 2)
                for pos, neg in zip(class_counts.yes, class_counts.no)
            ]
        ),
        fold,
    )
    prior_log_odds = F.log(prior / (1 - prior))

    passthrough_cols = df.drop("traits").columns
    exploded_df = df.select(*passthrough_cols, F.explode_outer("traits").alias("trait"))
    feature_counts = (
        exploded_df.filter(F.col("trait").isNotNull())
        .groupBy("trait")
        .agg(*count_exprs)
    )
    log_odds = F.log(
        (F.get("yes", fold) + smoothing * prior)
        / (F.get("no", fold) + smoothing * (1 - prior))
    )
    # Sum in fixed-point units of 1e-6 so that feature order cannot change the result.
    scaled_evidence = F.zeroifnull(F.sum(F.rint((log_odds - prior_log_odds) * 1e6)))
    scored_df = (
        skew_aware_lookup_join(exploded_df, feature_counts, ["trait"])
        .groupBy(*passthrough_cols)
        .agg((scaled_evidence / 1e6).alias("evidence"))
    )
    return scored_df.select(
        *passthrough_cols,
        (1 / (1 + F.exp(-prior_log_odds - F.col("evidence")))).alias("probability"),
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, score_col: str, id_col: str
) -> DataFrame:
    """Return one row with ``auc``: the probability that a positive outscores a negative, counting ties as half.

    Uses the Mann-Whitney statistic, computed from the rank sum of the positives with average ranks for ties.
    """
    ranked_df = with_rank(
        df.select(label_col, score_col, id_col).dropna(), [score_col, id_col], "place"
    )
    score_groups = ranked_df.groupBy(score_col).agg(
        F.avg("place").alias("place"),
        F.count_if(label_col).alias("yes"),
        F.count_if(~F.col(label_col)).alias("no"),
    )
    positive_count = F.sum("yes").cast("double")
    negative_count = F.sum("no")
    u_statistic = (
        F.sum(F.col("place") * F.col("yes")) - positive_count * (positive_count + 1) / 2
    )
    return score_groups.agg(
        F.try_divide(u_statistic, positive_count * negative_count).alias("auc")
    )
