"""Shared classifier utilities: bounded sampling of labelled rows and logistic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.llm.rows import sample_by_hash
from meritatlas.scratch import materialize_with_count, materialize


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% held-out test split. Documents with a null id never are."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, value: Column, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``value`` for up to ``max_docs`` labelled documents, sampled by id hash.

    Labels other than 0 or 1 are ignored. An id with both labels gets 1, and one with several rows its minimum value.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels, num_matched = materialize_with_count(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = materialize(
        sample_by_hash(matched_labels, num_matched, max_docs, "doc_id")
    )
    rows = docs.select("doc_id", value.alias("value")).join(
        F.broadcast(sample), "doc_id"
    )
    return rows.groupBy("doc_id", "label").agg(F.min("value").alias("value"))


class LogisticModel(NamedTuple):
    """A linear model of the log-odds that the label is 1."""

    slopes: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return features @ self.slopes + self.intercept

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        return (1 + np.tanh(self.log_odds(features) / 2)) / 2

    def log_odds_column(self, features: Column) -> Column:
        """Return the log-odds for a column of feature arrays."""
        terms = F.zip_with(
            features,
            collection_literal(self.slopes.tolist(), "array<double>"),
            lambda x, slope: x * slope,
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit weighted logistic regression with an L2 ``penalty``, using Newton's method with backtracking line search."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ coefficients**2 / 2
        )

    params = np.zeros(design.shape[1])
    while True:
        model = LogisticModel(params[:-1], float(params[-1]))
        probabilities = model.probabilities(features)
        gradient = design.T @ (weights * (probabilities - targets)) + ridge * params
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        while gradient @ step > 1e-6 and compute_loss(params - step) >= compute_loss(
            params
        ):
            step /= 2
        if not gradient @ step > 1e-6:
            return model
        params = params - step


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> LogisticModel:
    """Fit Platt scaling to a score matrix. The smoothed targets prevent overconfidence when there are few labels."""
    positive_weight = weights @ labels
    targets = np.where(
        labels == 1,
        (positive_weight + 1) / (positive_weight + 2),
        1 / (weights.sum() - positive_weight + 2),
    )
    return fit_logistic(scores, targets, weights, penalty=1e-3)
