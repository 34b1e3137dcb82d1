"""A quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses only text features, the other only metadata features. In each round, both score all
unlabelled documents, and each model's most confident predictions become pseudo-labels for the other. Calibration and
the final blend of the two views are fitted only on out-of-fold predictions for the ground-truth labels.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField
from xxhash import xxh32_intdigest

from meritatlas.llm.learning import (
    LogisticModel,
    fit_calibration,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from meritatlas.llm.texts import (
    WORD_PATTERN,
    count_pairs,
    apply_text_udf,
    encode_terms,
    to_utf8_buffer,
)
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.scratch import materialize

CO_TRAINING_ROUNDS = 3
# Maximum number of labelled documents sampled for training.
MAX_LABELS = 10_000
# Per-round increase in each view's pseudo-label limit, and the minimum confidence for a pseudo-label.
PSEUDO_LABELS = 1_000
MIN_CONFIDENCE = 0.95
# Sample weight of a pseudo-label; ground-truth labels have weight 1.
PSEUDO_LABEL_WEIGHT = 0.5
NUM_FOLDS = 3
L2_PENALTY = 0.02
WORD_BUCKETS = 64
VALUE_BUCKETS = 16

# Maps each teacher view to the student view that receives its pseudo-labels.
_STUDENT_VIEWS = {"text": "metadata", "metadata": "text"}
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"",
    "!?",
)


class _TrainingSet(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


class _ViewModel(NamedTuple):
    """A calibrated model and its out-of-fold log-odds for each ground-truth label."""

    model: LogisticModel
    unseen_log_odds: np.ndarray


def score_quality(
    docs: DataFrame,
    metadata: Sequence[DataFrame],
    labels: DataFrame,
    exchanges: int = CO_TRAINING_ROUNDS,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Score every document, training on at most ``max_labels`` whose ``doc_id`` has a ``label`` (1 for high quality).

    Each ``metadata`` table has a ``doc_id`` and arbitrary other columns, such as those from ``extract_page_metadata``.
    Duplicate ids are resolved by taking the minimum row. A document missing from a table gets nulls for its columns.

    Returns one row per document with only ``doc_id``, the calibrated probabilities of high quality ``text_score``,
    ``metadata_score`` and ``score``, and ``kept`` (``score`` >= 0.5). If there are no labels, all scores are 0.5.
    Null text is treated as empty, and long text is not truncated. Duplicate rows get equal scores, other columns
    of ``docs`` are ignored, and empty input returns no rows.
    """
    features = _build_features(docs, metadata)
    sampled_docs = sample_labelled_docs(
        features, labels, F.struct(*_STUDENT_VIEWS), max_labels
    )
    sample = sampled_docs.select(
        "label", "value.*", F.xxhash64("doc_id").alias("lot")
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    log_odds = dict.fromkeys(("text_score", "metadata_score", "score"), F.lit(0.0))
    if len(sample):
        labelled = {view: _rows(sample, view) for view in _STUDENT_VIEWS}
        views = {
            view: _fit_view(rows, _TrainingSet(rows.features[:0], rows.labels[:0]))
            for view, rows in labelled.items()
        }
        labelled_ids = (
            labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
            .select("doc_id")
            .distinct()
        )
        positive_rate = float(labelled["text"].labels.mean())
        for round_num in range(1, exchanges + 1):
            pseudo_labelled = _select_pseudo_labels(
                features, labelled_ids, views, round_num * PSEUDO_LABELS, positive_rate
            )
            views |= {
                student: _fit_view(labelled[student], rows)
                for student, rows in pseudo_labelled.items()
            }
        log_odds = _blend_views(views, labelled["text"].labels)
    scores = features.select(
        "doc_id", *(sigmoid(value).alias(name) for name, value in log_odds.items())
    )
    return scores.withColumn("kept", F.col("score") >= 0.5)


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract metadata for each ``doc_id`` from the page's ``url`` and ``html`` markup, excluding the body text."""
    url_part = partial(F.try_parse_url, "url")
    return pages.select(
        "doc_id",
        url_part(F.lit("PROTOCOL")).alias("protocol"),
        url_part(F.lit("HOST")).alias("host"),
        F.regexp_count(url_part(F.lit("PATH")), F.lit("/")).alias("path_depth"),
        F.regexp_extract("html", r"(?i)<title>([^<]*)", 1).alias("title"),
        F.octet_length("html").alias("html_bytes"),
        F.regexp_count("html", F.lit(r"<[aA]\s")).alias("links"),
        F.regexp_count("html", F.lit(r"<[pP][\s>]")).alias("paragraphs"),
    )


def _build_features(docs: DataFrame, metadata: Sequence[DataFrame]) -> DataFrame:
    """Materialize the text and metadata feature arrays for each row. Texts are read once and never shuffled."""
    text_features = materialize(
        docs.select(
            "doc_id",
            apply_text_udf(_extract_text_features, "array<float>").alias("text"),
        )
    )
    doc_metadata = text_features.select("doc_id").dropna().distinct()
    feature_cols = []
    for i, table in enumerate(metadata):
        name = f"facts_{i}"
        doc_metadata = doc_metadata.join(
            table.groupBy("doc_id").agg(F.min(F.struct("*")).alias(name)),
            "doc_id",
            "left",
        )
        feature_cols += (
            col
            for field in table.drop("doc_id").schema
            for col in _extract_value_features(F.col(name), field)
        )
    joined = skew_aware_lookup_join(
        text_features, materialize(doc_metadata), ["doc_id"]
    )
    metadata_features = F.array(*feature_cols).cast("array<float>").alias("metadata")
    return materialize(
        joined.select(
            "doc_id",
            "text",
            metadata_features,
            F.xxhash64("doc_id", "text").alias("lot"),
        )
    )


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Compute byte-class, hashed-word and word-repetition frequency features, plus the log word count."""
    data, offsets = to_utf8_buffer(texts)
    byte_to_class = np.where(
        np.arange(256) < 128, len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1
    )
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    terms = encode_terms(texts)
    byte_lengths = np.diff(offsets)

    def count_per_row(
        row_ids: np.ndarray, bins: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            row_ids * num_bins + bins, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)

    buckets = (
        np.fromiter(
            map(xxh32_intdigest, terms.spellings.cast(pa.binary()).to_pylist()),
            np.int64,
        )
        % WORD_BUCKETS
    )
    rows, _, counts = count_pairs(terms.row, terms.code)
    repeat_rows = terms.row[1:][(np.diff(terms.code) == 0) & (np.diff(terms.row) == 0)]
    byte_counts = count_per_row(
        np.repeat(np.arange(len(texts)), byte_lengths),
        byte_to_class[data],
        len(_BYTE_CLASSES) + 2,
    )
    bucket_counts = count_per_row(terms.row, buckets[terms.code], WORD_BUCKETS)
    num_words = count_per_row(terms.row)
    word_counts = np.hstack(
        [
            bucket_counts,
            count_per_row(rows),
            count_per_row(rows[counts == 1]),
            count_per_row(repeat_rows),
        ]
    )
    frequencies = np.hstack(
        [
            byte_counts / np.maximum(byte_lengths, 1)[:, None],
            word_counts / np.maximum(num_words, 1),
        ]
    )
    features = np.hstack([np.sqrt(frequencies), np.log1p(num_words) / 10]).astype(
        np.float32
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
        pa.list_(pa.float32())
    )


def _extract_value_features(
    metadata_struct: Column, field: StructField
) -> list[Column]:
    """Encode a field as a null indicator plus its scaled value if numeric, or string statistics and a hash otherwise."""
    value = metadata_struct[field.name]
    if isinstance(field.dataType, NumericType):
        number = value.cast("double")
        features = [F.when(F.abs(number) < math.inf, F.asinh(number) / 10)]
    else:
        text = value.cast("string")
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        bucket = F.pmod(F.hash(text), VALUE_BUCKETS)
        char_patterns = (r"\p{Lu}", r"\pN", r"[^\pL\pN\s.,]")
        features = [
            *(
                F.sqrt(
                    F.try_divide(F.regexp_count(text, F.lit(pattern)), F.length(text))
                )
                for pattern in char_patterns
            ),
            1 - F.try_divide(F.size(F.array_distinct(words)), F.size(words)),
            F.log1p(F.length(text)) / 10,
            *(
                F.when(bucket == number, 1 / VALUE_BUCKETS)
                for number in range(VALUE_BUCKETS)
            ),
        ]
    return [
        value.isNull().cast("double"),
        *(F.coalesce(feature, F.lit(0.0)) for feature in features),
    ]


def _rows(table: pa.Table, feature_col: str) -> _TrainingSet:
    values = table[feature_col].combine_chunks().flatten().to_numpy().astype(np.float64)
    return _TrainingSet(values.reshape(len(table), -1), table["label"].to_numpy())


def _fit_view(labelled: _TrainingSet, pseudo: _TrainingSet) -> _ViewModel:
    features = np.concatenate([labelled.features, pseudo.features])
    labels = np.concatenate([labelled.labels, pseudo.labels])
    is_labelled = np.arange(len(labels)) < len(labelled.labels)
    weights = np.where(is_labelled, 1, PSEUDO_LABEL_WEIGHT)
    folds = np.where(is_labelled, np.arange(len(labels)) % NUM_FOLDS, -1)
    oof_log_odds = np.zeros((len(labelled.labels), 1))
    for fold in range(NUM_FOLDS):
        train_mask = folds != fold
        fold_model = fit_logistic(
            features[train_mask], labels[train_mask], weights[train_mask], L2_PENALTY
        )
        oof_log_odds[~train_mask[is_labelled], 0] = fold_model.log_odds(
            features[~train_mask]
        )
    calibrator = fit_calibration(oof_log_odds, labelled.labels, weights[is_labelled])
    raw_model, (scale,) = (
        fit_logistic(features, labels, weights, L2_PENALTY),
        calibrator.slopes.tolist(),
    )
    return _ViewModel(
        LogisticModel(
            raw_model.slopes * scale, raw_model.intercept * scale + calibrator.intercept
        ),
        calibrator.log_odds(oof_log_odds),
    )


def _select_pseudo_labels(
    features: DataFrame,
    labelled_ids: DataFrame,
    views: Mapping[str, _ViewModel],
    count: int,
    positive_rate: float,
) -> dict[str, _TrainingSet]:
    """For each view, select up to ``count`` unlabelled rows ranked by the other's confidence, stratified by label."""
    predictions = (
        view.model.log_odds_column(F.col(name)).alias(name)
        for name, view in views.items()
    )
    scored = materialize(
        features.select("doc_id", "lot", *predictions)
        .distinct()
        .join(labelled_ids, "doc_id", "left_anti")
    )
    min_margin = math.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))
    selections = []
    for teacher, student in _STUDENT_VIEWS.items():
        for label, fraction, margin in (
            (1, positive_rate, F.col(teacher)),
            (0, 1 - positive_rate, -F.col(teacher)),
        ):
            most_confident = (
                scored.filter(margin >= min_margin)
                .orderBy(margin.desc(), "lot")
                .limit(round(count * fraction))
            )
            selections.append(
                most_confident.select(
                    "lot", F.lit(student).alias("pupil"), F.lit(label).alias("label")
                )
            )
    student_features = (
        F.when(F.col("pupil") == "text", F.col("text"))
        .otherwise(F.col("metadata"))
        .alias("seen")
    )
    examples = (
        features.join(F.broadcast(union_all(selections)), "lot")
        .select("lot", "pupil", "label", student_features)
        .distinct()
    )
    table = examples.toArrow().sort_by("lot")
    students = table["pupil"].to_numpy()
    return {
        student: _rows(table.filter(students == student), "seen")
        for student in set(students)
    }


def _blend_views(
    views: Mapping[str, _ViewModel], labels: np.ndarray
) -> dict[str, Column]:
    """Return log-odds columns for each view and for a blend fitted on their out-of-fold predictions."""
    oof_log_odds = np.column_stack([view.unseen_log_odds for view in views.values()])
    view_log_odds = {
        f"{name}_score": view.model.log_odds_column(F.col(name))
        for name, view in views.items()
    }
    blend = fit_calibration(oof_log_odds, labels, np.ones(len(labels)))
    return {
        **view_log_odds,
        "score": blend.log_odds_column(F.array(*view_log_odds.values())),
    }
