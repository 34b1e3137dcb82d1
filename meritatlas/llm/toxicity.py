"""Toxicity scoring by exact k-nearest-neighbor search over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on only a few words, so a full vocabulary would match texts by topic. The vocabulary is therefore
limited to terms associated with the label (Yang and Pedersen, 1997), and all other words map to one out-of-vocabulary
(OOV) term. A term is a word or, when more informative, a stem, which also covers inflections unseen in training.
Neighbor votes are weighted by inverse distance and calibrated with leave-one-out cross-validation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.llm.block_max import BlockMaxIndex, SparseRows, build_index
from meritatlas.llm.learning import LogisticModel, fit_calibration, sample_labelled_docs
from meritatlas.llm.rows import with_struct_fields
from meritatlas.llm.texts import (
    lengths_to_offsets,
    count_pairs,
    apply_text_udf,
    hash_shingles,
    slice_by_bytes,
    split_terms,
    encode_terms,
    to_utf8_buffer,
    sanitize_text,
)
from meritatlas.scratch import materialize, materialize_with_metrics

NUM_NEIGHBORS = 5
# Limits on sampled labelled documents and vocabulary terms. Together they bound the model's size.
MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
# Allowed stem lengths, in characters.
STEM_LENGTHS = range(3, 9)
# Added to every cosine distance so that an exact match does not get infinite weight.
MIN_DISTANCE = 0.05
# Two examples are near-duplicates if their bottom-k sketches of word shingles share a hash.
SKETCH_HASHES = 4
SKETCH_WORDS = 5

_EVIDENCE_TYPE = (
    "array<struct<doc_id: bigint, cosine: double, examples: bigint, toxic: bigint>>"
)


class ToxicityModel(NamedTuple):
    """A fitted k-NN model. Identical vectors are indexed once, with their smallest id and their ``toxic`` count."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    neighbors: int
    calibration: LogisticModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbors: int = NUM_NEIGHBORS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents whose ``doc_id`` has a ``label`` (1 for toxic).

    Document frequencies are computed over all documents. Null labels are ignored, and an id with both labels is toxic.
    """
    examples = _deduplicate_sample(
        sample_labelled_docs(docs, labels, sanitize_text(), max_examples)
    )
    vocabulary = _build_vocabulary(examples)
    idf = _compute_idf(docs, vocabulary)

    def count_terms(texts: pa.Array) -> pa.Array:
        rows, terms, counts = _count_terms(texts, vocabulary)
        entries = pa.StructArray.from_arrays([terms, counts], ["term", "count"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)).astype(np.int32), entries
        )

    vector = apply_text_udf(count_terms, "array<struct<term: bigint, count: bigint>>")
    merged = (
        examples.withColumn("vector", vector)
        .groupBy("vector")
        .agg(F.min("doc_id"), F.count("*"), F.sum("label"))
    )
    # Term ids are ranked by discriminative power, so sorting places similar vectors together.
    vectors, *totals = (
        column.combine_chunks()
        for column in merged.orderBy("vector").limit(max_examples).toArrow()
    )
    ids, example_counts, toxic_counts = (
        total.to_numpy().astype(np.int64) for total in totals
    )
    terms, counts = (column.to_numpy() for column in vectors.flatten().flatten())
    unit_vectors = _compute_tf_idf(
        pc.list_parent_indices(vectors).to_numpy(), terms, counts, idf
    )
    model = ToxicityModel(
        vocabulary,
        idf,
        build_index(unit_vectors, example_counts, len(idf)),
        ids,
        toxic_counts,
        num_neighbors,
    )
    return (
        model._replace(calibration=_fit_vote_calibration(model, unit_vectors))
        if toxic_counts.any()
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``evidence``, the nearest examples, closest first.

    Each entry has a ``doc_id``, the ``cosine`` similarity, the number of identical ``examples`` it represents and how
    many of those are ``toxic``. Ties are broken deterministically, so identical texts get identical scores. A null or
    empty text scores like any text with no vocabulary terms. If the model has no toxic examples, every score is 0.
    Texts are never truncated, existing columns with these names are replaced, and empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        queries = _compute_tf_idf(*_count_terms(texts, model.vocabulary), model.idf)
        neighbor_indices, cosines = model.index.nearest(queries, model.neighbors)
        example_counts, toxic_counts = _get_neighbor_counts(model, neighbor_indices)
        votes = _compute_vote_shares(
            cosines, example_counts, toxic_counts, model.neighbors
        )
        scores = (
            model.calibration.probabilities(votes)
            if model.calibration
            else np.zeros(len(texts))
        )
        valid = neighbor_indices >= 0
        fields = [
            model.ids[neighbor_indices[valid]],
            cosines[valid],
            example_counts[valid],
            toxic_counts[valid],
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["doc_id", "cosine", "examples", "toxic"]
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(valid.sum(axis=1)).astype(np.int32), entries
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    return with_struct_fields(
        docs, apply_text_udf(score_batch, f"score double, evidence {_EVIDENCE_TYPE}")
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would otherwise make every rare word in a heavily duplicated toxic text look toxic."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes = (
            hash_shingles(text, SKETCH_WORDS).view(np.int64)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            [
                np.unique(text_hashes)[:SKETCH_HASHES].tolist() or [0]
                for text_hashes in hashes
            ],
            pa.list_(pa.int64()),
        )

    texts = sample.withColumnRenamed("value", "text")
    sketched = materialize(
        texts.withColumn("sketch", apply_text_udf(compute_sketches, "array<bigint>"))
    )
    hashes = sketched.select("doc_id", "label", F.explode("sketch").alias("hash"))
    min_id_counts = (
        hashes.groupBy("hash", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return sketched.join(F.broadcast(materialize(min_id_counts)), "doc_id").filter(
        F.col("count") == F.size("sketch")
    )


def _build_vocabulary(examples: DataFrame) -> pa.Array:
    """The telling terms, sought again and again among the toxic examples that hold none so far.

    The insults of a rare language stand out only once those of the common ones are accounted for.
    """
    toxic_df, clean_df = (
        examples.filter(F.col("label") == label).select("text") for label in (1, 0)
    )
    clean_freqs = materialize(_count_document_frequencies(clean_df, "clean"))
    total_clean = clean_df.count()
    vocabulary = pa.array([], pa.string())
    num_tests = 1
    while total_toxic := toxic_df.count():
        counts = (
            _count_document_frequencies(toxic_df, "toxic")
            .filter(F.col("toxic") > 1)
            .join(clean_freqs, "term", "left")
            .fillna(0)
        )
        # Stems correlate with their words, so only words count as tests. Later iterations never lower the threshold.
        num_words = F.count_if(F.col("term").endswith(" ")).alias("words")
        candidates, metrics = materialize_with_metrics(
            counts.filter(F.col("toxic") * total_clean > F.col("clean") * total_toxic),
            num_words,
        )
        num_tests = max(num_tests, metrics.words)
        terms = [
            *vocabulary.to_pylist(),
            *_select_discriminative_terms(
                candidates, total_toxic, total_clean, num_tests
            ),
        ]
        previous_size = len(vocabulary)
        vocabulary = pa.array(
            islice(_drop_overlapping_terms(terms), MAX_TERMS), pa.string()
        )
        if len(vocabulary) == previous_size:
            break
        toxic_df = materialize(toxic_df.filter(_has_no_vocabulary_terms(vocabulary)))
    return vocabulary


def _count_document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Count the texts that contain each ``term``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in (
            encode_terms(batch["text"][rows])
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        ):
            rows, word_codes, _ = count_pairs(terms.row, terms.code)
            forms = pa.concat_arrays(
                _expand_word_forms(terms.spellings)
            ).dictionary_encode()
            form_codes = forms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)[
                :, word_codes
            ]
            _, codes, _ = count_pairs(
                np.tile(rows, len(form_codes)), form_codes.ravel()
            )
            yield pa.record_batch(
                {"term": forms.dictionary, "holders": np.bincount(codes)}
            )

    partial_counts = texts.mapInArrow(count_partition, "term string, holders bigint")
    return partial_counts.groupBy("term").agg(F.sum("holders").alias(output_col))


def _has_no_vocabulary_terms(vocabulary: pa.Array) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(np.bincount(_count_terms(texts, vocabulary)[0]) == 1),
        "boolean",
    )


def _select_discriminative_terms(
    candidates: DataFrame, total_toxic: int, total_clean: int, num_tests: int
) -> list[str]:
    """Return terms whose information gain is significant after correcting for ``num_tests`` comparisons, best first."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    absent_entropy = _entropy(total_toxic - toxic_count, total_clean - clean_count)
    gain = (
        _entropy(F.lit(total_toxic), F.lit(total_clean))
        - _entropy(toxic_count, clean_count)
        - absent_entropy
    )
    significant = candidates.filter(gain > math.log(10 * num_tests))
    top_terms = significant.orderBy(gain.desc(), F.length("term").desc(), "term").limit(
        MAX_TERMS * (len(STEM_LENGTHS) + 1)
    )
    return [row.term for row in top_terms.collect()]


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return each word's candidate terms: the word with a trailing space, and its stems (proper prefixes)."""
    terminated = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(words)

    def extract_stems(length: int) -> pa.Array:
        return pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            terminated,
        )

    return [terminated, *map(extract_stems, STEM_LENGTHS)]


def _drop_overlapping_terms(terms: Iterable[str]) -> Iterator[str]:
    """Yield terms in order, skipping any that could match the same word as an already selected term."""
    selected, selected_prefixes = set(), set()
    for term in terms:
        stems = {
            term[:length] for length in STEM_LENGTHS if length < len(term.rstrip())
        }
        if term not in selected_prefixes and selected.isdisjoint(stems):
            selected.add(term)
            selected_prefixes |= stems
            yield term


def _entropy(toxic_count: Column, clean_count: Column) -> Column:
    """Return the label entropy in nats, multiplied by the number of examples."""

    def xlogx(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return xlogx(toxic_count + clean_count) - xlogx(toxic_count) - xlogx(clean_count)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, term ids and counts. Id ``len(vocabulary)`` counts a text's OOV words, plus one for end of text."""
    words, offsets = split_terms(texts)
    candidates = np.flatnonzero(
        np.isin(
            _compute_prefix_keys(words),
            _compute_prefix_keys(pc.utf8_rtrim(vocabulary, " ")),
            kind="table",
        )
    )
    encoded = words.take(candidates).dictionary_encode()
    matches = (
        pc.index_in(form, vocabulary) for form in _expand_word_forms(encoded.dictionary)
    )
    term_ids = (
        pc.coalesce(*matches).fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
    )
    match_rows = np.searchsorted(offsets, candidates[term_ids >= 0], "right") - 1
    all_rows = np.arange(len(texts))
    oov_ids = np.full(len(texts), len(vocabulary))
    rows, term_ids, counts = count_pairs(
        np.append(match_rows, all_rows), np.append(term_ids[term_ids >= 0], oov_ids)
    )
    counts[term_ids == len(vocabulary)] += np.diff(offsets) - np.bincount(
        match_rows, minlength=len(texts)
    )
    return rows, term_ids, counts


def _compute_prefix_keys(words: pa.Array) -> np.ndarray:
    """Pack each word's leading bytes into an integer key, which is shared by every term that can match the word."""
    data, offsets = to_utf8_buffer(words)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    return sum(
        data[np.minimum(first_pos + i, last_pos)].astype(np.int32) << 8 * i
        for i in range(STEM_LENGTHS.start)
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        ):
            doc_counts += np.bincount(
                _count_terms(texts, vocabulary)[1], minlength=len(doc_counts)
            )
        yield pa.record_batch(
            {"term": np.arange(len(doc_counts)), "holders": doc_counts}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "term bigint, holders bigint"
    )
    frequencies = np.zeros(len(vocabulary) + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("holders").collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def _compute_tf_idf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseRows:
    weights = (1 + np.log(counts)) * idf[terms]
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        terms,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def _get_neighbor_counts(
    model: ToxicityModel, neighbor_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and toxic example counts for each neighbor vector."""
    return (
        np.append(model.index.copies, 0)[neighbor_indices],
        np.append(model.toxic, 0)[neighbor_indices],
    )


def _compute_vote_shares(
    cosines: np.ndarray,
    example_counts: np.ndarray,
    toxic_counts: np.ndarray,
    num_neighbors: int,
) -> np.ndarray:
    """Return each row's toxic vote share as a column vector. Identical examples share the remaining neighbor slots."""
    slots = np.clip(
        num_neighbors - (example_counts.cumsum(axis=1) - example_counts),
        0,
        example_counts,
    )
    weights = slots / (1 - cosines + MIN_DISTANCE)
    toxic_weight = (weights * toxic_counts / np.maximum(example_counts, 1)).sum(
        axis=1, keepdims=True
    )
    return toxic_weight / np.maximum(
        weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_vote_calibration(model: ToxicityModel, examples: SparseRows) -> LogisticModel:
    neighbor_indices, cosines = model.index.nearest(examples, model.neighbors + 1)
    (example_counts, toxic_counts), is_self = (
        _get_neighbor_counts(model, neighbor_indices),
        neighbor_indices == np.arange(len(neighbor_indices))[:, None],
    )
    votes = [
        _compute_vote_shares(
            cosines,
            example_counts - is_self,
            toxic_counts - label * is_self,
            model.neighbors,
        )
        for label in (0, 1)
    ]
    weights = np.concatenate([model.index.copies - model.toxic, model.toxic])
    return fit_calibration(
        np.concatenate(votes), np.repeat([0, 1], len(neighbor_indices)), weights
    )
