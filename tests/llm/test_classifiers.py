"""Test the block-max index against brute-force search, and both classifiers on unseen documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritatlas.llm import quality_classifier
from meritatlas.llm.block_max import BlockMaxIndex, SparseRows, build_index
from meritatlas.llm.learning import fit_calibration, sample_labelled_docs
from meritatlas.llm.quality_classifier import extract_page_metadata, score_quality
from meritatlas.llm.texts import lengths_to_offsets
from meritatlas.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    row_multiset,
    make_documents,
    make_dataframe,
    insulting,
    prose,
    with_clashing_columns,
)
from tests.support import index_by_key, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def random_unit_vectors(seed, num_rows):
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (num_rows, 200)) * (rng.random((num_rows, 200)) < 0.01)
    dense[np.arange(num_rows), np.sort(rng.integers(200, size=num_rows))] = 9
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def to_sparse_rows(dense):
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )


def test_index_finds_exact_neighbors_and_skips_most_blocks(monkeypatch):
    examples = random_unit_vectors(0, 3_000)
    queries = random_unit_vectors(1, 300)
    copies = np.arange(3_000) % 3 + 1
    index = build_index(to_sparse_rows(examples), copies, 200)
    original_cosines = BlockMaxIndex._cosines
    blocks_scanned = []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_cosines",
        lambda *args: blocks_scanned.append(len(args[-1])) or original_cosines(*args),
    )
    for neighbors, cosines, exact_cosines in zip(
        *index.nearest(to_sparse_rows(queries), 5), (queries @ examples.T).round(12)
    ):
        ranking = np.argsort(-exact_cosines, kind="stable")
        expected = ranking[: np.searchsorted(copies[ranking].cumsum(), 5) + 1]
        assert neighbors[neighbors >= 0].tolist() == expected.tolist() and cosines[
            neighbors >= 0
        ] == pytest.approx(exact_cosines[expected])
    assert sum(blocks_scanned) < 0.2 * len(queries) * len(index.maxima)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    probabilities = 1 / (1 + np.exp(1 - 3 * scores[:, 0]))
    calibration = fit_calibration(
        scores, (rng.random(20_000) < probabilities).astype(int), np.ones(20_000)
    )
    assert calibration.probabilities(scores) == pytest.approx(probabilities, abs=0.02)


def test_labelled_sample_is_bounded_and_has_one_label_per_id(spark, odd_docs):
    labels = make_dataframe(
        spark,
        [(3, 0), (3, 1), (4, None), (5, 2), (6, 0), (10, 0), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    sample_df = sample_labelled_docs(
        odd_docs, labels, F.left("text", F.lit(2)), 100
    ).drop("value")
    assert sorted(sample_df.collect()) == [(3, 1), (6, 0), (10, 0)]
    assert sample_labelled_docs(odd_docs, labels, F.col("text"), 2).count() == 2


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train a model on a corpus in which a third of the rows are near-duplicates of one toxic text."""
    rng = random.Random(0)
    texts = [
        (insulting if n % 5 == 0 else prose)(rng, rng.randrange(20, 200))
        for n in range(600)
    ]
    texts += [f"{texts[0]} {n}" for n in range(300)]
    labels = make_dataframe(
        spark, [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)], LABEL_SCHEMA
    )
    return fit_toxicity(
        with_clashing_columns(make_documents(spark, enumerate(texts))), labels
    )


def test_detects_unseen_toxic_texts_with_toxic_examples_as_evidence(
    spark, toxicity_model
):
    assert sorted(toxicity_model.vocabulary.to_pylist()) == sorted(
        f"{word} " for word in INSULTS
    )
    rng = random.Random(1)
    texts = [
        (insulting if n % 2 else prose)(rng, rng.randrange(10, 400)) for n in range(201)
    ]
    texts.append(prose(rng, 30_000) + " " + "!! ".join(INSULTS).upper())
    for row in collect_rows(
        score_toxicity(make_documents(spark, enumerate(texts)), toxicity_model)
    ):
        assert row["score"] == pytest.approx(row["doc_id"] % 2, abs=0.1)
        assert {example["doc_id"] % 5 == 0 for example in row["evidence"]} == {
            row["doc_id"] % 2 == 1
        }


def test_stem_matches_unseen_inflection_but_not_benign_base_word(spark):
    rng = random.Random(3)
    # The insults are synthetic: "grob" is toxic with any suffix and benign on its own.
    suffixes = [
        "".join(rng.choices(SYLLABLES, k=3)) if n % 5 == 0 else "" for n in range(300)
    ]
    docs = make_documents(
        spark,
        [(n, f"{prose(rng, 60)} grob{suffix}") for n, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity(
        docs,
        make_dataframe(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA),
    )
    assert model.vocabulary.to_pylist() == ["grob"]

    unseen_docs = make_documents(
        spark,
        enumerate(
            f"{prose(rng, 60)} {word}" for word in ("grob", "Grobwicht!", "ungrobig")
        ),
    )
    assert {
        row.doc_id
        for row in score_toxicity(unseen_docs, model).filter("score >= 0.5").collect()
    } == {1}


def test_vocabulary_includes_rare_and_common_insults(spark):
    rng = random.Random(4)
    insults = [INSULTS[0]] * 150 + [INSULTS[1]] * 4 + [""] * 150
    docs = make_documents(
        spark, enumerate(f"{prose(rng, 60)} {insult}" for insult in insults)
    )
    model = fit_toxicity(
        docs,
        make_dataframe(
            spark, enumerate(int(bool(insult)) for insult in insults), LABEL_SCHEMA
        ),
    )
    assert model.vocabulary.to_pylist() == [f"{insult} " for insult in INSULTS[:2]]


def test_edge_case_rows_are_not_toxic(odd_docs, toxicity_model):
    actual = collect_rows(score_toxicity(odd_docs, toxicity_model))
    assert row_multiset(actual, "doc_id", "text") == Counter(EDGE_CASE_ROWS) and all(
        0 < row["score"] < 0.1 for row in actual
    )
    assert_columns_preserved(actual, "score")


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0), (9, 0)]])
def test_toxicity_is_zero_without_positive_labels(spark, odd_docs, labels):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, make_dataframe(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.0] * len(EDGE_CASE_ROWS)


def test_co_training_learns_low_quality_patterns_missing_from_labels(
    spark, monkeypatch
):
    """Negative labels cover only symbol-heavy text from one site. It also has all-caps text, and a second site also has symbols."""
    monkeypatch.setattr(quality_classifier, "PSEUDO_LABELS", 500)
    rng = random.Random(2)
    styles = {
        "plain": str,
        "symbols": lambda text: text.replace(" ", "## "),
        "shouted": str.upper,
    }
    doc_specs = [("plain", 9), ("symbols", 0)] * 60 + [
        ("plain", 9),
        ("shouted", 0),
        ("symbols", None),
    ] * 100
    doc_specs += [("shouted", 9), ("plain", None), ("plain", 9)]
    docs = make_documents(
        spark,
        [(n, styles[style](prose(rng, 80))) for n, (style, _) in enumerate(doc_specs)],
    )
    metadata_df = make_dataframe(
        spark,
        [(n, links) for n, (_, links) in enumerate(doc_specs)],
        "doc_id bigint, links int",
    )
    metadata_df = metadata_df.withColumn("links", 10 ** (9 - F.col("links")) - 1)
    labels = make_dataframe(spark, [(n, 1 - n % 2) for n in range(120)], LABEL_SCHEMA)

    baseline, co_trained = (
        index_by_key(score_quality(docs, [metadata_df], labels, num_rounds), "doc_id")
        for num_rounds in (0, 1)
    )
    assert baseline[420]["text_score"] > 0.5 > co_trained[420]["text_score"]
    assert baseline[421]["metadata_score"] > 0.5 > co_trained[421]["metadata_score"]
    assert co_trained[422]["kept"] and not any(
        co_trained[n]["kept"] for n in range(120, 420) if n % 3
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(9, 1)], [(0, 0), (3, 1), (7, 0), (9, 1), (10, 1), (None, 1), (4, None)]],
)
def test_score_quality_handles_edge_case_rows(spark, odd_docs, labels):
    pages = [
        (9, "https://a.example/x/y", "<title>Hej</title>"),
        (9, "::", None),
        (None, None, "<title>"),
    ]
    metadata_dfs = [
        odd_docs.drop("text"),
        extract_page_metadata(
            make_dataframe(spark, pages, "doc_id bigint, url string, html string")
        ),
    ]
    metadata_dfs[0] = metadata_dfs[0].select(
        "doc_id", "row", "`a.b`", "source", F.lit(float("nan")).alias("score")
    )
    actual = collect_rows(
        score_quality(
            odd_docs,
            metadata_dfs,
            make_dataframe(spark, labels, LABEL_SCHEMA),
            exchanges=1,
        )
    )
    assert row_multiset(actual, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] <= 1 if labels else row["score"] == 0.5 for row in actual
    )
