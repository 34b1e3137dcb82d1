"""Test the predefined queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meritatlas.llm import queries
from tests.llm.plain import (
    assert_sharded_in_curve_order,
    load,
    reference_counts,
    reference_fingerprint,
    plain_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    connected_component_labels,
    make_documents,
    make_dataframe,
    insulting,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import index_by_key, losing_shuffles, collect_rows

QUERIES = [
    queries.embedding_groups,
    queries.secret_report,
    queries.quality_rule_report,
    queries.simhash_groups,
    queries.packed_pieces,
    queries.shard_assignment,
    queries.sentence_token_counts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(sample_dir):
    return index_by_key(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id")


@pytest.fixture(scope="module")
def labels(sample_dir):
    return index_by_key(pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables(spark, small_dir, tmp_path, query):
    for name in (
        "documents.parquet",
        "embeddings.parquet",
        "labels.parquet",
        "pages.parquet",
    ):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.embedding_groups, queries.shard_assignment, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, small_dir, tmp_path, query
):
    # Use many input files so that a stage is still running when its first shuffle output is lost.
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        table = pq.read_table(f"{small_dir}/{name}")
        pq.write_to_dataset(
            table,
            tmp_path / name,
            max_rows_per_file=len(table) // 8 + 1,
            row_group_size=1,
        )
    expected = Counter(query(spark, str(tmp_path)).collect())
    with losing_shuffles(spark):
        assert Counter(query(spark, str(tmp_path)).collect()) == expected


def test_secret_report(spark, sample_dir, sample):
    actual = index_by_key(queries.secret_report(spark, sample_dir), "doc_id")
    assert actual.keys() == sample.keys() and any(
        row["spans"] for row in actual.values()
    )
    for doc_id, row in actual.items():
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in plain_secrets(sample[doc_id]["text"])
        ]
        base_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        counts = [base_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row.values()) == [
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            ",".join(spans),
        ]


def test_quality_rules_match_labels_on_long_texts(spark, sample_dir, sample, labels):
    actual = index_by_key(queries.quality_rule_report(spark, sample_dir), "doc_id")
    for doc_id, doc in sample.items():
        row = actual[doc_id]
        assert reference_counts(doc["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    label_matches = [
        actual[key]["kept"] == row["quality"]
        for key, row in labels.items()
        if actual[key]["n_words"] >= 50
    ]
    assert np.mean(label_matches) > 0.98


def test_simhash_groups(spark, sample_dir, sample):
    doc_ids = sorted(sample)
    fingerprints = np.array(
        [reference_fingerprint(sample[doc_id]["text"]) for doc_id in doc_ids], np.uint64
    )
    components = connected_component_labels(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[component])
        for doc_id, fingerprint, component in zip(doc_ids, fingerprints, components)
    ]
    assert (
        sorted(queries.simhash_groups(spark, sample_dir).drop("kept").collect())
        == expected
    )


def test_packed_pieces(spark, sample_dir, sample):
    tokenizer = load(queries.PACKING_TOKENIZER)
    chunks = collect_rows(queries.packed_pieces(spark, sample_dir))
    token_ids = {
        key: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for key, doc in sample.items()
    }
    for chunk in chunks:
        chunk_token_ids = token_ids[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(chunk_token_ids, "<u4").tobytes()
        )
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(row_multiset(chunks, "sequence_id"))
    )


def test_shard_assignment(spark, sample_dir, sample):
    actual = collect_rows(queries.shard_assignment(spark, sample_dir))
    texts = {key: doc["text"].encode() for key, doc in sample.items()}
    expected = Counter(
        (key, len(text) + 1, zlib.crc32(text)) for key, text in texts.items()
    )
    assert row_multiset(actual, "doc_id", "size", "text_crc32") == expected
    assert_sharded_in_curve_order(actual, 16)


@pytest.mark.parametrize(
    ("query", "verdict", "label"),
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_scores, "kept", "quality"),
    ],
)
def test_held_out_accuracy(spark, sample_dir, sample, labels, query, verdict, label):
    actual = index_by_key(query(spark, sample_dir), "doc_id")
    assert all(
        actual[key]["held_out"] == (zlib.crc32(b"%d" % key) % 5 == 0) for key in sample
    )
    assert (
        np.mean(
            [
                actual[key][verdict] == row[label]
                for key, row in labels.items()
                if actual[key]["held_out"]
            ]
        )
        > 0.95
    )
    assert not any(
        actual[row.doc_id]["held_out"]
        for row in queries.read_training_labels(spark, sample_dir, label).collect()
    )


def test_source_mix(spark, sample_dir, sample):
    actual = index_by_key(queries.source_mix(spark, sample_dir), "doc_id")
    total_target = 0
    assert all(
        actual[key]["size"] == len(split_words(doc["text"]))
        for key, doc in sample.items()
    )
    for source in {doc["source"] for doc in sample.values()}:
        source_rows = [
            row for key, row in actual.items() if sample[key]["source"] == source
        ]
        ((source_size, target),) = row_multiset(source_rows, "source_size", "target")
        assert (
            source_size == sum(row["size"] for row in source_rows)
            and target <= 2 * source_size
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        total_target += target
    assert total_target == pytest.approx(
        1.5 * sum(row["size"] for row in actual.values())
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(rng, 100)) for n in range(100, 400)
    ]
    # The password is a dummy test value.
    rows += [
        (401, rows[1][1].replace("the ", "The  ")),
        (402, "my password: abcd123456 is"),
        *EDGE_CASE_ROWS,
    ]
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = make_dataframe(
        spark,
        [(n, int(n % 5 == 0)) for n in range(100, 350)],
        "doc_id bigint, toxic int",
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        assert (
            name == "packing"
            or spark.read.parquet(str(tmp_path / name)).schema == docs.schema
        )
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_rows(docs))
    non_toxic, deduplicated, masked, mixed = (
        row_multiset(output, "doc_id", "text") for output in stage_outputs[:-1]
    )

    assert non_toxic == Counter(row for row in rows if row[0] not in range(100, 400, 5))
    assert sorted(
        str(doc_id) for doc_id, _ in (non_toxic - deduplicated).elements()
    ) == ["1", "10", "2", "401", "None"]
    assert (
        list(masked - deduplicated) == [(402, "my password: [SECRET] is")]
        and masked.total() == deduplicated.total()
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_outputs[2]
        if row["text"] is not None
    )
    assert mixed.keys() <= masked.keys() and max(mixed.values()) == 2
    assert row_multiset(
        (chunk for chunk in stage_outputs[-1] if chunk["start"] == 0), "doc_id"
    ) == row_multiset(stage_outputs[-2], "doc_id")
    assert_columns_preserved(stage_outputs[-2])
    assert row_multiset(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path))), *docs.columns
    ) == row_multiset(stage_outputs[-1], *docs.columns)
