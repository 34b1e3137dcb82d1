"""Test encoding, packing and token attribution against the tokenizer's output for each full text."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import normalizers

from meritatlas.llm import packing, token_counts
from meritatlas.llm.encoding import Encoder, get_tokenizer_path
from meritatlas.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tests.llm.plain import load
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_dataframe,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows


def assert_encoding_matches(tokenizer, encoder, texts):
    tokens = encoder.encode(pa.array(texts))
    char_offset = 0
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids, repr(text)
        assert (
            list(map(tuple, tokens.spans[start:end] - char_offset)) == expected.offsets
        ), repr(text)
        char_offset += len(text)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng, tokenizer = random.Random(0), load(name)
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"),
        with_spans=True,
        memory_bytes=100_000,
    )
    fragments = [*"    aB1.'sİΣé́\n\t\r\x1c\x85  　—漢🎓<", "the", "<|endoftext|>"]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_000)
        ]
        assert_encoding_matches(tokenizer, encoder, texts)
    assert_encoding_matches(tokenizer, encoder, EDGE_CASE_TEXTS[1:])
    assert_encoding_matches(tokenizer, encoder, [""])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load(COUNTING_TOKENIZER)
    tokenizer.normalizer = normalizers.Prepend("_")
    assert_encoding_matches(
        tokenizer,
        Encoder(tokenizer.to_str(), with_spans=True),
        ["in the of the", "in the"],
    )


@pytest.mark.parametrize(
    "histogram",
    [
        {1: 10**12},
        {64: 5, 63: 5, 1: 4},
        {30: 7, 2: 10**6},
        {length: 10**9 // length for length in range(1, 65)},
        {},
    ],
)
def test_packing_plan_places_all_chunks_with_little_padding_in_few_steps(histogram):
    plan = list(packing.plan_packing(histogram, 64))
    placed_counts = Counter()
    rank = 1
    for step in plan:
        assert (
            step.first_rank == rank
            and step.filled + step.pieces / step.sequences * step.length <= 64
        )
        placed_counts[step.length] += step.pieces
        rank += step.pieces
    num_sequences = max(
        (step.first_sequence + step.sequences for step in plan), default=0
    )
    assert placed_counts == histogram and len(plan) < 500
    assert (
        num_sequences
        <= 1.02 * sum(length * count for length, count in histogram.items()) / 64 + 1
    )


def test_packing_fills_shortest_sequence_first():
    last_step = list(packing.plan_packing({8: 1, 6: 1, 2: 1}, 10))[-1]
    assert (last_step.length, last_step.first_sequence, last_step.filled) == (2, 1, 6)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_documents_round_trip_through_packed_sequences(cluster, id_bytes):
    rng = random.Random(1)
    tokenizer = load(PACKING_TOKENIZER)
    capacity = 128
    rows = [(n, prose(rng, rng.randrange(60))) for n in range(30, 300)]
    rows += [(20, "a " * 127), (21, "a " * 128), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(make_documents(cluster, rows))
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity, id_bytes=id_bytes
    )
    packed_df = packing.pack(with_clashing_columns(chunks_df), capacity)
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.sequences(packed_df, capacity, 7, id_bytes))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in (
        packed_chunks := sorted(
            collect_rows(packed_df), key=lambda chunk: chunk["offset"]
        )
    ):
        token_ids = np.frombuffer(
            sequences[chunk["sequence_id"]]["ids"], f"<u{id_bytes}"
        )[chunk["offset"] :]
        actual[
            chunk["doc_id"],
            chunk["start"],
            chunk["doc_tokens"],
            *token_ids[: chunk["length"]].tolist(),
        ] += 1
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(token_ids), *token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )
    assert actual == expected and sum(
        sequence_lengths.values()
    ) > 0.97 * capacity * len(sequences)
    for sequence_id, row in sequences.items():
        assert np.frombuffer(row["ids"], f"<u{id_bytes}")[row["length"] :].tolist() == [
            7
        ] * (capacity - sequence_lengths[sequence_id])
    assert_columns_preserved(packed_chunks, "length")


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(
            make_dataframe(
                spark, [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
            ),
            8,
        )


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_token_attribution_matches_brute_force(spark, rule):
    rng = random.Random(2)
    tokenizer = load(COUNTING_TOKENIZER)
    rows = []
    for text in [
        *EDGE_CASE_TEXTS[1:8],
        *(prose(rng, rng.randrange(12)) for _ in range(200)),
    ]:
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(30)))
        rows.append(
            (
                text,
                [
                    ("part", start, end)
                    for start, end in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs = make_dataframe(
        spark,
        rows,
        "text string, spans array<struct<name: string, start: int, end: int>>",
    )

    for row in collect_rows(
        token_counts.count_by_span(
            docs, get_tokenizer_path(COUNTING_TOKENIZER), docs.spans, rule
        )
    ):
        tokens_per_span, num_crossing = Counter(), 0
        for token_start, token_end in tokenizer.encode(
            row["text"], add_special_tokens=False
        ).offsets:
            overlaps = [
                min(token_end, span["end"]) - max(token_start, span["start"])
                for span in row["spans"]
            ]
            overlapping_indices = [
                i for i, overlap in enumerate(overlaps) if overlap > 0
            ]
            sort_keys = {
                "first": lambda i: i,
                "last": lambda i: -i,
                "largest": lambda i: -overlaps[i],
            }
            tokens_per_span[
                min(overlapping_indices, key=sort_keys[rule], default=None)
            ] += 1
            num_crossing += (
                bool(overlapping_indices) and max(overlaps) < token_end - token_start
            )
        assert row["sections"] == [
            {**span, "tokens": tokens_per_span[i]}
            for i, span in enumerate(row["spans"])
        ]
        assert (row["n_tokens"], row["n_crossing"], row["n_outside"]) == (
            tokens_per_span.total(),
            num_crossing,
            tokens_per_span[None],
        )


def test_clamps_invalid_spans_to_text_bounds(spark):
    rows = [
        ("one two three", [("a", None, 7), ("b", 2, 99), ("c", 1, 2), None]),
        ("one two", None),
    ]
    docs = make_dataframe(
        spark,
        rows,
        "text string, spans array<struct<name: string, start: int, end: int>>",
    ).coalesce(1)
    counts_df = token_counts.count_by_span(
        docs, get_tokenizer_path(COUNTING_TOKENIZER), docs.spans
    )
    expected_sections = [
        ("a", 0, 7, 2),
        ("b", 7, 13, 1),
        ("c", 13, 13, 0),
        (None, 13, 13, 0),
    ]
    assert counts_df.select("n_outside", "sections").collect() == [
        (0, expected_sections),
        (2, []),
    ]


def test_token_crossing_field_boundary_is_counted_once(spark):
    docs = make_dataframe(
        spark, [("He", "llo world", None)], "title string, body string, note string"
    )
    row = token_counts.count_by_field(
        docs, get_tokenizer_path(COUNTING_TOKENIZER), docs.columns, separator=""
    ).first()
    assert (row.n_crossing, row.sections) == (
        1,
        [("title", 0, 2, 0), ("body", 2, 11, 2), ("note", 11, 11, 0)],
    )


def test_sentence_token_counts_sum_to_total_for_edge_case_rows(odd_docs):
    tokenizer = load(COUNTING_TOKENIZER)
    actual = collect_rows(
        token_counts.count_by_pattern(odd_docs, get_tokenizer_path(COUNTING_TOKENIZER))
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        total_tokens = (
            sum(section["tokens"] for section in row["sections"]) + row["n_outside"]
        )
        assert (
            total_tokens
            == row["n_tokens"]
            == len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        )
        assert [section["name"] for section in row["sections"]][:2] in (
            [],
            ["opening"],
            ["opening", "sentence"],
        )
    assert_columns_preserved(actual, "sections")
