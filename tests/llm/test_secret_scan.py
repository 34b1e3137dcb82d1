"""Test the automaton against Python's regular expressions. All credentials here are dummy test values."""

import random
import re

import numpy as np
import pytest

from meritatlas.llm.automaton import compile_matcher, compile_start_finder
from meritatlas.llm.secret_scan import RULES, find_secrets, mask_secrets
from tests.llm.plain import plain_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    make_documents,
)
from tests.support import collect_rows

FRAGMENTS = [
    *"password PassWd SECRET token api_key apikey toKen AKIA = : ' \" å 🎓 / . - x 7 eyJab.eyJ ghp_ :// @".split(),
    *(
        " ",
        "  ",
        "\n",
        "token=",
        "0123456789abcdef",
        "ABCDEF123456",
        "authorization: Bearer ",
        "://me:pw",
    ),
    *("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"),
]


def random_pattern(rng, depth):
    def random_term():
        body = (
            f"({random_pattern(rng, depth - 1)})"
            if depth and rng.random() < 0.3
            else rng.choice(atoms)
        )
        return body + rng.choice(["", "", "", "*", "+", "?", "{2}", "{2,}", "{1,3}"])

    atoms = ["a", "b", "c", "[ab]", "[^a]", "."]
    return "|".join(
        "".join(random_term() for _ in range(rng.randint(1, 3)))
        for _ in range(rng.randint(1, 2))
    )


def test_automata_match_python_re_on_random_patterns():
    rng = random.Random(0)
    for _ in range(60):
        patterns = [re.compile(random_pattern(rng, 1).encode()) for _ in range(2)]
        text = "".join(rng.choices("abc", k=9)).encode()
        finder = compile_start_finder(patterns)
        start_masks = finder.accepts[
            finder.states_after(np.frombuffer(text, np.uint8)[::-1])
        ][::-1]
        for pattern_index, pattern in enumerate(patterns):
            automaton = compile_matcher(pattern)
            for start in range(len(text)):
                ends = [
                    end
                    for end in range(start, len(text) + 1)
                    if pattern.fullmatch(text, start, end)
                ]
                assert start_masks[start] >> pattern_index & 1 == bool(ends), pattern
                assert automaton.longest_match(text, start, len(text)) == max(
                    ends, default=start
                ), pattern


def test_automata_are_minimal():
    assert (
        len(compile_matcher(re.compile(b"(a|b)*abb")).moves)
        == len(compile_matcher(re.compile(b"(a*b*)*a(bb|b{2})")).moves)
        == 5
    )


@pytest.mark.parametrize("pattern", [rb"^a", rb"a\b", rb"a+?", rb"(?=a)", rb"*a"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises((ValueError, re.error)):
        compile_matcher(re.compile(pattern))


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(3_000)]
    texts += ["token=token= abcdefghij", "f" * 31, "f" * 31, "f" * 5_000]
    texts.append("å" * 70_000 + "secret" + " " * 900 + ":12345678")
    actual = collect_rows(find_secrets(make_documents(spark, enumerate(texts))))
    assert {row["doc_id"]: row["secrets"] for row in actual} == dict(
        enumerate(map(plain_secrets, texts))
    )
    assert {span["kind"] for row in actual for span in row["secrets"]} == {
        rule.kind for rule in RULES
    }


def test_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    text = f'Åke: token = "{"ab12" * 10}", AKIA{"MADEUP12" * 2} and https://me:pw@host.example. password: short'
    masked_df = mask_secrets(make_documents(spark, [(1, text)]))
    assert (
        masked_df.first().text
        == 'Åke: token = "[SECRET]", [SECRET] and https://[SECRET]host.example. password: short'
    )
    assert find_secrets(masked_df).first().secrets == []


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd_docs, no_docs):
    actual = collect_rows(find_secrets(odd_docs))
    assert [row["secrets"] for row in actual] == [[]] * len(EDGE_CASE_ROWS)
    assert_columns_preserved(actual, "secrets")
    assert row_multiset(
        collect_rows(mask_secrets(odd_docs)), *odd_docs.columns
    ) == row_multiset(collect_rows(odd_docs), *odd_docs.columns)
    assert find_secrets(no_docs).collect() == mask_secrets(no_docs).collect() == []
