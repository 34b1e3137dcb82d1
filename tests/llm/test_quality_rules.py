"""Test the compiled rules against a pure-Python reference, and each threshold on a text designed to fail it."""

import random
import re

from meritatlas.llm.quality_rules import THRESHOLDS, Threshold, apply_rules
from tests.llm.plain import reference_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows


def test_counts_match_reference_on_random_and_edge_case_texts(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "A\t", "#", "å", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    actual = collect_rows(
        apply_rules(
            with_clashing_columns(
                make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
            )
        )
    )
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for row in actual:
        assert reference_counts(row["text"]).items() <= row.items()
        assert ("too_short" in row["failed_rules"]) == (row["n_words"] < 50)
        assert row["kept"] != bool(row["failed_rules"])
    assert_columns_preserved(actual, "kept")


def test_each_threshold_rejects_low_quality_text_and_accepts_prose(spark):
    valid_text = prose(random.Random(2), 200)
    words = valid_text.split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    failing_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_words": valid_text + " " + valid_text,
        "word_length": " ".join(word * 6 for word in words),
        "symbols": " | ".join(words),
        "capitals": valid_text.upper(),
        "few_stop_words": " ".join(f"{word}x" for word in words),
        "repeated_lines": valid_text + "\nRead more" * 30,
        "short_lines": "\n".join(words),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    assert list(failing_texts) == [threshold.name for threshold in THRESHOLDS]
    result_df = apply_rules(
        make_documents(
            spark,
            enumerate([valid_text, " ".join(words[:50]), *failing_texts.values()]),
        )
    )
    failed_rules = dict(result_df.select("text", "failed_rules").collect())
    assert failed_rules[valid_text] == failed_rules[" ".join(words[:50])] == []
    assert [
        name for name, text in failing_texts.items() if name not in failed_rules[text]
    ] == []


def test_custom_threshold_bounds_are_inclusive(spark):
    thresholds = [Threshold("half", "n_stop_words", "n_words", least=0.5, most=0.5)]
    result_df = apply_rules(
        make_documents(spark, enumerate(["Och så", "och så där", None])),
        thresholds,
        stop_words=["och"],
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {
        0: True,
        1: False,
        2: False,
    }


def test_filter_computes_counts_once_without_python_udf_or_shuffle(
    spark, small_dir, capsys
):
    apply_rules(spark.read.parquet(f"{small_dir}/documents.parquet")).filter(
        "kept AND n_words > 60"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search("Python|Exchange", plan)
