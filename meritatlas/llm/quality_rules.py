"""Rule-based quality filtering: a table of thresholds, compiled into one expression of built-in functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.llm.rows import with_struct_fields
from meritatlas.llm.texts import WORD_PATTERN, sanitize_text


class Threshold(NamedTuple):
    """Inclusive bounds on the text metric ``count``, optionally divided by the metric ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float = 0
    most: float = math.inf


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", least=2, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("capitals", "n_capitals", "word_chars", most=0.4),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("short_lines", "n_words", "n_lines", least=3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# The most common function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au",
    "es": "de la que el en y los se del las un por con no su una para es al lo",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


def apply_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the counts below, ``failed_rules`` (names of the violated thresholds) and ``kept`` (true if all pass).

    - ``n_words``, ``word_chars``: words and their code points; ``n_stop_words``: case-insensitive, without punctuation
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence
    - ``n_symbols``, ``n_capitals``: symbol and uppercase characters
    - ``n_lines``: lines containing a word; of these, ``n_dup_lines`` duplicate an earlier line, ``n_bullet_lines``
      start with a bullet and ``n_ellipsis_lines`` end in an ellipsis

    All counts are 0 for null or empty text, and a ratio with a zero denominator is 0. Bounds are inclusive. Long texts
    and duplicate rows get no special handling, existing output columns are replaced, and empty input returns no rows.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(
                *(
                    F.when(~_passes_threshold(rule, counts), rule.name)
                    for rule in thresholds
                )
            )
        )
        return counts.withField("failed_rules", failed.cast("array<string>")).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs,
        _bind_once(
            _bind_once(
                sanitize_text(), lambda text: _compute_text_counts(text, stop_words)
            ),
            evaluate_rules,
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced, even inside a loop."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _passes_threshold(threshold: Threshold, counts: Column) -> Column:
    value = counts[threshold.count]
    if threshold.per:
        value = F.coalesce(F.try_divide(value, counts[threshold.per]), F.lit(0))
    return value.between(threshold.least, threshold.most)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, avoiding a scan per trigram."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["words"] == F.get(trigrams, i - 1)["words"]) | (
                trigram["words"] == F.get(trigrams, i + 1)["words"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.array(*(trigram["at"] + offset for offset in range(3))),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(words[start + offset] for offset in range(3))).alias(
                "words"
            ),
            start.alias("at"),
        )

    return _bind_once(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )
