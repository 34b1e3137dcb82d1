"""Detect and mask credentials using a single deterministic finite automaton (DFA) for all rules.

One pass over the bytes finds the match start offsets for every rule, at a cost independent of the number of rules.
Only the matched bytes are rescanned to find the end offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meritatlas.llm.automaton import (
    BOUNDARY,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from meritatlas.llm.rows import with_struct_fields
from meritatlas.llm.texts import apply_text_udf, to_utf8_buffer


class SecretRule(NamedTuple):
    """A ``secret`` pattern with an optional prefix pattern, ``lead``. Secrets shorter than ``min_bytes`` are skipped."""

    kind: str
    secret: str
    lead: str = ""
    min_bytes: int = 1
    ignore_case: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        8,
        True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=30),
    SecretRule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]+",
        min_bytes=24,
    ),
    SecretRule(
        "bearer", r"[\w.~+/-]+=*", r"Authorization: *(Bearer|Basic) +", 16, True
    ),
    SecretRule("url_login", r"[\w.%-]+:[\w.%!$&*+=~-]+@", r"://"),
)
RULES = BASE_RULES + FORMAT_RULES
MASK = "[SECRET]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each match (prefix included), sorted by start, then rule.

    Offsets are zero-based code point positions with exclusive ends. Each rule yields non-overlapping leftmost-longest
    matches; matches from different rules may overlap. Null, empty or secret-free text gets an empty list. Long texts and
    duplicate rows get no special handling, an existing ``secrets`` column is replaced, and empty input returns no rows.
    """
    scanner = _build_scanner(rules)

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for row, text, matches in scanner.matches(texts):
            byte_offsets = sorted(
                {
                    0,
                    *(match.start for match in matches),
                    *(match.end for match in matches),
                }
            )
            is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
            char_counts = (
                np.count_nonzero(is_char_start[start:end])
                for start, end in pairwise(byte_offsets)
            )
            char_offsets = dict(zip(byte_offsets, accumulate(char_counts, initial=0)))
            spans[row] = [
                (
                    rules[match.rule].kind,
                    char_offsets[match.start],
                    char_offsets[match.end],
                )
                for match in matches
            ]
        return pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(_SPAN_TYPE))], ["secrets"]
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            find_spans,
            "secrets array<struct<kind: string, start: bigint, end: bigint>>",
        ),
    )


def mask_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, merging overlapping secrets and preserving their prefixes.

    Null, empty or secret-free text is unchanged, as are the row count and all other columns.
    """
    scanner = _build_scanner(rules)

    def mask_batch(texts: pa.Array, is_null: pa.Array) -> pa.Array:
        results = texts.to_pylist()
        for row, text, matches in scanner.matches(texts):
            segments, last_end = [], 0
            for start, end in sorted(
                (match.secret_start, match.end) for match in matches
            ):
                if start >= last_end:
                    segments.append(text[last_end:start])
                last_end = max(last_end, end)
            results[row] = (
                mask.encode().join([*segments, text[last_end:]]).decode(errors="ignore")
            )
        return pa.array(
            results, pa.string(), mask=is_null.to_numpy(zero_copy_only=False)
        )

    return docs.withColumn(
        "text", apply_text_udf(mask_batch, "string", docs["text"].isNull())
    )


class _Match(NamedTuple):
    start: int
    rule: int
    secret_start: int
    end: int


class _Scanner(NamedTuple):
    rules: tuple[SecretRule, ...]
    starts: Automaton
    wholes: list[Automaton]
    leads: list[Automaton]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, bytes, list[_Match]]]:
        """Yield the row index, bytes and sorted matches (in byte offsets) for each text with a candidate match."""
        data, offsets = to_utf8_buffer(texts)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], BOUNDARY)
        rule_masks = self.starts.accepts[self.starts.states_after(symbols[::-1])][::-1]
        match_starts = np.flatnonzero(rule_masks)
        symbol_offsets = offsets + np.arange(len(offsets))
        row_bounds = np.searchsorted(match_starts, symbol_offsets)
        for row in np.flatnonzero(np.diff(row_bounds)).tolist():
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            starts = match_starts[row_bounds[row] : row_bounds[row + 1]]
            row_matches = []
            for rule_index in range(len(self.rules)):
                row_matches += self._of_rule(
                    rule_index,
                    text,
                    starts[rule_masks[starts] >> rule_index & 1 == 1]
                    - symbol_offsets[row],
                )
            yield row, text, sorted(row_matches)

    def _of_rule(
        self, rule_index: int, text: bytes, starts: np.ndarray
    ) -> Iterator[_Match]:
        end = 0
        for start in starts.tolist():
            if start >= end:
                end = self.wholes[rule_index].longest_match(text, start, len(text))
                secret_start = self.leads[rule_index].longest_match(
                    text, start, end - 1
                )
                if end - secret_start >= self.rules[rule_index].min_bytes:
                    yield _Match(start, rule_index, secret_start, end)


@cache
def _build_scanner(rules: tuple[SecretRule, ...]) -> _Scanner:
    def compile_pattern(pattern: str, rule: SecretRule) -> re.Pattern[bytes]:
        return re.compile(
            pattern.encode(), re.IGNORECASE if rule.ignore_case else re.NOFLAG
        )

    full_patterns = [
        compile_pattern(f"({rule.lead})({rule.secret})", rule) for rule in rules
    ]
    prefix_matchers = [
        compile_matcher(compile_pattern(rule.lead, rule)) for rule in rules
    ]
    return _Scanner(
        rules,
        compile_start_finder(full_patterns),
        [compile_matcher(pattern) for pattern in full_patterns],
        prefix_matchers,
    )
