"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately would miscount tokens that cross a boundary. Instead, token character spans are joined
to section intervals, so the counts always add up to the document total.

A token that overlaps several sections is assigned to one by a rule: ``first``, ``last``, or ``largest``, which picks
the largest character overlap and the first section on a tie. A token that overlaps no section counts as outside.

Every function adds ``n_tokens``, ``n_crossing`` (tokens that extend beyond their assigned section), ``n_outside`` and
``sections``, an array of ``name``, ``start``, ``end`` and ``tokens``. Positions are zero-based code point offsets with
exclusive ends. A null or empty text has no tokens. Long texts and duplicate rows are counted like any others, existing
columns with these four names are replaced, and empty input returns an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.llm.encoding import Tokens, broadcast_encoder
from meritatlas.llm.rows import with_struct_fields
from meritatlas.llm.texts import lengths_to_offsets, apply_text_udf, concat_ranges

ALLOCATION_RULES = ("first", "last", "largest")
# Matches the first line, then each sentence with its trailing whitespace.
OPENING_AND_SENTENCES_PATTERN = (
    r"(?P<opening>\A[^\n]+\n*)|(?P<sentence>[^.!?\n]+[.!?]*\s*)"
)

_SECTION_TYPE = pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name: string, start: bigint, end: bigint, tokens: bigint>>"
)


def count_by_pattern(
    docs: DataFrame,
    tokenizer_file: str,
    pattern: str = OPENING_AND_SENTENCES_PATTERN,
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens in each regex match in ``text``, naming each section after its last matched group."""
    _validate_rule(rule)
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file, with_spans=True)
    regex = re.compile(pattern)

    def count_batch(texts: pa.Array) -> pa.Array:
        sections = [
            [(match.lastgroup, *match.span()) for match in regex.finditer(text)]
            for text in texts.to_pylist()
        ]
        return _count_section_tokens(
            texts, encode(texts), pa.array(sections, pa.list_(_SECTION_TYPE)), rule
        )

    return with_struct_fields(docs, apply_text_udf(count_batch, _COUNTS_SCHEMA))


def count_by_span(
    docs: DataFrame,
    tokenizer_file: str,
    spans: Column,
    rule: str = "largest",
    text: Column | str = "text",
) -> DataFrame:
    """Count the tokens in each of ``spans``, an array of (name, start, end) structs in text order.

    Spans are clipped to the text and trimmed so they do not overlap earlier spans. A null array has no spans, and a
    null position is treated as 0.
    """
    _validate_rule(rule)
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file, with_spans=True)

    def count_batch(texts: pa.Array, sections: pa.Array) -> pa.Array:
        return _count_section_tokens(texts, encode(texts), sections, rule)

    typed_spans = spans.cast("array<struct<name: string, start: bigint, end: bigint>>")
    return with_struct_fields(
        docs, apply_text_udf(count_batch, _COUNTS_SCHEMA, typed_spans, text=text)
    )


def count_by_field(
    docs: DataFrame,
    tokenizer_file: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate the ``fields`` columns with ``separator`` and count tokens per field. Null is treated as empty."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values):
        spans.append(
            F.struct(
                F.lit(name).alias("name"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
            )
        )
        start = start + F.length(value) + len(separator)
    return count_by_span(
        docs, tokenizer_file, F.array(*spans), rule, F.concat_ws(separator, *values)
    )


def _validate_rule(rule: str) -> None:
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ALLOCATION_RULES)}, not {rule!r}"
        )


def _count_section_tokens(
    texts: pa.Array, tokens: Tokens, sections: pa.Array, rule: str
) -> pa.Array:
    """Count tokens per section. Sections use the same batch-wide offsets as tokens, so one join covers all texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    sections_per_row = sections.value_lengths().fill_null(0).to_numpy()
    text_offsets = np.repeat(lengths_to_offsets(lengths)[:-1], sections_per_row)
    limits = np.repeat(lengths, sections_per_row)
    names, *positions = sections.flatten().flatten()
    starts, ends = (
        text_offsets + np.clip(column.fill_null(0).to_numpy(), 0, limits)
        for column in positions
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    non_empty = starts < ends
    assignments, crossing = _allocate_tokens(
        tokens.spans, starts[non_empty], ends[non_empty], rule
    )
    token_counts = np.zeros(len(starts), np.int64)
    token_counts[non_empty] = np.bincount(
        assignments + 1, minlength=non_empty.sum() + 1
    )[1:]

    entries = pa.StructArray.from_arrays(
        [names, starts - text_offsets, ends - text_offsets, token_counts],
        [*_SECTION_TYPE.names, "tokens"],
    )
    columns = {
        "n_tokens": np.diff(tokens.bounds),
        "n_crossing": np.diff(np.searchsorted(crossing, tokens.bounds)),
        "n_outside": np.diff(
            np.searchsorted(np.flatnonzero(assignments < 0), tokens.bounds)
        ),
        "sections": pa.ListArray.from_arrays(
            lengths_to_offsets(sections_per_row).astype(np.int32), entries
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _allocate_tokens(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section (or -1) among sorted, disjoint sections, and the boundary-crossing token indices."""
    token_starts, token_ends = spans.T
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(starts, token_ends, "left") - 1
    matched = np.flatnonzero((first <= last) & (token_starts < token_ends))
    assignments = np.full(len(spans), -1)
    assignments[matched] = section = (last if rule == "last" else first)[matched]
    crossing = matched[
        (token_starts[matched] < starts[section])
        | (token_ends[matched] > ends[section])
    ]
    if rule == "largest":
        num_candidates = last[crossing] - first[crossing] + 1
        token = np.repeat(crossing, num_candidates)
        section = concat_ranges(first[crossing], num_candidates)
        overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
            token_starts[token], starts[section]
        )
        assignments[crossing] = section[
            np.lexsort((-overlap, token))[lengths_to_offsets(num_candidates)[:-1]]
        ]
    return assignments, crossing
