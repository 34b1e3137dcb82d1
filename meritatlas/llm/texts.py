"""Text utilities for Spark columns and for flat arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate number of text bytes a task processes at once. A longer text is never split.
SLICE_BYTES = 2 << 20
HASH_SEED = 42

# Replacing these characters with spaces lets each byte be classified as term or separator on its own.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_IS_TERM_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to the sanitized text and ``extra_columns``, one slice of rows at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in slice_by_bytes(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(
        sanitize_text(text), *extra_columns
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices that each contain about ``target_bytes`` bytes of text."""
    _, offsets = to_utf8_buffer(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each word shingle after ASCII lowercasing. A text with too few words is one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


class Terms(NamedTuple):
    """Dictionary-encoded terms in text order: each term's source ``row`` and its ``code`` in ``spellings``."""

    row: np.ndarray
    code: np.ndarray
    spellings: pa.Array


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric terms. Return a flat term array and each text's offsets into it."""
    data, text_offsets = to_utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    is_term_byte = np.frombuffer(data.tobytes().translate(_IS_TERM_BYTE), bool)
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[text_offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    term_bytes = data[is_term_byte]
    offsets = np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes))
    terms = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(term_bytes)
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), text_offsets)


def encode_terms(texts: pa.Array) -> Terms:
    """Tokenize texts with ``split_terms`` and dictionary-encode the terms."""
    terms, offsets = split_terms(texts)
    encoded = terms.dictionary_encode()
    return Terms(
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
