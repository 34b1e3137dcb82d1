"""Text encoding with a ``tokenizers`` file, cached so that each worker tokenizes each distinct word only once.

Common tokenizers never merge across the space before a word, so a text's tokens are its words' tokens concatenated.
If a tokenizer does not behave this way, each text is tokenized without splitting it into words.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meritatlas.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_utf8_buffer,
)

# When a worker's word cache exceeds this size, it evicts the newer half, which holds mostly rarer words.
CACHE_BYTES = 96 << 20
# Approximate amount of text passed to the tokenizer per call.
BYTES_PER_CALL = 8 << 10
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_PROBE_TEXT = "It's in  the 2nd of the lines,\n\n über 12 345 (of the same) ... end\t. "


class Tokens(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts, with each text's offsets into them in ``bounds``.

    ``spans``, if requested, holds each token's start and end as code point offsets into the concatenated texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, with_spans: bool = False
) -> Callable[[pa.Array], Tokens]:
    """Wrap ``Encoder.encode`` for use in tasks. The file is read on the driver, so executors need no copy of it."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> Tokens:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], with_spans)
        return worker_state["encoder"].encode(texts)

    return encode


class Encoder:
    """A caching encoder whose output matches tokenizing each full text without adding special tokens."""

    def __init__(
        self, definition: str, with_spans: bool = False, memory_bytes: int = CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._with_spans = with_spans
        self._memory_bytes = memory_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._bounds = np.zeros(1, np.int64)
        self._tokens = np.empty((0, 3 if with_spans else 1), np.int32)

        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        if any(b" " in token for token in added_tokens) or not self._agrees_on(
            _PROBE_TEXT
        ):
            self._opens_word[:] = False

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize an array of non-null texts."""
        data, text_bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        is_boundary[spaces] = (data[spaces - 1] > ord(" ")) & self._opens_word[
            data[spaces + 1]
        ]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()

        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - starts
        tokens = self._tokens.take(concat_ranges(starts, counts), axis=0)
        spans = None
        if self._with_spans:
            spans = (
                tokens[:, 1:]
                + np.repeat(
                    lengths_to_offsets(pc.utf8_length(words).to_numpy())[:-1], counts
                )[:, None]
            )
        return Tokens(
            tokens[:, 0],
            lengths_to_offsets(counts)[np.searchsorted(word_bounds, text_bounds)],
            spans,
        )

    def _agrees_on(self, text: str) -> bool:
        expected = self._tokenizer.encode(text, add_special_tokens=False)
        actual = self.encode(pa.array([text]))
        spans_match = actual.spans is None or np.array_equal(
            actual.spans, expected.offsets
        )
        return spans_match and np.array_equal(actual.ids, expected.ids)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if (
            self._words.nbytes + self._bounds.nbytes + self._tokens.nbytes
            > self._memory_bytes
        ):
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._tokens = self._tokens[: self._bounds[-1]]
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            tokens, counts = zip(
                *(
                    self._tokenize(misses[rows].to_pylist())
                    for rows in slice_by_bytes(misses, BYTES_PER_CALL)
                )
            )
            self._bounds = np.concatenate(
                [self._bounds, len(self._tokens) + np.concatenate(counts).cumsum()]
            )
            self._words, self._tokens = pa.concat_arrays(
                [self._words, misses]
            ), np.concatenate([self._tokens, *tokens])
        return cache_indices

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one row per token, and the token count of each word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        columns = [np.array(encoding.ids, np.int32)]
        if self._with_spans:
            columns.append(
                np.fromiter(chain.from_iterable(encoding.offsets), np.int32).reshape(
                    -1, 2
                )
            )
        return np.column_stack(columns), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
