"""Packing documents into training sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The packing is planned on a histogram of chunk lengths, so the plan's size depends on the sequence length and not on
the corpus size. Chunks are then joined to the plan by length and rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.llm.encoding import broadcast_encoder
from meritatlas.llm.rows import materialize_with_serial, unwrap_rows
from meritatlas.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    sanitize_text,
)
from meritatlas.operators.ordering import with_rank

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


class Placement(NamedTuple):
    """A round-robin assignment of chunks of one ``length``, from ``first_rank`` on, to equally filled sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    sequences: int
    filled: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks only if it exceeds ``max_length``.

    Returns only ``doc_id``, ``start`` (the chunk's token offset), ``length``, ``doc_tokens`` and ``ids``:
    little-endian unsigned integers of ``id_bytes`` each. A null or empty text yields one chunk with just the EOS token.
    Duplicate rows are chunked separately, null ids are preserved, and empty input returns no rows.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = encode(batch["text"])
        ids = np.insert(tokens.ids, tokens.bounds[1:], eos_id)
        doc_lengths = np.diff(tokens.bounds) + 1
        if int(ids.max(initial=0)) >= 256**id_bytes:
            raise ValueError(
                f"The token id {ids.max()} does not fit in {id_bytes} bytes"
            )
        chunk_counts = -(-doc_lengths // max_length)
        doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
        start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
        length = np.minimum(max_length, doc_lengths[doc_index] - start)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(length) * id_bytes),
            pa.py_buffer(ids.astype(f"<u{id_bytes}")),
        ]
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(doc_index), buffers
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(doc_index),
            start,
            length,
            doc_lengths[doc_index],
            packed_ids,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch(batch[rows])
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(chunks: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks of equal length are ranked by a hash of ``doc_id`` and ``start``, which shuffles the corpus order
    deterministically. Raises ValueError if a ``length`` is null or not between 1 and ``max_length``. Duplicate chunks
    are placed separately, existing columns with either name are replaced, and empty input returns no rows.
    """
    materialized, _ = materialize_with_serial(
        chunks, length=F.col("length"), lot=F.xxhash64("doc_id", "start")
    )
    histogram = dict(
        materialized.groupBy(
            F.when(F.col("length").between(1, max_length), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}"
        )
    plan = np.array(list(plan_packing(histogram, max_length)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), list(Placement._fields))
    )

    ranked = with_rank(
        materialized.drop("row"), [F.desc("length"), "lot", "serial"], "rank"
    )
    candidates = ranked.join(F.broadcast(placements), "length").withColumn(
        "nth", F.col("rank") - F.col("first_rank")
    )
    assignments = candidates.filter("nth >= 0 AND nth < pieces").selectExpr(
        "serial",
        "first_sequence + nth % sequences AS sequence_id",
        "filled + (nth DIV sequences) * length AS offset",
    )
    return unwrap_rows(
        materialized.select("row", "serial").join(assignments, "serial"),
        "sequence_id",
        "offset",
    )


def sequences(
    packed: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    pad_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, unpadded ``length`` and chunk ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, max_length * id_bytes, F.lit(pad_id.to_bytes(id_bytes, "little"))
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], max_length: int) -> Iterator[Placement]:
    """Assign chunks, longest first, to the shortest sequences they fit in, starting new sequences as needed.

    Sequences containing the same chunk lengths are tracked as one pattern with a count. Each length adds at most three
    patterns and visits each at most twice, which bounds the plan size regardless of the counts. Ranks start at 1.
    """
    patterns: list[tuple[int, int, int]] = []
    next_sequence, rank = 0, 1
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= max_length:
                filled, first_sequence, count = heapq.heappop(patterns)
                if count > remaining:
                    heapq.heappush(
                        patterns,
                        (filled, first_sequence + remaining, count - remaining),
                    )
                    count = remaining
            else:
                filled = 0
                first_sequence = next_sequence
                count = max(1, remaining // (max_length // length))
                next_sequence += count
            chunks_per_sequence = min(
                (max_length - filled) // length, remaining // count
            )
            yield Placement(
                length, rank, chunks_per_sequence * count, first_sequence, count, filled
            )
            heapq.heappush(
                patterns, (filled + chunks_per_sequence * length, first_sequence, count)
            )
            rank = rank + chunks_per_sequence * count
            remaining = remaining - chunks_per_sequence * count
